"""Toxicity scores by multiple-instance learning: document labels teach a model of sentences.

Each sentence has a probability of being offensive, and a document is offensive if
any of its sentences is (noisy-or). Fitting that combination to document labels
teaches the sentence model which sentences are to blame, so it can point at them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored
from zonal.llm.quality_classifier import held_out

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"\w+")
#: Lengths of word beginnings that count as terms beside whole words.
STARTS = (4, 5, 6)
#: Words whose terms each Python worker remembers.
REMEMBERED_WORDS = 500_000
_SPANS = "array<struct<start:int,end:int,score:double>>"


def _beginnings(words: str, n: int) -> Column:
    """The first ``n`` letters and a star, of every longer word."""
    return F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.left(w, F.lit(n)), F.lit("*")))


def telling_terms(labelled: DataFrame, most: int = 8192, least_documents: int = 5, least_chi_squared: float = 15.0) -> list[str]:
    """Terms found in texts of label 1 more often than chance explains, the strongest ``most`` of them.

    Terms are words and word beginnings, so that inflected forms are learned together.
    ``labelled`` has columns t and y (0 or 1); every text counts whole, with each of its terms once.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce("t", F.lit(""))), r"(?U)\W+"))
    starts = [_beginnings("words", n) for n in STARTS]
    total = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("y"), F.lit(0)).alias("p")).first()
    n, p = float(total["n"]), float(total["p"])
    if not 0 < p < n:
        return []
    terms = labelled.select("y", words.alias("words")).select(
        "y", F.explode(F.array_distinct(F.concat("words", *starts))).alias("term"))
    counts = terms.where("term <> ''").groupBy("term").agg(
        F.count("*").alias("d"), F.sum("y").alias("a")).where(F.col("d") >= least_documents)
    apart = F.col("a") * n - F.col("d") * p
    strength = apart * apart * n / (F.col("d") * (n - F.col("d") + 0.5) * p * (n - p))
    top = counts.where(apart > 0).withColumn("strength", strength).where(F.col("strength") >= least_chi_squared)
    return [r["term"] for r in top.orderBy(F.desc("strength"), "term").limit(most).collect()]


class SentenceModel:
    """Logistic model of sentences over a list of terms, with a noisy-or over a document's sentences."""

    def __init__(self, terms: list[str]):
        self.index = {t: i for i, t in enumerate(terms)}
        self.weights, self.bias = np.zeros(len(terms)), -6.0
        self.known: dict[str, tuple[int, ...]] = {}

    def terms(self, word: str) -> tuple[int, ...]:
        """Numbers of the model's terms that a lower-case word has."""
        own = self.known.get(word)
        if own is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            forms = (word, *(word[:n] + "*" for n in STARTS if len(word) > n))
            own = self.known[word] = tuple(self.index[f] for f in forms if f in self.index)
        return own

    def sentences(self, text: str | None) -> tuple[int, list[tuple[int, int, list[int]]]]:
        """Number of sentences, and (start, end, term numbers) of those with any of the model's terms."""
        text, found, n = text or "", [], 0
        if not any(map(self.terms, WORD.findall(text.lower()))):
            return len(SENTENCE.findall(text)), []
        for m in SENTENCE.finditer(text):
            n += 1
            own = {i for w in WORD.findall(m[0].lower()) for i in self.terms(w)}
            if own:
                found.append((m.start(), m.end(), sorted(own)))
        return n, found

    def fit(self, documents: list[tuple[int, list[list[int]], int]], rounds: int = 300, rate: float = 0.2, penalty: float = 1e-5) -> None:
        """Fit to documents given as (number of sentences, term numbers of those that have any, label)."""
        if not documents or not self.index:
            return
        total = np.array([d[0] for d in documents], float)
        label = np.array([d[2] for d in documents], float)
        owner = np.repeat(np.arange(len(documents)), [len(d[1]) for d in documents])
        sentences = [s for d in documents for s in d[1]]
        row = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
        word = np.array([w for s in sentences for w in s], int)
        plain = total - np.bincount(owner, minlength=len(documents))
        theta = np.append(self.weights, self.bias)
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, rounds + 1):  # Adam on the mean log loss
            s = np.bincount(row, theta[word], len(sentences)) + theta[-1]
            p, p0 = 1 / (1 + np.exp(-s)), 1 / (1 + np.exp(-theta[-1]))
            clean = np.bincount(owner, np.logaddexp(0, s), len(documents)) + plain * np.logaddexp(0, theta[-1])
            pull = np.where(label == 1, -1 / np.maximum(np.expm1(np.minimum(clean, 500)), 1e-6), 1.0) / len(documents)
            each = pull[owner] * p
            slope = np.append(np.bincount(word, each[row], len(theta) - 1), each.sum() + (pull * plain).sum() * p0)
            slope[:-1] += penalty * theta[:-1]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            theta = theta - rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        self.weights, self.bias = theta[:-1], float(theta[-1])

    def score(self, text: str | None, blame: float) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that a text is offensive, and its sentences that are so with a probability of ``blame`` or more."""
        n, found = self.sentences(text)
        clean, guilty = (n - len(found)) * np.logaddexp(0, self.bias), []
        for start, end, own in found:
            s = self.bias + self.weights[own].sum()
            clean += np.logaddexp(0, s)
            if (p := float(1 / (1 + np.exp(-s)))) >= blame:
                guilty.append((start, end, p))
        return float(-np.expm1(-clean)), guilty


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    learn_from: Column | None = None, most_documents: int = 20_000, blame: float = 0.5,
) -> DataFrame:
    """Return key, ``score`` (0 to 1) and the offending ``sentences`` of every document.

    The model learns from ``most_documents`` labelled documents (where ``learn_from``
    holds), taken by hash. ``sentences`` gives character offsets in the text and each sentence's own probability.

    Null and empty texts have no sentences and score 0. Repeated rows get equal
    scores; an empty table gives an empty result. Other columns of ``docs`` play no part.
    """
    keyed = docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
    known = labels.where(learn_from if learn_from is not None else F.lit(True)).where(F.col(label).isNotNull())
    chosen = known.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).orderBy(
        F.xxhash64("k"), "k").limit(most_documents)
    taught = stored(keyed.join(F.broadcast(chosen), "k"), "labelled")  # at most most_documents ids and labels
    model = SentenceModel(telling_terms(taught))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = [model.sentences(t) for t in b["t"]]
            yield pd.DataFrame({"n": [m[0] for m in made], "words": [[s[2] for s in m[1]] for m in made], "y": b["y"]})

    sample = taught.mapInPandas(described, "n int, words array<array<int>>, y int")
    model.fit([(r["n"], r["words"], r["y"]) for r in sample.toLocalIterator()])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = [model.score(t, blame) for t in b["t"]]
            yield pd.DataFrame({"k": b["k"], "score": [m[0] for m in made], "sentences": [
                [{"start": s[0], "end": s[1], "score": s[2]} for s in m[1]] for m in made]})

    kind = keyed.schema["k"].dataType.simpleString()
    return keyed.mapInPandas(run, f"k {kind}, score double, sentences {_SPANS}").withColumnRenamed("k", key)


def toxicity_scores(spark, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score and offending sentences of every document, learned from the labels that are not held out."""
    scored = score_toxicity(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"),
        learn_from=~held_out())
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
        "sentences")
