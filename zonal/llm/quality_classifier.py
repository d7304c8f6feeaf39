"""Quality classifier: kernel ridge regression on statistics of the whole text, calibrated to probabilities.

Random Fourier features stand in for a Gaussian kernel over the statistics, so the
fit needs only the sums of their normal equations, which partitions add up for
themselves. Isotonic regression on documents kept out of the fit turns ridge scores
into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored

STATISTICS = (
    "log_chars", "log_words", "word_length", "upper", "digits", "stops", "calls", "symbols", "line_length",
    "distinct_words", "top_word", "repeated_lines", "repeated_pairs", "beyond_ascii")
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "calls": b"!?", "symbols": b"#*$%&|<>@\\^_~=+/{}[]"}
_MEMBER = np.zeros((256, len(_CLASSES) + 1))
for _i, _chars in enumerate(_CLASSES.values()):
    _MEMBER[list(_chars), _i] = 1
_MEMBER[128:, -1] = 1


def text_vector(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a text; shares of characters, words, lines and word pairs lie between 0 and 1."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, w = max(len(data), 1), max(len(words), 1)
    classes = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _MEMBER / n).tolist()
    counts = Counter(words)
    pairs = max(len(words) - 1, 1)
    return [
        float(np.log1p(len(data))), float(np.log1p(len(words))), (n - w) / w / 10, *classes[:-1],
        float(np.log1p(n / max(len(lines), 1))), len(counts) / w, max(counts.values(), default=0) / w,
        1 - len(set(lines)) / len(lines) if lines else 0.0, 1 - len(set(zip(words, words[1:]))) / pairs if len(words) > 1 else 0.0,
        classes[-1]]


def text_vectors(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key ``k`` and statistics ``x`` of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"k": b["k"], "x": [text_vector(t) for t in b["t"]]})

    keyed = docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
    return keyed.mapInPandas(run, f"k {keyed.schema['k'].dataType.simpleString()}, x array<double>")


class RidgeModel:
    """Random Fourier features of standardised statistics, their ridge weights and the calibration curve."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.maximum(spread, 1e-3)
        self.turns = rng.normal(size=(len(mean), features)) / width
        self.shift = rng.uniform(0, 2 * np.pi, features)
        self.weights, self.curve = np.zeros(features + 1), (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.hstack([np.ones((len(x), 1)), np.sqrt(2 / len(self.shift)) * np.cos(z @ self.turns + self.shift)])

    def ridge_score(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated score; the ridge score decides, by a thousandth at most, between texts of the same calibrated level."""
        raw = self.ridge_score(x)
        return 0.999 * np.interp(raw, *self.curve) + 0.001 * np.clip(raw, 0, 1)


def isotonic(x: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the non-decreasing curve through points (x sorted) with the least squared error."""
    blocks: list[list[float]] = []
    for a, m, n in zip(x, mean, weight):
        blocks.append([a, m, n])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            (a1, m1, n1), (a2, m2, n2) = blocks[-2:]
            blocks[-2:] = [[(a1 * n1 + a2 * n2) / (n1 + n2), (m1 * n1 + m2 * n2) / (n1 + n2), n1 + n2]]
    return np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])


def fit(labelled: DataFrame, features: int = 512, width: float = 4.0, penalty: float = 1e-3, seed: int = 7, parts: int = 16) -> RidgeModel:
    """Fit a model on all rows of ``labelled`` (k, x, y from 0 to 1); a quarter of them, by hash, serve for calibration.

    Without rows for either purpose the model scores every text alike or leaves scores uncalibrated.
    """
    n = len(STATISTICS)
    moments = labelled.select(*(F.get("x", F.lit(i)).alias(f"x{i}") for i in range(n))).agg(
        *(F.avg(f"x{i}") for i in range(n)), *(F.stddev_pop(f"x{i}") for i in range(n))).first()
    values = np.array([v or 0.0 for v in moments])
    model = RidgeModel(values[:n], values[n:], features, width, seed)
    split = labelled.withColumn("part", F.pmod(F.xxhash64("k", F.lit(seed)), F.lit(4)))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, moment, rows = np.zeros((features + 1, features + 1)), np.zeros(features + 1), 0
        for b in batches:
            for at in range(0, len(b), 4096):
                z = model.features(np.stack(b["x"].to_numpy()[at:at + 4096]))
                gram += z.T @ z
                moment += z.T @ b["y"].to_numpy()[at:at + 4096]
                rows += len(z)
        yield pd.DataFrame({"gram": [gram.tobytes()], "moment": [moment.tobytes()], "n": [rows]})

    gram, moment, rows = np.eye(features + 1) * 1e-9, np.zeros(features + 1), 0
    for r in split.where("part > 0").select("x", "y").repartition(parts).mapInPandas(
            sums, "gram binary, moment binary, n long").toLocalIterator():  # one pair of sums for each part
        gram += np.frombuffer(r["gram"]).reshape(gram.shape)
        moment += np.frombuffer(r["moment"])
        rows += r["n"]
    model.weights = np.linalg.solve(gram + penalty * max(rows, 1) / features * np.eye(features + 1), moment)

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield pd.DataFrame({"s": np.round(model.ridge_score(np.stack(b["x"])).clip(-1, 2), 3), "y": b["y"]})

    bins = split.where("part = 0").select("x", "y").mapInPandas(raw, "s double, y double").groupBy("s").agg(
        F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("s").toPandas()  # at most 3,001 rounded scores
    if len(bins):
        model.curve = isotonic(bins["s"].to_numpy(), bins["y"].to_numpy(), bins["n"].to_numpy(float))
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    learn_from: Column | None = None,
) -> DataFrame:
    """Return key and ``score`` (0 to 1, the probability of label 1) for every document.

    The model learns from ``labels`` rows with a known document and a label, of those only where
    ``learn_from`` holds. Null and empty texts are scored like others, by their statistics.
    Repeated rows get equal scores; an empty table gives an empty result. Other columns of ``docs`` play no part.
    """
    vectors = stored(text_vectors(docs, key, text), "text-vectors")
    known = labels.where(learn_from if learn_from is not None else F.lit(True)).where(F.col(label).isNotNull())
    model = fit(vectors.join(known.select(F.col(key).alias("k"), F.col(label).cast("double").alias("y")), "k"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield pd.DataFrame({"k": b["k"], "score": model.probability(np.stack(b["x"])).clip(0, 1)})

    return vectors.mapInPandas(run, f"k {vectors.schema['k'].dataType.simpleString()}, score double").withColumnRenamed("k", key)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of documents, by checksum of the key, whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def quality_scores(spark, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document of the corpus, learned from the labels that are not held out."""
    scored = score_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"),
        learn_from=~held_out())
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
