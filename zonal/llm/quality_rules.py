"""Quality rules: fixed text rules, then robust outlier rejection per language and source.

Each document becomes a vector of transformed text statistics. For every
(language, source) group a minimum-covariance-determinant estimate gives the
centre and spread of its well-behaved core, and documents whose Mahalanobis
distance from that core is beyond a chi-squared bound are rejected. All steps are
DataFrame expressions; a group only ever meets its own sums, so a group that
holds most documents costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored, words

#: Least spread (standard deviation) credited to each transformed statistic. Statistics such as the
#: share of symbols are constant in clean text; without a floor any deviation would be infinitely far,
#: and one repeated line would reject a document.
SPREAD_FLOOR = {"x_words": 0.5, "x_word_length": 0.1, "x_symbols": 0.02, "x_dup_lines": 0.5, "x_repeats": 0.1}
AXES = tuple(SPREAD_FLOOR)
#: Largest number of groups whose estimates are broadcast; more are joined by shuffle.
BROADCAST_GROUPS = 100_000


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, repeated-line and repeated-word counts of the whole text.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, first occurrence included. Windows are compared by
    64-bit hash. Null text counts as empty. Existing columns of the same names
    are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    kept = [c for c in docs.columns if c not in {
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_w", "_lines", "_grams", "_at"}]
    split = docs.select(
        *kept, words(F.col(text)).alias("_w"), lines.alias("_lines"),
        (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long").alias("n_symbols"))
    w = F.col("_w")
    gram = lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))
    counted = split.select(
        *kept, "n_symbols", F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), gram)).alias("_grams"))
    g = F.col("_grams")
    again = lambda x, i: (x["h"] == F.get(g, i + 1)["h"]) | (x["h"] == F.get(g, i - 1)["h"])
    placed = counted.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.sort_array(F.transform(F.filter(g, again), lambda x: x["i"])).alias("_at"))
    covered = F.aggregate(
        "_at", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")),
        lambda s: s["n"])
    return placed.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts with too few words or too large a share of repeated words."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _axes() -> list[Column]:
    n, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [
        F.log(n).alias("x_words"), F.log(chars / n).alias("x_word_length"),
        F.sqrt(F.col("n_symbols") / chars).alias("x_symbols"), F.log1p("n_dup_lines").alias("x_dup_lines"),
        F.sqrt(F.col("n_repeat_words") / n).alias("x_repeats")]


def chi_squared_quantile(p: float, degrees: int) -> float:
    """Quantile of the chi-squared distribution, by bisection on the series of its distribution function."""
    a = degrees / 2

    def below(x: float) -> float:
        term = total = 1 / a
        k = a
        while term > total * 1e-16:
            k += 1
            term *= x / 2 / k
            total += term
        return total * math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a)) if x > 0 else 0.0

    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if below(mid) < p else (low, mid)
    return low


def _estimate(core: DataFrame) -> DataFrame:
    """Centre and lower-triangular root of the covariance of each group's rows, one row per ``_group``."""
    moments = core.groupBy("_group").agg(
        *(F.avg(x).alias(f"m_{x}") for x in AXES),
        *(F.covar_pop(x, y).alias(f"c_{i}_{j}") for i, x in enumerate(AXES) for j, y in enumerate(AXES) if j <= i))
    for i, x in enumerate(AXES):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (F.lit(SPREAD_FLOOR[x] ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            root = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", root)
    return moments.drop(*(f"c_{i}_{j}" for i in range(len(AXES)) for j in range(i + 1)))


def _with_distance(points: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance ``_d2`` of every row from its group's estimate."""
    out = points.join(estimate, "_group")
    for i, x in enumerate(AXES):
        rest = F.col(x) - F.col(f"m_{x}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"_z{k}")
        out = out.withColumn(f"_z{i}", rest / F.col(f"l_{i}_{i}"))
    return out.select(*points.columns, sum(F.col(f"_z{i}") ** 2 for i in range(len(AXES))).alias("_d2"))


def judge_documents(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", core_share: float = 0.75,
    tail: float = 1e-6, steps: int = 4, min_group: int = 100, min_words: int = 50, max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``docs`` without its text, with text statistics, ``base_failed``, ``distance`` and ``kept``.

    Documents that fail the base rules are rejected and take no part in the
    estimates. The others are grouped by language and source; groups of fewer than
    ``min_group`` documents are judged together within their language, and what is
    still too small is judged together across languages. Each estimate starts from
    medians and is refined in ``steps`` concentration steps on the ``core_share``
    of documents nearest to it. A document is rejected if a normal population
    would hold a share of less than ``tail`` farther out.

    Null language or source is a group of its own. Null or blank text fails the
    base rules. Repeated rows are judged alike and all returned; an empty table
    gives an empty result. Columns of ``docs`` that clash with a result column are
    replaced.
    """
    made = {"base_failed", "distance", "kept", "_group", "_row", "_d2", *AXES}
    described = text_statistics(docs, text).drop(*made - {text}).drop(text)
    table = stored(described.withColumn("base_failed", base_failed(min_words, max_repeat_percent)).select(
        "*", *_axes(), F.struct(F.col(lang).alias("a"), F.col(source).alias("b")).alias("_pair")), "statistics")
    passed = table.where(~F.col("base_failed"))

    pairs = passed.groupBy("_pair").agg(F.count("*").alias("_n"))
    alone = F.col("_n") >= min_group
    langs = pairs.where(~alone).groupBy(F.col("_pair.a").alias("_a")).agg(F.sum("_n").alias("_in_lang"))
    few = pairs.count() <= BROADCAST_GROUPS
    small = F.broadcast if few else lambda df: df  # keeps a large group's rows where they are
    groups = pairs.join(langs, F.col("_pair.a").eqNullSafe(F.col("_a")), "left").select(
        F.xxhash64("_pair").alias("_key"),
        F.when(alone, F.to_json("_pair")).when(F.col("_in_lang") >= min_group, F.to_json(F.struct("_pair.a")))
        .otherwise("rest").alias("_group"))
    points = passed.select(F.xxhash64("_pair").alias("_key"), *AXES).join(small(groups), "_key").drop("_key")

    middle = points.groupBy("_group").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in AXES))
    spread = points.join(small(middle), "_group").groupBy("_group").agg(
        *(F.first(f"m_{x}").alias(f"m_{x}") for x in AXES),
        *((1.4826 * F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{x}")), 0.5, 1000)).alias(f"s_{x}") for x in AXES))
    estimate = spread.select(
        "_group", *(f"m_{x}" for x in AXES),
        *((F.sqrt(F.col(f"s_{x}") ** 2 + SPREAD_FLOOR[x] ** 2) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
          for i, x in enumerate(AXES) for j in range(i + 1)))
    for _ in range(steps):
        estimate = stored(estimate, "estimate")
        near = _with_distance(points, small(estimate))
        bound = near.groupBy("_group").agg(F.percentile_approx("_d2", core_share, 1000).alias("_bound"))
        estimate = _estimate(near.join(small(bound), "_group").where(F.col("_d2") <= F.col("_bound")))
    estimate = stored(estimate, "estimate")

    # The core of a normal population has a smaller spread than the whole; this factor makes up for it.
    p = len(AXES)
    shrunk = _share_below(chi_squared_quantile(core_share, p), p + 2) / core_share
    judged = _with_distance(
        passed.select("*", F.xxhash64("_pair").alias("_key")).join(small(groups), "_key").drop("_key"), small(estimate))
    limit = chi_squared_quantile(1 - tail, p)
    distance = F.sqrt(F.col("_d2") * shrunk)
    out = [c for c in table.columns if c not in {"_pair", *AXES}]
    return judged.select(*out, distance.alias("distance"), (distance <= math.sqrt(limit)).alias("kept")).unionByName(
        table.where("base_failed").select(*out, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def _share_below(x: float, degrees: int) -> float:
    """Share of a chi-squared population below ``x``."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_squared_quantile(mid, degrees) < x else (low, mid)
    return low


def document_quality(spark, data_dir: str) -> DataFrame:
    """Judge every document of the corpus by the quality rules."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
