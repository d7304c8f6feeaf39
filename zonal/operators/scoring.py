"""Min-max normalisation, weighted 0-100 scores and equal-interval classes.

The statistics are whole-table minima and maxima. All of them are computed in
one aggregate whose single row comes back to the driver and enters the
projection as literals: one small job, no join, and no unpartitioned window
(which would move every row of the table into one task).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.rounding import round_half_even


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Whole-table minimum and maximum of each column, from one aggregate of one row."""
    row = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def normalized_column(value: Column | str, lo: float | None, hi: float | None, digits: int = 1) -> Column:
    """``(x - lo) / (hi - lo) * 100`` rounded half to even; 50.0 when ``hi == lo``."""
    v = _c(value).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(50.0))
    return round_half_even((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(100.0), digits)


def add_normalized(df: DataFrame, specs: Mapping[str, str], digits: int = 1) -> DataFrame:
    """Add ``name = N(source)`` for each entry, with minimum and maximum taken over the whole table."""
    stats = _min_max(df, list(dict.fromkeys(specs.values())))
    cols = [c for c in df.columns if c not in specs]
    return df.select(*cols, *[normalized_column(src, *stats[src], digits).alias(n) for n, src in specs.items()])


def weighted_sum(terms: Sequence[tuple[float, Column | str]], digits: int = 1) -> Column:
    """Sum of weight x term in the listed order, rounded half to even."""
    total = None
    for w, t in terms:
        part = F.lit(float(w)) * _c(t)
        total = part if total is None else total + part
    return round_half_even(total, digits)


def add_scores(
    df: DataFrame,
    scores: Mapping[str, tuple[Sequence[tuple[str, float]], Sequence[str]]],
    digits: int = 1,
) -> DataFrame:
    """Add weighted scores of normalised columns.

    ``scores`` maps a score name to ``(weights, inverted)``: ``weights`` lists
    ``(column, weight)`` pairs summed in that order, and an inverted column
    enters as ``N(100 - N(x))``.
    """
    sources = {c for weights, _ in scores.values() for c, _ in weights}
    specs = {f"_n_{c}": c for c in sorted(sources)}
    out = add_normalized(df, specs, digits)
    inverted = sorted({c for _, inv in scores.values() for c in inv})
    if inverted:
        out = out.select("*", *[(F.lit(100.0) - F.col(f"_n_{c}")).alias(f"_f_{c}") for c in inverted])
        out = add_normalized(out, {f"_i_{c}": f"_f_{c}" for c in inverted}, digits)

    def term(c: str, inv: Sequence[str]) -> str:
        return f"_i_{c}" if c in inv else f"_n_{c}"

    result = out.select(
        "*",
        *[weighted_sum([(w, term(c, inv)) for c, w in weights], digits).alias(name)
          for name, (weights, inv) in scores.items()],
    )
    helpers = [c for c in result.columns if c.startswith(("_n_", "_i_", "_f_"))]
    return result.drop(*helpers)


def equal_interval_class(df: DataFrame, value: str, classes: int = 7) -> Column:
    """Class ``min(floor((v - lo) / (hi - lo) * classes), classes - 1)``; middle class when constant.

    ``lo`` and ``hi`` are the non-null minimum and maximum; a NULL value has no class.
    """
    v = F.col(value).cast("double")
    lo, hi = _min_max(df, [value])[value]
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(classes // 2))
    k = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(classes)))
    # least() skips NULLs, so a missing value is kept out explicitly
    return F.when(v.isNotNull(), F.least(k, F.lit(classes - 1)).cast("int"))
