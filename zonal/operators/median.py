"""Exact, interpolated medians that scale past memory and survive hot groups.

The built-in ``median`` keeps every distinct value of a group in one task. Here a
first pass brackets the middle of each group between two approximate quantiles,
whose error is bounded, and takes counts, means and the like on the way. A second
pass counts the rows below the bracket and the values inside it. Only those few values are put in order to find the middle
ranks. The method is the same for every input size, and NULL values are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The approximate quantiles are off by at most one rank in this many.
ACCURACY = 10_000


def grouped_medians(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column | str], aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per group: ``keys``, the named aggregates ``aggs`` and an exact median for each entry of ``values``.

    The input is read twice, however many medians and aggregates there are. NULL is a group of its own.
    A group without any value has a NULL median; without keys, an empty input gives one row of NULLs.
    """
    keys, names = list(keys), list(values)
    cols = [(F.col(v) if isinstance(v, str) else v).cast("double") for v in values.values()]
    margin = 2 / ACCURACY
    named = [F.col(k).alias(f"_med_k{i}") for i, k in enumerate(keys)]
    first = df.groupBy(*named).agg(
        *aggs,
        *[F.count(c).alias(f"_med_n{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(c, [0.5 - margin, 0.5 + margin], ACCURACY).alias(f"_med_b{i}") for i, c in enumerate(cols)])
    extra = first.columns[len(keys):len(first.columns) - 2 * len(cols)]
    rows = df.select(*keys, *[c.alias(f"_med_v{i}") for i, c in enumerate(cols)])
    if keys:
        rows = rows.join(first, [F.col(k).eqNullSafe(F.col(f"_med_k{i}")) for i, k in enumerate(keys)])
    else:  # one bracket for all rows
        rows = rows.select("*", first.select(F.struct("*")).scalar().alias("_med_f")).select("*", "_med_f.*")

    def cell(i: int) -> Column:
        """What a row adds to median ``i``: its value if that lies in the bracket, and whether it counts at all."""
        v, low, high = F.col(f"_med_v{i}"), F.get(f"_med_b{i}", F.lit(0)), F.get(f"_med_b{i}", F.lit(1))
        return F.struct(F.lit(i).alias("_med_i"), F.col(f"_med_n{i}").alias("_med_n"),
                        F.when((v >= low) & (v <= high), v).alias("_med_w"),
                        F.when(v <= high, F.lit(1)).otherwise(F.lit(0)).alias("_med_c"))

    cells = rows.select(*keys, *extra, F.inline(F.array(*map(cell, range(len(cols))))))
    counted = cells.groupBy(*keys, "_med_i", "_med_w").agg(
        F.sum("_med_c").alias("_med_c"), F.max("_med_n").alias("_med_n"), *[F.any_value(c).alias(c) for c in extra])
    up_to = Window.partitionBy(*keys, "_med_i").orderBy(F.asc_nulls_first("_med_w")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_med_end", F.sum("_med_c").over(up_to))

    def median(i: int) -> Column:
        own, n = F.col("_med_i") == i, F.col("_med_n")
        at = lambda rank: F.min_by("_med_w", F.when(own & (F.col("_med_end") > rank), F.col("_med_end")))
        outside = F.raise_error(F.lit("the middle of a group lies outside its bracket")).cast("double")
        return F.when(F.max(F.when(own, n)) > 0, F.coalesce((at(F.floor((n - 1) / 2)) + at(F.floor(n / 2))) / 2, outside))

    return ranked.groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in extra], *[median(i).alias(name) for i, name in enumerate(names)])


def median_by(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column | str]) -> DataFrame:
    """Exact medians of several value expressions per group.

    ``values`` maps output names to columns; a row contributes to a median only
    where its value is not NULL, so ``F.when(cond, value)`` gives a filtered median.
    The result has ``keys`` plus one double column per entry and one row per group
    with at least one non-null value.
    """
    medians = grouped_medians(df, keys, values)
    return medians.where(F.coalesce(*[F.col(n) for n in values]).isNotNull()) if keys else medians
