"""Frequencies and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per value of ``col`` (NULL left out), most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(col))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rang") -> DataFrame:
    """First ``k`` rows in the given order, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a map-side top-k, so only ``k`` rows per
    task reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rang"
) -> DataFrame:
    """First ``k`` rows of each group in the given order, numbered from 1.

    Meant for small, already aggregated tables (one row per zone and group).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
