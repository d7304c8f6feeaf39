"""Helpers shared by the corpus operators: word splitting, stored intermediate tables, row-local bindings."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.session import work_dir

#: Java pattern of the gaps between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """Words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the cluster's shared work folder and read it back.

    Later jobs start from the files, so an expensive step runs once and a lost
    executor costs only the tasks that it was running.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, 'zonal', 'llm')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
