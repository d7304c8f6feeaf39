"""Prepare a document corpus for training: filter, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``
with the columns of the documents table; the last one returns packed sequences.
``run`` stores every stage's result as Parquet and starts the next one from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored
from zonal.llm.decontamination import mark_contamination
from zonal.llm.line_dedup import remove_repeated_lines
from zonal.llm.near_duplicates import near_duplicate_groups
from zonal.llm.packing import pack_documents
from zonal.llm.quality_rules import judge_documents


def _with_row_hash(docs: DataFrame) -> DataFrame:
    """Add ``row_hash``, a 64-bit hash of id, language, source and text; rows equal in these share it."""
    labels = F.to_json(F.struct("doc_id", "lang", "source"))  # leaves out nulls but names the others
    return docs.withColumn("row_hash", F.xxhash64(labels, "text"))


def quality_rules(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far outside their language and source.

    Every row is judged by itself, also if its id is null or occurs more than once.
    """
    rows = _with_row_hash(docs)
    kept = judge_documents(rows).where("kept").select("row_hash").distinct()
    return rows.join(kept, "row_hash", "left_semi").select(docs.columns)


def line_dedup(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line of the corpus."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id of every near-duplicate group.

    One row is kept of several that share this id; a null id counts as the largest.
    """
    rows = _with_row_hash(docs).withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash"))
    first = stored(near_duplicate_groups(rows, "_key").where("_key = component_id").groupBy("_key.row_hash").agg(
        F.count("*").alias("copies")), "first-of-group")
    kept = rows.drop("_key").join(first.select("row_hash"), "row_hash", "left_semi")
    if not first.where("copies > 1").isEmpty():
        kept = kept.dropDuplicates(["row_hash"])
    return kept.select(docs.columns)


def decontamination(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    marked = mark_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.where("not contaminated").select(docs.columns)


def packing(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
