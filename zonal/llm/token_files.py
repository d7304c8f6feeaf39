"""Token ids of a corpus in ORC files, in order of the documents' keys.

ORC stores the ids with its run-length encoding for integers. Every file covers a range of keys and
holds row indexes and a Bloom filter on them, so a lookup skips the stripes and row groups
without its document, while a full read splits files by stripes.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from zonal.llm.token_ids import text_encoder
from zonal.session import work_dir


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = 1,
    stripe_bytes: int = 64 << 20, index_rows: int = 1000,
) -> None:
    """Encode all documents and write them to a new folder ``path``; ``end_id`` closes each document.

    Rows are (key, ``file``, ``before``, ``ids``): the number of the file and how many ids lie before the document in it.
    Null and empty texts hold the end id alone. Null keys come first, and rows of equal keys lie
    together, in order of a hash of their text. An empty table gives files without rows. Other columns of ``docs`` are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    order = [F.col("k"), F.xxhash64("t")]
    ordered = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([StructField(key, docs.schema[key].dataType), StructField("file", IntegerType()),
                         StructField("before", LongType()), StructField("ids", ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file, before = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        for b in batches:
            ids, lengths = encode(b.column("t"))
            ends = np.cumsum(lengths)
            closed = np.insert(ids, ends, end_id).astype(np.int32)
            bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            yield pa.RecordBatch.from_arrays([
                b.column("k"), pa.array(np.full(len(ends), file, np.int32)), pa.array(before + bounds[:-1]),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(closed))], names=schema.names)
            before += int(bounds[-1])

    ordered.mapInArrow(run, schema).write.options(**{
        "compression": "zstd", "orc.stripe.size": str(stripe_bytes), "orc.row.index.stride": str(index_rows),
        "orc.rows.between.memory.checks": "100", "orc.bloom.filter.columns": key, "orc.bloom.filter.fpp": "0.01"}).orc(path)


def read_token_files(spark, path: str, only: list | None = None) -> DataFrame:
    """Documents of a folder as (key, ``start``, ``ids``); ``start`` is the number of ids of all documents before.

    ``only`` names the keys to look up; the filter reaches the files' statistics and Bloom filters.
    """
    files = spark.read.orc(path)
    key = files.columns[0]
    # One row for each file, whatever the number of documents, so it is sent to all tasks.
    sizes = files.groupBy("file").agg(F.max(F.col("before") + F.size("ids")).alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    chosen = files if only is None else files.where(F.col(key).isin(only))
    return chosen.join(F.broadcast(starts), "file").select(key, (F.col("first") + F.col("before")).alias("start"), "ids")


def id_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    kept = [f for f in documents.schema if f.name != "ids"]
    schema = StructType([*kept, StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("ids")
            bounds = (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
            raw = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * lo:4 * hi]) for lo, hi in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(f.name) for f in kept), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())], names=schema.names)

    return documents.mapInArrow(run, schema)


def corpus_token_files(spark, data_dir: str) -> DataFrame:
    """Write the corpus with the word tokenizer of the folder ``TOKENIZER_DIR`` and check every document as read back."""
    path = f"{work_dir(spark, 'zonal', 'llm')}/token-files-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return id_checksums(read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")
