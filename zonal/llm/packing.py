"""Pack tokenised documents into training sequences of fixed length, with as little padding as possible.

Only the number of pieces of each length matters for a packing, so the plan is
made on a histogram of at most ``max_tokens`` counts. Martello and Toth's dominance
criterion fixes pairs that some best packing contains: a piece with the partner
that fills its sequence exactly, or with the largest partner where no two others
fit. Best fit, longest first, places the rest. Pieces then take the planned
places by their rank among pieces of equal length, all in parallel.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from zonal.llm.common import stored
from zonal.llm.token_ids import text_encoder

def tokenised_pieces(docs: DataFrame, tokenizer_json: str, key: str, text: str, max_tokens: int, end_id: int) -> DataFrame:
    """One row per piece of every document, with its rank among the task's pieces of equal length."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    keyed = docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
    kind = keyed.schema["k"].dataType
    schema = StructType([StructField("k", kind), *(
        StructField(c, LongType()) for c in ("piece", "start", "length", "ids_crc32", "part", "rank"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = text_encoder(shared.value), Counter(), TaskContext.get().partitionId()
        closing = struct.pack("<I", end_id)
        for b in batches:
            ids, lengths = encode(b.column("t"))
            ends, rows = np.cumsum(lengths).tolist(), []
            for i, (n, end) in enumerate(zip(lengths.tolist(), ends)):
                own = ids[end - n:end].tobytes() + closing
                cuts = [0, *range(n % max_tokens + 1, n + 2, max_tokens)]
                for piece, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((i, piece, lo, hi - lo, zlib.crc32(own[4 * lo:4 * hi]), part, seen[hi - lo]))
                    seen[hi - lo] += 1
            doc, *numbers = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays([b.column("k").take(pa.array(doc)), *map(pa.array, numbers)], names=schema.names)

    return keyed.mapInArrow(run, schema)


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size``.

    Each entry (length, first_rank, n, first_sequence, offset) puts the n pieces of
    that length from first_rank on at ``offset`` of n consecutive sequences. The
    number of entries depends on ``size`` alone, not on the number of pieces.
    """
    left, used, plan, sequences = dict(counts), Counter(), [], 0
    lengths = sorted(n for n in left if left[n])

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], n, sequence, offset))
        used[length] += n
        left[length] -= n
        if not left[length]:
            lengths.pop(bisect_left(lengths, length))

    for j in sorted(lengths, reverse=True):
        while left[j]:
            room = [n for n in lengths[:2] for _ in range(min(2, left[n] - (n == j)))][:2]  # the two shortest others
            at = bisect_left(lengths, size - j + 1) - 1
            if at >= 0 and lengths[at] == j and left[j] == 1:
                at -= 1
            k = lengths[at] if at >= 0 else 0
            if not k:
                n = left[j]
            elif j + k == size or len(room) < 2 or j + sum(room) > size:
                n = left[j] // 2 if j == k else min(left[j], left[k])
            else:
                break
            place(j, n, sequences, 0)
            if k:
                place(k, n, sequences, j)
            sequences += n

    open_by_room: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, n)
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else size
            each = min(room // length, left[length])  # best fit goes on filling the sequence that it began
            if at < len(rooms):
                first, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms.pop(at)
            else:
                first, n = sequences, left[length] // each
                sequences += n
            take = min(n, left[length] // each)
            for i in range(each):
                place(length, take, first, size - room + i * length)
            for rest, start, many in ((room - each * length, first, take), (room, first + take, n - take)):
                if rest and many:
                    if not open_by_room[rest]:
                        insort(rooms, rest)
                    open_by_room[rest].append((start, many))
    return plan


def pack_documents(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", max_tokens: int = 2048, end_id: int = 0,
) -> DataFrame:
    """Tokenise all documents and give every piece its place in a training sequence.

    A document is its token ids and a closing ``end_id``. One longer than
    ``max_tokens`` is cut into pieces of that length, the first one shorter if need
    be; others stay whole. Returns key, ``piece``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``; sequences are filled from 0 without gaps.

    Null and empty texts are documents of one id. Repeated rows are packed as often
    as they occur; an empty table gives an empty result. Other columns of ``docs``
    play no part. The tokenizer file is read by the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    spark = docs.sparkSession
    pieces = stored(tokenised_pieces(docs, tokenizer_json, key, text, max_tokens, end_id), "pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator()}
    plan = spark.createDataFrame(
        packing_plan(total, max_tokens), "length long, first long, n long, sequence long, offset long")
    before = counts.select("part", "length", F.coalesce(
        F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(plan), "length").where(  # the plan's size is bounded by max_tokens
        (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n")))
    return placed.select(
        F.col("k").alias(key), F.col("piece").cast("int"), "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_corpus(spark, data_dir: str) -> DataFrame:
    """Pack every document of the corpus with the byte-level tokenizer of the folder ``TOKENIZER_DIR``."""
    return pack_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
