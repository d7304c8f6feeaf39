"""Fill-in-the-middle examples: cut texts into prefix, middle and suffix, and put the middle last.

Cuts fall between units: runs of the letters A-Z, and every other character by
itself. The places between units are kept in a compressed set of blocks of 65,536
characters; each block is a sorted array, a bitmap or a list of runs, whichever is smallest.
The number of places before each block leads straight to the block of the k-th one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

#: Marks put before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1 << 16


class ArrayContainer:
    """Members as sorted 16-bit numbers."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class BitmapContainer:
    """A bit for each possible member, with the number of members up to the end of each 64-bit word."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(BLOCK, np.uint8)
        bits[members] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.until = np.cumsum(np.bitwise_count(self.words), dtype=np.int32)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.until, k, side="right"))
        rest = k - (int(self.until[word - 1]) if word else 0)
        bits = int(self.words[word])
        for _ in range(rest):
            bits &= bits - 1  # clears the lowest member
        return 64 * word + (bits & -bits).bit_length() - 1


class RunContainer:
    """First member of each unbroken run, with the number of members up to the end of the run."""

    def __init__(self, members: np.ndarray, breaks: np.ndarray):
        self.starts = members[np.concatenate([[0], breaks])].astype(np.uint16)
        self.until = np.concatenate([breaks, [len(members)]]).astype(np.int32)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.until, k, side="right"))
        return int(self.starts[run]) + k - (int(self.until[run - 1]) if run else 0)


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted numbers below 65,536."""
    breaks = np.flatnonzero(np.diff(members) != 1) + 1
    if 3 * (len(breaks) + 1) < min(len(members), BLOCK // 16):
        return RunContainer(members, breaks)
    return ArrayContainer(members) if len(members) <= BLOCK // 16 else BitmapContainer(members)


class BoundarySet:
    """Places in a text where a unit ends, the start of the text included."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        letter = (points | 32) - ord("a") < 26  # unsigned, so smaller code points wrap round
        inside = np.zeros(len(points) + 1, bool)
        inside[1:-1] = letter[1:] & letter[:-1]
        members = np.flatnonzero(~inside)
        blocks = np.searchsorted(members, np.arange(0, len(points) + 1 + BLOCK, BLOCK))
        self.containers = [(i * BLOCK, container(members[a:b] - i * BLOCK))
                           for i, (a, b) in enumerate(zip(blocks, blocks[1:])) if b > a]
        self.until = np.unique(blocks[1:])

    def __len__(self) -> int:
        return int(self.until[-1])

    def select(self, k: int) -> int:
        """Offset of the k-th place, counted from 0."""
        at = int(np.searchsorted(self.until, k, side="right"))
        first, members = self.containers[at]
        return first + members.select(k - (int(self.until[at - 1]) if at else 0))


@F.pandas_udf(StructType().add("units", LongType()).add("first", IntegerType()).add("second", IntegerType()))
def cut_places(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of units of each text, and two places between them that two random numbers choose, in order."""
    rows = []
    for t, a, b in zip(text, one, other):
        places = BoundarySet(t)
        a, b = sorted((int(a) % len(places), int(b) % len(places)))
        rows.append((len(places) - 1, places.select(a), places.select(b)))
    return pd.DataFrame(rows, columns=["units", "first", "second"])


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, transformed: int = 90, suffix_first: int = 20,
) -> DataFrame:
    """Turn documents into fill-in-the-middle examples; returns key, ``units``, ``form``, ``prefix_chars``, ``middle_chars``, ``example``.

    ``transformed`` percent of the documents are cut at two random places. Of these,
    ``suffix_first`` percent take the form ``spm`` (suffix, prefix, middle), others ``psm``. The rest, empty
    texts and texts that hold one of the marks stay as they are: form ``plain``, without lengths.

    The draw depends on seed and key alone, so rows with equal keys are cut by the same
    numbers. A null key counts as empty text, and a null text too. Other columns of ``docs`` play no part.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(draws, 8 * i + 1, 8), 16, 10).cast("long")
    cut = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(
        "_cut", cut_places("_text", number(0), number(1)))
    body, first, second = F.col("_text"), F.col("_cut.first"), F.col("_cut.second")
    marked = F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(body, F.lit(MIDDLE))
    form = F.when((body == "") | marked | (number(2) % 100 >= transformed), "plain").when(
        number(3) % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substr(body, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(body, second + 1))
    middle = F.concat(F.lit(MIDDLE), F.substr(body, first + 1, second - first))
    cut_up = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        key, F.col("_cut.units").alias("units"), "form",
        F.when(cut_up, first.cast("long")).alias("prefix_chars"), F.when(cut_up, (second - first).cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(
            F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(body).alias("example"))


def original_text(example: Column, form: Column) -> Column:
    """Put the parts of an example back into the order of the text."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the first one is empty
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(
        form == "spm", F.concat(part(2), part(3), part(1))).otherwise(example)


def example_digests(spark, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document of the corpus, with digests of the example and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fill_in_middle(docs).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
