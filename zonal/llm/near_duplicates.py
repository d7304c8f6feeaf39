"""SimHash near-duplicates, found by covering fingerprint space with anchor points.

A 64-bit fingerprint is cut into three blocks. Two fingerprints that differ in at
most five bits differ in at most one bit of some block. In each block the words
of a binary code of covering radius 1 serve as anchors: every block value is
within one bit of an anchor, its home. A fingerprint is sent to all anchors within
two bits (covering radius plus block threshold), so it meets, at the home of any
close partner, that partner, and whole fingerprints are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored
from zonal.llm.components import connected_components

#: (lowest bit, width) of the blocks.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Check bits of the anchor code: the fewer, the more anchors, and the fewer fingerprints meet at each.
CHECK_BITS = 4
#: Largest number of differing bits that the blocks are laid out for.
MOST_BITS = 2 * len(BLOCKS) - 1
_ROWS_AT_ONCE = 1024


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of fewer
    words than a shingle has one shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """Key and SimHash (as a signed 64-bit number) of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle) for t in b["t"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"k": b["k"], "fp": prints})

    keyed = docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
    return keyed.mapInPandas(run, f"k {keyed.schema['k'].dataType.simpleString()}, fp long")


def _syndrome(flips: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(len(flips), np.int64)
    for bit in range(width):
        out ^= (flips >> bit & 1) * (bit % (2 ** CHECK_BITS - 1) + 1)
    return out


def _anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (anchor, fingerprint, home) arrays: each fingerprint's anchors within two bits of it, block by block."""
    for number, (low, width) in enumerate(BLOCKS):
        flips = np.array(
            [0] + [1 << i for i in range(width)] + [1 << i | 1 << j for i, j in combinations(range(width), 2)])
        leads = _syndrome(flips, width)
        value = (prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
        own = _syndrome(value, width)
        for s in range(2 ** CHECK_BITS):
            rows, ways = np.flatnonzero(own == s), flips[leads == s]  # a flip with the same check value leads to an anchor
            anchor = (value[rows, None] ^ ways[None, :]) | number << 32
            home = np.zeros(anchor.shape, bool)
            home[:, 0] = True  # flips are ordered by their number of bits
            yield anchor.ravel(), np.repeat(prints[rows], len(ways)), home.ravel()


def _forest(prints: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is connected among fingerprints at one anchor: at most one for each fingerprint."""
    parent = np.arange(len(prints))
    rows = np.flatnonzero(home)
    for at in range(0, len(rows), _ROWS_AT_ONCE):
        own = rows[at:at + _ROWS_AT_ONCE]
        for start in range(0, len(prints), 1 << 16):
            near = np.bitwise_count(prints[own, None] ^ prints[None, start:start + (1 << 16)]) <= bits
            a, b = np.nonzero(near)
            a, b = own[a], b + start
            while (apart := parent[a] != parent[b]).any():
                a, b = a[apart], b[apart]
                x, y = parent[a], parent[b]
                np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
                while (up := parent[parent]).tobytes() != parent.tobytes():
                    parent = up
    child = np.flatnonzero(parent != np.arange(len(prints)))
    return child, parent[child]


def close_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` differing in at most ``bits`` bits, directly or by way of others.

    ``fp`` must be distinct. An anchor yields at most one link for each fingerprint
    that meets there, however many of them are close to each other.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be from 0 to {MOST_BITS}")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for anchor, fp, home in _anchors(b["fp"].to_numpy(np.int64)):
                if len(anchor):
                    yield pd.DataFrame({"anchor": anchor, "fp": fp, "home": home})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:  # sorted by anchor; the last anchor of a batch may go on in the next
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            cut = int(np.searchsorted(b["anchor"].to_numpy(), b["anchor"].iloc[-1])) if len(b) else 0
            yield links(b.iloc[:cut])
            rest = b.iloc[cut:]
        if rest is not None:
            yield links(rest)

    def links(b: pd.DataFrame) -> pd.DataFrame:
        anchor, fp, home = b["anchor"].to_numpy(), b["fp"].to_numpy().view(np.uint64), b["home"].to_numpy()
        edges = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1)) if len(b) else np.zeros(1, int)
        found = []
        homes = np.concatenate(([0], np.cumsum(home)))
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if hi - lo > 1 and homes[hi] > homes[lo]:
                child, top = _forest(fp[lo:hi], home[lo:hi], bits)
                if len(child):
                    found.append((fp[lo:hi][child], fp[lo:hi][top]))
        a, b2 = (np.concatenate(x).view(np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pd.DataFrame({"a": a, "b": b2})

    met = prints.select("fp").mapInPandas(spread, "anchor long, fp long, home boolean")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, bits: int = 4,
) -> DataFrame:
    """Return key, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    ``component_id`` is the smallest key that links of at most ``bits`` differing
    bits lead to, the document's own included. Documents with equal fingerprints
    are one node of the link graph, whatever their number. Texts without words
    share fingerprint zero and are linked like any other. A key that occurs in several rows gives as
    many rows; an empty table gives an empty result. Other columns of ``docs`` play no part.
    """
    own = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    nodes = stored(own.groupBy("fp").agg(F.min("k").alias("first")), "nodes")
    joined = connected_components(close_links(nodes, bits))
    rooted = nodes.join(joined.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    group = rooted.join(least, "root").select("fp", "component_id")
    return own.join(group, "fp").select(
        F.col("k").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
