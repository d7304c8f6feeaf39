"""Benchmark decontamination: find test questions and answers inside training documents.

Every run of consecutive words of a benchmark item is a pattern of one Aho-Corasick
automaton, which reads each normalised document once and reports all of them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Byte table that lower-cases A-Z and turns what separates words into spaces.
_NORMAL = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_FOLD = {c: c + 32 for c in range(65, 91)}

#: Characters of patterns that one automaton may hold. Larger benchmarks are searched in several passes.
MOST_PATTERN_CHARS = 20_000_000
RESULTS = ("n_words", "spans", "items", "n_hit", "n_items", "contaminated")
_SPANS = pa.list_(pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "start", "end")]))


def normal_words(text: str | None) -> list[str]:
    """Words of a text: runs of digits, ASCII letters (lower-cased) and all characters beyond ASCII."""
    return [w.decode("utf-8") for w in (text or "").encode("utf-8", "replace").translate(_NORMAL).split()]


def windows(text: str | None, width: int) -> set[str]:
    """Runs of ``width`` words, each word between single spaces; of a shorter text, all its words; none without words."""
    w = normal_words(text)
    return {f" {' '.join(w[i:i + width])} " for i in range(max(1, len(w) - width + 1))} if w else set()


def _spans(text: str, hits: list[tuple[int, int]], old: list[dict]) -> list[dict]:
    """Merge word ranges, with their character offsets in the original text."""
    merged: list[list[int]] = []
    for a, b in sorted(hits + [(s["first_word"], s["end_word"]) for s in old]):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    at = [m.span() for m in WORD.finditer(text.translate(_FOLD))]
    return [{"first_word": a, "end_word": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in merged]


def _scan(docs: DataFrame, text: str, patterns: dict[str, list[str]]) -> DataFrame:
    """Add the hits of ``patterns`` to the word count, spans and items of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = ahocorasick.Automaton()
        for pattern, items in shared.value.items():
            machine.add_word(pattern, (pattern, items))
        if patterns_given := len(machine):
            machine.make_automaton()
        for b in batches:
            counts, spans, items = [], b["spans"].to_pylist(), b["items"].to_pylist()
            for i, t in enumerate(b[text].to_pylist()):
                w = normal_words(t)
                counts.append(len(w))
                line = f" {' '.join(w)} "
                found = list(machine.iter(line)) if patterns_given and w else []
                if found:
                    gaps = [k for k, c in enumerate(line) if c == " "]
                    hits, names = set(), set(items[i])
                    for end, (pattern, owners) in found:
                        last = bisect_right(gaps, end) - 1
                        hits.add((last - pattern.count(" ") + 1, last))
                        names.update(owners)
                    spans[i], items[i] = _spans(t, list(hits), spans[i]), sorted(names)
            made = {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, _SPANS), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([made.get(n, c) for n, c in zip(b.schema.names, b.columns)], b.schema.names)

    return docs.mapInArrow(run, docs.schema)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
    width: int = 13, least_percent: int = 5, most_pattern_chars: int = MOST_PATTERN_CHARS,
) -> DataFrame:
    """Return ``docs`` with the benchmark passages found in each whole text.

    A passage is any ``width`` consecutive words of an item, or all words of a
    shorter one. ``spans`` gives the merged passages by word number and by
    character offset in the original text, ``items`` the sorted ids of their
    items, ``n_hit`` the words inside a passage; ``contaminated`` says whether they
    are at least ``least_percent`` of the text's ``n_words``.

    Null texts have no words and items without words match nothing. Items with
    equal texts are all reported, an item's repeated rows once, and a null id as
    an empty string. Columns of ``docs`` named as a result are replaced.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("t")).distinct()
    chars = items.agg(F.sum(F.length("t").cast("long") * width)).first()[0] or 0
    passes = -(-chars // most_pattern_chars) or 1
    table = docs.drop(*RESULTS).withColumns({
        "n_words": F.lit(0).cast("long"),
        "spans": F.expr("cast(array() as array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>)"),
        "items": F.expr("cast(array() as array<string>)")})
    for k in range(passes):
        patterns: defaultdict[str, list[str]] = defaultdict(list)
        for name, body in items.where(F.pmod(F.xxhash64("id", "t"), F.lit(passes)) == k).toLocalIterator():
            for pattern in windows(body, width):
                patterns[pattern].append(name)
        table = _scan(table if k == 0 else stored(table, "scanned"), text, dict(patterns))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return table.withColumn("n_hit", hit).withColumn("n_items", F.size("items").cast("long")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Contamination of every document of the corpus with the benchmark's items, as counts and a digest of item ids."""
    marked = mark_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), "contaminated")
