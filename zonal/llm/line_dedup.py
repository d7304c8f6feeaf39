"""Line deduplication: remove every line that is nearly the same set of words as an earlier line.

An exact similarity join finds the pairs. Words are ordered by rarity; two lines
whose word sets have a Jaccard similarity of at least t must share one of their
rarest words, so lines only meet at the words of such a prefix. Length, position in
the prefix and a 128-bit parity map of the words rule out most of what meets there;
the rest is verified on the full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored

#: Word counts are kept for this many hash buckets, a table of fixed size whatever the vocabulary.
BUCKETS = 1 << 16
#: Columns of the parity map: two halves of 64 bits.
PARITY = ("even", "odd")
#: Largest number of ids of lines or documents that are broadcast; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _line_words(body: Column) -> Column:
    """Words of a line as an array. Gaps other than spaces are rare, and splitting at a plain space is much faster."""
    spaced = F.when(body.rlike(r"[\t-\r]"), F.regexp_replace(body, r"[\t-\r]", " ")).otherwise(body)
    return F.array_remove(F.split(spaced, " "), "")


def _bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def word_frequencies(lines: DataFrame) -> Column:
    """An array that holds, for each hash bucket, a step from 0 to 127 for how often its words occur in all lines."""
    counts = lines.select(F.explode(_line_words(F.col("body"))).alias("word")).groupBy(
        _bucket(F.xxhash64("word")).alias("bucket")).agg(F.count("*").alias("n"))
    steps = ["0"] * BUCKETS
    for r in counts.select("bucket", F.least(F.lit(127), F.floor(4 * F.log2("n"))).alias("step")).collect():
        steps[r["bucket"]] = str(r["step"])
    return F.split(F.lit(",".join(steps)), ",").cast("array<long>")


def split_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines of all documents with a key as rows (doc, line, body), in lower case."""
    return docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), F.posexplode(F.split(F.lower(text), "\n")).alias("line", "body"))


def line_sets(lines: DataFrame, frequencies: Column) -> DataFrame:
    """The set of words of each line (doc, line), as ``tokens``.

    A token is a word's hash below its frequency step, so that sorted tokens run from rare to frequent.
    """
    hashes = F.transform(_line_words(F.col("body")), lambda w: F.xxhash64(w))
    # An array that cannot hold nulls is sorted much faster.
    step = lambda h: F.coalesce(F.get(frequencies, _bucket(h)), F.lit(0).cast("long"))
    token = lambda h: F.shiftleft(step(h), 56).bitwiseOR(F.shiftrightunsigned(h, 8))
    return lines.select("doc", "line", F.sort_array(F.array_distinct(F.transform(hashes, token))).alias("tokens"))


def _may_match(a: str, b: str, similarity: float) -> Column:
    """Whether lines may reach the similarity by their numbers of words and the parity maps of these."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (n >= similarity * m - 1e-9) & (m >= similarity * n - 1e-9) & (_apart(a, b) <= n + m - 2 * _shared(n, m, similarity))


def _parity(tokens: Column, half: int) -> Column:
    """64 bits, each set if an odd number of the tokens of this half of all possible ones falls on it."""
    def flip(bits: Column, t: Column) -> Column:
        own = F.shiftrightunsigned(t, 6).bitwiseAND(F.lit(1))
        own = own if half else F.lit(1).cast("long") - own
        return bits.bitwiseXOR(F.call_function("shiftleft", own, t.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(tokens, F.lit(0).cast("long"), flip)


def _apart(a: str, b: str) -> Column:
    """Number of differing bits of the parity maps; sets differ in at least as many words."""
    return sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in PARITY)


def _shared(n: Column, m: Column, similarity: float) -> Column:
    """Least number of common words of sets of n and m words with the given similarity."""
    return F.ceil(similarity / (1 + similarity) * (n + m) - 1e-9)


def _verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, frequencies: Column, similarity: float) -> DataFrame:
    """Lines (struct ``id``) with a partner in ``pairs`` (early, late, apart) that is similar enough by the full word sets.

    Each line is first compared with the partner whose parity map is nearest, and only if that fails with the others.
    """
    pairs = stored(pairs.groupBy("early", "late").agg(F.min("apart").alias("apart")), "line-pairs")
    ids = stored(pairs.select("early.*").union(pairs.select("late.*")).distinct(), "pair-lines")
    hint = F.broadcast if ids.count() <= BROADCAST_ROWS else lambda df: df
    own = docs.join(hint(ids.select(F.col("doc").alias(key)).distinct()), key, "left_semi")
    lines = split_lines(own, key, text).join(hint(ids), ["doc", "line"], "left_semi")
    sets = stored(line_sets(lines, frequencies).select(F.struct("doc", "line").alias("id"), "tokens"), "pair-sets")

    def similar(some: DataFrame) -> DataFrame:
        both = some.join(sets.select(F.col("id").alias("early"), F.col("tokens").alias("a")), "early").join(
            sets.select(F.col("id").alias("late"), F.col("tokens").alias("b")), "late")
        common = F.size(F.array_intersect("a", "b"))
        return both.where(common >= similarity * (F.size("a") + F.size("b") - common) - 1e-9).select("late").distinct()

    nearest = pairs.groupBy("late").agg(F.min(F.struct("apart", "early")).alias("best")).select("late", "best.early")
    found = stored(similar(nearest), "nearest")
    others = pairs.select("early", "late").join(found, "late", "left_anti").join(nearest, ["late", "early"], "left_anti")
    return found.union(similar(others)).withColumnRenamed("late", "id")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Lines (doc, line from 0) that have an earlier line of at least the given Jaccard similarity of their word sets.

    Earlier means in a document of smaller key, or higher up in the same one.
    Words are compared in lower case; lines without a word are left alone.
    """
    docs = docs.select(key, text)
    frequencies = word_frequencies(split_lines(docs, key, text))
    tokens, n = F.col("tokens"), F.size("tokens")
    prefix = F.slice(tokens, F.lit(1), (n - F.ceil(similarity * n - 1e-9) + 1).cast("int"))
    lines = stored(line_sets(split_lines(docs, key, text), frequencies).select(
        "doc", "line", n.alias("n"), F.xxhash64("tokens").alias("set"),
        *(_parity(tokens, i).alias(half) for i, half in enumerate(PARITY)),
        F.transform(prefix, lambda t: F.shiftright(t, 32).cast("int")).alias("prefix")), "lines").where("n > 0")

    same = ["set", "n", *PARITY]  # equal word sets; their first line stands for all
    sets = stored(lines.groupBy(*same).agg(
        F.min(F.struct("doc", "line")).alias("id"), F.first("prefix").alias("prefix")), "line-sets")
    check = lambda pairs: _verified(pairs, docs, key, text, frequencies, similarity)

    # A set that differs from this one has at least one word more or less, which is too much for the smallest sets.
    near = sets.where(F.col("n") >= similarity * (F.col("n") + 1) - 1e-9)

    # Most near copies resemble the first line that shares a pair of their rarest words. Finding those first
    # keeps the full join from pairing all lines of a large group with each other.
    pair = lambda i: F.when(F.size("prefix") > i, F.xxhash64(F.get("prefix", F.lit(i)), F.get("prefix", F.lit(i + 1))))
    rare = F.explode(F.array_compact(F.array(*map(pair, range(4))))).alias("pair")
    common = stored(near.select(rare).groupBy("pair").agg(F.count("*").alias("many")).where("many > 1").select("pair"), "common-pairs")
    keyed = stored(near.select("id", "n", *PARITY, rare).join(_broadcast_if_small(common), "pair", "left_semi"), "lines-with-common-pairs")
    leaders = keyed.groupBy("pair").agg(F.min(F.struct("id", "n", *PARITY)).alias("first")).select("pair", "first.*")
    led = leaders.alias("a").join(keyed.alias("b"), (F.col("a.pair") == F.col("b.pair")) & (F.col("a.id") < F.col("b.id")) & _may_match("a", "b", similarity))
    found = stored(check(led.select(F.col("a.id").alias("early"), F.col("b.id").alias("late"), _apart("a", "b").alias("apart"))), "led-lines")

    # Both lines of a pair have their first common word so early that enough others can follow. Both sides of the
    # join are the same rows, which are therefore shuffled once.
    meets = near.join(_broadcast_if_small(found).withColumn("done", F.lit(True)), "id", "left").select(
        "id", "n", *PARITY, F.coalesce("done", F.lit(False)).alias("done"), F.posexplode("prefix").alias("at", "token"))
    n, m = F.col("a.n"), F.col("b.n")
    first_is_early = F.col("a.id") < F.col("b.id")
    joined = meets.alias("a").join(meets.alias("b"), (
        (F.col("a.token") == F.col("b.token")) & ((n > m) | ((n == m) & first_is_early)) & _may_match("a", "b", similarity)
        & (F.least(n - F.col("a.at"), m - F.col("b.at")) >= _shared(n, m, similarity))
        & ~F.when(first_is_early, F.col("b.done")).otherwise(F.col("a.done"))))
    other = joined.select(F.least("a.id", "b.id").alias("early"), F.greatest("a.id", "b.id").alias("late"), _apart("a", "b").alias("apart"))
    late = stored(found.union(check(other)), "late-lines")

    # What stays is the first line of each word set, unless it is late itself.
    stays = sets.select("id", "set").join(_broadcast_if_small(late), "id", "left_anti").select("id.*", "set")
    return lines.select("doc", "line", "set").join(stays, ["doc", "line", "set"], "left_anti").select("doc", "line")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Return ``docs`` without the lines that :func:`repeated_lines` finds, and their numbers in ``removed_lines``.

    Null texts stay null, and a text that loses all lines becomes empty. Documents
    with a null key are left alone; rows that share a key lose the lines that any of them loses. A column named
    ``removed_lines`` is replaced.
    """
    removed = stored(repeated_lines(docs, key, text, similarity).groupBy(F.col("doc").alias("_doc")).agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")), "removed-lines")
    few = removed.agg(F.sum(F.size("removed_lines") + 1)).first()[0] or 0
    removed = F.broadcast(removed) if few <= BROADCAST_ROWS else removed
    joined = docs.drop("removed_lines").join(removed, F.col(key) == F.col("_doc"), "left").drop("_doc")
    kept = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("removed_lines", i))
    return joined.withColumn(text, F.when(F.col("removed_lines").isNull(), F.col(text)).otherwise(
        F.array_join(kept, "\n"))).withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))


def deduplicated_lines(spark, data_dir: str) -> DataFrame:
    """Text of every document of the corpus without repeated lines, and the numbers of those."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
