"""Repair damaged conversations with the cheapest edits that make the roles alternate again.

A good conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Edits are weighted deductions: what is repaired up to a turn, together
with a way to treat this turn, gives what is repaired up to the next one. An agenda takes up the lightest
item first (Knuth's lightest derivation), so the first complete repair that it takes up is the cheapest.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

#: Letters of the edits and what they cost; keeping or renaming a cut-off turn costs 3 more.
KEEP, RENAME, DELETE, INSERT, CUT_OFF = ("K", 0), ("R", 3), ("D", 4), ("I", 3), 3
#: Role initials that may follow each one; the first entry is for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
#: Turns that are solved together; longer conversations go on from what the block before left.
BLOCK = 64
WHITE_SPACE = " \t\n\v\f\r"


def _treatments(symbol: str) -> dict[str, tuple[int, int, str]]:
    """Lightest way to turn a turn into each role (empty: none). See :func:`cheapest_edits` for symbols."""
    ways = {"": (DELETE[1], 0, DELETE[0])}
    if symbol != "x":
        more = CUT_OFF * symbol.isupper()
        ways |= {role: (RENAME[1] + more, 0, RENAME[0]) for role in "ua"}
        ways[symbol.lower()] = (KEEP[1] + more, 0, KEEP[0])
    return ways


@lru_cache(maxsize=100_000)
def _repairs(symbols: str, start: tuple[tuple[str, int, str], ...], last: bool) -> tuple[tuple[str, int, str], ...]:
    """Lightest repair (last role, cost, edits) of some turns for each role it may end on, going on from ``start``.

    Items are ``(turns done, last role)`` and ``(turn, treated as role)``. Weights are (cost, turns done, edits):
    a conclusion is never lighter than what it follows from, since it costs more or more turns are done.
    With ``last``, the agenda stops at the first complete conversation.
    """
    agenda = [((cost, 0, edits), ("done", 0, role)) for role, cost, edits in start]
    agenda += [(weight, ("treated", i, role)) for i, s in enumerate(symbols) for role, weight in _treatments(s).items()]
    heapify(agenda)
    final, ends = {}, []
    while agenda:
        weight, item = heappop(agenda)
        if item in final:
            continue
        final[item] = weight
        kind, i, role = item
        if kind == "done":
            if i == len(symbols) and (not last or role in COMPLETE):
                ends.append((role, weight[0], weight[2]))
                if last:
                    break
            pairs = [(item, ("treated", i, new)) for new in ("", *FOLLOWS[role])]
            for new in FOLLOWS[role]:
                if new != "s":
                    heappush(agenda, ((weight[0] + INSERT[1], weight[1], weight[2] + INSERT[0]), ("done", i, new)))
        else:
            pairs = [(("done", i, old), item) for old in FOLLOWS if not role or role in FOLLOWS[old]]
        for one, other in pairs:
            if one in final and other in final:
                a, b = final[one], final[other]
                heappush(agenda, ((a[0] + b[0], a[1] + 1, a[2] + b[2]), ("done", i + 1, other[2] or one[2])))
    return tuple(ends)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, of several equally cheap ones the first in the order of letters.

    A symbol stands for a turn: ``s``, ``u`` or ``a`` for its role, ``o`` for any other,
    upper case if the text is cut off, and ``x`` if the turn must go.

    After each block the edits so far are replaced by a digit for their rank, which compares alike, so the
    time grows with the number of turns. Insertions at the end stay, for one list of edits may go on from another by them.
    """
    start, past, total = (("", 0, "0"),), {"0": None}, 0
    for at in range(0, max(len(symbols), 1), BLOCK):
        ends = _repairs(symbols[at:at + BLOCK], start, at + BLOCK >= len(symbols))
        least = min(cost for _, cost, _ in ends)
        settled = {edits: edits.rstrip(INSERT[0]) for _, _, edits in ends}
        rank = {edits: str(i) for i, edits in enumerate(sorted(set(settled.values())))}
        start = tuple((role, cost - least, rank[settled[e]] + e[len(settled[e]):]) for role, cost, e in ends)
        past = {rank[e]: (past[e[0]], e[1:]) for e in rank}
        total += least
    (_, _, edits), = start
    parts, before = [edits[1:]], past[edits[0]]
    while before:
        before, part = before
        parts.append(part)
    return total, "".join(reversed(parts))


@lru_cache(maxsize=100_000)
def _repair(symbols: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost, edits, and for each turn of the repaired conversation its old place (-1: inserted) and new role (null: as before)."""
    cost, edits = cheapest_edits(symbols)
    at, last, places, roles = 0, "", [], []
    for letter in edits:
        if letter != DELETE[0]:
            last = symbols[at].lower() if letter == KEEP[0] else "a" if last == "u" else "u"
            places.append(-1 if letter == INSERT[0] else at)
            roles.append(None if letter == KEEP[0] else {"u": "user", "a": "assistant"}[last])
        at += letter != INSERT[0]
    return cost, edits, places, roles


@F.pandas_udf(StructType().add("cost", LongType()).add("edits", StringType()).add(
    "places", ArrayType(IntegerType())).add("roles", ArrayType(StringType())))
def _plan(symbols: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(_repair, symbols), columns=["cost", "edits", "places", "roles"])


def repair_conversations(rows: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Repair conversations, given as rows (conv_id, turn, role, text), and report what was wrong.

    Turns are taken in order of ``turn``, nulls first, and equal ones by role and text. A turn's first fault
    counts: ``blank`` (null too), ``duplicate`` (role and text occurred earlier in the conversation) or ``truncated``
    (does not end on a full stop, exclamation or question mark). Blank and duplicate turns are deleted.

    Returns per conversation the three counts, ``gaps`` (turn numbers missing between the first and last one), ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit`` (letters of the edits in order: keep, rename,
    delete, insert) and ``repaired``, its turns (role, text) afterwards. ``expected`` names conversations (conv_id) to
    report even if they have no rows. Null ids count as one conversation. Other columns play no part.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    body = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    fault = F.when(body == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(
        ~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    turns = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("fault", fault).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault", initial.alias("initial"), symbol.alias("symbol")))).alias("turns"))
    planned = turns.withColumn("plan", _plan(F.array_join("turns.symbol", "")))

    numbers = F.array_compact("turns.turn")
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    count = lambda name: F.size(F.filter("turns.fault", lambda f: f == name)).cast("long").alias(name)
    pairs = F.zip_with(F.slice("turns.initial", F.lit(1), F.size("turns") - 1), F.slice("turns.initial", F.lit(2), F.size("turns")), lambda a, b: F.concat(a, b))
    old = lambda place, field: F.get(F.col(f"turns.{field}"), place)
    repaired = F.zip_with("plan.places", "plan.roles", lambda place, role: F.struct(
        F.coalesce(role, old(place, "role")).alias("role"), F.coalesce(F.when(place >= 0, old(place, "text")), F.lit("")).alias("text")))
    report = planned.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.col("plan.cost").alias("cost"), F.col("plan.edits").alias("audit"), repaired.alias("repaired"))
    if expected is None:
        return report
    ids = expected.select(F.col("conv_id").alias("_id")).distinct()
    none = F.array().cast(report.schema["repaired"].dataType)
    return ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in report.columns[1:7]),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", none).alias("repaired"))


def repair_digests(rows: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Report of :func:`repair_conversations` with a digest of the repaired turns in place of these."""
    told = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    report = repair_conversations(rows, expected)
    return report.select(*report.columns[:-1], F.sha2(told, 256).alias("repaired_sha256"))
