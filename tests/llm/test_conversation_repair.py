"""Repaired conversations against trying out all edits."""

import itertools
import random
import re

import pytest

from zonal.llm import conversation_repair as repair

GOOD = re.compile("(s?(ua)+)?")


def tried_out(symbols):
    """Cheapest edits of a short conversation, found by trying all combinations with up to two insertions at a time."""
    ways = [[("D", 4, "")] if s == "x" else [
        ("D", 4, ""), *(("R", 3 + 3 * s.isupper(), r) for r in "ua"), ("K", 3 * s.isupper(), s.lower())] for s in symbols]
    inserted = [("I" * n, 3 * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]
    steps = [x for w in ways for x in (inserted, w)] + [inserted]
    return min((sum(e[1] for e in chosen), "".join(e[0] for e in chosen)) for chosen in itertools.product(*steps)
               if GOOD.fullmatch("".join(e[2] for e in chosen)))


@pytest.mark.parametrize("length", range(4))
def test_edits_are_the_cheapest_of_all(length):
    for symbols in map("".join, itertools.product("suaoUAx", repeat=length)):
        if length < 3 or hash(symbols) % 9 == 0:
            assert repair.cheapest_edits(symbols) == tried_out(symbols), symbols


def test_blocks_do_not_change_the_edits(monkeypatch):
    draw = random.Random(3)
    for _ in range(300):
        symbols = "".join(draw.choice(["ua", "u", "a", "x", "U", "A", "s", "o"]) for _ in range(draw.randint(1, 40)))
        whole = repair.cheapest_edits(symbols)
        with monkeypatch.context() as m:
            m.setattr(repair, "BLOCK", draw.randint(1, 7))
            assert repair.cheapest_edits(symbols) == whole, symbols
    cost, edits = repair.cheapest_edits("ua" * 50_000 + "u")
    assert (cost, len(edits)) == (3, 100_002)


def test_conversations_are_repaired(spark):
    rows = [  # made up for the test: faults of every kind
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And now"),
        (2, None, "system", "Be kind."), (2, 0, "user", None), (2, 1, None, "What?"),
        (3, 0, "assistant", " \n"), (None, 0, "user", "Hm?"), (None, 1, "assistant", "Yes. \n")]
    df = spark.createDataFrame([(*r, 1, "z") for r in rows], "conv_id int, turn int, role string, text string, cost int, audit string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id int")
    got = {r["conv_id"]: tuple(r)[1:8] + ([tuple(t) for t in r["repaired"]],) for r in repair.repair_conversations(df, ids).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 8, "KKD" + "D", [("user", "Hi."), ("assistant", "Hello!")]),
        2: (0, 1, 0, 0, 1, 10, "KDIR", [("system", "Be kind."), ("user", ""), ("assistant", "What?")]),
        3: (0, 1, 0, 0, 0, 4, "D", []), 4: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hm?"), ("assistant", "Yes. \n")])}
    assert repair.repair_digests(df.limit(0)).count() == 0
    assert repair.repair_digests(df).count() == 4
