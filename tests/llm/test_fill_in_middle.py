"""Fill-in-the-middle examples against a direct calculation."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.test_text_operators import ODD, documents, phrase
from zonal.llm import fill_in_middle as fim

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_equal_a_direct_calculation(spark):
    long = ["ab1" * 60_000, "-" * 200_000 + "word", "x" * 150_000, "é a" * 50_000]
    # made up for the test: marks inside texts, and halves of marks at which a cut may fall
    marks = ["a <P> b", "<S>", "<M", "< P><<S", "><" * 40, "P>S>M>" * 30]
    texts = [*ODD, *marks, *long, *(phrase(i, i % 70) + ".\n🙂 " + phrase(i + 1, 9) for i in range(300))]
    docs = documents(spark, texts).selectExpr("*", "'x' form", "1 units", "2 example")
    examples = fim.fill_in_middle(docs)
    got = {r["doc_id"]: r for r in examples.withColumn("back", fim.original_text(examples.example, examples.form)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["units"], r["form"], r["prefix_chars"], r["middle_chars"], r["example"]) == expected(i, text)
        assert r["back"] == (text or "")
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}


def test_null_keys_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "some words here"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    got = [tuple(r) for r in fim.fill_in_middle(rows).orderBy("doc_id").collect()]
    assert got[0][1:] == expected("", "some words here") and got[1] == got[2] == (3, *expected(3, "a b c"))
    assert fim.fill_in_middle(rows.limit(0)).count() == 0


@pytest.mark.parametrize("kind, text", [
    (fim.ArrayContainer, "word " * 900), (fim.BitmapContainer, "ab1" * 21_000), (fim.RunContainer, "." * 50_000 + "end")])
def test_containers_select_every_member(kind, text):
    places, ends = fim.BoundarySet(text), [0, *np.cumsum([len(u) for u in UNIT.findall(text)]).tolist()]
    assert type(places.containers[0][1]) is kind and len(places) == len(ends)
    for k in random.Random(1).sample(range(len(ends)), 500):
        assert places.select(k) == ends[k]
