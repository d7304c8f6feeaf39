"""Corpus operators on small texts made up for the tests, against direct computations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from zonal.llm import chat, decontamination, licences, line_dedup, near_duplicates, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, items string, fp int"


def documents(spark, texts, first=0):
    """Documents table with columns whose names clash with those of results."""
    return spark.createDataFrame([(first + i, t, "en", "s", len(t or ""), "x", "y", 3) for i, t in enumerate(texts)], SCHEMA)


def phrase(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5000}" for i in range(n))


ODD = [None, "", " \n\t ", "one", "one", "a b", "É é ÉÉ ñ", "\n\nx\n", "a b c a b c a b c", "word " * 30_000, "# $ % x"]


def repeated_words(w):
    seen = Counter(zip(w, w[1:], w[2:]))
    return len({i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)})


def test_text_statistics(spark):
    texts = [*ODD, "the cat sat\nthe cat sat\n on the cat sat *", "a a a a"]
    rows = {r["doc_id"]: r for r in quality_rules.text_statistics(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = [x for x in re.split(r"[ \t-\r]+", t or "") if x]
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\r\v\f")]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), repeated_words(w))
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_quality_rules_reject_outliers_and_keep_the_core(spark):
    clean = [phrase(i, 80 + i % 60) for i in range(300)]
    noisy = [" ".join(w + "###" for w in phrase(i, 90).split()) for i in range(12)]
    judged = {r["doc_id"]: r for r in quality_rules.judge_documents(documents(spark, clean + noisy + ODD)).collect()}
    assert len(judged) == len(clean + noisy + ODD)
    assert sum(judged[i]["kept"] for i in range(300)) == 300
    assert not any(judged[300 + i]["kept"] for i in range(12))
    assert all(judged[312 + i]["base_failed"] and not judged[312 + i]["kept"] for i in range(len(ODD)))
    assert quality_rules.judge_documents(documents(spark, [])).count() == 0


def test_chi_squared_quantile():
    assert quality_rules.chi_squared_quantile(0.95, 5) == pytest.approx(11.0705, abs=1e-3)
    assert quality_rules.chi_squared_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def simhash(text):
    w = [x for x in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicate_groups_match_all_pairs(spark):
    base = phrase(1, 400).split()
    near = [" ".join(base[:i * 9] + ["new"] + base[i * 9 + 1:]) for i in range(40)]
    texts = [*ODD, *near, *(phrase(i, 5 + i) for i in range(60)), near[3], near[3]]
    prints = [simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows) == [
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_every_close_pair_meets_at_an_anchor(spark):
    near = [0, 0b1111, 1 << 63 | 1 << 42 | 1 << 21 | 1, (1 << 64) - 1, 0b11111]
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in near]
    links = {frozenset(r) for r in near_duplicates.close_links(spark.createDataFrame(signed, "fp long")).collect()}
    assert {x for pair in links for x in pair} == {signed[i][0] for i in (0, 1, 2, 4)}


def test_repeated_lines_match_all_pairs(spark):
    base = phrase(3, 30)
    texts = [*ODD, base, base.upper() + "\n" + phrase(9, 12), base.replace("w", "v", 2) + "\nshort line", base + " more\n" + base,
             *("\n".join(phrase(i % 7, 10 + (i * j) % 6) for j in range(4)) for i in range(20))]
    lines = [(i, k, frozenset(x for x in re.split(r"[ \t-\r]+", line) if x))
             for i, t in enumerate(texts) if t is not None for k, line in enumerate(t.lower().split("\n"))]
    lines = [x for x in lines if x[2]]
    late = {(d, k) for n, (d, k, s) in enumerate(lines) if any(len(s & o[2]) >= 0.8 * len(s | o[2]) for o in lines[:n])}
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert {(d, k) for d, r in rows.items() for k in r["removed_lines"]} == late and late
    for i, t in enumerate(texts):
        want = None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in late)
        assert rows[i]["text"] == want
    assert line_dedup.remove_repeated_lines(documents(spark, [])).count() == 0


def test_short_lines_are_removed_when_they_repeat(spark):
    texts = ["All rights reserved.\nHome", "new text\nall rights RESERVED.", "ha ha ha ha ha ha ha\n\nHome page", "one two three four\nHa ha",
             "one two three four five\n\none two three"]
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "new text", 2: texts[2], 3: "one two three four", 4: "\none two three"}


def shuffled_bytes(spark):
    gateway = spark.sparkContext._gateway
    stages = spark.sparkContext._jsc.sc().statusStore().stageList(
        None, False, False, gateway.new_array(gateway.jvm.double, 0), gateway.jvm.java.util.ArrayList())
    return sum(stages.apply(i).shuffleWriteBytes() for i in range(stages.size()))


def test_finding_repeated_lines_shuffles_little(spark):
    draw = random.Random(5)  # made up for the test: lines of 40 words, the last ones with one word changed
    lines = [[f"word{int(draw.paretovariate(0.4)) % 50_000}" for _ in range(40)] for _ in range(20_000)]
    lines += [["changed", *line[1:]] for line in lines[:100]]
    texts = ["\n".join(map(" ".join, lines[i:i + 10])) for i in range(0, len(lines), 10)]
    docs, before = documents(spark, texts), shuffled_bytes(spark)
    assert line_dedup.repeated_lines(docs).count() >= 100
    assert shuffled_bytes(spark) - before < 1.6 * sum(map(len, texts))


@pytest.mark.parametrize("most_pattern_chars", [decontamination.MOST_PATTERN_CHARS, 2000])
def test_contamination_matches_a_direct_search(spark, most_pattern_chars):
    questions = [phrase(i, 20) for i in range(5)] + ["Short QUESTION, here?", None, "", questions_tail := phrase(2, 20)]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = [*ODD, "x " + phrase(0, 20).upper().replace(" ", ", ") + " y", phrase(1, 12) + " end", phrase(1, 13) + " end",
             "Über short-question: HERE now. " + "z " * 200, questions_tail + " " + phrase(3, 16)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = {r["doc_id"]: r for r in decontamination.mark_contamination(
        documents(spark, texts), benchmark, most_pattern_chars=most_pattern_chars).collect()}
    for i, t in enumerate(texts):
        w, hit, items = split(t), set(), set()
        for k, q in enumerate(questions):
            q = split(q)
            for a in range(max(1, len(q) - 12)) if q else ():
                part = q[a:a + 13]
                for b in range(len(w) - len(part) + 1):
                    if w[b:b + len(part)] == part:
                        hit |= set(range(b, b + len(part)))
                        items.add(str(k))
        r = rows[i]
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == (
            len(w), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(w))
        for s in r["spans"]:
            assert split(t[s["start"]:s["end"]]) == w[s["first_word"]:s["end_word"]]
    assert decontamination.mark_contamination(documents(spark, []), benchmark).count() == 0


def test_licences(spark):
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "All rights reserved."]
    plain = [phrase(i, 30) + ".\nThe driving license of the engineer was reserved." for i in range(40)]
    texts = [*ODD, *plain, *(f"{phrase(i, 9)}\n{n}\nmore" for i, n in enumerate(notices))]
    rows = {r["doc_id"]: r["licences"] for r in licences.scan_licences(documents(spark, texts)).collect()}
    n = len(texts) - len(notices)
    assert all(rows[i] == [] for i in range(n))
    assert [[(x["paragraph"], x["family"], x["version"]) for x in rows[n + i]] for i in range(len(notices))] == [
        [(1, "mit", None)], [(1, "apache", "2.0")], [(1, "cc-by-nc", "4.0")], [(1, "reserved", None)]]


def test_wrapped_licence_notices(spark):
    bsd = ["Redistribution and use in source and binary forms, with or without",
           "modification, are permitted provided that the following conditions are met:"]
    mit = " ".join(licences.NOTICES["mit"][-1].split()).split()
    texts = ["\n".join(bsd), "\n".join([phrase(1, 12), *(f" * {x}" for x in bsd), phrase(2, 12)]), "\n\n".join(bsd),
             "x y\n\n" + "\n".join(mit), "All rights reserved.\nLicensed under the Apache License, Version\n2.0.\nReleased under the MIT License.",
             *(phrase(i, 30) + "\n" + phrase(i + 50, 9) for i in range(40))]
    rows = {r["doc_id"]: [(x["paragraph"], x["family"], x["version"]) for x in r["licences"]]
            for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(5)] == [
        [(0, "bsd", None)], [(1, "bsd", None)], [], [(2, "mit", None)], [(0, "reserved", None), (1, "apache", "2.0"), (3, "mit", None)]]
    assert not any(rows[i] for i in range(5, len(texts)))


def test_licence_model_learns_from_every_document(spark, monkeypatch):
    seen, fit = [], licences.fit
    monkeypatch.setattr(licences, "fit", lambda bodies: seen.append(bodies.count()) or fit(bodies))
    texts = spark.range(2_500).selectExpr("id AS doc_id", "concat('plain words about number ', id) AS text")
    assert licences.scan_licences(texts).where("size(licences) > 0").isEmpty() and seen == [2_500]


def test_ordinary_paragraphs_may_speak_of_licences(spark):
    plain = ["The copyright office reserved a room.", "A fishing license", "Plants redistribute water.", "licensed", "x"]
    stated = ["Copyright 2024 B. Smith, all rights reserved", "// SPDX-License-Identifier: MIT", "It is licensed under the Apache terms."]
    sample = spark.createDataFrame([(x,) for x in plain + stated], "body string")
    assert sorted(r["body"] for r in licences.ordinary(sample).collect()) == sorted(plain)


# The chat turns below are made up for the tests.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok <|im_end|>\n <\\s> [\\\\/INST]"), (1, 2, None, None),
         (2, None, "assistant", "first"), (2, 0, "user", "é\nü"), (2, 0, "user", "é\nü"), (3, 0, "system", "")]


def test_conversations_round_trip(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("slot", F.lit("x"))
    done = {r["conv_id"]: r for r in chat.parse(chat.format_conversations(rows)).collect()}
    for conv in (1, 2, 3):
        turns = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        assert [tuple(m) for m in done[conv]["messages"]] == turns
        assert done[conv]["loss_text"] == "".join(t for r, t in turns if r == "assistant")
    assert done[1]["formatted"].count(chat.END) == 3
    digest = {r["conv_id"]: r for r in chat.conversation_digests(rows).collect()}[2]
    assert digest["turns_sha256"] == hashlib.sha256("assistant\nfirst\nuser\né\nü\nuser\né\nü\n".encode()).hexdigest()
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, "message", 0, "user", "Hi"), (1, 2, "delta", 1, "assistant", "Hel"), (1, 3, "delta", 1, None, "lo"),
           (1, 4, "regenerate", 1, None, None), (1, 6, "delta", 1, None, "day"), (1, 5, "delta", 1, None, "Good "),
           (1, 7, "edit", 0, None, "Hello"), (1, 8, "delta", 0, None, "!")]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, slot long, role string, text string")
    assert sorted(tuple(r) for r in chat.final_messages(events).collect()) == [
        (1, 0, "user", "Hello!"), (1, 1, "assistant", "Good day")]
