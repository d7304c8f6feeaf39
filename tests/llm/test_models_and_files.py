"""Learned scores on held-out texts, packing and archives, on rows made up for the tests."""

import gzip
import hashlib
import io
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.test_text_operators import ODD, documents, phrase
from zonal.llm import packing, quality_classifier, token_ids, toxicity, warc
from zonal.llm.components import connected_components


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_scores_separate_held_out_texts(spark):
    texts = [phrase(i, 60) + "." if i % 2 else " ".join(w.upper() + "!!" for w in phrase(i, 60).split()) for i in range(400)]
    known = labels(spark, [(i, i % 2, 0) for i in range(400)] + [(9999, 1, 0), (1, None, 0)])
    scored = quality_classifier.score_quality(
        documents(spark, texts + ODD), known, learn_from=~quality_classifier.held_out())
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(got) == 400 + len(ODD) and all(0 <= s <= 1 for s in got.values())
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert held and all((got[i] >= 0.5) == bool(i % 2) for i in held)


def test_isotonic_curve_pools_violators():
    x, y = quality_classifier.isotonic(np.array([0., 1, 2, 3]), np.array([0., 0.8, 0.4, 1]), np.array([1., 1, 3, 1]))
    assert x.tolist() == [0, 1.75, 3] and y.tolist() == pytest.approx([0, 0.5, 1])


def test_toxicity_finds_documents_and_sentences(spark):
    rude = ["numbskull", "blockheads", "blockheaded"]  # made up as the offending words of this test
    texts = [f"{phrase(i, 12)}. {phrase(i + 1, 5)} {rude[i % 3]} {phrase(i, 3)}! {phrase(i + 2, 9)}." if i % 4 == 0 else
             f"{phrase(i, 12)}. {phrase(i + 1, 9)}! {phrase(i + 2, 9)}." for i in range(400)]
    known = labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(400)])
    scored = toxicity.score_toxicity(documents(spark, texts + ODD), known, learn_from=~quality_classifier.held_out())
    got = {r["doc_id"]: r for r in scored.collect()}
    for i in range(400):
        assert (got[i]["score"] >= 0.5) == (i % 4 == 0)
        spans = [texts[i][s["start"]:s["end"]] for s in got[i]["sentences"]]
        assert len(spans) == (i % 4 == 0) and all(any(w in s for w in rude) for s in spans)
    assert all(got[400 + i]["score"] < 0.5 for i in range(len(ODD)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_gives_the_ids_of_whole_texts(name):
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(5)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encode = token_ids.TextEncoder(f.read())
    # made up for the test: white space of many kinds between words, marks and other scripts
    parts = ["", " ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\x1f", "a", "l'été", "'s", "12", "!?", "Ġ", "<|endoftext|>",
             "中文", "🙂", "é", "\u0301", "Σ"]
    texts = [draw.choice(["", " "]).join(draw.choice(parts) for _ in range(draw.randint(0, 9))) for _ in range(10000)]
    ids, lengths = encode(pa.array([None, *texts]))
    assert lengths[0] == 0 and len(lengths) == len(texts) + 1
    for text, own in zip(texts, np.split(ids, np.cumsum(lengths[1:]))):
        assert own.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    size = 50
    counts = Counter()
    for _ in range(1000):  # cut full sequences up, so that the best packing is known
        cuts = sorted(rng.sample(range(1, size), rng.randint(0, 5)))
        counts.update(b - a for a, b in zip([0, *cuts], [*cuts, size]))
    fill, ranks = defaultdict(list), defaultdict(list)
    for length, first, n, sequence, offset in packing.packing_plan(counts, size):
        ranks[length] += range(first, first + n)
        for i in range(n):
            fill[sequence + i].append((offset, length))
    assert all(sorted(ranks[n]) == list(range(c)) for n, c in counts.items())
    for places in fill.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert 1000 <= len(fill) <= 1005


def test_packed_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD[:-2], "two  spaces\n and  more <|endoftext|>", " lead", "trail ", phrase(5, 300), "a\n\n b\t c", *(phrase(i, i) for i in range(40))]
    rows = packing.pack_documents(documents(spark, texts), path, max_tokens=128).collect()
    whole = Tokenizer.from_file(path)
    ids = [np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    pieces = defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(part.tobytes()) and len(part) == r["length"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
    for i, own in pieces.items():
        own.sort()
        assert [p[0] for p in own] == list(range(len(own))) and sum(p[2] for p in own) == len(ids[i])
        assert len(own) == -(-len(ids[i]) // 128) and all(p[2] == 128 for p in own[1:])
    assert len(pieces) == len(texts)
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "short", "short", "é" * 80, "é" * 80, "é" * 80, "\r\n\r\nWARC/1.1\r\n" * 20, "x" * 3_000_000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}\n", h, "z") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    index = warc.archive_pages(pages, f"file://{tmp_path}")
    got = {int(r["record"].split(":")[-1]): r for r in warc.read_records(index).collect()}
    assert sorted(got) == list(range(len(html)))
    for i, h in enumerate(html):
        data, first = (h or "").encode(), html.index(h) if h and len(h.encode()) >= 100 else i
        assert got[i]["type"] == ("response" if first == i else "revisit")
        assert got[i]["refers_to"] == (None if first == i else f"urn:page:{first}")
        assert got[i]["payload"] == (data if first == i else None)
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert warc.archive_pages(pages.limit(0), f"file://{tmp_path}").count() == 0


def test_pages_without_an_id_are_reported(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "a"), (4, "u", "b" * 200), (5, "u", "b" * 200)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {None: (1, "response", None), 4: (200, "response", None), 5: (200, "revisit", 4)}


def test_normalised_members_open_alone():
    records = [warc.warc_record(f"urn:page:{i}", "http://a/", b"p" * i, "d", None, "2020-01-01T00:00:00Z") for i in range(5)]
    out = io.BytesIO()
    found = list(warc.normalise_archive(io.BytesIO(gzip.compress(b"".join(records))), out))
    assert [gzip.decompress(out.getvalue()[a:a + n]) for _, a, n in found] == records
    with pytest.raises(EOFError):
        list(warc.normalise_archive(io.BytesIO(gzip.compress(records[4][:-8])), io.BytesIO()))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
