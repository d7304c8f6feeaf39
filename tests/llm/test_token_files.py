"""Token files against ids from the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow.orc
from tokenizers import Tokenizer

from tests.llm.test_text_operators import ODD, documents, phrase
from zonal.llm import token_files


def path_of_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = [*ODD, "Two  spaces\n and <|endoftext|> more", *(phrase(i, i % 90) for i in range(900))]
    docs = documents(spark, texts).selectExpr("*", "1 ids", "2 file", "3 start").repartition(5)
    token_files.write_token_files(docs, path_of_tokenizer(), f"file://{tmp_path}/a", stripe_bytes=50_000, index_rows=1000)
    encode, start = Tokenizer.from_file(path_of_tokenizer()), 0
    read = token_files.read_token_files(spark, f"file://{tmp_path}/a")
    sums = {r["doc_id"]: r for r in token_files.id_checksums(read).collect()}
    for r, text in zip(read.orderBy("doc_id").collect(), texts, strict=True):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 1]
        assert r["ids"] == ids and r["start"] == start
        assert tuple(sums[r["doc_id"]])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    files = [pyarrow.orc.ORCFile(tmp_path / "a" / f) for f in os.listdir(tmp_path / "a") if f.endswith(".orc")]
    assert sum(f.nrows for f in files) == len(texts) and max(f.nstripes for f in files) > 1


def test_lookup_reaches_the_files(spark, tmp_path, capsys):
    token_files.write_token_files(documents(spark, ["a b", "c", "d e f"]), path_of_tokenizer(), f"file://{tmp_path}/b")
    found = token_files.read_token_files(spark, f"file://{tmp_path}/b", only=[2])
    assert [(r["doc_id"], len(r["ids"])) for r in found.collect()] == [(2, 4)]
    found.explain("formatted")
    assert "In(doc_id, [2])" in capsys.readouterr().out or "EqualTo(doc_id,2)" in str(found._jdf.queryExecution())


def test_null_and_repeated_keys_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([(7, "x y"), (None, "z"), (7, "x y"), (7, None)], "doc_id long, text string")
    token_files.write_token_files(rows, path_of_tokenizer(), f"file://{tmp_path}/c")
    got = token_files.read_token_files(spark, f"file://{tmp_path}/c").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 7, 7, 7] and sorted(len(r["ids"]) for r in got[1:]) == [1, 3, 3]
    assert [r["start"] for r in got] == np.cumsum([0, *(len(r["ids"]) for r in got[:-1])]).tolist()
    token_files.write_token_files(rows.limit(0), path_of_tokenizer(), f"file://{tmp_path}/d")
    assert token_files.id_checksums(token_files.read_token_files(spark, f"file://{tmp_path}/d")).count() == 0
