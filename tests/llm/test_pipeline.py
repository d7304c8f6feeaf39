"""The corpus pipeline, stage by stage, on a small generated table."""

import corpus_pipeline
from tests.llm.test_text_operators import phrase


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    question = phrase(4321, 30)
    texts = {i: f"{phrase(i, 70 + i % 40)}\n{phrase(i + 500, 20)}" for i in range(150)}
    texts |= {200: texts[3], 201: "too short", 202: f"{phrase(900, 60)} {question}", 203: None}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert set(range(150)) <= kept and not kept & {201, 202, 203}
    after_rules = corpus_pipeline.quality_rules(spark, docs, str(tmp_path))
    assert after_rules.schema == docs.schema and after_rules.count() == 152


def test_stages_tell_rows_without_or_with_equal_ids_apart(spark):
    texts = [(i, phrase(i, 70 + i % 40)) for i in range(120)]
    odd = [(None, phrase(700, 80)), (None, phrase(701, 80)), (5, "too short"), (7, texts[7][1]), (None, texts[8][1])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts + odd],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    pairs = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    judged = corpus_pipeline.quality_rules(spark, docs, "")
    assert pairs(judged) == sorted((x for x in texts + odd if x[1] != "too short"), key=str)
    assert pairs(corpus_pipeline.near_duplicates(spark, judged, "")) == sorted(texts + odd[:2], key=str)
