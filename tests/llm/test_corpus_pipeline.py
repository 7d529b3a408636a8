"""The pipeline over a small made-up corpus."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    words = [f"the word{k} and other{k % 7} was" for k in range(12)]
    clean = " ".join(words)
    passage = " ".join(f"question{k}" for k in range(15))
    texts = [clean, clean + " end", "123 !?", None, "", f"the start {passage} the end", "please write to ann@example.org today", "please write to ann@example.org today"]
    rows = [(k if k < 7 else 6, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[0, 1, 5, 6, 6], [0, 5, 6], [0, 6], [0, 6]]
    assert {r.text for r in docs.where("doc_id = 6").collect()} == {"please write to [EMAIL] today"}
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in final) == [0, 6] and all(r.token_ids for r in final)


def test_texts_stay_if_no_language_is_named(spark):
    """Texts made up for the test."""
    texts = ["the dog", "12 34 !?", None, "", "犬と猫", "½ — 🙂"]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 4]
