"""All pipeline stages in turn, on a table with nulls and repeated rows."""

import corpus_pipeline


def test_stages_keep_the_columns_and_filter(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert result.schema.names == docs.schema.names
        result.write.parquet(path := f"{tmp_path}/{k}")
        docs = spark.read.parquet(path)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > 0
    assert docs.where("size(ids) = 0").count() == 0


def test_one_verdict_does_not_strike_another_text_with_the_same_id(spark):
    texts = {k: " ".join(f"{k}{n}" for n in range(60)) for k in "abc"}
    rows = [(7, texts["a"]), (7, texts["b"]), (3, texts["a"] + " end"), (None, texts["c"]), (None, texts["c"])]
    docs = spark.createDataFrame([(i, t, "en", "h", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept) == [(0, "c0"), (3, "a0"), (7, "b0")]
