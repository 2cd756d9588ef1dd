import corpus_pipeline


def test_pipeline_on_odd_documents(spark, odd_dir):
    """Each stage keeps the columns of documents; the last returns ids of what is left."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    stage = corpus_pipeline.keep_known_languages(spark, docs, odd_dir)
    assert stage.dtypes == columns and 0.9 * before < stage.count() <= before
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == ["doc_id", "ids"]
    assert 0.7 * before < result.count() == result.select("doc_id").distinct().count() < before


def test_a_repeated_row_is_kept_once_and_whole(spark):
    # Made-up documents; the first row is there twice.
    texts = [" ".join(f"{word}{i}" for i in range(80)) for word in ("oak", "elm")]
    docs = spark.createDataFrame([(1, texts[0], 1), (1, texts[0], 1), (2, texts[1], 1)],
                                 "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    whole = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert sorted((r["doc_id"], r["text"]) for r in whole.collect()) == [(1, texts[0]), (2, texts[1])]
