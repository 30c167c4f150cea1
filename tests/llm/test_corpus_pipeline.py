"""Stages of the corpus pipeline, on small rows made up for the tests."""

import corpus_pipeline


def test_all_texts_stay_without_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "some text"), (2, "more text")], "doc_id long, text string")
    assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).count() == 2


def test_rows_without_or_with_repeated_doc_ids_are_taken_once(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(None, "some text", "a"), (7, "more text", "a"), (7, "other words", "a"), (None, "last one", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
    assert sorted(row.text for row in kept.collect()) == sorted(text for _, text, _ in rows)
    mixed = [row.text for row in corpus_pipeline.mix_to_weights(spark, kept, str(tmp_path)).collect()]
    assert set(mixed) == {text for _, text, _ in rows} and max(map(mixed.count, mixed)) <= 2


def test_documents_keep_columns_with_names_that_the_stages_use(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(
        [(1, "some text here", "a", 7, 8, 9), (2, "more text there", "a", 7, 8, 9)],
        "doc_id long, text string, source string, copies int, copy int, row_id int")
    mixed = corpus_pipeline.mix_to_weights(spark, corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)), str(tmp_path))
    assert {(row.copies, row["copy"], row.row_id) for row in mixed.collect()} == {(7, 8, 9)}


def test_near_copies_and_benchmark_leaks_go(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    passage = "a passage of ten words that a test set holds"
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    words = [f"word{number}" for number in range(60)]
    rows = [(3, " ".join(words)), (5, " ".join([*words[:-1], "edited"])), (6, "another text"), (7, f"see {passage} here"), (None, "another text")]
    docs = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    single = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in single.collect()) == [3, 6, 7]
    assert sorted(row.doc_id for row in corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path)).collect()) == [3, 6]
