"""The whole pipeline over made-up documents."""

import corpus_pipeline


def test_stages_follow_each_other(spark, odd_docs, odd_rows, tmp_path):
    odd_docs.select(*corpus_pipeline.COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(row[0], 1 if row[1] else 0) for row in odd_rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, before = odd_docs, {row[0] for row in odd_rows}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "test")
        ids = [row.doc_id for row in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= before and ids, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == list(corpus_pipeline.COLUMNS)
            before = set(ids)
    assert set(ids) == before
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == before


def test_repeated_rows_of_the_smallest_id_are_dropped(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (3, "another text"), (3, "and one more")]
    docs = spark.createDataFrame([(*row, "en", "s", None) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((row.doc_id, row.text) for row in found) == [(1, text), (3, "and one more"), (3, "another text")]
