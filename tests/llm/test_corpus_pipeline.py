"""The corpus pipeline as a whole."""

import corpus_pipeline


def test_stages_hand_few_texts_to_python_at_a_time(spark, workdir, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, seen = spark.conf.get(setting), []

    def stage(spark, docs, root):
        seen.append(int(spark.conf.get(setting)))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stage), ("second", stage)])
    spark.createDataFrame([(1, "a text")], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    assert [tuple(r) for r in corpus_pipeline.run(spark, workdir).collect()] == [(1, "a text")]
    assert seen == [1000, 1000] and spark.conf.get(setting) == before
