import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == before.columns, name
        assert docs.count() > 0.8 * before.count(), name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").distinct().collect()}


def test_no_documents(spark, docs):
    rows = docs([])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows, "").count() == 0
