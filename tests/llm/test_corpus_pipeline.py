import os

import corpus_pipeline


def test_each_stage_returns_documents_and_takes_effect(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    corpus = corpus_pipeline.run(spark, sf0001)
    assert corpus.columns == docs.columns
    texts = [r.text for r in corpus.collect()]
    assert texts and not any('token = "0' in t for t in texts)
    assert corpus.select("doc_id").distinct().count() < docs.count()
