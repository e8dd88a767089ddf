import os

from pyspark.sql import functions as F

from blotter.llm import toxicity
from tests.llm.rows import frame, no_documents, odd_documents, prose


def test_learns_words_and_keeps_clean_documents(spark):
    # "blargh" and "snirt" stand for insults.
    bad = {k: prose(k) + (" blargh" if k % 2 else " snirt") for k in range(0, 60)}
    rows = [*bad.items(), *((k, prose(k)) for k in range(60, 400))]
    labels = spark.createDataFrame([(k, int(k % 7 == 0), int(k in bad)) for k, _ in rows if k % 3], "doc_id long, junk int, toxic int")
    docs = frame(spark, rows)
    chain = toxicity.fit(docs, labels, ["junk", "toxic"])
    got = {r.doc_id: r.toxic for r in toxicity.classify(docs, chain).collect()}
    assert got == {k: k in bad for k, _ in rows}


def test_precision_on_labelled_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.documents_toxicity(spark, sf001).join(labels, "doc_id").where("toxic")
    assert found.count() > 20 and found.where("label = 1").count() >= 0.95 * found.count()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(4, 1, 0), (5, 0, 1), (6, None, 1), (None, 1, 1)], "doc_id long, junk int, toxic int")
    assert toxicity.classify(docs, toxicity.fit(docs, labels, ["junk", "toxic"])).count() == 10
    assert toxicity.fit(no_documents(spark), labels, ["junk", "toxic"]) is None
    assert toxicity.fit(docs, labels.where("false"), ["junk", "toxic"]) is None
