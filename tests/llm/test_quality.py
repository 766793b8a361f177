from __future__ import annotations

from pyspark.sql import functions as F

from feedstream.llm.quality import fold, learn_quality, quality_score
from tests.conftest import data_dir
from tests.llm.rows import documents, given_documents


def test_held_out_accuracy(spark):
    docs, labels = given_documents(spark, "sf0.1"), spark.read.parquet(data_dir("sf0.1/labels.parquet"))
    held = fold(F.col("doc_id"), 5) == 0
    weights = learn_quality(docs, labels.where(~held))
    scores = quality_score(docs, weights).select("doc.doc_id", "score").join(labels.where(held), "doc_id")
    right = {r.quality: r.right for r in scores.groupBy("quality").agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.95 and right[1] > 0.99


def test_odd_rows(spark):
    texts = [None, "", "...", "good plain words here", "bad!! bad!! bad!!", "a b " * 60_000, (3, "repeated id"), (None, "no id")]
    docs = documents(spark, texts, extra=True)
    labels = spark.createDataFrame([(3, 1), (3, 1), (4, 0), (5, None), (None, 1), (99, 0), (0, 5)], "doc_id long, quality int").withColumn("text", F.lit("x"))
    weights = learn_quality(docs, labels)
    rows = quality_score(docs, weights).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    score = {r.doc.text: r.score for r in rows}
    assert score["good plain words here"] > 0.5 > score["bad!! bad!! bad!!"]
    assert score[None] == score[""]


def test_empty_tables(spark):
    docs, labels = documents(spark, ["a"]), spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_score(docs, learn_quality(docs, labels)).collect()] == [0.5]
    assert quality_score(documents(spark, []), learn_quality(documents(spark, []), labels)).collect() == []
