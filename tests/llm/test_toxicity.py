"""Accuracy of toxicity scores on documents that were held out."""

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from wardflow.llm import toxicity


def accuracy(scores, labels):
    rows = scores.where("held_out").join(labels, "doc_id").where("toxic is not null").select("score", "predicted", "toxic").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    ranked = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean))
    return ranked, sum(r.predicted == r.toxic for r in rows) / len(rows), len(toxic)


def test_held_out_accuracy(spark):
    scores = toxicity.toxicity_scores(spark, sf_dir("sf0.1"))
    ranked, right, n = accuracy(scores, spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet"))
    print("ranked", ranked, "right", right, n)
    assert ranked > 0.9 and right > 0.93


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "bad " * 50_000), (3, "fine")], "doc_id long, text string").withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    assert toxicity.scored(docs, *toxicity.learn(docs, labels)).count() == 5
    assert toxicity.scored(docs, *toxicity.learn(docs, labels.limit(0))).agg(F.max("score")).first()[0] < 0.5
    assert toxicity.scored(docs.limit(0), *toxicity.learn(docs.limit(0), labels)).count() == 0
