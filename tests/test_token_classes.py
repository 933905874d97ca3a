"""Naive Bayes over many classes, whose scoring is dealt to tasks by the number of tokens."""

from pyspark.sql import functions as F

from clickwise.models import bayes


def test_more_tokens_are_scored_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(bayes, "TOKENS_PER_TASK", 10)
    tokens = spark.range(300).select(F.col("id").alias("page"), F.concat(F.lit("t"), F.col("id") % 3).alias("token"))
    labels = spark.range(30).select(F.col("id").alias("page"), (F.col("id") % 3).alias("label"))
    model = bayes.MultiClassTokenBayes().fit(labels, tokens, "page")
    # The last page has no token; all classes are equally common, so it gets the smallest.
    rows = spark.range(30, 301).select(F.col("id").alias("page"))
    got = model.transform(rows, tokens).withColumn("task", F.spark_partition_id()).collect()
    assert {r.page: r.label for r in got} == {i: i % 3 for i in range(30, 300)} | {300: 0}
    held = [sum(r.task == task for r in got) for task in {r.task for r in got}]
    assert len(got) == 271 and max(held) <= 40
