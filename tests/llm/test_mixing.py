import pytest
from pyspark.sql import functions as F

from clickwise.llm import mixing


def test_shares_follow_weights_up_to_the_limit():
    assert mixing.share_out([100, 100, 100], [5, 2, 1], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.share_out([0, 10], [5, 2], 15, 2) == [0.0, 15.0]
    assert mixing.share_out([], [], 0, 2) == []


def test_every_source_comes_near_its_target(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        (F.col("id") * 7919 % 1000).alias("size"),
        F.lit("clash").alias("copies"),
    )
    mixed, size, source_size, target, copies = mixing.mix_sources(docs, F.col("size"), ["doc_id"])
    again, *_, copies2 = mixing.mix_sources(docs.repartition(5), F.col("size"), ["doc_id"])
    sums = mixed.groupBy("source").agg(F.sum(size), F.sum(F.col(copies) * F.col(size)), F.first(source_size), F.first(target), F.max(copies)).collect()
    assert len(sums) == 9
    for _, words, taken, source_words, wanted, most in sums:
        assert words == source_words and most <= 2 and abs(taken - wanted) <= 1000
    assert sum(r[4] for r in sums) == pytest.approx(1.5 * sum(r[1] for r in sums))
    assert sorted(mixed.select("doc_id", copies).collect()) == sorted(again.select("doc_id", copies2).collect())


def test_taken_rows_repeat_and_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x y"), (2, "a", None), (3, None, "z"), (3, None, "z")], "doc_id long, source string, text string")
    size = F.coalesce(F.size(F.split("text", " ")), F.lit(0))
    out = mixing.take_mix(docs, size, ["doc_id"], factor=2)
    assert out.columns == docs.columns and out.where("source is null").count() == 4
    assert mixing.take_mix(docs.limit(0), size, ["doc_id"]).count() == 0
