"""Physical plans stay on the JVM and read only the columns they need."""

import math

import pytest
from pyspark.sql import functions as F

from clickwise.models.bayes import score_token_nb
from clickwise.plans import documents, quality, stats
from clickwise.session import dealt_by

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, data_dir):
    plan = stats.ctr_by_country(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "struct<display_id:bigint,clicked:int>" in plan
    assert "uuid" not in plan


def test_top_k_uses_group_limit(spark, data_dir):
    plan = _plan(documents.top_category(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


TINY_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    # Small tables would otherwise end up in one task, whose output can't be split.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def tiny_skew(spark):
    before = {k: spark.conf.get(k, None) for k in TINY_SKEW}
    for k, v in TINY_SKEW.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_validation_splits_hot_ads(spark, tiny_skew):
    """Half of all rows show one ad; looking up whether it is known runs in several tasks."""
    ad = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 997)
    clicks = spark.range(0, 60_000, 1, 8).select("id", ad.alias("ad_id"), (F.col("id") % 6 == 1).cast("int").alias("clicked"))
    clicks = clicks.withColumnRenamed("id", "display_id")
    result = quality.flag_distinct_rows(clicks, clicks.where("display_id > 9"), clicks.where("ad_id > 1"))
    rows = result.collect()
    assert sum(r.unknown_ad for r in rows) == sum(i % 2 == 0 or i % 997 < 2 for i in range(60_000))
    assert sum(r.unknown_display for r in rows) == 10
    assert "skew=true" in _plan(result)


def test_repeated_joins_leave_a_dealt_table_in_place(spark):
    shown = spark.range(100).withColumnRenamed("id", "display_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with dealt_by(shown.withColumn("page", F.lit(1)), "display_id", "dealt") as table:
            joined = shown.join(table, "display_id")
            assert _plan(joined).count("Exchange hashpartitioning") == 1
            assert joined.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("dealt")]


def test_token_bags_stay_out_of_the_joins(spark):
    known = spark.createDataFrame([("a", -1.0, -2.0), ("b", -3.0, -1.0)], "token string, ll0 double, ll1 double")
    rows = spark.createDataFrame([(1, ["a", "b"]), (1, ["a", "b"]), (2, ["a", "new"]), (3, [])], "ad_id long, tokens array<string>")
    scored = score_token_nb(known, {0: 0.0, 1: 0.0}, rows).select("ad_id", "prediction", "predicted")
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert not any("tokens" in line for line in plan.splitlines() if "Join" in line or "Aggregate" in line)
    got = sorted(map(tuple, scored.collect()))
    odds = [1, 1, -1, 0]
    assert [g[0] for g in got] == [1, 1, 2, 3]
    assert [g[1] for g in got] == pytest.approx([1 / (1 + math.exp(-x)) for x in odds])
    assert [g[2] for g in got] == [1, 1, 0, 0]
