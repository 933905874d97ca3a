"""Restart safety of the incremental jobs on small made-up logs.

Rows are written to a source folder in waves; each job is started, runs to
the end of what is there and stops, once per wave, with the same checkpoint.
"""

import tempfile

from pyspark.sql import functions as F

from clickwise.streaming.ad_ctr import read_ad_ctr, run_ad_ctr
from clickwise.streaming.document_views import read_document_views, run_document_views
from clickwise.streaming.impression_context import read_impression_context, run_impression_context
from clickwise.streaming.ingest import read_ingested, run_ingest
from clickwise.streaming.upsert import merge_batch, read_counters

CLICKS = "display_id long, ad_id long, clicked int"


def _dirs(*names):
    base = tempfile.mkdtemp(prefix="incremental-")
    return [f"{base}/{n}" for n in names]


def _waves(spark):
    # Made-up click rows: repeats, a null label and a hot ad across waves.
    first = [(1, 10, 1), (1, 11, 0), (1, 11, 0), (2, 10, 0), (2, 12, None)]
    second = [(3, 10, 1), (3, 13, 0), (4, 10, 0), (4, 11, 1)]
    return [spark.createDataFrame(w, CLICKS) for w in (first, second)]


def test_ad_ctr_resumes_without_double_counting(spark):
    src, ckpt, sink = _dirs("src", "ckpt", "sink")
    waves = _waves(spark)
    for w in waves:
        w.write.mode("append").parquet(src)
        run_ad_ctr(spark, src, waves[0].schema, ckpt, sink)
    run_ad_ctr(spark, src, waves[0].schema, ckpt, sink)  # a restart with nothing new
    got = {r["ad_id"]: (r["impressions"], r["clicks"]) for r in read_ad_ctr(spark, sink).collect()}
    assert got == {10: (4, 2), 11: (3, 1), 12: (1, 0), 13: (1, 0)}


def test_impression_context_exactly_once(spark):
    src, ckpt, sink = _dirs("src", "ckpt", "sink")
    displays = spark.createDataFrame(
        [(1, "u1", 5, 100, 1, "US"), (2, "u2", 6, 200, 2, None), (3, "u3", 5, 300, None, "GB")],
        "display_id long, uuid string, document_id long, timestamp long, platform int, geo_location string",
    )
    waves = _waves(spark)
    for w in waves:
        w.write.mode("append").parquet(src)
        run_impression_context(spark, src, waves[0].schema, displays, ckpt, sink)
    run_impression_context(spark, src, waves[0].schema, displays, ckpt, sink)
    got = read_impression_context(spark, sink)
    assert got.count() == 7  # display 4 is unknown
    assert got.where(F.col("display_id") == 1).count() == 3


def test_document_views_count_late_rows(spark):
    src, ckpt, state = _dirs("src", "ckpt", "state")
    schema = "uuid string, document_id long, timestamp long"
    hour = 3_600_000
    first = spark.createDataFrame([("a", 1, 5 * hour), ("b", 1, 5 * hour + 1), ("a", 1, 5 * hour + 2)], schema)
    late = spark.createDataFrame([("c", 1, 5 * hour + 3), ("a", 2, 0)], schema)
    for w in (first, late):
        w.write.mode("append").parquet(src)
        run_document_views(spark, src, first.schema, ckpt, state)
    got = {(r["document_id"], r["hour"]): (r["views"], r["users"]) for r in read_document_views(spark, state).collect()}
    assert got == {(1, 5): (4, 3), (2, 0): (1, 1)}


def test_ingest_takes_only_new_files(spark):
    src, ckpt, table = _dirs("src", "ckpt", "table")
    for w in _waves(spark):
        w.write.mode("append").option("header", True).option("nullValue", "\\N").csv(src)
        run_ingest(spark, src, ckpt, table)
    run_ingest(spark, src, ckpt, table)
    got = read_ingested(spark, table)
    assert got.count() == 9 and got.where(F.col("clicked").isNull()).count() == 1


def test_counter_merge_is_idempotent(spark):
    (table,) = _dirs("counters")
    rows = "ad_id long, clicked int"
    day3 = spark.createDataFrame([(10, 1), (10, 0), (11, 0)], rows)
    day1 = spark.createDataFrame([(10, 0), (12, 1)], rows)
    assert merge_batch(spark, table, 3, day3)
    assert merge_batch(spark, table, 1, day1)
    assert not merge_batch(spark, table, 3, day3)
    got = {r["ad_id"]: tuple(r)[1:] for r in read_counters(spark, table).collect()}
    assert got == {10: (3, 1, 1, 3), 11: (1, 0, 3, 3), 12: (1, 1, 1, 1)}
