"""Profiles kept from a stream equal those computed from all views at once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from clickwise.session import path_exists, read_table
from clickwise.streaming.interest_profiles import (
    HALF_LIFE_MS,
    USER_INTEREST_PROFILES_SQL,
    read_interest_profiles,
    run_interest_profiles,
)
from tests.oracle import duck

VIEWS = "uuid string, document_id long, timestamp long"
TOPICS = "document_id long, topic_id long, confidence_level double"


def take_in(spark, waves, topics, **options):
    base = tempfile.mkdtemp(prefix="profiles-")
    for wave in [*waves, None]:  # the last run starts with nothing new
        if wave is not None:
            wave.coalesce(1).write.mode("append").parquet(f"{base}/src")
        run_interest_profiles(spark, f"{base}/src", waves[0].schema, topics, f"{base}/ckpt", f"{base}/state", **options)
    return f"{base}/state"


def test_profiles_match_all_views_at_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    views = read_table(spark, root, "page_views")
    part = F.pmod(F.xxhash64("uuid", "timestamp"), F.lit(3))
    state = take_in(spark, [views.where(part == i) for i in range(3)], read_table(spark, root, "documents_topics"), batches_per_merge=2)
    got = {(r.uuid, r.topic_id): r.interest for r in read_interest_profiles(spark, state).collect()}
    want = {(r.uuid, r.topic_id): r.interest for r in duck(root, USER_INTEREST_PROFILES_SQL).itertuples()}
    assert len(got) > 100 and all(want[k] == pytest.approx(v, rel=0.01) for k, v in got.items())
    assert not {k for k, v in want.items() if v >= 0.0505} - got.keys()


def test_interest_fades_and_forgotten_users_leave(spark):
    day = HALF_LIFE_MS
    topics = spark.createDataFrame([(1, 7, 0.8), (1, 7, 0.8), (2, 8, 0.5)], TOPICS)
    waves = [
        [("old", 1, 0), ("old", 2, 0)],
        [("new", 1, 39 * day), ("new", 3, 40 * day)],  # page 3 has no topic but moves time on
        [("new", 1, 40 * day), ("late", 2, 39 * day)],
    ]
    state = take_in(spark, [spark.createDataFrame(w, VIEWS) for w in waves], topics, batches_per_merge=1)
    got = {(r.uuid, r.topic_id): r.interest for r in read_interest_profiles(spark, state).collect()}
    assert got == pytest.approx({("new", 7): 1.2, ("late", 8): 0.25})
    assert path_exists(spark, f"{state}/profiles/upto=1/_SUCCESS")
    kept = spark.read.parquet(f"{state}/profiles/upto=1").where("topic_id IS NOT NULL")
    assert {r.uuid for r in kept.collect()} == {"new"}


def test_a_user_is_kept_as_one_row(spark):
    topics = spark.createDataFrame([(1, 7, 0.8), (1, 8, 0.4), (2, 8, 0.5), (2, 9, 0.2)], TOPICS)
    waves = [[("a", 1, 0), ("b", 2, 0)], [("a", 2, HALF_LIFE_MS), (None, 1, HALF_LIFE_MS)]]
    state = take_in(spark, [spark.createDataFrame(w, VIEWS) for w in waves], topics, batches_per_merge=2)
    kept = spark.read.parquet(f"{state}/profiles/upto=1").where("uuid IS NOT NULL").collect()
    assert sorted((r.uuid, sorted(r.topic_id)) for r in kept) == [("a", [7, 8, 9]), ("b", [8, 9])]
    got = {(r.uuid, r.topic_id): r.interest for r in read_interest_profiles(spark, state).collect()}
    want = {("a", 7): 0.4, ("a", 8): 0.7, ("a", 9): 0.2, ("b", 8): 0.25, ("b", 9): 0.1}
    assert got == pytest.approx(want)
