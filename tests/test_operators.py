"""Hand-worked cases for ties, nulls and boundaries of the operators."""

import math

import pytest
from pyspark.sql import functions as F

from clickwise.functions.calendar import time_of_day, weekday_name
from clickwise.functions.hashing import seeded_hash
from clickwise.models.bayes import fit_categorical_nb, score_categorical_nb
from clickwise.models.ctr import fit_smoothed_ctr, score_smoothed_ctr
from clickwise.operators.dense import dense_index, prefix_sums
from clickwise.operators.dictionary import (
    apply_dictionary,
    build_dictionary,
    factor_codes_for,
    priority_dictionary,
    shared_dictionary,
)
from clickwise.operators.impute import fill_with
from clickwise.operators.relational import expand_copies
from clickwise.operators.splits import holdout_groups, key_fraction_threshold
from clickwise.operators.topk import mode_value, top_two_columns
from clickwise.sources.scores import attach_scores


def values(spark, xs, name="value", t="string"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} {t}")


def as_dict(df, k="value", v="code"):
    return {r[k]: r[v] for r in df.collect()}


def test_dictionaries(spark):
    a, b = values(spark, ["w", "x", "y"]), values(spark, ["y", "z"])
    assert as_dict(priority_dictionary(a, b)) == {"w": 0, "x": 1, "y": 2, "z": 3}
    a, b = values(spark, ["y", "z"]), values(spark, ["a", "y", None])
    assert as_dict(priority_dictionary(a, b)) == {"y": 0, "z": 1, "a": 2}
    assert as_dict(shared_dictionary(a, b)) == {"a": 0, "y": 1, "z": 2}
    # Byte order: upper case sorts before lower case.
    assert as_dict(build_dictionary(values(spark, ["ab", "AB", "b"]))) == {"AB": 0, "ab": 1, "b": 2}


def test_apply_dictionary_drop_and_keep(spark):
    keys = spark.createDataFrame([("x",), (None,), ("q",)], "k string")
    d = spark.createDataFrame([("x", 0)], "value string, code long")
    assert [r["k"] for r in apply_dictionary(keys, d, "k", "drop").collect()] == [0]
    kept = sorted(apply_dictionary(keys, d, "k", "keep").collect(), key=lambda r: (r["k"] is not None, r["k"]))
    assert [r["k"] for r in kept] == [None, None, 0]


def test_factor_codes_one_based(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id long, v string")
    got = {r["id"]: r["c"] for r in factor_codes_for(df, "v", "c").collect()}
    assert got == {1: 2, 2: 1, 3: None, 4: 2}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_index_independent_of_partitions(spark, parts):
    df = spark.range(0, 1000).select(F.format_string("%05d", (F.col("id") * 7919) % 1000).alias("value"))
    got = dense_index(df.repartition(5), ["value"], "i", num_partitions=parts).collect()
    assert sorted((r["value"], r["i"]) for r in got) == [(f"{n:05d}", n) for n in range(1000)]


def test_prefix_sums(spark):
    df = spark.createDataFrame([(float(x), x % 3) for x in range(50)], "s double, w long")
    got = {r["s"]: r["before"] for r in prefix_sums(df, ["s"], {"before": "w"}, num_partitions=4).collect()}
    expected, acc = {}, 0
    for x in range(50):
        expected[float(x)] = acc
        acc += x % 3
    assert got == expected


def test_top_two_columns(spark):
    tags = spark.createDataFrame(
        [(1, 5, 0.2), (1, 7, 0.9), (1, 6, 0.9), (2, 8, 0.4), (2, 8, 0.1)],
        "document_id long, tag long, confidence_level double",
    )
    got = {r["document_id"]: (r["t1"], r["t2"]) for r in top_two_columns(tags, "tag", "t").collect()}
    assert got == {1: (6, 7), 2: (8, None)}


def test_mode_and_fill(spark):
    df = spark.createDataFrame([(x,) for x in [9, 9, 3, 3, None, None, None]], "v long")
    m = mode_value(df, "v")
    assert m == 3
    assert sorted(r["v"] for r in df.select(fill_with("v", m).alias("v")).collect()) == [3] * 5 + [9, 9]


def test_key_fraction_threshold():
    assert key_fraction_threshold(10, "0.8") == 8
    assert key_fraction_threshold(16874593, "0.8") == 13499674


def test_holdout_groups_counts(spark):
    assert holdout_groups(spark.range(1, 26).withColumnRenamed("id", "display_id")).count() == 2
    assert holdout_groups(spark.range(1, 10).withColumnRenamed("id", "display_id")).count() == 0


def test_holdout_groups_smallest_digests(spark):
    import hashlib

    ids = range(1, 2001)
    want = sorted(ids, key=lambda i: (hashlib.md5(f"0:{i}".encode()).hexdigest(), i))[:200]
    got = holdout_groups(spark.range(1, 2001).withColumnRenamed("id", "display_id"))
    assert sorted(r["display_id"] for r in got.collect()) == sorted(want)


def test_seeded_hash_value(spark):
    assert spark.range(1).select(seeded_hash(0, 42)).first()[0] == 763945923746793365


def test_calendar(spark):
    df = spark.createDataFrame(
        [("2016-06-14 12:59:59",), ("",), (None,), ("0000-00-00 00:00:00",), ("2016-06-14",)], "t string"
    )
    assert [r[0] for r in df.select(weekday_name("t")).collect()] == ["Tuesday", None, None, None, "Tuesday"]
    hours = [0, 6, 7, 12, 13, 17, 18, 22, 23]
    df = spark.createDataFrame([(f"2016-01-01 {h:02d}:00:00",) for h in hours] + [("2016-01-01",), ("2016-01-01 24:00:00",)], "t string")
    assert [r[0] for r in df.select(time_of_day("t")).collect()] == [
        "Night", "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", None, None,
    ]


def _clicks(spark):
    rows = [("A", 1), ("A", 1), ("A", 0), ("B", 1), ("B", 0), ("B", 0), ("C", 0), ("C", 0)]
    return spark.createDataFrame(rows, "ad_id string, clicked int")


def test_smoothed_ctr(spark):
    test = values(spark, ["A", "B", "C", "D"], "ad_id")
    got = as_dict(score_smoothed_ctr(fit_smoothed_ctr(_clicks(spark), 5), test), "ad_id", "prediction")
    assert got == {"A": 0.25, "B": 0.125, "C": 0.0, "D": 0.0}


def test_categorical_nb(spark):
    model, totals = fit_categorical_nb(_clicks(spark))
    test = values(spark, ["A", "B", "C", "D"], "ad_id")
    got = as_dict(score_categorical_nb(model, totals, test), "ad_id", "prediction")
    want = {"A": 6 / 11, "B": 8 / 23, "C": 4 / 19, "D": 3 / 8}
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_benchmark_and_ranking_take_any_model(spark):
    from clickwise.plans.benchmarks import benchmark
    from clickwise.plans.scoring import fit_and_rank

    class SmallestAdFirst:
        def fit(self, rows):
            return self

        def transform(self, rows):
            return rows.withColumn("prediction", -rows["ad_id"].cast("double"))

    rows = [(d, a, int(a == 1)) for d in range(20) for a in (1, 2, 3)]
    clicks = spark.createDataFrame(rows, "display_id long, ad_id long, clicked int")
    assert tuple(benchmark(clicks, SmallestAdFirst()).first()) == (2, 1.0)
    assert {r["ad_id"] for r in fit_and_rank(clicks, clicks, SmallestAdFirst()).collect()} == {"1 2 3"}


def test_attach_scores_count_mismatch(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "display_id long, ad_id long")
    scores = spark.createDataFrame([(0, 0.1), (1, 0.2)], "position long, prediction double")
    with pytest.raises(ValueError):
        attach_scores(rows, ["display_id", "ad_id"], scores)


def test_expand_copies(spark):
    df = spark.createDataFrame([(1, 25), (2, 1), (3, 0)], "k long, c long")
    got = {r["k"]: r["count"] for r in expand_copies(df, "c", chunk=7).groupBy("k").count().collect()}
    assert got == {1: 25, 2: 1}


def test_topic_fill_two_stages(spark):
    from clickwise.plans.documents import topic_fill

    # Made-up pages: A and B (1, 2), C (3, 4), D (5, none), E without topics.
    topics = spark.createDataFrame(
        [(1, 1, 0.9), (1, 2, 0.5), (2, 1, 0.9), (2, 2, 0.5), (3, 3, 0.9), (3, 4, 0.5), (4, 5, 0.9)],
        "document_id long, topic_id long, confidence_level double",
    )
    pages = [1, 2, 3, 3, 3, 3, 3, 4, 5]
    impressions = spark.createDataFrame([(i, 100 + i, p) for i, p in enumerate(pages)], "display_id long, ad_id long, document_id long")
    got = {r["document_id"]: (r["topic_id1"], r["topic_id2"]) for r in topic_fill(impressions, topics).collect()}
    assert got[4] == (5, 2) and got[5] == (3, 4)
