"""Queries without reference SQL, checked against brute-force answers."""

import math

from pyspark.sql import functions as F

from clickwise.plans import documents, stats
from clickwise.session import read_table


def test_approx_distinct_users_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {
        r["document_id"]: r["n"]
        for r in read_table(spark, root, "page_views").groupBy("document_id").agg(F.count_distinct("uuid").alias("n")).collect()
    }
    approx = {r["document_id"]: r["users_approx"] for r in stats.approx_distinct_users_per_document(spark, root).collect()}
    assert set(approx) == set(exact)
    for doc, n in exact.items():
        if n <= 100:
            assert approx[doc] == n
        else:
            assert abs(approx[doc] - n) <= math.ceil(0.05 * n)


def test_approx_heavy_documents_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    views = read_table(spark, root, "page_views")
    total = views.count()
    counts = {r["document_id"]: r["count"] for r in views.groupBy("document_id").count().collect()}
    got = {r["document_id"]: r["views_approx"] for r in stats.approx_heavy_documents(spark, root).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[d] >= 0.005 * total for d in got)
    assert all(abs(v - counts[d]) <= 0.001 * total for d, v in got.items())


def test_wide_table_agrees_with_imputations(spark, data_dir):
    root = f"{data_dir}/odd"
    wide = documents.wide_feature_table(spark, root).cache()
    keys = ["display_id", "ad_id"]
    for job, cols in (
        (documents.impute_category_mode, ["category_id"]),
        (documents.impute_topics_two_stage, ["topic_id1", "topic_id2"]),
        (documents.impute_entities_top_ten, ["entity_id1", "entity_id2"]),
    ):
        a = sorted(tuple(r) for r in wide.select(*keys, *cols).collect())
        b = sorted(tuple(r) for r in job(spark, root).select(*keys, *cols).collect())
        assert a == b
    assert wide.count() == wide.select("uuid").where(F.col("uuid") >= 1).count()
    assert len(wide.columns) == 20
