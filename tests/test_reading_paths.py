"""Reading steps, page importance and credited visits against reference SQL and plain loops."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators.link_rank import link_importance
from clickwise.plans import reading_paths
from clickwise.session import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_jobs_match_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    views = read_table(spark, root, "page_views")
    assert_same(reading_paths.reading_steps(views), root, reading_paths.READING_STEPS_SQL)
    assert_same(reading_paths.attribute_landing_visits(spark, root), root, reading_paths.ATTRIBUTE_LANDING_VISITS_SQL)


def dense_importance(n, links):
    """Solve the walk's equations directly."""
    walk = np.full((n, n), 1 / n)
    for s in {s for s, _, _ in links}:
        walk[:, s] = 0
        for a, b, times in links:
            if a == s:
                walk[b, s] = times
        walk[:, s] /= walk[:, s].sum()
    return np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))


@pytest.mark.parametrize("n, n_links", [(1, 0), (5, 0), (30, 60), (12, 100)])
def test_importance_solves_the_walk(spark, n, n_links):
    draw = random.Random(n)
    pairs = {(draw.randrange(n), draw.randrange(n)) for _ in range(n_links)}
    links = [(a, b, draw.randint(1, 9)) for a, b in sorted(pairs) if a != b]
    got = link_importance(spark.range(n).toDF("page"), spark.createDataFrame(links, "source long, target long, times long"))
    got = {r.page: r.importance for r in got.collect()}
    assert [got[i] for i in range(n)] == pytest.approx(dense_importance(n, links).tolist(), rel=1e-8)


def test_importance_of_a_ring_and_of_nothing(spark):
    """A ring without a way out converges slowest; all its pages matter equally."""
    ring = spark.createDataFrame([(i, (i + 1) % 4, 1) for i in range(4)], "source long, target long, times long")
    got = link_importance(spark.range(4).toDF("page"), ring).collect()
    assert [r.importance for r in got] == pytest.approx([0.25] * 4)
    assert link_importance(spark.range(0).toDF("page"), ring.limit(0)).count() == 0


def test_page_importance_covers_every_page(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = reading_paths.page_importance(spark, root)
    row = got.agg(F.count(F.lit(1)), F.sum("importance"), F.sum("steps_in") - F.sum("steps_out"), F.sum("steps_in")).first()
    assert row[0] == read_table(spark, root, "page_views").select("document_id").distinct().count()
    assert row[1] == pytest.approx(1) and row[2] == 0 and row[3] > 0


def test_latest_display_of_the_last_day_is_credited(spark):
    day = reading_paths.DAY_MS
    views = [("u", 1, 5), ("u", 1, day + 5), ("u", 1, day + 5), ("u", 1, day + 6), ("v", 1, 9), ("u", 2, 9), ("u", 1, 4 * day)]
    # At time 5: two displays at once, the first with two ads for the page.
    shown = [("u", 1, 5, 8, 30, 0), ("u", 1, 5, 7, 21, 1), ("u", 1, 5, 7, 20, None), ("v", 1, 9, 9, 20, None)]
    got = reading_paths.credit_visits(
        spark.createDataFrame(views, "uuid string, document_id long, timestamp long"),
        spark.createDataFrame(shown, "uuid string, document_id long, timestamp long, display_id long, ad_id long, clicked int"),
    )
    assert [tuple(r) for r in got.collect()] == [("u", 1, day + 5, 7, 21, 1)] * 2
