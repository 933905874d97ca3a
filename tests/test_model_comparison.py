"""The pairwise ranker on unseen displays, and confidence intervals against plain resampling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.models.pairwise import AdScores, PairwiseRanker
from clickwise.operators import bootstrap
from clickwise.plans import benchmarks
from clickwise.session import read_table


def test_pairwise_ranker_orders_unseen_displays(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clicks = read_table(spark, root, "clicks_train")
    got = benchmarks.rank_held_out_pairwise(spark, root).toPandas()
    _, held = benchmarks.holdout_sides(clicks)
    labels = held.select("display_id", "ad_id", "clicked").distinct().toPandas()
    assert len(got) == len(labels[["display_id", "ad_id"]].drop_duplicates()) and np.isfinite(got["score"]).all()
    rows = labels.merge(got, on=["display_id", "ad_id"])
    pairs = rows[rows.clicked == 1].merge(rows[rows.clicked == 0], on="display_id")
    assert np.log1p(np.exp(pairs.score_y - pairs.score_x)).mean() <= 0.75 * math.log(2)
    ranked = got.sort_values(["display_id", "score", "ad_id"], ascending=[True, False, True])
    assert (ranked.groupby("display_id").cumcount() + 1 == ranked["rank"]).all()
    baseline = benchmarks.holdout_benchmark_ctr(spark, root).first()["map12"]
    own = benchmarks.benchmark(clicks, PairwiseRanker(read_table(spark, root, "promoted_content"))).first()["map12"]
    assert own >= baseline - 0.01


def test_pairwise_scores_are_saved_and_odd_rows_ranked(spark, tmp_path):
    ads = spark.createDataFrame([(1, 10, 5, 7), (2, 11, 5, None), (None, 1, 1, 1)], "ad_id long, document_id long, campaign_id long, advertiser_id long")
    rows = [(d, a, c) for d in range(40) for a, c in ((1, 1), (1, 1), (2, 0), (3, None))] + [(99, None, 1)]
    clicks = spark.createDataFrame(rows, "display_id long, ad_id long, clicked int")
    fitted = PairwiseRanker(ads).fit(clicks)
    fitted.save(str(tmp_path / "scores"))
    got = {r.ad_id: r.prediction for r in AdScores.load(spark, str(tmp_path / "scores")).transform(clicks).collect()}
    assert got[1] > got[3] > got[2] and got[None] == got[3]
    assert PairwiseRanker(ads).fit(clicks.limit(0)).transform(clicks).where("isnan(prediction) OR prediction IS NULL").isEmpty()


def auc(score, clicked, times):
    """Pooled AUC of rows that count ``times`` times, pair by pair."""
    better = (score[:, None] > score) + 0.5 * (score[:, None] == score)
    p, n = times * (clicked == 1), times * (clicked == 0)
    return p @ better @ n / (p.sum() * n.sum()) if p.sum() * n.sum() else None


def test_resampled_metrics_equal_weighted_ones(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "ROWS", 7)
    draw = np.random.default_rng(5)
    data = [(int(m), int(k), round(float(s), 1), int(c)) for m, k, s, c in zip(draw.integers(0, 2, 300), draw.integers(-50, 50, 300), draw.random(300), draw.integers(0, 2, 300))]
    rows = spark.createDataFrame(data, "model int, draw_key long, score double, clicked int").repartition(5)
    areas = {(r.model, r.resample): r.value for r in bootstrap.resampled_auc(rows, 6).collect()}
    means = {(r.model, r.resample): r.value for r in bootstrap.resampled_means(rows.withColumnRenamed("score", "value"), 6).collect()}
    for m in (0, 1):
        own = np.array([d[1:] for d in data if d[0] == m])
        times = bootstrap.draws(own[:, 0].astype(np.int64), 6, bootstrap._poisson_table())
        for b in range(6):
            assert areas[m, b] == pytest.approx(auc(own[:, 1], own[:, 2], times[:, b]))
            assert means[m, b] == pytest.approx(own[:, 1] @ times[:, b] / times[:, b].sum())


def test_intervals_agree_with_plain_resampling(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.model, r.metric): r for r in benchmarks.benchmark_confidence(spark, root).collect()}
    assert len(got) == 6 and got["ad", "map12"].gap_low == got["ad", "roc_auc"].gap_high == 0
    want = benchmarks.holdout_map_at_12(spark, root).toPandas()["ap"].to_numpy()
    draw = np.random.default_rng(0)
    means = [draw.choice(want, len(want)).mean() for _ in range(20_000)]
    low, high = np.percentile(means, [2.5, 97.5])
    own = got["ad", "map12"]
    assert own.value == pytest.approx(want.mean())
    assert abs(own.low - low) < (high - low) / 10 and abs(own.high - high) < (high - low) / 10
    assert all(r.low < r.value < r.high for r in got.values())
