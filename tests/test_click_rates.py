"""Hierarchical click rates and calibration against plain-Python and SQL versions."""

import math
from collections import Counter

import pytest

from clickwise.models.calibration import Calibration, fit_calibration
from clickwise.models.hierarchy import HierarchicalClickRate, fit_strength
from clickwise.plans import click_rates
from tests.oracle import assert_same


def likelihood(groups, k):
    total = 0.0
    for n, c, p in groups:
        if n and 0 < p < 1:
            a, b = k * p, k * (1 - p)
            total += math.lgamma(c + a) - math.lgamma(a) + math.lgamma(n - c + b) - math.lgamma(b) - math.lgamma(n + k) + math.lgamma(k)
    return total


def likeliest(groups):
    """Every strength in fine steps, then finer ones around the best."""
    low, high = math.log(0.1), math.log(10_000)
    for _ in range(4):
        tried = [low + (high - low) * i / 400 for i in range(401)]
        best = max(tried, key=lambda x: likelihood(groups, math.exp(x)))
        step = (high - low) / 400
        low, high = max(low, best - step), min(high, best + step)
    return math.exp(best)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_hierarchical_rates_against_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    clicks = spark.read.parquet(f"{root}/clicks_train.parquet").collect()
    ads = {r.ad_id: (r.advertiser_id, r.campaign_id) for r in spark.read.parquet(f"{root}/promoted_content.parquet").collect()}
    n, c = Counter(), Counter()
    for r in clicks:
        if r.clicked in (0, 1):
            n[r.ad_id] += 1
            c[r.ad_id] += r.clicked
    overall = sum(c.values()) / sum(n.values())
    rate = {(): overall}
    for level in (1, 2):
        counted = {g[:level]: [0, 0] for g in ads.values()}
        for ad, g in ads.items():
            counted[g[:level]][0] += n[ad]
            counted[g[:level]][1] += c[ad]
        k = likeliest([(*v, rate[g[:-1]]) for g, v in counted.items()])
        rate |= {g: (v[1] + k * rate[g[:-1]]) / (v[0] + k) for g, v in counted.items()}
    every = {r.ad_id for r in clicks} | set(ads) | {r.ad_id for r in spark.read.parquet(f"{root}/clicks_test.parquet").collect()}
    parent = {a: rate[ads[a]] if a in ads else overall for a in every}
    k = likeliest([(n[a], c[a], parent[a]) for a in every])
    got = click_rates.hierarchical_click_rates(spark, root).collect()
    assert len(got) == len(every)
    for r in got:
        assert (r.impressions, r.clicks) == (n[r.ad_id], c[r.ad_id])
        assert r.rate == pytest.approx((c[r.ad_id] + k * parent[r.ad_id]) / (n[r.ad_id] + k), rel=1e-3)


def test_strength_of_equal_and_of_scattered_rates(spark):
    def strength(groups):
        return fit_strength(spark.createDataFrame(groups, "impressions long, clicks long, parent double"))

    assert strength([(1000, 100, 0.1)] * 50) == pytest.approx(10_000, rel=1e-3)
    assert strength([(1000, 0, 0.5), (1000, 1000, 0.5)] * 5) == pytest.approx(0.1, rel=1e-3)


def test_model_without_labelled_rows(spark):
    ads = spark.createDataFrame([(1, 1, 1)], "ad_id long, advertiser_id long, campaign_id long")
    rows = spark.createDataFrame([(1, 1, None)], "display_id long, ad_id long, clicked int")
    assert HierarchicalClickRate(ads).fit(rows).transform(rows).first().prediction is None


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_calibration_matches_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(click_rates.calibrated_click_probabilities(spark, root), root, click_rates.CALIBRATED_CLICK_PROBABILITIES_SQL)


def test_calibration_steps_are_saved_and_applied(spark, tmp_path):
    rows = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (None, 1), (0.9, None)]
    fitted = fit_calibration(spark.createDataFrame(rows, "prediction double, clicked int"))
    fitted.save(str(tmp_path / "steps"))
    asked = spark.createDataFrame([(0.0,), (0.1,), (0.25,), (0.3,), (0.4,), (7.0,), (None,)], "prediction double")
    for steps in (fitted, Calibration.load(spark, str(tmp_path / "steps"))):
        got = {r.prediction: r.probability for r in steps.apply(asked).collect()}
        assert got == {0.0: 0.0, 0.1: 0.0, 0.25: 0.5, 0.3: 0.5, 0.4: 1.0, 7.0: 1.0, None: None}
    none = fit_calibration(spark.createDataFrame([], "prediction double, clicked int"))
    assert {r.probability for r in none.apply(asked).collect()} == {None}
