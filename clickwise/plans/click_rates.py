"""Click rates and probabilities per ad and impression that hold beyond the training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.models.calibration import Calibration, fit_calibration
from clickwise.models.ctr import SmoothedClickRate
from clickwise.models.hierarchy import HierarchicalClickRate
from clickwise.plans.benchmarks import BENCHMARK_REG, CTR_SCORED_CTES, HOLDOUT_CTES, holdout_sides
from clickwise.session import fresh_dir, materialize, read_table


def hierarchical_click_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every known ad's impressions, clicks and rate; rare ads lean on their campaign and advertiser."""
    clicks = read_table(spark, root, "clicks_train")
    fitted = HierarchicalClickRate(read_table(spark, root, "promoted_content")).fit(clicks)
    # Ads without a labelled impression or an entry of their own get the rate of all.
    seen = clicks.select("ad_id").union(read_table(spark, root, "clicks_test").select("ad_id")).distinct()
    rates = fitted.table.join(seen, "ad_id", "full")
    return rates.select(
        "ad_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("impressions", "clicks")],
        F.coalesce("score", F.lit(fitted.overall).cast("double")).alias("rate"),
    )


def calibrate(clicks: DataFrame, model) -> tuple[Calibration, object]:
    """Fit ``model`` on nine tenths of the displays, and the probability of its scores on the rest."""
    fit, held = holdout_sides(clicks)
    fitted = model.fit(fit)
    return fit_calibration(materialize(fitted.transform(held), fresh_dir(clicks.sparkSession, "calibration-rows"))), fitted


def calibrated_click_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score and click probability of every test impression."""
    calibration, fitted = calibrate(read_table(spark, root, "clicks_train"), SmoothedClickRate(BENCHMARK_REG))
    scored = fitted.transform(read_table(spark, root, "clicks_test")).withColumnRenamed("prediction", "score")
    return calibration.apply(scored, "score").select("display_id", "ad_id", "score", "probability")


# The pooled rate of a score is the greatest, over ranges that start at or below it,
# of the least mean over ranges from there that reach it.
CALIBRATED_CLICK_PROBABILITIES_SQL = (
    "WITH" + HOLDOUT_CTES + "," + CTR_SCORED_CTES + """,
per_score AS (
  SELECT COALESCE(m.score, 0.0) AS score, COUNT(*) AS n, SUM(h.clicked) AS c
  FROM held_rows h LEFT JOIN model m USING (ad_id) WHERE h.clicked IN (0, 1) GROUP BY 1),
running AS (
  SELECT score, ROW_NUMBER() OVER w AS i, n, c, SUM(n) OVER w AS upto_n, SUM(c) OVER w AS upto_c
  FROM per_score WINDOW w AS (ORDER BY score)),
spans AS (
  SELECT a.i, b.i AS j, (b.upto_c - a.upto_c + a.c) / (b.upto_n - a.upto_n + a.n) AS mean
  FROM running a JOIN running b ON a.i <= b.i),
least AS (SELECT i, j, MIN(mean) OVER (PARTITION BY i ORDER BY j DESC) AS low FROM spans),
steps AS (SELECT r.score, MAX(l.low) AS f FROM least l JOIN running r ON r.i = l.j GROUP BY r.score),
asked AS (SELECT t.display_id, t.ad_id, COALESCE(m.score, 0.0) AS score FROM clicks_test t LEFT JOIN model m USING (ad_id))
SELECT a.display_id, a.ad_id, a.score, COALESCE(s.f, (SELECT MIN(f) FROM steps)) AS probability
FROM asked a ASOF LEFT JOIN steps s ON a.score >= s.score"""
)
