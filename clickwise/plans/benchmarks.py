"""The one-tenth display holdout benchmark and its metrics.

A seeded tenth of the training displays is held out whole; a scorer is fit
on the rest; each held-out display's ads are ranked by score and the ranking
is measured with MAP@12 (and pooled ROC AUC).  Shuffles: one on ``display_id``
to find distinct displays, one on ``ad_id`` to fit per-ad counts, one on
``display_id`` to rank and score each held-out display.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.models.bayes import CategoricalNaiveBayes
from clickwise.models.ctr import GroupClickRate, SmoothedClickRate
from clickwise.models.pairwise import PairwiseRanker
from clickwise.models.random import RandomScorer
from clickwise.operators.bootstrap import resampled_auc, resampled_means
from clickwise.operators.metrics import average_precision, mean_average_precision, roc_auc
from clickwise.operators.splits import label_group_holdout
from clickwise.plans.scoring import fit_and_rank
from clickwise.session import fresh_dir, materialize, read_table
from clickwise.sources.exports import write_ranking_csv

HOLDOUT_SEED = 0
BENCHMARK_REG = 5.0
MAP_K = 12


def holdout_sides(clicks: DataFrame, seed: int = HOLDOUT_SEED) -> tuple[DataFrame, DataFrame]:
    """(fit rows, held-out rows) of the click log, split by whole display."""
    labelled = label_group_holdout(clicks, "display_id", seed)
    fit = labelled.where(F.col("split") == "fit").drop("split")
    held = labelled.where(F.col("split") == "holdout").drop("split")
    return fit, held


def holdout_scores(clicks: DataFrame, model) -> DataFrame:
    """Held-out rows scored by ``model`` after fitting it on the other displays.

    ``model`` is any object whose ``fit(rows)`` returns an object whose
    ``transform(rows)`` adds a ``prediction`` column.
    """
    fit, held = holdout_sides(clicks)
    return model.fit(fit).transform(held)


def benchmark(clicks: DataFrame, model) -> DataFrame:
    """One row ``held_out_displays, map12``: how well ``model`` ranks displays it hasn't seen."""
    return mean_average_precision(
        holdout_scores(clicks, model), MAP_K, groups_col="held_out_displays", metric_col="map12"
    )


def holdout_benchmark_ctr(spark: SparkSession, root: str) -> DataFrame:
    """MAP@12 of smoothed click rates (reg 5) on the seeded tenth of displays."""
    return benchmark(read_table(spark, root, "clicks_train"), SmoothedClickRate(BENCHMARK_REG))


def holdout_benchmark_nb(spark: SparkSession, root: str) -> DataFrame:
    """MAP@12 of the one-hot ad naive Bayes model on the same holdout."""
    return benchmark(read_table(spark, root, "clicks_train"), CategoricalNaiveBayes())


def holdout_benchmark_random(spark: SparkSession, root: str) -> DataFrame:
    """Chance-level MAP@12: held-out rows ranked by seeded random scores."""
    return benchmark(read_table(spark, root, "clicks_train"), RandomScorer(seed=0))


def holdout_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Pooled ROC AUC of the benchmark's smoothed click-rate scores."""
    return roc_auc(holdout_scores(read_table(spark, root, "clicks_train"), SmoothedClickRate(BENCHMARK_REG)))


def holdout_map_at_12(spark: SparkSession, root: str) -> DataFrame:
    """Per held-out display: average precision at 12 and the first click's rank."""
    clicks = read_table(spark, root, "clicks_train")
    return average_precision(holdout_scores(clicks, SmoothedClickRate(BENCHMARK_REG)), MAP_K)


def compare_models(clicks: DataFrame, models: dict) -> DataFrame:
    """One row ``model, map12, roc_auc`` for each named model, on the same held-out displays."""
    spark = clicks.sparkSession
    rows = []
    for name, model in models.items():
        scored = materialize(holdout_scores(clicks, model), fresh_dir(spark, "holdout-scores"))
        area = roc_auc(scored).select("roc_auc").scalar()
        rows.append(mean_average_precision(scored, MAP_K).select(F.lit(name).alias("model"), "map12", area.alias("roc_auc")))
    return materialize(reduce(DataFrame.union, rows), fresh_dir(spark, "model-comparison"))


def rank_with_best_to(clicks: DataFrame, test: DataFrame, models: dict, out_path: str) -> DataFrame:
    """Compare ``models``, refit the best on all of ``clicks`` and write its ranking of ``test``.

    The best has the highest MAP@12; of equal ones, the first given.  Returns the comparison.
    """
    compared = compare_models(clicks, models)
    quality = {r["model"]: r["map12"] or 0.0 for r in compared.collect()}
    best = max(models, key=quality.get)
    write_ranking_csv(fit_and_rank(clicks, test, models[best]), out_path)
    return compared


def click_rate_models(ads: DataFrame) -> dict:
    """Click rates per ad, campaign and advertiser, by name."""
    return {
        "ad": SmoothedClickRate(BENCHMARK_REG),
        "campaign": GroupClickRate(ads, "campaign_id", BENCHMARK_REG),
        "advertiser": GroupClickRate(ads, "advertiser_id", BENCHMARK_REG),
    }


def benchmark_click_rates(spark: SparkSession, root: str) -> DataFrame:
    """Compare click rates per ad, campaign and advertiser, and rank the test ads with the best."""
    models = click_rate_models(read_table(spark, root, "promoted_content"))
    clicks, test = read_table(spark, root, "clicks_train"), read_table(spark, root, "clicks_test")
    return rank_with_best_to(clicks, test, models, fresh_dir(spark, "best-ranking"))


def compare_with_confidence(clicks: DataFrame, models: dict, resamples: int = 2000, seed: int = 0) -> DataFrame:
    """MAP@12 and ROC AUC of each model with 95 percent confidence intervals.

    Columns ``model, metric, value, low, high, gap_low, gap_high``; the gaps are to the first
    model of ``models`` on the same resamples of held-out displays.  Resamples on which a
    metric is undefined don't count for it, and an undefined value has no bounds.
    """
    spark = clicks.sparkSession
    key = F.xxhash64("display_id", F.lit(seed)).alias("draw_key")
    values, precision, rows = [], [], []
    for i, model in enumerate(models.values()):
        scored = materialize(holdout_scores(clicks, model), fresh_dir(spark, "holdout-scores"))
        own = materialize(average_precision(scored, MAP_K).select(F.lit(i).alias("model"), key, F.col("ap").alias("value")), fresh_dir(spark, "holdout-precision"))
        precision.append(own)
        labelled = scored.where(F.col("clicked").isin(0, 1) & F.col("prediction").isNotNull())
        rows.append(labelled.select(F.lit(i).alias("model"), F.col("prediction").alias("score"), key, "clicked"))
        values.append(own.agg(F.avg("value").alias("value")).select(F.lit(i).alias("model"), F.lit("map12").alias("metric"), "value"))
        values.append(roc_auc(scored).select(F.lit(i).alias("model"), F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value")))
    resampled = resampled_means(reduce(DataFrame.union, precision), resamples).withColumn("metric", F.lit("map12"))
    resampled = resampled.unionByName(resampled_auc(reduce(DataFrame.union, rows), resamples).withColumn("metric", F.lit("roc_auc")))
    resampled = materialize(resampled, fresh_dir(spark, "resampled-metrics"))
    first = resampled.where("model = 0").select("metric", "resample", F.col("value").alias("base"))
    ends = F.array(F.lit(0.025), F.lit(0.975))
    bounds = resampled.join(first, ["metric", "resample"]).groupBy("model", "metric").agg(
        F.percentile("value", ends).alias("own"), F.percentile(F.col("value") - F.col("base"), ends).alias("gap")
    )
    names = F.element_at(F.array(*map(F.lit, models)), F.col("model") + 1)
    defined = F.col("value").isNotNull()
    ranges = {"low": F.col("own")[0], "high": F.col("own")[1], "gap_low": F.col("gap")[0], "gap_high": F.col("gap")[1]}
    return reduce(DataFrame.union, values).join(bounds, ["model", "metric"], "left").select(
        names.alias("model"), "metric", "value", *[F.when(defined, c).alias(n) for n, c in ranges.items()]
    )


def benchmark_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Whether click rates per campaign or advertiser truly differ from those per ad."""
    models = click_rate_models(read_table(spark, root, "promoted_content"))
    return compare_with_confidence(read_table(spark, root, "clicks_train"), models)


def rank_held_out_pairwise(spark: SparkSession, root: str) -> DataFrame:
    """Order the ads of held-out displays by a ranker that learned from pairs in the other displays."""
    clicks = read_table(spark, root, "clicks_train")
    scored = holdout_scores(clicks, PairwiseRanker(read_table(spark, root, "promoted_content")))
    shown = scored.select("display_id", "ad_id", F.col("prediction").alias("score")).distinct()
    order = Window.partitionBy("display_id").orderBy(F.desc("score"), "ad_id")
    return shown.withColumn("rank", F.row_number().over(order))


# Reference SQL (DuckDB) for the holdout benchmarks.  The shared prefix
# defines the held-out displays, the fitting rows and per-display relevance.
HOLDOUT_CTES = """
displays_seen AS (SELECT DISTINCT display_id FROM clicks_train),
holdout AS (
  SELECT display_id FROM (
    SELECT display_id,
           ROW_NUMBER() OVER (ORDER BY md5('0:' || CAST(display_id AS VARCHAR)), display_id) AS r
    FROM displays_seen)
  WHERE r <= (SELECT COUNT(*) // 10 FROM displays_seen)),
fit_rows AS (SELECT * FROM clicks_train WHERE display_id NOT IN (SELECT display_id FROM holdout)),
held_rows AS (SELECT * FROM clicks_train WHERE display_id IN (SELECT display_id FROM holdout)),
held_items AS (
  SELECT display_id, ad_id, MAX(CASE WHEN clicked = 1 THEN 1 ELSE 0 END) AS rel
  FROM held_rows GROUP BY display_id, ad_id)
"""

AP_CTES = """
ranked AS (
  SELECT display_id, ad_id, rel,
         ROW_NUMBER() OVER (PARTITION BY display_id ORDER BY score DESC, ad_id) AS rk
  FROM scored_items),
hits AS (
  SELECT *, SUM(rel) OVER (PARTITION BY display_id ORDER BY rk ROWS UNBOUNDED PRECEDING) AS h
  FROM ranked),
ap AS (
  SELECT display_id,
         CASE WHEN SUM(rel) > 0
              THEN SUM(CASE WHEN rel = 1 AND rk <= 12 THEN h / rk ELSE 0 END) / LEAST(SUM(rel), 12)
              ELSE 0 END AS ap,
         CAST(MIN(CASE WHEN rel = 1 THEN rk END) AS INTEGER) AS first_click_rank
  FROM hits GROUP BY display_id)
"""

CTR_SCORED_CTES = """
model AS (
  SELECT ad_id, CAST(COUNT(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) + 5.0) AS score
  FROM fit_rows GROUP BY ad_id),
scored_items AS (
  SELECT h.display_id, h.ad_id, h.rel, COALESCE(m.score, 0.0) AS score
  FROM held_items h LEFT JOIN model m USING (ad_id))
"""

HOLDOUT_BENCHMARK_CTR_SQL = (
    "WITH" + HOLDOUT_CTES + "," + CTR_SCORED_CTES + "," + AP_CTES
    + "SELECT CAST(COUNT(*) AS BIGINT) AS held_out_displays, AVG(ap) AS map12 FROM ap"
)

MAP_AT_12_SQL = (
    "WITH" + HOLDOUT_CTES + "," + CTR_SCORED_CTES + "," + AP_CTES
    + "SELECT display_id, ap, first_click_rank FROM ap"
)

HOLDOUT_BENCHMARK_NB_SQL = (
    "WITH" + HOLDOUT_CTES + """,
labelled AS (SELECT * FROM fit_rows WHERE clicked IN (0, 1)),
totals AS (
  SELECT CAST(COUNT(*) AS DOUBLE) AS n,
         CAST(COUNT(*) FILTER (WHERE clicked = 0) AS DOUBLE) AS n0,
         CAST(COUNT(*) FILTER (WHERE clicked = 1) AS DOUBLE) AS n1,
         CAST(COUNT(DISTINCT ad_id) AS DOUBLE) AS v
  FROM labelled),
per_ad AS (
  SELECT ad_id, COUNT(*) FILTER (WHERE clicked = 0) AS n0a, COUNT(*) FILTER (WHERE clicked = 1) AS n1a
  FROM labelled GROUP BY ad_id),
model AS (
  SELECT ad_id,
         (t.n1 / t.n) * (n1a + 1.0) / (t.n1 + t.v)
         / ((t.n0 / t.n) * (n0a + 1.0) / (t.n0 + t.v) + (t.n1 / t.n) * (n1a + 1.0) / (t.n1 + t.v)) AS score
  FROM per_ad, totals t),
scored_items AS (
  SELECT h.display_id, h.ad_id, h.rel, COALESCE(m.score, (SELECT n1 / n FROM totals)) AS score
  FROM held_items h LEFT JOIN model m USING (ad_id)),"""
    + AP_CTES
    + "SELECT CAST(COUNT(*) AS BIGINT) AS held_out_displays, AVG(ap) AS map12 FROM ap"
)

HOLDOUT_BENCHMARK_RANDOM_SQL = (
    "WITH" + HOLDOUT_CTES + """,
scored_items AS (
  SELECT display_id, ad_id, rel,
         CAST(('0x' || substr(md5('0:' || CAST(display_id AS VARCHAR) || ':' || CAST(ad_id AS VARCHAR)), 1, 15))
              AS BIGINT) / POWER(2.0, 60) AS score
  FROM held_items),"""
    + AP_CTES
    + "SELECT CAST(COUNT(*) AS BIGINT) AS held_out_displays, AVG(ap) AS map12 FROM ap"
)

ROC_AUC_SQL = (
    "WITH" + HOLDOUT_CTES + "," + CTR_SCORED_CTES + """,
rows_scored AS (
  SELECT r.clicked, COALESCE(m.score, 0.0) AS score
  FROM held_rows r LEFT JOIN model m USING (ad_id) WHERE r.clicked IN (0, 1)),
per_score AS (
  SELECT score, COUNT(*) FILTER (WHERE clicked = 1) AS pos, COUNT(*) FILTER (WHERE clicked = 0) AS neg
  FROM rows_scored GROUP BY score),
cum AS (
  SELECT *, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score),
tot AS (SELECT SUM(pos * (below + neg / 2.0)) AS wins, SUM(pos) AS p, SUM(neg) AS n FROM cum)
SELECT CASE WHEN p > 0 AND n > 0 THEN CAST(wins AS DOUBLE) / (CAST(p AS DOUBLE) * CAST(n AS DOUBLE)) END AS roc_auc,
       CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives
FROM tot"""
)


_COMPARED_MODEL_SQL = """
SELECT '{name}' AS model, (SELECT AVG(ap) FROM ({ap})) AS map12, (SELECT roc_auc FROM ({auc})) AS roc_auc
"""

_GROUP_MODEL_CTE = """
model AS (
  SELECT a.ad_id, g.score FROM promoted_content a JOIN (
    SELECT p.{group}, COUNT(*) FILTER (WHERE f.clicked = 1) / (COUNT(*) + 5.0) AS score
    FROM fit_rows f JOIN promoted_content p USING (ad_id) GROUP BY p.{group}) g USING ({group})),
scored_items AS ("""


def _compared_model_sql(name: str) -> str:
    """Reference SQL of one model's row: the per-ad queries with the group's rates in place of the ad's."""
    ap, auc = MAP_AT_12_SQL, ROC_AUC_SQL
    if name != "ad":
        own = CTR_SCORED_CTES[: CTR_SCORED_CTES.index("scored_items AS (") + len("scored_items AS (")]
        grouped = _GROUP_MODEL_CTE.format(group=f"{name}_id")
        ap, auc = ap.replace(own, grouped), auc.replace(own, grouped)
    return _COMPARED_MODEL_SQL.format(name=name, ap=ap, auc=auc)


BENCHMARK_CLICK_RATES_SQL = " UNION ALL ".join(map(_compared_model_sql, ("ad", "campaign", "advertiser")))
