"""Where reading leads: steps from page to page, page importance, and visits that ads brought about.

One automated user may hold a large share of the log, so no window here runs over all
rows of a user: rows meet inside a time slot, and one row per slot stands for it outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators.link_rank import link_importance
from clickwise.operators.relational import expand_copies
from clickwise.plans.users import DAY_MS, HOUR_MS, SESSION_GAP_MS
from clickwise.session import fresh_dir, materialize, read_table


def reading_steps(views: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``source, target, times``: how often readers went from one page straight to another.

    ``views`` has ``uuid, timestamp, document_id``; repeated rows count once.  Views more than
    ``gap_ms`` apart are no step, so only the last view of the slot before matters to a slot.
    """
    slot = F.floor(F.col("timestamp") / gap_ms).alias("slot")
    view = F.struct("timestamp", "document_id").alias("view")
    seen = materialize(views.select("uuid", slot, view).distinct(), fresh_dir(views.sparkSession, "distinct-views"))
    inside = Window.partitionBy("uuid", "slot").orderBy("view")
    followed = seen.select("view", F.lead("view").over(inside).alias("next"))
    ends = seen.groupBy("uuid", "slot").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    slots = Window.partitionBy("uuid").orderBy("slot")
    between = ends.select("last", F.lead("first").over(slots).alias("next"))
    steps = followed.union(between).where(
        (F.col("next.timestamp") - F.col("view.timestamp") <= gap_ms) & (F.col("view.document_id") != F.col("next.document_id"))
    )
    return steps.groupBy(F.col("view.document_id").alias("source"), F.col("next.document_id").alias("target")).agg(
        F.count(F.lit(1)).alias("times")
    )


def page_importance(spark: SparkSession, root: str) -> DataFrame:
    """Every viewed page with the steps to and from it and its importance in the graph of steps."""
    views = read_table(spark, root, "page_views").select("uuid", "timestamp", "document_id")
    steps = materialize(reading_steps(views), fresh_dir(spark, "reading-steps"))
    pages = views.select(F.col("document_id").alias("page")).distinct()
    importance = link_importance(pages, steps)
    ends = F.inline(
        F.array(
            F.struct(F.col("target").alias("page"), F.col("times").alias("steps_in"), F.lit(0).cast("bigint").alias("steps_out")),
            F.struct(F.col("source").alias("page"), F.lit(0).cast("bigint").alias("steps_in"), F.col("times").alias("steps_out")),
        )
    )
    counts = steps.select(ends).groupBy("page").agg(F.sum("steps_in").alias("steps_in"), F.sum("steps_out").alias("steps_out"))
    return importance.join(counts, "page", "left").select(
        F.col("page").alias("document_id"),
        F.coalesce("steps_in", F.lit(0)).alias("steps_in"),
        F.coalesce("steps_out", F.lit(0)).alias("steps_out"),
        "importance",
    )


# Steps only; importance has no closed form in SQL.
READING_STEPS_SQL = """
WITH v AS (SELECT DISTINCT uuid, timestamp AS t, document_id AS d FROM page_views),
s AS (SELECT d AS source, LEAD(d) OVER w AS target, LEAD(t) OVER w - t AS gap FROM v WINDOW w AS (PARTITION BY uuid ORDER BY t, d))
SELECT source, target, COUNT(*) AS times FROM s WHERE target <> source AND gap <= 1800000 GROUP BY ALL
"""


def credit_visits(views: DataFrame, shown: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """``views`` with the latest display that showed their user an ad for the page in the ``within_ms`` before.

    ``views`` has ``uuid, document_id, timestamp``; ``shown`` has the same columns for the ad's
    landing page and the display's time, and ``display_id, ad_id, clicked``.  Views without
    such a display are left out and repeated views kept.  At equal times the smallest display
    goes first, then a clicked ad, then the smallest ad.
    """
    spark = views.sparkSession
    ad = F.struct(
        "timestamp", "display_id", (~F.coalesce(F.col("clicked") == 1, F.lit(False))).alias("passed_by"), "ad_id", "clicked"
    )
    keys = ["uuid", "document_id"]
    # Most views are of pages that no ad showed their user; they needn't be put in order.
    shown = materialize(shown, fresh_dir(spark, "shown-ads"))
    views = views.join(shown.select(*keys), keys, "left_semi")
    ads = shown.select(*keys, "timestamp", ad.alias("ad"), F.lit(0).alias("views"))
    looks = views.select(*keys, "timestamp", F.lit(None).cast(ads.schema["ad"].dataType).alias("ad"), F.lit(1).alias("views"))
    hour = F.floor(F.col("timestamp") / HOUR_MS).alias("hour")
    moments = ads.union(looks).groupBy(*keys, hour, "timestamp").agg(F.min("ad").alias("ad"), F.sum("views").alias("views"))
    moments = materialize(moments, fresh_dir(spark, "ad-moments"))

    def latest_before(group: list[str], order: str):
        window = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("ad", ignorenulls=True).over(window)

    hours = moments.groupBy(*keys, "hour").agg(F.max_by("ad", F.when(F.col("ad").isNotNull(), F.col("timestamp"))).alias("ad"))
    hours = hours.select(*keys, "hour", latest_before(keys, "hour").alias("earlier"))
    inside = moments.select(*keys, "hour", "timestamp", "views", latest_before([*keys, "hour"], "timestamp").alias("recent"))
    credited = (
        inside.where("views > 0")
        .join(hours, [*keys, "hour"])
        .withColumn("ad", F.coalesce("recent", "earlier"))
        .where(F.col("timestamp") - F.col("ad.timestamp") <= within_ms)
    )
    return expand_copies(credited.select(*keys, "timestamp", "ad.display_id", "ad.ad_id", "ad.clicked", "views"), "views")


def attribute_landing_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits to ads' landing pages, credited to the display of the day before that led there."""
    label = F.col("clicked").cast("int").alias("clicked")
    shown = read_table(spark, root, "clicks_train").select("display_id", "ad_id", label)
    shown = shown.union(read_table(spark, root, "clicks_test").select("display_id", "ad_id", F.lit(None).cast("int")))
    shown = shown.groupBy("display_id", "ad_id").agg(F.max("clicked").alias("clicked"))
    displays = read_table(spark, root, "displays").select("display_id", "uuid", "timestamp")
    ads = read_table(spark, root, "promoted_content").select("ad_id", "document_id")
    views = read_table(spark, root, "page_views").select("uuid", "document_id", "timestamp")
    return credit_visits(views, shown.join(displays, "display_id").join(ads, "ad_id"))


ATTRIBUTE_LANDING_VISITS_SQL = """
WITH shown AS (
  SELECT display_id, ad_id, MAX(clicked) AS clicked
  FROM (SELECT display_id, ad_id, clicked FROM clicks_train UNION ALL SELECT display_id, ad_id, NULL FROM clicks_test) GROUP BY ALL),
ads AS (
  SELECT uuid, p.document_id, d.timestamp AS t, display_id, ad_id, clicked
  FROM shown JOIN displays d USING (display_id) JOIN promoted_content p USING (ad_id)),
views AS (SELECT uuid, document_id, timestamp, ROW_NUMBER() OVER () AS n FROM page_views)
SELECT v.uuid, v.document_id, v.timestamp, a.display_id, a.ad_id, CAST(a.clicked AS INT) AS clicked
FROM views v JOIN ads a ON a.uuid = v.uuid AND a.document_id = v.document_id AND v.timestamp - a.t BETWEEN 1 AND 86400000
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY v.n ORDER BY a.t DESC, a.display_id, CASE WHEN a.clicked = 1 THEN 0 ELSE 1 END, a.ad_id) = 1
"""
