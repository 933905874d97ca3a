"""Descriptive statistics and audits of the impression and page-view logs.

All of these are grouped aggregates.  Spark combines partial aggregates on
the map side, so hot keys (the front page, the automated user, the house
ads) reach the reducers as one pre-summed row per map task rather than as
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.models.ctr import ad_counts
from clickwise.operators.dense import prefix_sums
from clickwise.operators.relational import (
    attach_display_context,
    click_rate,
    country_of,
)
from clickwise.operators.topk import top_category_per_document as top_category
from clickwise.operators.topk import top_frequent_values
from clickwise.session import fresh_dir, materialize, read_table

DAY_MS = 86_400_000


def global_click_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row: largest display id, rows, clicks, missing labels and displays."""
    clicks = read_table(spark, root, "clicks_train")
    return clicks.agg(
        F.max("display_id").alias("max_display_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("clicked") == 1).cast("bigint").alias("clicks"),
        F.count_if(F.col("clicked").isNull()).cast("bigint").alias("null_clicked"),
        F.count_distinct("display_id").alias("displays"),
    )


GLOBAL_CLICK_STATS_SQL = """
SELECT MAX(display_id) AS max_display_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE clicked = 1) AS BIGINT) AS clicks,
       CAST(COUNT(*) FILTER (WHERE clicked IS NULL) AS BIGINT) AS null_clicked,
       CAST(COUNT(DISTINCT display_id) AS BIGINT) AS displays
FROM clicks_train
"""


def distinct_display_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct uuid values of displays, compared as stored; null is one row."""
    return read_table(spark, root, "displays").select("uuid").distinct()


DISTINCT_DISPLAY_USERS_SQL = "SELECT DISTINCT uuid FROM displays"


def ad_impression_counts(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and clicks per ad of the labelled log."""
    return ad_counts(read_table(spark, root, "clicks_train"))


AD_IMPRESSION_COUNTS_SQL = """
SELECT ad_id, CAST(COUNT(*) AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE clicked = 1) AS BIGINT) AS clicks
FROM clicks_train GROUP BY ad_id
"""


def click_rate_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate per non-null display platform."""
    joined = attach_display_context(
        read_table(spark, root, "clicks_train"),
        read_table(spark, root, "displays").select("display_id", "platform"),
    )
    return click_rate(joined.where(F.col("platform").isNotNull()), ["platform"])


CLICK_RATE_BY_PLATFORM_SQL = """
SELECT d.platform, CAST(COUNT(c.clicked) AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS BIGINT) AS clicks,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS DOUBLE) / COUNT(c.clicked) AS ctr
FROM clicks_train c JOIN displays d USING (display_id)
WHERE d.platform IS NOT NULL AND c.clicked IS NOT NULL
GROUP BY d.platform
"""


def display_ad_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per test display, all its ads in ascending order (repeats kept) and their count."""
    clicks = read_table(spark, root, "clicks_test")
    return clicks.groupBy("display_id").agg(
        F.array_sort(F.collect_list("ad_id")).alias("ad_ids")
    ).withColumn("n_ads", F.size("ad_ids"))


DISPLAY_AD_LISTS_SQL = """
SELECT display_id, list_sort(list(ad_id)) AS ad_ids, CAST(COUNT(*) AS INTEGER) AS n_ads
FROM clicks_test GROUP BY display_id
"""


def most_common_values(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent non-null platform, geo_location and document_id of displays."""
    displays = read_table(spark, root, "displays")
    parts = []
    for column in ("platform", "geo_location", "document_id"):
        top = top_frequent_values(displays, column, 1, count_col="frequency")
        parts.append(
            top.select(
                F.lit(column).alias("column"),
                F.col(column).cast("string").alias("value"),
                "frequency",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MOST_COMMON_VALUES_SQL = """
WITH p AS (SELECT 'platform' AS "column", CAST(platform AS VARCHAR) AS value, COUNT(*) AS frequency
           FROM displays WHERE platform IS NOT NULL GROUP BY platform
           ORDER BY frequency DESC, platform LIMIT 1),
     g AS (SELECT 'geo_location', geo_location, COUNT(*) AS frequency
           FROM displays WHERE geo_location IS NOT NULL GROUP BY geo_location
           ORDER BY frequency DESC, geo_location LIMIT 1),
     d AS (SELECT 'document_id', CAST(document_id AS VARCHAR), COUNT(*) AS frequency
           FROM displays WHERE document_id IS NOT NULL GROUP BY document_id
           ORDER BY frequency DESC, document_id LIMIT 1)
SELECT "column", value, CAST(frequency AS BIGINT) AS frequency FROM p
UNION ALL SELECT * FROM g UNION ALL SELECT * FROM d
"""


def top_frequent_entities(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent entity ids over all entity rows, ranked."""
    entities = read_table(spark, root, "documents_entities")
    return top_frequent_values(entities, "entity_id", 10, count_col="frequency", rank_col="rank")


TOP_FREQUENT_ENTITIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY frequency DESC, entity_id) AS INTEGER) AS rank, entity_id, frequency
FROM (SELECT entity_id, CAST(COUNT(*) AS BIGINT) AS frequency FROM documents_entities
      WHERE entity_id IS NOT NULL GROUP BY entity_id)
QUALIFY rank <= 10
"""


def first_n_impressions(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` impressions by display_id asc, clicked desc (nulls last), ad_id asc.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own best ``n``), so only ``n`` rows per task ever move.
    """
    clicks = read_table(spark, root, "clicks_train")
    order = [F.col("display_id").asc(), F.col("clicked").desc_nulls_last(), F.col("ad_id").asc()]
    top = clicks.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "display_id",
        "ad_id",
        "clicked",
    )


FIRST_N_IMPRESSIONS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY display_id, clicked DESC NULLS LAST, ad_id) AS INTEGER) AS rank,
       display_id, ad_id, clicked
FROM clicks_train QUALIFY rank <= 1000
"""


def display_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many training and test displays show each number of distinct ads."""
    parts = []
    for split, table in (("train", "clicks_train"), ("test", "clicks_test")):
        sizes = (
            read_table(spark, root, table)
            .groupBy("display_id")
            .agg(F.count_distinct("ad_id").cast("int").alias("n_ads"))
        )
        parts.append(
            sizes.groupBy("n_ads").agg(F.count(F.lit(1)).alias("displays"))
            .select(F.lit(split).alias("split"), "n_ads", "displays")
        )
    return parts[0].unionByName(parts[1])


DISPLAY_SIZE_HISTOGRAM_SQL = """
WITH s AS (
  SELECT 'train' AS split, display_id, COUNT(DISTINCT ad_id) AS n_ads FROM clicks_train GROUP BY display_id
  UNION ALL
  SELECT 'test', display_id, COUNT(DISTINCT ad_id) FROM clicks_test GROUP BY display_id)
SELECT split, CAST(n_ads AS INTEGER) AS n_ads, CAST(COUNT(*) AS BIGINT) AS displays
FROM s GROUP BY split, n_ads
"""


def test_ads_unseen_in_training(spark: SparkSession, root: str) -> DataFrame:
    """Test ads absent from the labelled log, with their test impressions and displays."""
    test = read_table(spark, root, "clicks_test")
    train_ads = read_table(spark, root, "clicks_train").select("ad_id").distinct()
    per_ad = test.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("test_impressions"),
        F.count_distinct("display_id").alias("test_displays"),
    )
    return per_ad.join(train_ads, "ad_id", "left_anti")


TEST_ADS_UNSEEN_IN_TRAINING_SQL = """
SELECT ad_id, CAST(COUNT(*) AS BIGINT) AS test_impressions,
       CAST(COUNT(DISTINCT display_id) AS BIGINT) AS test_displays
FROM clicks_test WHERE ad_id NOT IN (SELECT ad_id FROM clicks_train WHERE ad_id IS NOT NULL)
GROUP BY ad_id
"""


def join_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Impressions kept and lost when attaching display context and ad metadata."""
    display_ids = read_table(spark, root, "displays").select(
        "display_id", F.lit(True).alias("__has_display")
    )
    ad_ids = read_table(spark, root, "promoted_content").select(
        "ad_id", F.lit(True).alias("__has_ad")
    )
    has_display, has_ad = (F.col(c).isNotNull() for c in ("__has_display", "__has_ad"))

    def counts(split: str, table: str) -> DataFrame:
        # A global aggregate has a row, and so every stage its count, for any input.
        rows = read_table(spark, root, table).select("display_id", "ad_id")
        flagged = rows.join(display_ids, "display_id", "left").join(ad_ids, "ad_id", "left")
        return flagged.agg(
            F.count(F.lit(1)).alias("input"),
            F.count_if(~has_display).alias("no_display"),
            F.count_if(has_display & ~has_ad).alias("no_ad"),
            F.count_if(has_display & has_ad).alias("kept"),
        ).withColumn("split", F.lit(split))

    both = counts("train", "clicks_train").unionByName(counts("test", "clicks_test"))
    return both.unpivot("split", ["input", "no_display", "no_ad", "kept"], "stage", "rows")


JOIN_COVERAGE_AUDIT_SQL = """
WITH r AS (
  SELECT 'train' AS split, display_id, ad_id FROM clicks_train
  UNION ALL SELECT 'test', display_id, ad_id FROM clicks_test),
f AS (
  SELECT split,
         CASE WHEN display_id NOT IN (SELECT display_id FROM displays) THEN 'no_display'
              WHEN ad_id NOT IN (SELECT ad_id FROM promoted_content) THEN 'no_ad'
              ELSE 'kept' END AS stage
  FROM r)
SELECT s.split, t.stage, CAST(COUNT(f.split) AS BIGINT) AS rows
FROM (VALUES ('train'), ('test')) s(split) CROSS JOIN (VALUES ('no_display'), ('no_ad'), ('kept')) t(stage)
LEFT JOIN f ON f.split = s.split AND f.stage = t.stage GROUP BY s.split, t.stage
UNION ALL SELECT split, 'input', CAST(COUNT(*) AS BIGINT) FROM r GROUP BY split
"""


def ctr_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate per country (geo_location up to its first '>')."""
    joined = attach_display_context(
        read_table(spark, root, "clicks_train"),
        read_table(spark, root, "displays").select("display_id", "geo_location"),
    )
    return click_rate(joined.withColumn("country", country_of("geo_location")), ["country"])


CTR_BY_COUNTRY_SQL = """
SELECT split_part(d.geo_location, '>', 1) AS country, CAST(COUNT(*) AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS BIGINT) AS clicks,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS DOUBLE) / COUNT(*) AS ctr
FROM clicks_train c JOIN displays d USING (display_id)
WHERE c.clicked IS NOT NULL GROUP BY 1
"""


def summed_rate(counted: DataFrame, key: str, *more) -> DataFrame:
    """Impressions, clicks and ctr per ``key``, from rows that are counts already."""
    return counted.groupBy(key).agg(
        *more, F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    ).withColumn("ctr", F.col("clicks") / F.col("impressions"))


def ctr_by_advertiser(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate and reach per advertiser of the labelled impressions.

    Impressions are counted per ad first, so the join sees every ad once.
    """
    per_ad = click_rate(read_table(spark, root, "clicks_train"), ["ad_id"])
    ads = read_table(spark, root, "promoted_content").select("ad_id", "advertiser_id")
    return summed_rate(per_ad.join(ads, "ad_id"), "advertiser_id", F.count_distinct("ad_id").alias("ads"))


CTR_BY_ADVERTISER_SQL = """
SELECT p.advertiser_id, CAST(COUNT(DISTINCT c.ad_id) AS BIGINT) AS ads, CAST(COUNT(*) AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS BIGINT) AS clicks,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS DOUBLE) / COUNT(*) AS ctr
FROM clicks_train c JOIN promoted_content p USING (ad_id)
WHERE c.clicked IS NOT NULL GROUP BY p.advertiser_id
"""


def ctr_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate per top category of the page the ad was shown on."""
    joined = attach_display_context(
        read_table(spark, root, "clicks_train"),
        read_table(spark, root, "displays").select("display_id", "document_id"),
    )
    cats = top_category(read_table(spark, root, "documents_categories")).select(
        "document_id", "category_id"
    )
    per_page = click_rate(joined, ["document_id"])
    return summed_rate(per_page.join(cats, "document_id", "left"), "category_id")


def document_view_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per viewed document: views, distinct users and first and last view time."""
    views = read_table(spark, root, "page_views")
    return views.groupBy("document_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("uuid").alias("users"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


DOCUMENT_VIEW_STATS_SQL = """
SELECT document_id, CAST(COUNT(*) AS BIGINT) AS views, CAST(COUNT(DISTINCT uuid) AS BIGINT) AS users,
       MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
FROM page_views GROUP BY document_id
"""


def user_view_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: views, distinct documents and views by traffic source 1, 2 and 3."""
    views = read_table(spark, root, "page_views")
    return views.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("document_id").alias("documents"),
        *[
            F.count_if(F.col("traffic_source") == s).cast("bigint").alias(f"views_{s}")
            for s in (1, 2, 3)
        ],
    )


USER_VIEW_ACTIVITY_SQL = """
SELECT uuid, CAST(COUNT(*) AS BIGINT) AS views, CAST(COUNT(DISTINCT document_id) AS BIGINT) AS documents,
       CAST(COUNT(*) FILTER (WHERE traffic_source = 1) AS BIGINT) AS views_1,
       CAST(COUNT(*) FILTER (WHERE traffic_source = 2) AS BIGINT) AS views_2,
       CAST(COUNT(*) FILTER (WHERE traffic_source = 3) AS BIGINT) AS views_3
FROM page_views GROUP BY uuid
"""


def daily_click_stats(spark: SparkSession, root: str) -> DataFrame:
    """Displays, impressions and clicks of the labelled log per day of the window."""
    joined = attach_display_context(
        read_table(spark, root, "clicks_train"),
        read_table(spark, root, "displays").select("display_id", "timestamp"),
    )
    return joined.groupBy(F.floor(F.col("timestamp") / DAY_MS).alias("day")).agg(
        F.count_distinct("display_id").alias("displays"),
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("clicked") == 1).cast("bigint").alias("clicks"),
    )


DAILY_CLICK_STATS_SQL = """
SELECT CAST(FLOOR(d.timestamp / 86400000) AS BIGINT) AS day,
       CAST(COUNT(DISTINCT c.display_id) AS BIGINT) AS displays, CAST(COUNT(*) AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS BIGINT) AS clicks
FROM clicks_train c JOIN displays d USING (display_id) GROUP BY 1
"""


def approx_distinct_users_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per viewed document.

    Each document gets a mergeable theta sketch, built with map-side partial
    merges so the front page costs one sketch per task.  A sketch holds up to
    16,384 users as they are, so smaller audiences are exact; the standard
    error of larger ones is about 0.8 %.
    """
    views = read_table(spark, root, "page_views").select("document_id", "uuid")
    return views.groupBy("document_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("uuid", 14)).cast("bigint").alias("users_approx")
    )


def approx_heavy_documents(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Documents with at least ``share`` of all page views and their view counts.

    Counting views per document is one shuffle of per-task partial counts
    (no raw rows move), and its exact counts meet every error bound asked of
    the estimate.
    """
    views = read_table(spark, root, "page_views").select("document_id")
    per_doc = views.groupBy("document_id").agg(F.count(F.lit(1)).alias("views_approx"))
    total = per_doc.agg(F.sum("views_approx")).first()[0] or 0
    return per_doc.where(F.col("views_approx") >= F.lit(share * total))


def users_in_either_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct uuid found in displays or page views (null is one row)."""
    a = read_table(spark, root, "displays").select("uuid")
    b = read_table(spark, root, "page_views").select("uuid")
    return a.union(b).distinct()


USERS_IN_EITHER_TABLE_SQL = "SELECT uuid FROM displays UNION SELECT uuid FROM page_views"


def users_only_in_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Distinct uuid of page views that no display has; null-safe comparison."""
    a = read_table(spark, root, "displays").select("uuid")
    b = read_table(spark, root, "page_views").select("uuid")
    return b.subtract(a)


USERS_ONLY_IN_PAGE_VIEWS_SQL = "SELECT uuid FROM page_views EXCEPT SELECT uuid FROM displays"


def ctr_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate per hour of the display's day, all days of the log window together."""
    joined = attach_display_context(
        read_table(spark, root, "clicks_train"), read_table(spark, root, "displays").select("display_id", "timestamp")
    )
    hour = F.floor(F.pmod("timestamp", F.lit(DAY_MS)) / (DAY_MS // 24)).cast("int")
    return click_rate(joined.withColumn("hour", hour), ["hour"])


CTR_BY_HOUR_OF_DAY_SQL = """
SELECT CAST(FLOOR((d.timestamp % 86400000) / 3600000) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS BIGINT) AS clicks,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS DOUBLE) / COUNT(*) AS ctr
FROM clicks_train c JOIN displays d USING (display_id) WHERE c.clicked IS NOT NULL GROUP BY 1
"""


def user_history_ctr(spark: SparkSession, root: str) -> DataFrame:
    """What each display's user saw and clicked on strictly earlier displays.

    Counts are summed per user and time, then running totals over all users in order
    minus the total at each user's start give the history.  No task has to hold one
    user's rows, however active that user is.
    """
    displays = read_table(spark, root, "displays").select("display_id", "uuid", "timestamp")
    counts = click_rate(read_table(spark, root, "clicks_train"), ["display_id"]).drop("ctr")
    known = displays.where("uuid is not null and timestamp is not null")
    moments = known.join(counts, "display_id", "left").groupBy("uuid", "timestamp").agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("seen"), F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicked")
    )
    running = prefix_sums(moments, ["uuid", "timestamp"], {"seen_before": "seen", "clicked_before": "clicked"})
    running = materialize(running.drop("seen", "clicked"), fresh_dir(spark, "user-history"))
    starts = running.groupBy("uuid").agg(F.min("seen_before").alias("seen0"), F.min("clicked_before").alias("clicked0"))
    starts = materialize(starts, fresh_dir(spark, "user-starts"))
    history = running.join(starts, "uuid").select(
        "uuid",
        "timestamp",
        (F.col("seen_before") - F.col("seen0")).alias("impressions"),
        (F.col("clicked_before") - F.col("clicked0")).alias("clicks"),
    )
    return displays.join(history, ["uuid", "timestamp"], "left").select(
        "display_id",
        "uuid",
        F.coalesce("impressions", F.lit(0)).alias("impressions"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.try_divide("clicks", "impressions").alias("ctr"),
    )


USER_HISTORY_CTR_SQL = """
WITH c AS (SELECT display_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE clicked = 1) AS k
           FROM clicks_train WHERE clicked IS NOT NULL GROUP BY display_id),
h AS (SELECT d.uuid, d.timestamp, SUM(c.n) AS n, SUM(c.k) AS k FROM displays d JOIN c USING (display_id) GROUP BY ALL),
m AS (SELECT DISTINCT uuid, timestamp FROM displays),
s AS (SELECT m.uuid, m.timestamp, SUM(h.n) AS n, SUM(h.k) AS k
      FROM m JOIN h ON h.uuid = m.uuid AND h.timestamp < m.timestamp GROUP BY ALL)
SELECT d.display_id, d.uuid, CAST(COALESCE(s.n, 0) AS BIGINT) AS impressions, CAST(COALESCE(s.k, 0) AS BIGINT) AS clicks,
       CAST(s.k AS DOUBLE) / s.n AS ctr
FROM displays d LEFT JOIN s USING (uuid, timestamp)
"""
