"""Features of the pages on which ads are shown.

Tags (categories, topics, entities) are reduced to each document's most
confident ones before they meet the impression table, publication times
become weekday and time-of-day labels, and impressions whose page lacks a
tag are filled by modes or seeded draws.  ``wide_feature_table`` assembles
everything into one row per labelled impression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.calendar import time_of_day, weekday_name
from clickwise.operators.dictionary import build_dictionary, factor_codes_for
from clickwise.operators.impute import (
    draw_from_pool,
    fill_with,
    impressions_per_document,
    top_pool,
    weighted_mode,
)
from clickwise.operators.relational import labelled_impressions
from clickwise.operators.topk import mode_value, top_category_per_document, top_two_columns
from clickwise.session import fresh_dir, materialize, read_table

ENTITY_DRAW_SEED = 1981
ENTITY_POOL_SIZE = 10

#: From the pages and their impression counts ``n`` to filled columns of impressions.
Fill = Callable[[DataFrame], dict[str, Column]]


def _impressions(spark: SparkSession, root: str) -> DataFrame:
    return labelled_impressions(
        read_table(spark, root, "clicks_train"),
        read_table(spark, root, "displays"),
        read_table(spark, root, "promoted_content"),
    )


def top_category(spark: SparkSession, root: str) -> DataFrame:
    """Each document's most confident category (ties to the smaller id)."""
    return top_category_per_document(read_table(spark, root, "documents_categories"))


TOP_CATEGORY_CTE = """
top_category AS (
  SELECT document_id, category_id, confidence_level FROM (
    SELECT document_id, category_id, MAX(confidence_level) AS confidence_level FROM documents_categories
    WHERE category_id IS NOT NULL GROUP BY document_id, category_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY document_id ORDER BY confidence_level DESC NULLS LAST, category_id) = 1)
"""

TOP_CATEGORY_PER_DOCUMENT_SQL = "WITH" + TOP_CATEGORY_CTE + "SELECT * FROM top_category"


def top_two_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each document's two most confident topics as ``topic_id1, topic_id2``."""
    return top_two_columns(read_table(spark, root, "documents_topics"), "topic_id", "topic_id")


TOP_TWO_TOPICS_CTE = """
topic_ranked AS (
  SELECT document_id, topic_id,
         ROW_NUMBER() OVER (PARTITION BY document_id ORDER BY confidence_level DESC NULLS LAST, topic_id) AS r
  FROM (SELECT document_id, topic_id, MAX(confidence_level) AS confidence_level
        FROM documents_topics WHERE topic_id IS NOT NULL GROUP BY document_id, topic_id)),
top_two_topics AS (
  SELECT document_id, MAX(CASE WHEN r = 1 THEN topic_id END) AS topic_id1,
         MAX(CASE WHEN r = 2 THEN topic_id END) AS topic_id2
  FROM topic_ranked GROUP BY document_id)
"""

TOP_TWO_TOPICS_PER_DOCUMENT_SQL = "WITH" + TOP_TWO_TOPICS_CTE + "SELECT * FROM top_two_topics"


def entity_codes(entities: DataFrame) -> DataFrame:
    """``value, code``: 1-based codes of entity ids in byte order."""
    return build_dictionary(entities.select(F.col("entity_id").alias("value")), start=1)


def top_two_entity_table(entities: DataFrame) -> DataFrame:
    """Per document: its two most confident entity codes and the second filled.

    ``entity_id2_filled`` takes, where the second entity is missing, the
    most frequent second entity over documents (ties to the smaller code).
    """
    codes = entity_codes(entities)
    coded = entities.join(codes, entities["entity_id"] == codes["value"]).select(
        "document_id", F.col("code").alias("entity_code"), "confidence_level"
    )
    two = top_two_columns(coded, "entity_code", "entity_id")
    fill = mode_value(two, "entity_id2")
    return two.withColumn("entity_id2_filled", fill_with("entity_id2", fill))


def top_two_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entity codes per document: first, second and second-with-fill."""
    return top_two_entity_table(read_table(spark, root, "documents_entities"))


TOP_TWO_ENTITIES_CTE = """
entity_code AS (
  SELECT entity_id, ROW_NUMBER() OVER (ORDER BY entity_id) AS code
  FROM (SELECT DISTINCT entity_id FROM documents_entities WHERE entity_id IS NOT NULL)),
entity_ranked AS (
  SELECT document_id, code,
         ROW_NUMBER() OVER (PARTITION BY document_id ORDER BY confidence_level DESC NULLS LAST, code) AS r
  FROM (SELECT e.document_id, c.code, MAX(e.confidence_level) AS confidence_level
        FROM documents_entities e JOIN entity_code c USING (entity_id) GROUP BY e.document_id, c.code)),
entity_two AS (
  SELECT document_id, MAX(CASE WHEN r = 1 THEN code END) AS entity_id1,
         MAX(CASE WHEN r = 2 THEN code END) AS entity_id2
  FROM entity_ranked GROUP BY document_id),
entity2_mode AS (
  SELECT entity_id2 AS v FROM entity_two WHERE entity_id2 IS NOT NULL
  GROUP BY entity_id2 ORDER BY COUNT(*) DESC, entity_id2 LIMIT 1),
top_two_entities AS (
  SELECT document_id, CAST(entity_id1 AS BIGINT) AS entity_id1, CAST(entity_id2 AS BIGINT) AS entity_id2,
         CAST(COALESCE(entity_id2, (SELECT v FROM entity2_mode)) AS BIGINT) AS entity_id2_filled
  FROM entity_two)
"""

TOP_TWO_ENTITIES_PER_DOCUMENT_SQL = "WITH" + TOP_TWO_ENTITIES_CTE + "SELECT * FROM top_two_entities"


def publish_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Weekday name of each document's publication date."""
    meta = read_table(spark, root, "documents_meta")
    return meta.select("document_id", weekday_name("publish_time").alias("dayofweek"))


PUBLISH_WEEKDAY_SQL = """
SELECT document_id,
       dayname(CASE WHEN regexp_full_match(split_part(publish_time, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN TRY_CAST(split_part(publish_time, ' ', 1) AS DATE) END) AS dayofweek
FROM documents_meta
"""


def publish_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Morning / Afternoon / Evening / Night bucket of each publication hour."""
    meta = read_table(spark, root, "documents_meta")
    return meta.select("document_id", time_of_day("publish_time").alias("timeofday"))


PUBLISH_TIME_OF_DAY_SQL = """
WITH h AS (
  SELECT document_id,
         CASE WHEN strpos(publish_time, ' ') > 0
                   AND regexp_full_match(split_part(substr(publish_time, strpos(publish_time, ' ') + 1), ':', 1), '[0-9]{1,9}')
              THEN CAST(split_part(substr(publish_time, strpos(publish_time, ' ') + 1), ':', 1) AS INTEGER) END AS hr
  FROM documents_meta)
SELECT document_id,
       CASE WHEN hr IS NULL OR hr > 23 THEN NULL
            WHEN hr BETWEEN 7 AND 12 THEN 'Morning'
            WHEN hr BETWEEN 13 AND 17 THEN 'Afternoon'
            WHEN hr BETWEEN 18 AND 22 THEN 'Evening'
            ELSE 'Night' END AS timeofday
FROM h
"""


def fill_from_pages(impressions: DataFrame, tags: Sequence[DataFrame], fills: Sequence[Fill], more: DataFrame | None = None) -> DataFrame:
    """Impressions with the columns of all ``tags`` (one row per page), gaps filled.

    Impressions are counted per page once.  The counted pages meet all their tags
    in one small table, from which ``fills`` take their statistics, and which then
    joins the impressions once.  It is written first, so that a page with very many
    impressions can be split in that join.  ``more`` adds columns without fills.
    """
    spark = impressions.sparkSession
    pages = impressions_per_document(impressions)
    for table in tags:
        pages = pages.join(table, "document_id", "left")
    pages = materialize(pages, fresh_dir(spark, "page-tags"))
    filled = {name: column for fill in fills for name, column in fill(pages).items()}
    if more is not None:
        pages = materialize(pages.join(more, "document_id", "left"), fresh_dir(spark, "page-features"))
    return impressions.join(pages.drop("n"), "document_id", "left").withColumns(filled)


def category_tags(categories: DataFrame) -> DataFrame:
    return top_category_per_document(categories).select("document_id", "category_id")


def category_fills(pages: DataFrame) -> dict[str, Column]:
    """Missing categories take the most frequent one over impressions."""
    return {"category_id": fill_with("category_id", weighted_mode(pages, "category_id", "n"))}


def impute_category_mode(spark: SparkSession, root: str) -> DataFrame:
    """Top category of the viewed page per labelled impression, gaps filled by the mode."""
    tags = category_tags(read_table(spark, root, "documents_categories"))
    filled = fill_from_pages(_impressions(spark, root), [tags], [category_fills])
    return filled.select("display_id", "ad_id", "category_id")


IMPRESSIONS_CTE = """
impressions AS (
  SELECT c.display_id, c.ad_id, c.clicked, d.document_id
  FROM clicks_train c JOIN displays d USING (display_id) JOIN promoted_content p USING (ad_id))
"""

IMPUTE_CATEGORY_MODE_SQL = (
    "WITH" + IMPRESSIONS_CTE + "," + TOP_CATEGORY_CTE + """,
joined AS (SELECT i.display_id, i.ad_id, t.category_id FROM impressions i LEFT JOIN top_category t USING (document_id)),
fill AS (SELECT category_id AS v FROM joined WHERE category_id IS NOT NULL
         GROUP BY category_id ORDER BY COUNT(*) DESC, category_id LIMIT 1)
SELECT display_id, ad_id, COALESCE(category_id, (SELECT v FROM fill)) AS category_id FROM joined
"""
)


def topic_tags(topics: DataFrame) -> DataFrame:
    """Each page's two top topics; a missing second one takes the most frequent over pages."""
    two = top_two_columns(topics, "topic_id", "topic_id")
    return two.withColumn("topic_id2", fill_with("topic_id2", mode_value(two, "topic_id2")))


def topic_fills(pages: DataFrame) -> dict[str, Column]:
    """What is still missing takes each column's most frequent value over impressions."""
    return {c: fill_with(c, weighted_mode(pages, c, "n")) for c in ("topic_id1", "topic_id2")}


def topic_fill(impressions: DataFrame, topics: DataFrame) -> DataFrame:
    """Impressions with the page's two top topics, filled first over pages, then over impressions."""
    return fill_from_pages(impressions, [topic_tags(topics)], [topic_fills])


def impute_topics_two_stage(spark: SparkSession, root: str) -> DataFrame:
    """Two top topics of the viewed page per labelled impression, gaps filled in two stages."""
    filled = topic_fill(_impressions(spark, root), read_table(spark, root, "documents_topics"))
    return filled.select("display_id", "ad_id", "topic_id1", "topic_id2")


IMPUTE_TOPICS_TWO_STAGE_SQL = (
    "WITH" + IMPRESSIONS_CTE + "," + TOP_TWO_TOPICS_CTE + """,
doc_fill AS (SELECT topic_id2 AS v FROM top_two_topics WHERE topic_id2 IS NOT NULL
             GROUP BY topic_id2 ORDER BY COUNT(*) DESC, topic_id2 LIMIT 1),
stage1 AS (SELECT document_id, topic_id1, COALESCE(topic_id2, (SELECT v FROM doc_fill)) AS topic_id2 FROM top_two_topics),
joined AS (SELECT i.display_id, i.ad_id, s.topic_id1, s.topic_id2 FROM impressions i LEFT JOIN stage1 s USING (document_id)),
f1 AS (SELECT topic_id1 AS v FROM joined WHERE topic_id1 IS NOT NULL GROUP BY topic_id1 ORDER BY COUNT(*) DESC, topic_id1 LIMIT 1),
f2 AS (SELECT topic_id2 AS v FROM joined WHERE topic_id2 IS NOT NULL GROUP BY topic_id2 ORDER BY COUNT(*) DESC, topic_id2 LIMIT 1)
SELECT display_id, ad_id, COALESCE(topic_id1, (SELECT v FROM f1)) AS topic_id1,
       COALESCE(topic_id2, (SELECT v FROM f2)) AS topic_id2
FROM joined
"""
)


def entity_tags(entities: DataFrame) -> DataFrame:
    return top_two_entity_table(entities).select(
        "document_id", "entity_id1", F.col("entity_id2_filled").alias("entity_id2")
    )


def entity_fills(pages: DataFrame) -> dict[str, Column]:
    """Impressions without entities draw both from each column's ten commonest impression values."""

    def drawn(column: str) -> Column:
        pool = top_pool(pages, column, ENTITY_POOL_SIZE, "n")
        draw = draw_from_pool(pool, ENTITY_DRAW_SEED, column, ["display_id", "ad_id"])
        return F.when(F.col("entity_id1").isNull(), draw).otherwise(F.col(column)).cast("bigint")

    return {c: drawn(c) for c in ("entity_id1", "entity_id2")}


def impute_entities_top_ten(spark: SparkSession, root: str) -> DataFrame:
    """Two top entity codes of the viewed page per labelled impression, with seeded fills."""
    tags = entity_tags(read_table(spark, root, "documents_entities"))
    filled = fill_from_pages(_impressions(spark, root), [tags], [entity_fills])
    return filled.select("display_id", "ad_id", "entity_id1", "entity_id2")


IMPUTE_ENTITIES_TOP_TEN_SQL = (
    "WITH" + IMPRESSIONS_CTE + "," + TOP_TWO_ENTITIES_CTE + """,
joined AS (SELECT i.display_id, i.ad_id, t.entity_id1, t.entity_id2_filled AS entity_id2
           FROM impressions i LEFT JOIN top_two_entities t USING (document_id)),
p1 AS (SELECT list(v ORDER BY r) AS pool FROM (
         SELECT entity_id1 AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, entity_id1) AS r
         FROM joined WHERE entity_id1 IS NOT NULL GROUP BY entity_id1) WHERE r <= 10),
p2 AS (SELECT list(v ORDER BY r) AS pool FROM (
         SELECT entity_id2 AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, entity_id2) AS r
         FROM joined WHERE entity_id2 IS NOT NULL GROUP BY entity_id2) WHERE r <= 10)
SELECT display_id, ad_id,
  CASE WHEN entity_id1 IS NULL THEN (SELECT pool FROM p1)[1 + CAST(('0x' || substr(md5('1981:entity_id1:' || display_id || ':' || ad_id), 1, 15)) AS BIGINT) % len((SELECT pool FROM p1))]
       ELSE entity_id1 END AS entity_id1,
  CASE WHEN entity_id1 IS NULL THEN (SELECT pool FROM p2)[1 + CAST(('0x' || substr(md5('1981:entity_id2:' || display_id || ':' || ad_id), 1, 15)) AS BIGINT) % len((SELECT pool FROM p2))]
       ELSE entity_id2 END AS entity_id2
FROM joined
"""
)

CTR_BY_CATEGORY_SQL = (
    "WITH" + TOP_CATEGORY_CTE + """
SELECT t.category_id, CAST(COUNT(*) AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS BIGINT) AS clicks,
       CAST(COUNT(*) FILTER (WHERE c.clicked = 1) AS DOUBLE) / COUNT(*) AS ctr
FROM clicks_train c JOIN displays d USING (display_id) LEFT JOIN top_category t ON d.document_id = t.document_id
WHERE c.clicked IS NOT NULL GROUP BY t.category_id
"""
)


def wide_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One 20-column row per labelled impression with display, ad, page-tag,
    publisher and calendar features.

    Impressions are the inner join of the click log with displays and ads;
    category, entity and topic columns carry the fills described above;
    publisher, source and calendar columns come from the page's metadata
    without fills; ``uuid`` becomes a 1-based code over the surviving rows.
    """
    impressions = _impressions(spark, root)
    tags = [
        category_tags(read_table(spark, root, "documents_categories")),
        topic_tags(read_table(spark, root, "documents_topics")),
        entity_tags(read_table(spark, root, "documents_entities")),
    ]
    meta = read_table(spark, root, "documents_meta").select(
        "document_id",
        "source_id",
        "publisher_id",
        weekday_name("publish_time").alias("dayofweek"),
        time_of_day("publish_time").alias("timeofday"),
    )
    joined = fill_from_pages(impressions, tags, [category_fills, topic_fills, entity_fills], meta)
    coded = factor_codes_for(joined, "uuid", "__uuid_code")
    return coded.select(
        F.col("document_id").alias("event_document_id"),
        "ad_id", "display_id", "clicked",
        F.col("__uuid_code").alias("uuid"),
        "timestamp", "platform", "geo_location", "promo_document_id", "campaign_id",
        "advertiser_id", "category_id", "entity_id1", "entity_id2", "source_id",
        "publisher_id", "dayofweek", "timeofday", "topic_id1", "topic_id2",
    )


WIDE_FEATURE_TABLE_SQL = (
    "WITH" + TOP_CATEGORY_CTE + "," + TOP_TWO_TOPICS_CTE + "," + TOP_TWO_ENTITIES_CTE + """,
imp AS (
  SELECT c.display_id, c.ad_id, c.clicked, d.uuid, d.document_id, d.timestamp, d.platform, d.geo_location,
         p.document_id AS promo_document_id, p.campaign_id, p.advertiser_id
  FROM clicks_train c JOIN displays d USING (display_id) JOIN promoted_content p USING (ad_id)),
cat AS (SELECT i.*, t.category_id FROM imp i LEFT JOIN top_category t USING (document_id)),
cat_fill AS (SELECT category_id AS v FROM cat WHERE category_id IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1),
doc_fill AS (SELECT topic_id2 AS v FROM top_two_topics WHERE topic_id2 IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1),
stage1 AS (SELECT document_id, topic_id1, COALESCE(topic_id2, (SELECT v FROM doc_fill)) AS topic_id2 FROM top_two_topics),
top AS (SELECT c.*, s.topic_id1, s.topic_id2 FROM cat c LEFT JOIN stage1 s USING (document_id)),
f1 AS (SELECT topic_id1 AS v FROM top WHERE topic_id1 IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1),
f2 AS (SELECT topic_id2 AS v FROM top WHERE topic_id2 IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1),
ent AS (SELECT t.*, e.entity_id1, e.entity_id2_filled AS entity_id2 FROM top t LEFT JOIN top_two_entities e USING (document_id)),
p1 AS (SELECT list(v ORDER BY r) AS pool FROM (
         SELECT entity_id1 AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, entity_id1) AS r
         FROM ent WHERE entity_id1 IS NOT NULL GROUP BY entity_id1) WHERE r <= 10),
p2 AS (SELECT list(v ORDER BY r) AS pool FROM (
         SELECT entity_id2 AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, entity_id2) AS r
         FROM ent WHERE entity_id2 IS NOT NULL GROUP BY entity_id2) WHERE r <= 10),
meta AS (
  SELECT document_id, source_id, publisher_id,
         dayname(CASE WHEN regexp_full_match(split_part(publish_time, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN TRY_CAST(split_part(publish_time, ' ', 1) AS DATE) END) AS dayofweek,
         CASE WHEN strpos(publish_time, ' ') > 0
                   AND regexp_full_match(split_part(substr(publish_time, strpos(publish_time, ' ') + 1), ':', 1), '[0-9]{1,9}')
              THEN CAST(split_part(substr(publish_time, strpos(publish_time, ' ') + 1), ':', 1) AS INTEGER) END AS hr
  FROM documents_meta),
users AS (SELECT uuid, ROW_NUMBER() OVER (ORDER BY uuid) AS code FROM (SELECT DISTINCT uuid FROM imp WHERE uuid IS NOT NULL))
SELECT e.document_id AS event_document_id, e.ad_id, e.display_id, e.clicked, CAST(u.code AS BIGINT) AS uuid,
       e.timestamp, e.platform, e.geo_location, e.promo_document_id, e.campaign_id, e.advertiser_id,
       COALESCE(e.category_id, (SELECT v FROM cat_fill)) AS category_id,
       CAST(CASE WHEN e.entity_id1 IS NULL THEN (SELECT pool FROM p1)[1 + CAST(('0x' || substr(md5('1981:entity_id1:' || e.display_id || ':' || e.ad_id), 1, 15)) AS BIGINT) % len((SELECT pool FROM p1))]
            ELSE e.entity_id1 END AS BIGINT) AS entity_id1,
       CAST(CASE WHEN e.entity_id1 IS NULL THEN (SELECT pool FROM p2)[1 + CAST(('0x' || substr(md5('1981:entity_id2:' || e.display_id || ':' || e.ad_id), 1, 15)) AS BIGINT) % len((SELECT pool FROM p2))]
            ELSE e.entity_id2 END AS BIGINT) AS entity_id2,
       m.source_id, m.publisher_id, m.dayofweek,
       CASE WHEN m.hr IS NULL OR m.hr > 23 THEN NULL WHEN m.hr BETWEEN 7 AND 12 THEN 'Morning'
            WHEN m.hr BETWEEN 13 AND 17 THEN 'Afternoon' WHEN m.hr BETWEEN 18 AND 22 THEN 'Evening'
            ELSE 'Night' END AS timeofday,
       COALESCE(e.topic_id1, (SELECT v FROM f1)) AS topic_id1, COALESCE(e.topic_id2, (SELECT v FROM f2)) AS topic_id2
FROM ent e LEFT JOIN meta m USING (document_id) LEFT JOIN users u ON e.uuid = u.uuid
"""
)
