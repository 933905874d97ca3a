"""What pages and readers have in common: related pages, and topics read by the same users."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.itemsets import common_sets
from clickwise.operators.similarity import similar_sets
from clickwise.session import fresh_dir, materialize, read_table


def pages_with_similar_entities(spark: SparkSession, root: str, least: float = 0.5) -> DataFrame:
    """Pairs of pages about the same people, places and things; pages with equal entities are linked to the first of them."""
    pairs = similar_sets(read_table(spark, root, "documents_entities"), "document_id", "entity_id", least)
    return pairs.withColumnRenamed("similar", "similar_id")


def topics_read_together(spark: SparkSession, root: str, share: float = 0.1) -> DataFrame:
    """Sets of topics that at least ``share`` of all users have read, with their lift over chance.

    What a user has read is kept as one bit for each topic with enough views to be that common.
    """
    views = read_table(spark, root, "page_views").select("uuid", "document_id")
    topics = read_table(spark, root, "documents_topics").select("document_id", "topic_id").distinct()
    users = views.agg(F.count_distinct("uuid")).first()[0]
    least = max(1, math.ceil(users * share - 1e-9))
    viewed = views.groupBy("document_id").count().join(topics.where("topic_id is not null"), "document_id")
    # At most 1 / share topics times the topic views of one user are left.
    viewed = viewed.groupBy("topic_id").agg(F.sum("count").alias("n")).where(F.col("n") >= least)
    popular = sorted(r["topic_id"] for r in viewed.collect())
    schema = "topics array<bigint>, users bigint, lift double"
    if not popular:
        return spark.createDataFrame([], schema)
    bits = spark.createDataFrame(list(enumerate(popular)), "bit int, topic_id bigint")
    words = [f"word{i}" for i in range(-(-len(popular) // 64))]
    own = [F.expr(f"bit_or(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L))").alias(w) for i, w in enumerate(words)]
    pages = materialize(topics.join(F.broadcast(bits), "topic_id").groupBy("document_id").agg(*own), fresh_dir(spark, "page-topics"))
    read = views.join(pages, "document_id").groupBy("uuid").agg(*[F.bit_or(w).alias(w) for w in words])
    found = common_sets(materialize(read.select(*words), fresh_dir(spark, "topics-read")), least)

    def lift(topics: tuple[int, ...], n: int) -> float:
        return n / users / math.prod(found[(t,)] / users for t in topics)

    rows = [([popular[t] for t in s], n, lift(s, n)) for s, n in found.items() if len(s) > 1]
    return spark.createDataFrame(rows, schema)


PAGES_WITH_SIMILAR_ENTITIES_SQL = """
WITH e AS (SELECT DISTINCT document_id, entity_id FROM documents_entities),
sets AS (SELECT document_id, COUNT(*) AS n, LIST(entity_id ORDER BY entity_id) AS members FROM e GROUP BY document_id),
classes AS (SELECT *, MIN(document_id) OVER (PARTITION BY members) AS first FROM sets),
firsts AS (SELECT * FROM classes WHERE document_id = first),
shared AS (
  SELECT a.document_id AS x, b.document_id AS y, COUNT(*) AS common
  FROM e a JOIN e b ON a.entity_id = b.entity_id AND a.document_id < b.document_id GROUP BY x, y)
SELECT first AS document_id, document_id AS similar_id, CAST(1 AS DOUBLE) AS similarity FROM classes WHERE document_id > first
UNION ALL
SELECT x, y, common / (f.n + g.n - common) FROM shared JOIN firsts f ON f.document_id = x JOIN firsts g ON g.document_id = y
WHERE common / (f.n + g.n - common) >= 0.5
"""

# Sets grow by one later topic at a time.
TOPICS_READ_TOGETHER_SQL = """
WITH RECURSIVE
have AS (
  SELECT DISTINCT v.uuid, t.topic_id FROM page_views v JOIN documents_topics t USING (document_id)),
total AS (SELECT COUNT(DISTINCT uuid) AS n FROM page_views),
single AS (SELECT topic_id, COUNT(*) AS c, LIST(uuid) AS who FROM have GROUP BY topic_id HAVING COUNT(*) * 10 >= (SELECT n FROM total)),
sets AS (
  SELECT [topic_id] AS topics, who, c / (SELECT n FROM total) AS chance FROM single
  UNION ALL
  SELECT LIST_APPEND(s.topics, t.topic_id), LIST_INTERSECT(s.who, t.who), s.chance * t.c / (SELECT n FROM total)
  FROM sets s JOIN single t ON t.topic_id > s.topics[-1]
  WHERE LEN(LIST_INTERSECT(s.who, t.who)) * 10 >= (SELECT n FROM total))
SELECT topics, LEN(who) AS users, LEN(who) / (SELECT n FROM total) / chance AS lift FROM sets WHERE LEN(topics) > 1
"""
