"""Predicted categories for pages that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.models.bayes import MultiClassTokenBayes
from clickwise.operators.topk import top_category_per_document
from clickwise.plans.documents import TOP_CATEGORY_CTE
from clickwise.session import fresh_dir, materialize, read_table


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``document_id, token``: the distinct topics and entities of each page, kept apart by a prefix."""
    topics = read_table(spark, root, "documents_topics").select("document_id", F.concat(F.lit("t:"), "topic_id").alias("token"))
    entities = read_table(spark, root, "documents_entities").select("document_id", F.concat(F.lit("e:"), "entity_id"))
    return topics.union(entities).distinct()


def predict_missing_categories(spark: SparkSession, root: str) -> DataFrame:
    """The likeliest category of each page without one, learnt from the pages that have one."""
    tagged = read_table(spark, root, "documents_categories")
    labels = top_category_per_document(tagged).select("document_id", F.col("category_id").alias("label"))
    tokens = materialize(document_tokens(spark, root), fresh_dir(spark, "page-tokens"))
    model = MultiClassTokenBayes().fit(labels, tokens, "document_id")
    pages = read_table(spark, root, "documents_meta").select("document_id").union(tokens.select("document_id")).distinct()
    pages = pages.join(tagged, "document_id", "left_anti")
    return model.transform(pages, tokens).select("document_id", F.col("label").alias("category_id"), "probability")


PREDICT_MISSING_CATEGORIES_SQL = "WITH" + TOP_CATEGORY_CTE + """,
tok AS (SELECT document_id, 't:' || topic_id AS w FROM documents_topics
        UNION SELECT document_id, 'e:' || entity_id FROM documents_entities),
seen AS (SELECT category_id AS c, w, COUNT(*) AS t FROM top_category JOIN tok USING (document_id) GROUP BY ALL),
vocab AS (SELECT DISTINCT w FROM seen),
cls AS (SELECT n.c, n.n / (SELECT COUNT(*) FROM top_category) AS prior, COALESCE(s.t, 0) + (SELECT COUNT(*) FROM vocab) AS below
        FROM (SELECT category_id AS c, CAST(COUNT(*) AS DOUBLE) AS n FROM top_category GROUP BY 1) n
        LEFT JOIN (SELECT c, SUM(t) AS t FROM seen GROUP BY c) s USING (c)),
docs AS (SELECT document_id FROM documents_meta UNION SELECT document_id FROM tok
         EXCEPT SELECT document_id FROM documents_categories),
known AS (SELECT document_id, w FROM docs JOIN tok USING (document_id) JOIN vocab USING (w)),
sums AS (SELECT document_id, c, SUM(LN((COALESCE(seen.t, 0) + 1) / CAST(below AS DOUBLE))) AS s
         FROM known CROSS JOIN cls LEFT JOIN seen USING (c, w) GROUP BY ALL),
scores AS (SELECT document_id, c, LN(prior) + COALESCE(s, 0) AS s FROM docs CROSS JOIN cls LEFT JOIN sums USING (document_id, c)),
tops AS (SELECT *, MAX(s) OVER (PARTITION BY document_id) AS top FROM scores),
probs AS (SELECT *, EXP(s - top) / SUM(EXP(s - top)) OVER (PARTITION BY document_id) AS p FROM tops)
SELECT document_id, c AS category_id, p AS probability FROM probs
QUALIFY ROW_NUMBER() OVER (PARTITION BY document_id ORDER BY ROUND(s, 9) DESC, c) = 1
"""
