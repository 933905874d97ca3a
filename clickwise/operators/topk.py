"""Most frequent values and most confident tags.

Per-document rankings use a window partitioned by document, whose groups are
a document's few tags; Spark plans ``row_number() <= k`` filters as a
group-limited window, so at most ``k`` rows per document leave each task.
Global most-frequent lists are an aggregate followed by a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_frequent_values(
    df: DataFrame,
    column: str,
    n: int,
    count_col: str = "count",
    rank_col: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """The ``n`` most frequent non-null values of ``column``, ties to the smaller value.

    ``weight`` counts each row that many times instead of once.  With
    ``rank_col`` a 1-based rank is added.  The window at the end sees at most
    ``n`` rows.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).cast("bigint").alias(count_col)
    )
    order = [F.col(count_col).desc(), F.col(column).asc()]
    top = counted.orderBy(*order).limit(n)
    if rank_col:
        top = top.select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
            column,
            count_col,
        )
    return top


def mode_value(df: DataFrame, column: str, weight: str | None = None):
    """The most frequent non-null value of ``column`` (ties smaller), or None."""
    row = top_frequent_values(df, column, 1, weight=weight).first()
    return None if row is None else row[column]


def best_tags(
    tags: DataFrame,
    k: int,
    doc: str = "document_id",
    tag: str = "tag",
    confidence: str = "confidence_level",
    rank_col: str = "rank",
) -> DataFrame:
    """Each document's ``k`` most confident distinct tags with their 1-based rank.

    A tag listed more than once takes its highest confidence; null
    confidence ranks last; ties go to the smaller tag.
    """
    per_tag = tags.where(F.col(tag).isNotNull()).groupBy(doc, tag).agg(
        F.max(confidence).alias(confidence)
    )
    w = Window.partitionBy(doc).orderBy(
        F.col(confidence).desc_nulls_last(), F.col(tag).asc()
    )
    return per_tag.withColumn(rank_col, F.row_number().over(w)).where(
        F.col(rank_col) <= F.lit(k)
    )


def top_category_per_document(categories: DataFrame) -> DataFrame:
    """Each document's most confident category and that confidence."""
    best = best_tags(categories, 1, tag="category_id")
    return best.select("document_id", "category_id", "confidence_level")


def top_two_columns(
    tags: DataFrame, tag: str, prefix: str, doc: str = "document_id"
) -> DataFrame:
    """Spread each document's two most confident tags over ``<prefix>1`` and ``<prefix>2``."""
    best = best_tags(tags, 2, doc=doc, tag=tag)
    return best.groupBy(doc).agg(
        F.max(F.when(F.col("rank") == 1, F.col(tag))).alias(f"{prefix}1"),
        F.max(F.when(F.col("rank") == 2, F.col(tag))).alias(f"{prefix}2"),
    )
