"""Filling missing features of impressions.

Impression-level statistics (modes, top-ten pools) are computed as counts
weighted by the number of impressions per document, on the small
per-document tables, instead of re-scanning the joined impression table for
each statistic.  The fills themselves are per-row expressions with the
statistics as literals (a mode is one value, a pool at most ten), so the
final impression table is one pass of left joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.hashing import seeded_hash
from clickwise.operators.topk import mode_value, top_frequent_values


def fill_with(column: str, value) -> Column:
    """``column``, or ``value`` where it is null (null stays if ``value`` is None)."""
    if value is None:
        return F.col(column)
    return F.coalesce(F.col(column), F.lit(value))


def weighted_mode(per_document: DataFrame, column: str, weight: str):
    """Most frequent non-null ``column`` where each row counts ``weight`` times."""
    return mode_value(per_document, column, weight=weight)


def top_pool(per_document: DataFrame, column: str, n: int, weight: str | None) -> list:
    """The ``n`` most frequent non-null values, in rank order (at most ``n`` values)."""
    rows = top_frequent_values(per_document, column, n, weight=weight).collect()
    return [r[column] for r in rows]


def draw_from_pool(pool: Sequence, seed, column_name: str, keys: Sequence[str]) -> Column:
    """``pool[seeded_hash(seed, column_name, *keys) mod len(pool)]`` (0-based)."""
    if not pool:
        return F.lit(None)
    arr = F.array(*[F.lit(v) for v in pool])
    h = seeded_hash(str(seed), column_name, *[F.col(k) for k in keys])
    return F.element_at(arr, (F.pmod(h, F.lit(len(pool))) + F.lit(1)).cast("int"))


def impressions_per_document(impressions: DataFrame, page_col: str = "document_id") -> DataFrame:
    """``document_id, n``: impression rows per page viewed (null pages included)."""
    return impressions.groupBy(F.col(page_col).alias("document_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
