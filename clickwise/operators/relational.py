"""Joins, stacking and rate aggregates over the impression tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISPLAY_CONTEXT = ["uuid", "document_id", "timestamp", "platform", "geo_location"]


def attach_display_context(impressions: DataFrame, displays: DataFrame) -> DataFrame:
    """Inner many-to-one join on ``display_id``; impressions of absent displays drop.

    The displays side has one row per display and grows with the data, so no
    broadcast is forced: adaptive execution broadcasts it only when its
    measured size is under the broadcast threshold and otherwise sort-merges,
    splitting skewed display partitions.
    """
    return impressions.join(displays, "display_id", "inner")


def attach_ad_metadata(impressions: DataFrame, promoted_content: DataFrame) -> DataFrame:
    """Inner join on ``ad_id`` adding the ad's landing page, campaign and advertiser.

    The ad's ``document_id`` becomes ``promo_document_id`` so it cannot be
    confused with the page the ad was shown on.
    """
    ads = promoted_content.withColumnRenamed("document_id", "promo_document_id")
    return impressions.join(ads, "ad_id", "inner")


def labelled_impressions(
    clicks: DataFrame, displays: DataFrame, promoted_content: DataFrame
) -> DataFrame:
    """Labelled impressions with display context and ad metadata (both inner joins).

    ``document_id`` is the page viewed; ``promo_document_id`` the ad's landing page.
    """
    return attach_ad_metadata(attach_display_context(clicks, displays), promoted_content)


def stack_train_test(
    train: DataFrame, test: DataFrame, split_col: str | None = "split"
) -> DataFrame:
    """Every training row and every test row (``clicked`` null), repeats kept."""
    t = train.select("display_id", "ad_id", F.col("clicked").cast("int"))
    u = test.select("display_id", "ad_id", F.lit(None).cast("int").alias("clicked"))
    if split_col:
        t = t.withColumn(split_col, F.lit("train"))
        u = u.withColumn(split_col, F.lit("test"))
    return t.unionByName(u)


def click_rate(rows: DataFrame, keys: Sequence[str], label: str = "clicked") -> DataFrame:
    """Impressions (rows with a label), clicks and ctr per ``keys``."""
    labelled = rows.where(F.col(label).isNotNull())
    return labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("clicks"),
    ).withColumn("ctr", F.col("clicks") / F.col("impressions"))


def country_of(geo_location) -> Column:
    """Text of a ``country>region>area`` location up to its first '>'."""
    c = F.col(geo_location) if isinstance(geo_location, str) else geo_location
    return F.substring_index(c, ">", 1)


def left_join_document(
    impressions: DataFrame, per_document: DataFrame, page_col: str = "document_id"
) -> DataFrame:
    """Left join a per-document table onto impressions by the page viewed."""
    right = per_document
    if page_col != "document_id":
        right = right.withColumnRenamed("document_id", page_col)
    return impressions.join(right, page_col, "left")


def expand_copies(df: DataFrame, copies: str, chunk: int = 10_000, num_partitions: int | None = None) -> DataFrame:
    """One output row per copy: each row of ``df`` repeated ``copies`` times.

    A row with very many copies is first cut into chunks of at most
    ``chunk`` copies that are spread over partitions, so no single task
    emits a hot group's rows alone.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    chunks = (
        df.where(F.col(copies) > 0)
        .withColumn(
            "__chunk",
            F.explode(F.sequence(F.lit(0), ((F.col(copies) - 1) / F.lit(chunk)).cast("bigint"))),
        )
        .withColumn(
            "__size", F.least(F.lit(chunk).cast("bigint"), F.col(copies) - F.col("__chunk") * F.lit(chunk))
        )
    )
    spread = chunks.repartition(n, *[c for c in df.columns if c != copies], "__chunk")
    return spread.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__size").cast("bigint")))).drop(
        "__chunk", "__size", "__copy", copies
    )
