"""A keyed table of per-ad counters merged batch by batch, idempotently.

The table is a series of versions ``v<k>`` under ``table_dir``; a log
``_batches`` records, per merged batch id, the version it produced.  Merging
batch *b* reads the latest version, full-outer-joins it with the batch's
per-ad aggregate on ``ad_id`` (existing ads add their counts, new ads are
inserted), writes the next version and only then logs *b*.  A batch already
in the log is skipped, so replays and restarts change nothing; a version
left unlogged by a stop is simply rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import path_exists

COUNTERS_SCHEMA = "ad_id BIGINT, impressions BIGINT, clicks BIGINT, first_day BIGINT, last_day BIGINT"


def _log_path(table_dir: str) -> str:
    return f"{table_dir}/_batches"


def merged_batches(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """Merged batch id -> version (one row per batch ever merged)."""
    if not path_exists(spark, _log_path(table_dir)):
        return {}
    return {int(r["batch_id"]): int(r["version"]) for r in spark.read.parquet(_log_path(table_dir)).collect()}


def read_counters(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of the counters table (empty before the first merge)."""
    log = merged_batches(spark, table_dir)
    if not log:
        return spark.createDataFrame([], COUNTERS_SCHEMA)
    return spark.read.parquet(f"{table_dir}/v{max(log.values())}")


def merge_batch(spark: SparkSession, table_dir: str, batch_id: int, rows: DataFrame) -> bool:
    """Merge the impressions ``rows`` (``ad_id, clicked``) as batch ``batch_id``.

    Returns False, changing nothing, when the batch was merged before.
    """
    log = merged_batches(spark, table_dir)
    if batch_id in log:
        return False
    version = max(log.values(), default=0) + 1
    current = read_counters(spark, table_dir)
    batch = rows.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("b_impressions"),
        F.count_if(F.col("clicked") == 1).cast("bigint").alias("b_clicks"),
    )
    b = F.lit(batch_id).cast("bigint")
    merged = current.join(batch, "ad_id", "full_outer").select(
        "ad_id",
        (F.coalesce("impressions", F.lit(0)) + F.coalesce("b_impressions", F.lit(0))).cast("bigint").alias("impressions"),
        (F.coalesce("clicks", F.lit(0)) + F.coalesce("b_clicks", F.lit(0))).cast("bigint").alias("clicks"),
        F.when(F.col("b_impressions").isNull(), F.col("first_day"))
        .otherwise(F.least(F.coalesce("first_day", b), b)).alias("first_day"),
        F.when(F.col("b_impressions").isNull(), F.col("last_day"))
        .otherwise(F.greatest(F.coalesce("last_day", b), b)).alias("last_day"),
    )
    merged.write.mode("overwrite").parquet(f"{table_dir}/v{version}")
    spark.createDataFrame([(batch_id, version)], "batch_id BIGINT, version BIGINT").write.mode(
        "append"
    ).parquet(_log_path(table_dir))
    return True
