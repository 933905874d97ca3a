"""Page views per document and hour of the log window, from a page-view stream.

Late rows must count, so no watermark may drop them, and distinct users per
group cannot be kept as an in-memory set for the front page.  Each
micro-batch is therefore pre-aggregated to ``(document_id, hour, uuid,
views)`` and written to its own ``batch_id=<n>`` folder (overwritten on
replay, so a retried batch never counts twice); these partial tables are
the durable window state.  Reading merges them: views are summed and users
counted distinctly per ``(document_id, hour)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HOUR_MS = 3_600_000


def run_document_views(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    state_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Fold every file now in ``source_dir`` into the partial tables under ``state_dir``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(
            "document_id", F.floor(F.col("timestamp") / HOUR_MS).cast("bigint").alias("hour"), "uuid"
        ).agg(F.count(F.lit(1)).alias("views"))
        partial.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_document_views(spark: SparkSession, state_dir: str) -> DataFrame:
    """``document_id, hour, views, users`` over everything folded so far."""
    partials = spark.read.parquet(state_dir)
    return partials.groupBy("document_id", "hour").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count_distinct("uuid").alias("users"),
    )
