"""Per-ad impression and click counters kept up to date from a click-log stream.

The running totals live in Structured Streaming's state store under the
query's checkpoint location.  Each micro-batch emits the totals of the ads it
touched (update mode) into its own ``batch_id=<n>`` folder, overwriting
that folder, so a micro-batch replayed after a failure rewrites the same
content.  Reading takes, per ad, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def run_ad_ctr(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    sink_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Process every file now in ``source_dir`` (Parquet) and stop.

    Rerunning with the same ``checkpoint_dir`` resumes after the files
    already processed.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    totals = stream.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("clicked") == 1).cast("bigint").alias("clicks"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ad_ctr(spark: SparkSession, sink_dir: str, reg: float = 10.0) -> DataFrame:
    """``ad_id, impressions, clicks, score`` from the latest batch holding each ad."""
    updates = spark.read.parquet(sink_dir)
    latest = updates.groupBy("ad_id").agg(
        F.max_by(F.struct("impressions", "clicks"), F.col("batch_id")).alias("t")
    )
    return latest.select(
        "ad_id",
        F.col("t.impressions").alias("impressions"),
        F.col("t.clicks").alias("clicks"),
        (F.col("t.clicks") / (F.col("t.impressions") + F.lit(float(reg)))).alias("score"),
    )
