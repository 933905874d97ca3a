"""Incremental conversion of arriving click-log CSV files into one Parquet table.

The file source records which files each micro-batch took in the query's
checkpoint; the file sink commits each batch atomically.  A restart takes
up only files not yet committed, so every data line lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLICKS_SCHEMA = "display_id BIGINT, ad_id BIGINT, clicked INT"


def run_ingest(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_dir: str,
    schema: str = CLICKS_SCHEMA,
    files_per_batch: int = 4,
) -> None:
    """Append every CSV file now in ``source_dir`` that is not yet ingested."""
    stream = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("nullValue", "\\N")
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(source_dir)
    )
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the ingested table."""
    return spark.read.parquet(table_dir)
