"""Display context attached to click-log rows as they arrive.

A stream-static inner join on ``display_id`` written by the Parquet file
sink: the sink's commit log and the source's offset log in the checkpoint
make every arriving row land exactly once, across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickwise.operators.relational import DISPLAY_CONTEXT
from clickwise.session import dealt_by


def run_impression_context(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    displays: DataFrame,
    checkpoint_dir: str,
    sink_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Join every file now in ``source_dir`` to ``displays`` and append to ``sink_dir``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    # Every batch meets all displays, so these are put in place for the join only once.
    with dealt_by(displays.select("display_id", *DISPLAY_CONTEXT), "display_id", "display-context") as context:
        query = (
            stream.join(context, "display_id", "inner")
            .writeStream.format("parquet")
            .option("path", sink_dir)
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def read_impression_context(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The joined rows committed so far."""
    return spark.read.parquet(sink_dir)
