"""Click probabilities from scores: the best rising step function, by pooling adjacent violators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.dense import last_known
from clickwise.session import fresh_dir, materialize

BLOCKS = "score double, n bigint, clicks bigint"


def pool_violators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge blocks (first score, rows, clicks) that come by rising score until their rates rise too."""
    blocks: list[tuple[float, int, int]] = []
    for batch in batches:
        for score, n, clicks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            # Rates are compared as whole numbers, so equal ones always merge.
            while blocks and blocks[-1][2] * n >= clicks * blocks[-1][1]:
                first, more, hits = blocks.pop()
                score, n, clicks = first, n + more, clicks + hits
            blocks.append((score, n, clicks))
    if blocks:
        names = ["score", "n", "clicks"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks, strict=True)], names)


@dataclass(frozen=True)
class Calibration:
    """A step function: from each ``score`` of the table up to the next, its ``probability``."""

    table: DataFrame

    def apply(self, rows: DataFrame, score: str = "prediction", out: str = "probability") -> DataFrame:
        """``rows`` with the probability of their score; scores below all steps get the first one's.

        Each distinct score is looked up once.  Null scores, and all without any steps, get null.
        """
        steps = self.table.select("score", "probability")
        asked = rows.select(F.col(score).cast("double").alias("score")).where("score IS NOT NULL").distinct()
        points = asked.withColumn("probability", F.lit(None).cast("double")).withColumn("asked", F.lit(True))
        found = last_known(points.unionByName(steps.withColumn("asked", F.lit(False))), "score", "probability", "known")
        least = self.table.agg(F.min("probability")).first()[0]
        looked_up = found.where("asked").select(F.col("score").alias("__score"), F.coalesce("known", F.lit(least).cast("double")).alias(out))
        looked_up = materialize(looked_up, fresh_dir(rows.sparkSession, "calibrated-scores"))
        return rows.join(looked_up, F.col(score) == F.col("__score"), "left").drop("__score")

    def save(self, path: str) -> None:
        """Write the steps as Parquet to ``path``, which must not exist."""
        self.table.write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Calibration:
        return Calibration(spark.read.parquet(path))


def fit_calibration(scored: DataFrame, score: str = "prediction", label: str = "clicked") -> Calibration:
    """The rising function of the score with the least squared error over rows labelled 0 or 1.

    Rows are counted per score.  Every range of scores is pooled by its own task; what is
    left, one row per step, is pooled once more in one task.  Steps have rising rates, so
    there are at most about as many as the rows' number to the power of two thirds.
    """
    counts = scored.where(F.col(label).isin(0, 1) & F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("bigint").alias("clicks")
    )
    parts = counts.repartitionByRange("score").sortWithinPartitions("score").mapInArrow(pool_violators, BLOCKS)
    whole = parts.repartition(1).sortWithinPartitions("score").mapInArrow(pool_violators, BLOCKS)
    table = whole.select("score", "n", "clicks", (F.col("clicks") / F.col("n")).alias("probability"))
    return Calibration(materialize(table, fresh_dir(scored.sparkSession, "calibration")))
