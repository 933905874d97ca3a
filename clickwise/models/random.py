"""Seeded uniform placeholder scores that give a chance-level ranking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickwise.functions.hashing import seeded_uniform


def random_scores(
    rows: DataFrame,
    seed: int = 0,
    group: str = "display_id",
    item: str = "ad_id",
    out: str = "prediction",
) -> DataFrame:
    """``rows`` with ``out`` = seeded_hash(seed, group, item) / 2^60, in [0, 1).

    The score is a function of the row's keys alone, so it does not depend on
    partitioning, and repeated rows get the same score.
    """
    return rows.withColumn(out, seeded_uniform(seed, rows[group], rows[item]))


@dataclass(frozen=True)
class RandomScorer:
    """Scores that know nothing of the training rows."""

    seed: int = 0

    def fit(self, train: DataFrame) -> "RandomScorer":
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        return random_scores(rows, self.seed)
