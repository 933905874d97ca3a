"""Confidence intervals of ranking metrics, by resampling whole groups.

In each resample every group counts as often as a Poisson draw with mean 1 says, which
is how often each of many groups comes up when as many are drawn with replacement.
The draw depends on the group's key, the resample and the seed alone.  So all resamples
and models are measured in one pass, on the same draws, and reruns agree.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose draws for all resamples are held at once.
ROWS = 512
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _poisson_table(bits: int = 16) -> np.ndarray:
    """The draw for each value of a uniform number of so many bits."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(upto, (np.arange(1 << bits) + 0.5) / (1 << bits)).astype(np.float32)


def draws(keys: np.ndarray, resamples: int, table: np.ndarray) -> np.ndarray:
    """How often each key's group counts in each resample; one row per key."""
    x = keys.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * _GOLDEN
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return table[(x ^ x >> np.uint64(31)) >> np.uint64(48)]


def _by_resample(found: dict[int, np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per model and resample, with the model's sums as columns."""
    part = TaskContext.get().partitionId()
    for model, sums in found.items():
        n = sums.shape[1]
        fixed = [pa.array(np.full(n, part, np.int32)), pa.array(np.full(n, model, np.int32)), pa.array(np.arange(n, dtype=np.int32))]
        yield pa.RecordBatch.from_arrays([*fixed, *map(pa.array, sums)], ["part", "model", "resample", *names])


def resampled_means(values: DataFrame, resamples: int) -> DataFrame:
    """``model, resample, value``: the mean over groups, given ``model, draw_key, value`` for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found = _poisson_table(), defaultdict(lambda: np.zeros((2, resamples)))
        for batch in batches:
            model, key, value = (c.to_numpy() for c in batch.columns)
            for m in np.unique(model).tolist():
                rows = np.flatnonzero(model == m)
                for i in range(0, len(rows), ROWS):
                    own = rows[i : i + ROWS]
                    times = draws(key[own], resamples, table)
                    found[m] += (value[own] @ times, times.sum(axis=0))
        yield from _by_resample(found, ["total", "n"])

    sums = values.select("model", "draw_key", "value").mapInArrow(run, "part int, model int, resample int, total double, n double")
    return sums.groupBy("model", "resample").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("value"))


def resampled_auc(rows: DataFrame, resamples: int) -> DataFrame:
    """``model, resample, value``: pooled ROC AUC, given ``model, score, draw_key, clicked`` (0 or 1) for each row.

    Rows are sorted by score over the whole cluster.  Each task counts the pairs within its
    range of scores, and pairs of two ranges follow from the ranges' totals.  Value is null
    where a resample lacks one of the classes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _poisson_table()
        found = defaultdict(lambda: np.zeros((3, resamples)))  # pairs won, clicked, not clicked
        last, tied = None, np.zeros((2, resamples))  # rows with the latest score, clicked and not

        def close() -> None:
            if last is not None:
                own = found[last[0]]
                own += (tied[0] * (own[2] + tied[1] / 2), tied[0], tied[1])

        for batch in batches:
            model, score, key, clicked = (c.to_numpy() for c in batch.columns)
            for i in range(0, len(key), ROWS):
                times = draws(key[i : i + ROWS], resamples, table)
                m, s, hit = model[i : i + ROWS], score[i : i + ROWS], clicked[i : i + ROWS].astype(bool)
                starts = np.flatnonzero(np.concatenate(([True], (m[1:] != m[:-1]) | (s[1:] != s[:-1]))))
                for a, b in zip(starts, np.append(starts[1:], len(s))):
                    if (m[a], s[a]) != last:
                        close()
                        last, tied = (m[a], s[a]), np.zeros((2, resamples))
                    tied += (times[a:b][hit[a:b]].sum(axis=0), times[a:b][~hit[a:b]].sum(axis=0))
        close()
        yield from _by_resample({int(m): sums for m, sums in found.items()}, ["won", "hits", "misses"])

    ordered = rows.select("model", "score", "draw_key", "clicked").repartitionByRange("model", "score").sortWithinPartitions("model", "score")
    sums = ordered.mapInArrow(run, "part int, model int, resample int, won double, hits double, misses double")
    lower = Window.partitionBy("model", "resample").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("won") + F.col("hits") * F.coalesce(F.sum("misses").over(lower), F.lit(0.0))
    return sums.withColumn("won", won).groupBy("model", "resample").agg(
        F.try_divide(F.sum("won"), F.sum("hits") * F.sum("misses")).alias("value")
    )
