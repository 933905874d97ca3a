"""Dense positions and prefix sums without a single-task window.

A window with no ``partitionBy`` runs in one task and ``monotonically_increasing_id``
leaves gaps, so neither gives dense codes at scale.  Instead the rows are
range-partitioned on the order key and sorted inside each partition; a
partition-local position is taken in that order and the result is
checkpointed, so the partition contents cannot change between counting and
numbering (range bounds are sampled, and a recomputation could pick other
bounds).  The per-partition totals form a table with one row per partition,
bounded by the partition count rather than the data, whose running offsets
are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import checkpoint_root

_PID = "__pid"
_LOCAL = "__local"
# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_exprs(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_index(
    df: DataFrame,
    order: Sequence,
    name: str = "index",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order`` plus ``start``.

    Positions are dense and unique; rows equal in every order key get
    adjacent positions in an unspecified order.  ``order`` may hold column
    names or sort expressions (``F.col('x').desc()``).
    """
    checkpoint_root(df.sparkSession)
    sort_cols = _sort_exprs(order)
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id()
            - F.shiftleft(F.col(_PID).cast("bigint"), _RECORD_BITS),
        )
        .checkpoint(eager=True)
    )
    offsets = _offsets(ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n")), "__n")
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__n_before") + F.col(_LOCAL) + F.lit(start))
        .drop(_PID, _LOCAL, "__n_before")
    )


def _offsets(per_partition: DataFrame, *sums: str) -> DataFrame:
    """Exclusive running totals over the per-partition table.

    The table has one row per partition, so this window's single task is
    bounded by the partition count.
    """
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    out = per_partition
    for s in sums:
        out = out.withColumn(f"{s}_before", F.coalesce(F.sum(s).over(w), F.lit(0)))
    return out.select(_PID, *[f"{s}_before" for s in sums])


def prefix_sums(
    df: DataFrame,
    order: Sequence,
    weights: dict[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, for each ``weights`` item ``out: col``, the sum of ``col`` over rows
    that come strictly earlier in ``order`` (an exclusive running total).

    Rows equal in every order key are ordered arbitrarily among themselves,
    so callers that need tie-free totals aggregate to distinct keys first.
    """
    checkpoint_root(df.sparkSession)
    sort_cols = _sort_exprs(order)
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(_PID).agg(
        *[F.sum(c).alias(f"__t_{out}") for out, c in weights.items()]
    )
    offsets = _offsets(totals, *[f"__t_{out}" for out in weights])
    within = Window.partitionBy(_PID).orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = ranged.join(F.broadcast(offsets), _PID)
    for name, c in weights.items():
        out = out.withColumn(
            name,
            F.col(f"__t_{name}_before") + F.coalesce(F.sum(c).over(within), F.lit(0)),
        )
    return out.drop(_PID, *[f"__t_{n}_before" for n in weights])


def last_known(df: DataFrame, order: str, value: str, name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the non-null ``value`` of the latest row at or before each row in ``order``.

    Rows equal in ``order`` see each other's value.  At most one of them should have one.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df, num_partitions), order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    latest = ranged.where(F.col(value).isNotNull()).groupBy(_PID).agg(F.max_by(value, order).alias("__last"))
    # One row per partition; those without a value hand on the one before.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.select(_PID).distinct().join(latest, _PID, "left").select(_PID, F.last("__last", True).over(before).alias("__carried"))
    within = Window.partitionBy(_PID).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(parts), _PID)
    return out.withColumn(name, F.coalesce(F.last(value, True).over(within), "__carried")).drop(_PID, "__carried")
