"""Splits that keep every display whole.

* ``split_by_key_fraction``: train below ``floor(fraction * max(key))``.
* ``split_by_boundary``: train up to and including a fixed boundary.
* ``holdout_groups`` / ``label_group_holdout``: exactly ``n // 10`` (by default)
  whole groups chosen by a seeded hash, independent of partitioning.
"""

from __future__ import annotations

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.hashing import hash_text

# The hash cut looks at the first four hex digits of each digest: 65,536
# buckets, so the one bucket that must be ranked exactly holds about
# 1/65,536 of the groups however large the data grows.
_BUCKET_HEX_DIGITS = 4


def max_value(df: DataFrame, column: str):
    """Largest non-null value of ``column`` (a one-row aggregate)."""
    return df.agg(F.max(column)).first()[0]


def key_fraction_threshold(max_key: int, train_fraction: float | str = "0.8") -> int:
    """``floor(train_fraction * max_key)`` in exact decimal arithmetic."""
    product = Decimal(str(train_fraction)) * Decimal(int(max_key))
    return int(product.to_integral_value(rounding=ROUND_FLOOR))


def split_by_key_fraction(
    df: DataFrame,
    key: str = "display_id",
    train_fraction: float | str = "0.8",
    train_label: str = "train",
    test_label: str = "validation",
    split_col: str = "split",
) -> DataFrame:
    """Label rows ``train`` where ``key < floor(train_fraction * max(key))``.

    The fraction is of the largest id, not of the rows; all rows of one key
    fall on the same side.
    """
    threshold = key_fraction_threshold(max_value(df, key), train_fraction)
    return df.withColumn(
        split_col,
        F.when(F.col(key) < F.lit(threshold), F.lit(train_label)).otherwise(
            F.lit(test_label)
        ),
    )


def split_by_boundary(
    df: DataFrame,
    boundary: int,
    key: str = "display_id",
    train_label: str = "train",
    test_label: str = "test",
    split_col: str = "split",
) -> DataFrame:
    """Label rows ``train`` where ``key <= boundary``; the boundary belongs to train."""
    return df.withColumn(
        split_col,
        F.when(F.col(key) <= F.lit(boundary), F.lit(train_label)).otherwise(
            F.lit(test_label)
        ),
    )


def holdout_groups(
    df: DataFrame,
    key: str = "display_id",
    seed: int | str = 0,
    fraction_divisor: int = 10,
) -> DataFrame:
    """The ``n // fraction_divisor`` distinct ``key`` values whose lowercase MD5
    hex of ``'<seed>:<key>'`` is smallest (ties by the smaller key).

    Exact at any scale: groups are counted per digest-prefix bucket, the
    bucket holding the cut is found from that small table, every group in a
    lower bucket is kept and only the cut bucket is ranked.
    """
    groups = df.select(key).where(F.col(key).isNotNull()).distinct()
    digest = F.md5(hash_text(seed, F.col(key)))
    hashed = groups.select(
        key,
        digest.alias("__digest"),
        F.conv(F.substring(digest, 1, _BUCKET_HEX_DIGITS), 16, 10)
        .cast("int")
        .alias("__bucket"),
    )
    per_bucket = hashed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most 16 ** _BUCKET_HEX_DIGITS small rows, whatever the data size.
    counts = sorted((int(r["__bucket"]), int(r["__n"])) for r in per_bucket.collect())
    n = sum(c for _, c in counts)
    k = n // fraction_divisor
    if k == 0:
        return hashed.select(key).limit(0)
    before = 0
    for cut_bucket, c in counts:
        if before + c >= k:
            need = k - before
            break
        before += c
    below = hashed.where(F.col("__bucket") < F.lit(cut_bucket)).select(key)
    in_cut = (
        hashed.where(F.col("__bucket") == F.lit(cut_bucket))
        .withColumn(
            "__rank",
            F.row_number().over(
                Window.partitionBy("__bucket").orderBy("__digest", key)
            ),
        )
        .where(F.col("__rank") <= F.lit(need))
        .select(key)
    )
    return below.unionByName(in_cut)


def label_group_holdout(
    df: DataFrame,
    key: str = "display_id",
    seed: int | str = 0,
    fraction_divisor: int = 10,
    split_col: str = "split",
    holdout_label: str = "holdout",
    fit_label: str = "fit",
) -> DataFrame:
    """Every row of ``df`` with ``split_col`` 'holdout' or 'fit' by whole group."""
    held = holdout_groups(df, key, seed, fraction_divisor).withColumn(
        "__held", F.lit(True)
    )
    return (
        df.join(held, key, "left")
        .withColumn(
            split_col,
            F.when(F.col("__held"), F.lit(holdout_label)).otherwise(F.lit(fit_label)),
        )
        .drop("__held")
    )


def semi_join_groups(df: DataFrame, groups: DataFrame, key: str = "display_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``groups``."""
    return df.join(groups.select(key), key, "left_semi")


def anti_join_groups(df: DataFrame, groups: DataFrame, key: str = "display_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``groups``."""
    return df.join(groups.select(key), key, "left_anti")
