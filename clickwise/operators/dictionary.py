"""Dictionary encoding of high-cardinality keys.

A dictionary is a DataFrame ``value, code`` with dense codes assigned in
ascending binary (UTF-8 byte) order of the value, so codes are identical at
any partition count and on any cluster.  Null never gets a code.  Codes are
assigned by ``dense_index`` (range partitioning, no single-task window), and
dictionaries are applied by join, never collected to the driver: user ids
alone can number in the billions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.dense import dense_index


def build_dictionary(
    values: DataFrame, start: int = 0, value: str = "value", code: str = "code"
) -> DataFrame:
    """Codes ``start..start+N-1`` for the distinct non-null ``value``s, in value order."""
    distinct = values.select(value).where(F.col(value).isNotNull()).distinct()
    return dense_index(distinct, [value], code, start)


def shared_dictionary(*sources: DataFrame, value: str = "value", code: str = "code") -> DataFrame:
    """One dense dictionary over the values of all ``sources`` (each a ``value`` column)."""
    union = sources[0].select(value)
    for s in sources[1:]:
        union = union.union(s.select(value))
    return build_dictionary(union, value=value, code=code)


def priority_dictionary(
    first: DataFrame, second: DataFrame, value: str = "value", code: str = "code"
) -> DataFrame:
    """Values of ``first`` take codes ``0..|first|-1``; values found only in
    ``second`` follow.  Both blocks are in value order."""
    tagged = first.select(value, F.lit(0).alias("__src")).union(
        second.select(value, F.lit(1).alias("__src"))
    )
    owner = (
        tagged.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.min("__src").alias("__src"))
    )
    return dense_index(owner, ["__src", value], code).drop("__src")


def apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    column: str,
    on_missing: str = "drop",
    value: str = "value",
    code: str = "code",
    out: str | None = None,
) -> DataFrame:
    """Replace ``column`` by its code, in place (or into ``out``, keeping the original).

    ``on_missing='drop'`` loses rows whose value is null or absent from the
    dictionary (an inner join); ``'keep'`` keeps them with a null code.
    """
    if on_missing not in ("drop", "keep"):
        raise ValueError("on_missing must be 'drop' or 'keep'")
    d = dictionary.select(F.col(value).alias("__value"), F.col(code).alias("__code"))
    how = "inner" if on_missing == "drop" else "left"
    joined = df.join(d, df[column] == d["__value"], how)
    if out:
        return joined.withColumnRenamed("__code", out).drop("__value")
    cols = [F.col("__code").alias(column) if c == column else F.col(c) for c in df.columns]
    return joined.select(*cols)


def encode_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by codes ``0..N-1`` built from its own values; rows
    with a null value are dropped."""
    dictionary = build_dictionary(df.select(F.col(column).alias("value")))
    return apply_dictionary(df, dictionary, column, "drop")


def factor_codes_for(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: 1-based codes of ``column`` in sorted value order; null stays null."""
    dictionary = build_dictionary(df.select(F.col(column).alias("value")), start=1)
    return apply_dictionary(df, dictionary, column, "keep", out=out)
