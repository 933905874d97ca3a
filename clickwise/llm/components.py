"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import fresh_dir, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two long columns, ``a`` and ``b``.  Every round hooks each node's
    neighbours, and the node itself, to the smallest of them, first towards larger
    neighbours and then towards smaller ones, until the links form stars; the number
    of rounds grows with the logarithm of the longest chain.  Minima are written
    before they are joined, so that the join splits a node that holds many links.
    """
    spark = links.sparkSession

    def save(df: DataFrame) -> DataFrame:
        return materialize(df, fresh_dir(spark, "components"))

    def directed(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def minima(pairs: DataFrame) -> DataFrame:
        return save(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))

    edges = save(directed(links))
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(minima(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges_large = save(directed(large))
        # Neighbours are all smaller here; they and the node move to the smallest.
        small = edges_large.join(minima(edges_large), "a")
        hooked = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        new = save(directed(hooked))
        if _same(edges, new):
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select("b", "b").distinct()
            )
        edges = new


def _same(a: DataFrame, b: DataFrame) -> bool:
    def print_of(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    return print_of(a) == print_of(b)
