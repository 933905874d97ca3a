"""Exact similarity join of sets.

Equal sets form a class, and only the class's smallest key takes part in the join.
Two sets of sizes n and m that are similar enough share at least a known number of
members.  So they also share one among the first few of each, however members are
ordered; with rare members first, few sets meet that aren't similar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import fresh_dir, materialize

#: Keeps products that should be whole numbers from being rounded up.
_SLACK = 1e-9


def similar_sets(members: DataFrame, key: str, member: str, least: float = 0.5) -> DataFrame:
    """``key, similar, similarity`` for sets whose Jaccard similarity is at least ``least`` (above 0).

    ``members`` has a row for each member of each set; repeated rows count once, and rows
    with a null key or member are left out.  A class's smallest key is linked to each other
    key of the class with similarity 1, and to the smallest keys of similar classes.
    ``key`` is the smaller one of a link.
    """
    spark = members.sparkSession
    rows = members.select(F.col(key).alias("key"), F.col(member).alias("member")).where("key IS NOT NULL AND member IS NOT NULL")
    sets = materialize(rows.groupBy("key").agg(F.array_sort(F.collect_set("member")).alias("members")), fresh_dir(spark, "sets"))
    classes = materialize(sets.groupBy("members").agg(F.min("key").alias("first")), fresh_dir(spark, "set-classes"))
    equal = sets.join(classes, "members").where("key > first").select(F.col("first").alias("key"), F.col("key").alias("similar"), F.lit(1.0).alias("similarity"))

    single = classes.select("first", F.explode("members").alias("member"))
    frequency = materialize(single.groupBy("member").agg(F.count(F.lit(1)).alias("sets")), fresh_dir(spark, "member-frequency"))
    ordered = single.join(frequency, "member").groupBy("first").agg(F.array_sort(F.collect_list(F.struct("sets", "member"))).alias("rarest"))
    ordered = materialize(ordered.select("first", F.transform("rarest", lambda m: m["member"]).alias("members"), F.size("rarest").alias("n")), fresh_dir(spark, "ordered-sets"))

    sizes = F.sequence(F.ceil(F.col("n") * least - _SLACK), F.floor(F.col("n") / least + _SLACK))
    shared = F.ceil((F.col("n") + F.col("m")) * (least / (1 + least)) - _SLACK)
    offered = ordered.withColumn("m", F.explode(sizes)).withColumn("member", F.explode(F.slice("members", F.lit(1), (F.col("n") - shared + 1).cast("int"))))
    small = offered.where("n <= m").select("member", "n", "m", F.col("first").alias("a"), F.col("members").alias("a_members"))
    large = offered.where("n >= m").select("member", F.col("m").alias("n"), F.col("n").alias("m"), F.col("first").alias("b"), F.col("members").alias("b_members"))
    common = F.size(F.array_intersect("a_members", "b_members"))
    # Sets of one size meet twice, once from either side.
    met = small.join(large, ["member", "n", "m"]).where("n < m OR a < b").withColumn("similarity", common / (F.col("n") + F.col("m") - common))
    near = met.where(F.col("similarity") >= least - _SLACK).select(F.least("a", "b").alias("key"), F.greatest("a", "b").alias("similar"), "similarity").distinct()
    return equal.union(near).withColumnRenamed("key", key)
