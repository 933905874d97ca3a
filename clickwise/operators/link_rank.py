"""Importance of pages by where links lead: a random walk that jumps to any page now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import fresh_dir, materialize

STEPS_PER_TABLE = 6


def link_importance(
    pages: DataFrame, links: DataFrame, follow: float = 0.85, precision: float = 1e-11
) -> DataFrame:
    """``page, importance`` for every one of the distinct ``pages``; importance sums to 1.

    ``links`` has ``source, target, times``, one row per pair.  A walker follows a link
    with chance ``follow`` (in proportion to ``times``) and else jumps to any page; from
    a page without links it always jumps.  Jumps give every page the same amount, so the
    walk's visits are a multiple of ``v = 1 + follow * (visits passed on by links)``.
    That equation has no term that all pages must be summed up for, and is solved by
    repetition from ``v = 1``: each step adds the visits that arrive over one more link.
    It ends when all further steps together can add no more than ``precision`` of the total.
    """
    spark = pages.sparkSession
    all_from = links.groupBy("source").agg(F.sum("times").alias("all"))
    shares = links.join(all_from, "source").select("source", "target", (F.lit(follow) * F.col("times") / F.col("all")).alias("share"))
    shares = materialize(shares, fresh_dir(spark, "link-shares"))
    once = materialize(pages.select("page", F.lit(1.0).alias("visits")), fresh_dir(spark, "link-pages"))

    def step(visits: DataFrame) -> DataFrame:
        passed = shares.join(visits, shares["source"] == visits["page"]).select("target", F.col("share") * F.col("visits"))
        return once.union(passed).groupBy("page").agg(F.sum("visits").alias("visits"))

    visits, total = once, float(once.count())
    while True:
        for _ in range(STEPS_PER_TABLE):
            visits = step(visits)
        visits = materialize(visits, fresh_dir(spark, "link-visits"))
        before, total = total, visits.agg(F.sum("visits")).first()[0] or 0.0
        # Each table's gain is at most follow ** STEPS_PER_TABLE times the gain before it.
        rate = follow**STEPS_PER_TABLE
        if (total - before) * rate / (1 - rate) <= precision * total:
            return visits.select("page", (F.col("visits") / total).alias("importance"))
