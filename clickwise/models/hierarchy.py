"""Click rates that lean on their group as far as the data supports.

An ad's true rate is taken to be drawn from a beta distribution around the rate of
its campaign, a campaign's around its advertiser's, and an advertiser's around that
of all impressions.  How strongly a level leans on the one above is fitted: it is the
strength under which the level's click counts are most likely.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.session import fresh_dir, materialize

#: Least and greatest strength, in impressions that the parent's rate is worth.
STRENGTHS = (0.1, 10_000.0)
#: Strengths tried at once, and how often the range around the best one is narrowed.
GRID, ROUNDS = 41, 5


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function of a positive column, by Stirling's series from 8 further up."""
    y = x + 8
    steps = x
    for i in range(1, 8):
        steps = steps * (x + i)
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * F.ln(y) - y + 0.5 * math.log(2 * math.pi) + series - F.ln(steps)


def log_likelihood(impressions: Column, clicks: Column, parent: Column, strength: Column) -> Column:
    """Of the clicks, when the true rate is drawn from a beta distribution around ``parent``."""
    a, b = strength * parent, strength * (1 - parent)
    hits = log_gamma(clicks + a) - log_gamma(a)
    misses = log_gamma(impressions - clicks + b) - log_gamma(b)
    return hits + misses - (log_gamma(impressions + strength) - log_gamma(strength))


def fit_strength(groups: DataFrame) -> float:
    """The likeliest strength for groups with ``impressions``, ``clicks`` and ``parent``, their parent's rate.

    Groups with equal figures are counted together, and each pass over them tries a whole
    grid of strengths.  Where all are equally likely, the least is taken.
    """
    told = groups.where("impressions > 0 AND parent > 0 AND parent < 1")
    figures = materialize(
        told.groupBy("impressions", "clicks", "parent").agg(F.count(F.lit(1)).alias("groups")), fresh_dir(groups.sparkSession, "group-figures")
    )
    low, high = STRENGTHS
    for _ in range(ROUNDS):
        grid = np.geomspace(low, high, GRID).tolist()
        tried = figures.select("*", F.posexplode(F.array(*map(F.lit, grid))).alias("place", "strength"))
        own = log_likelihood(*map(F.col, ("impressions", "clicks", "parent", "strength"))) * F.col("groups")
        found = {r["place"]: r["total"] for r in tried.groupBy("place").agg(F.sum(own).alias("total")).collect()}
        best = max(range(GRID), key=lambda i: found.get(i, 0.0))
        low, high = grid[max(best - 1, 0)], grid[min(best + 1, GRID - 1)]
    return grid[best]


@dataclass(frozen=True)
class HierarchicalRates:
    """Fitted rates per ad, and the rate of all impressions for ads that the table lacks."""

    table: DataFrame
    overall: float | None
    strengths: dict[str, float]

    def transform(self, rows: DataFrame) -> DataFrame:
        scores = self.table.select("ad_id", F.col("score").alias("__score"))
        overall = F.lit(self.overall).cast("double")
        return rows.join(scores, "ad_id", "left").withColumn("prediction", F.coalesce("__score", overall)).drop("__score")


@dataclass(frozen=True)
class HierarchicalClickRate:
    """Scores an ad by its clicks, shrunk toward the rates of the groups that hold it.

    ``ads`` gives each ad's groups, one column per level from the top down; a group is told
    by its own column and those before it.  Rows count if they are labelled 0 or 1.
    """

    ads: DataFrame
    levels: tuple[str, ...] = ("advertiser_id", "campaign_id")

    def fit(self, train: DataFrame) -> HierarchicalRates:
        spark = train.sparkSession
        counts = train.where(F.col("clicked").isin(0, 1)).groupBy("ad_id").agg(
            F.count(F.lit(1)).alias("impressions"), F.sum("clicked").cast("bigint").alias("clicks")
        )
        groups = self.ads.select("ad_id", *self.levels, F.lit(True).alias("grouped"))
        none = F.lit(0).cast("bigint")
        ads = materialize(
            groups.join(counts, "ad_id", "full").withColumns({c: F.coalesce(c, none) for c in ("impressions", "clicks")}),
            fresh_dir(spark, "ad-counts"),
        )
        overall = ads.agg(F.try_divide(F.sum("clicks"), F.sum("impressions"))).first()[0]
        parents, above, strengths = None, [], {}
        for level in (*self.levels, "ad_id"):
            keys = [*above, level]
            if level == "ad_id":
                own = ads
            else:
                own = ads.where("grouped").groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("impressions", "clicks")])
            if parents is not None:
                own = own.join(parents, above, "left")
            own = own.withColumn("parent", F.coalesce("parent", F.lit(overall)) if parents is not None else F.lit(overall).cast("double"))
            own = materialize(own, fresh_dir(spark, "group-counts"))
            strengths[level] = k = fit_strength(own)
            rate = (F.col("clicks") + k * F.col("parent")) / (F.col("impressions") + k)
            parents = own.select(*keys, rate.alias("parent")) if level != "ad_id" else own.select("ad_id", "impressions", "clicks", rate.alias("score"))
            above = keys
        return HierarchicalRates(parents, overall, strengths)
