"""A ranker that learns from which of two ads shown together was clicked.

Every ad has a few click rates: its own and those of the groups that it belongs to.
The ranker weighs their log-odds so that in pairs of a clicked and an unclicked ad of
one display the clicked one scores higher.  What all ads of a display share, such as
its user or hour, cancels out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import fresh_dir, materialize

#: Steps of Newton's method at most, and the change of all weights below which it ends.
STEPS, SETTLED = 25, 1e-6


@dataclass(frozen=True)
class AdScores:
    """A score per ad; the row without an ad gives that of all others."""

    table: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        others = self.table.where("ad_id IS NULL").first()["score"]
        scores = self.table.where("ad_id IS NOT NULL").select("ad_id", F.col("score").alias("__score"))
        return rows.join(scores, "ad_id", "left").withColumn("prediction", F.coalesce("__score", F.lit(others))).drop("__score")

    def save(self, path: str) -> None:
        """Write the scores as Parquet to ``path``, which must not exist."""
        self.table.write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> AdScores:
        return AdScores(spark.read.parquet(path))


def log_odds(clicks: Column, impressions: Column, overall: float, strength: float) -> Column:
    """Of the click rate shrunk toward ``overall``."""
    hits = clicks + strength * overall
    return F.ln(hits / (impressions + strength - hits))


def display_pairs(rows: DataFrame) -> DataFrame:
    """``gap``: by how much each of the clicked ad's ``rates`` exceeds the unclicked one's, for every pair.

    Pairs are ads of one display, labelled 1 and 0; repeated rows count once.
    """
    def side(label: int) -> Column:
        return F.collect_set(F.when(F.col("clicked") == label, F.struct("ad_id", "rates")))

    shown = rows.groupBy("display_id").agg(side(1).alias("clicked"), side(0).alias("passed"))
    pairs = shown.select(F.explode("clicked").alias("won"), "passed").select("won", F.explode("passed").alias("lost"))
    return pairs.select(F.zip_with("won.rates", "lost.rates", lambda a, b: a - b).alias("gap"))


def fit_weights(pairs: DataFrame, size: int, penalty: float = 1.0) -> np.ndarray:
    """Weights with the least sum of ``ln(1 + exp(-weights * gap))`` plus ``penalty`` times their squares, halved."""
    weights = np.zeros(size)
    gap = [F.get("gap", F.lit(i)) for i in range(size)]
    for _ in range(STEPS):
        score = sum((float(w) * g for w, g in zip(weights, gap)), F.lit(0.0))
        miss = 1 / (1 + F.exp(score))  # how likely the pair is the wrong way round
        slopes = [F.sum(miss * g) for g in gap]
        bends = [F.sum(miss * (1 - miss) * gap[i] * gap[j]) for i in range(size) for j in range(size)]
        found = np.array([v or 0.0 for v in pairs.agg(*slopes, *bends).first()])
        step = np.linalg.solve(found[size:].reshape(size, size) + penalty * np.eye(size), found[:size] - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < SETTLED:
            break
    return weights


@dataclass(frozen=True)
class PairwiseRanker:
    """Learns to order the ads of a display from their own and their ``groups``' click rates.

    ``ads`` gives the groups of each ad.  Rates come from one half of the displays and
    weights from pairs of the other half, so that no ad is judged by its own click;
    the rates are then counted again over all displays.
    """

    ads: DataFrame
    groups: tuple[str, ...] = ("document_id", "campaign_id", "advertiser_id")
    strength: float = 10.0

    def rates(self, rows: DataFrame) -> DataFrame:
        """``ad_id`` and ``rates``, the log-odds of its own and its groups' click rates; the row without an ad is for all others."""
        told = rows.where(F.col("clicked").isin(0, 1) & F.col("ad_id").isNotNull())
        own = told.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("c"))
        known = materialize(
            self.ads.select("ad_id", *self.groups).where("ad_id IS NOT NULL").join(own, "ad_id", "full").na.fill(0, ["n", "c"]),
            fresh_dir(rows.sparkSession, "ad-counts"),
        )
        n, c = known.agg(F.sum("n"), F.sum("c")).first()
        # Half a click more on either side keeps the odds finite.
        overall = ((c or 0) + 0.5) / ((n or 0) + 1)
        middle = float(np.log(overall / (1 - overall)))
        columns = [log_odds(F.col("c"), F.col("n"), overall, self.strength)]
        table = known
        for group in self.groups:
            total = known.where(F.col(group).isNotNull()).groupBy(group).agg(F.sum("n").alias("gn"), F.sum("c").alias("gc"))
            odds = materialize(
                total.select(group, log_odds(F.col("gc"), F.col("gn"), overall, self.strength).alias(f"__{group}")), fresh_dir(rows.sparkSession, "group-odds")
            )
            table = table.join(odds, group, "left")
            columns.append(F.coalesce(f"__{group}", F.lit(middle)))
        others = rows.sparkSession.createDataFrame([(None, [middle] * len(columns))], "ad_id long, rates array<double>")
        return materialize(table.select("ad_id", F.array(*columns).alias("rates")).union(others), fresh_dir(rows.sparkSession, "ad-rates"))

    def fit(self, train: DataFrame) -> AdScores:
        half = F.pmod(F.xxhash64("display_id"), F.lit(2))
        rates = self.rates(train.where(half == 0))
        judged = train.where((half == 1) & F.col("clicked").isin(0, 1)).select("display_id", "ad_id", "clicked")
        others = F.array(*map(F.lit, rates.where("ad_id IS NULL").first()["rates"]))
        judged = judged.join(rates.where("ad_id IS NOT NULL"), "ad_id", "left").withColumn("rates", F.coalesce("rates", others))
        pairs = materialize(display_pairs(judged), fresh_dir(train.sparkSession, "display-pairs"))
        weights = fit_weights(pairs, len(self.groups) + 1)
        terms = F.zip_with("rates", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
        scores = self.rates(train).select("ad_id", F.aggregate(terms, F.lit(0.0), lambda a, b: a + b).alias("score"))
        return AdScores(materialize(scores, fresh_dir(train.sparkSession, "pairwise-scores")))
