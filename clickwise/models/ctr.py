"""Per-ad click-through rate shrunk toward zero: ``clicks / (impressions + reg)``.

Impressions count every row (repeats and rows with a missing label too);
clicks count rows labelled 1.  Ads never seen in training score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import fresh_dir, materialize


def ad_counts(rows: DataFrame, item: str = "ad_id", label: str = "clicked") -> DataFrame:
    """Impressions and clicks per item; partial aggregation keeps hot ads cheap."""
    return rows.groupBy(item).agg(
        F.count(F.lit(1)).cast("bigint").alias("impressions"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("clicks"),
    )


def fit_smoothed_ctr(
    train: DataFrame, reg: float = 10.0, item: str = "ad_id", label: str = "clicked"
) -> DataFrame:
    """Model table ``item, impressions, clicks, score``."""
    return ad_counts(train, item, label).withColumn(
        "score",
        F.try_divide(
            F.col("clicks").cast("double"), F.col("impressions").cast("double") + F.lit(float(reg))
        ),
    )


def score_smoothed_ctr(
    model: DataFrame, rows: DataFrame, item: str = "ad_id", out: str = "prediction"
) -> DataFrame:
    """``rows`` with ``out``: the item's smoothed rate, 0 for unseen items."""
    scores = model.select(item, F.col("score").alias("__score"))
    return (
        rows.join(scores, item, "left")
        .withColumn(out, F.coalesce(F.col("__score"), F.lit(0.0)))
        .drop("__score")
    )


@dataclass(frozen=True)
class ClickRateModel:
    """Fitted rates, one row per ad."""

    table: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        return score_smoothed_ctr(self.table, rows)


@dataclass(frozen=True)
class SmoothedClickRate:
    """Scores an ad by its clicks over its impressions plus ``reg``.

    The fitted table is written first: a join with a plain scan can be split where
    one ad has very many impressions, a join with an aggregate on the ad can't.
    """

    reg: float = 10.0

    def fit(self, train: DataFrame) -> ClickRateModel:
        return ClickRateModel(materialize(fit_smoothed_ctr(train, self.reg), fresh_dir(train.sparkSession, "click-rates")))


@dataclass(frozen=True)
class GroupClickRate:
    """Scores an ad by the smoothed click rate of all ads that share its ``group``.

    ``ads`` maps each ``ad_id`` to its ``group`` column, such as a campaign.  Impressions
    are counted per ad before they meet that table.  Ads that it lacks score 0.
    """

    ads: DataFrame
    group: str
    reg: float = 10.0

    def fit(self, train: DataFrame) -> ClickRateModel:
        ads = self.ads.select("ad_id", self.group)
        rates = ad_counts(train).join(ads, "ad_id").groupBy(self.group).agg(
            (F.sum("clicks") / (F.sum("impressions") + F.lit(self.reg))).alias("score")
        )
        table = ads.join(rates, self.group).select("ad_id", "score")
        return ClickRateModel(materialize(table, fresh_dir(train.sparkSession, "group-rates")))
