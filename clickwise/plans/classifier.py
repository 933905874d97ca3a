"""Click probability from ad, display and page features together."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.models.logistic import fit_hashed_logistic, score_hashed_logistic
from clickwise.operators.relational import country_of
from clickwise.operators.splits import split_by_key_fraction
from clickwise.operators.topk import top_category_per_document
from clickwise.plans.features import TRAIN_FRACTION
from clickwise.session import fresh_dir, materialize, read_table

FEATURES = [
    "ad_id", "campaign_id", "advertiser_id", "ads_shown", "platform", "country", "geo_location", "category_id",
    "ad_platform", "advertiser_category",
]


def click_features(spark: SparkSession, root: str, impressions: DataFrame) -> DataFrame:
    """``impressions`` (``display_id, ad_id``, ...) with the columns in ``FEATURES``.

    Rows whose display or ad is unknown stay, with nulls.  No feature uses a label.
    """
    pages = top_category_per_document(read_table(spark, root, "documents_categories")).select("document_id", "category_id")
    pages = materialize(pages, fresh_dir(spark, "page-categories"))
    displays = read_table(spark, root, "displays").select("display_id", "document_id", "platform", "geo_location")
    displays = displays.join(pages, "document_id", "left").drop("document_id")
    shown = impressions.groupBy("display_id").agg(F.count_distinct("ad_id").alias("ads_shown"))
    context = materialize(shown.join(displays, "display_id", "left"), fresh_dir(spark, "display-context"))
    ads = read_table(spark, root, "promoted_content").select("ad_id", "campaign_id", "advertiser_id")
    return (
        impressions.join(context, "display_id").join(ads, "ad_id", "left")
        .withColumn("country", country_of("geo_location"))
        .withColumn("ad_platform", F.concat("ad_id", F.lit("/"), "platform"))
        .withColumn("advertiser_category", F.concat("advertiser_id", F.lit("/"), "category_id"))
    )


def train_click_classifier_to(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Fit on the earlier displays, save the model to ``model_path`` and score the later ones with it.

    A saved model is read with ``PipelineModel.load`` and scores any impressions that
    ``click_features`` has prepared, through ``score_hashed_logistic``.
    """
    clicks = split_by_key_fraction(read_table(spark, root, "clicks_train"), "display_id", TRAIN_FRACTION)
    rows = materialize(click_features(spark, root, clicks), fresh_dir(spark, "click-features"))
    fit_hashed_logistic(rows.where("split = 'train'"), FEATURES).write().save(model_path)
    model = PipelineModel.load(model_path)
    return score_hashed_logistic(model, rows.where("split = 'validation'")).select("display_id", "ad_id", "prediction")


def train_click_classifier(spark: SparkSession, root: str) -> DataFrame:
    """``train_click_classifier_to`` with a fresh folder under the checkpoint directory."""
    return train_click_classifier_to(spark, root, fresh_dir(spark, "click-classifier"))
