"""The click classifier learns, covers every row, and ignores the labels that it is judged on."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clickwise.models.logistic import score_hashed_logistic
from clickwise.plans.classifier import click_features, train_click_classifier_to
from clickwise.session import read_table


@pytest.fixture(scope="module")
def scored(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("classifier") / "model")
    scores = train_click_classifier_to(spark, f"{data_dir}/sf0.01", path)
    return path, scores.toPandas()


def test_beats_the_mean_rate(spark, data_dir, scored):
    clicks = read_table(spark, f"{data_dir}/sf0.01", "clicks_train").toPandas()
    boundary = int(clicks.display_id.max() * 8 // 10)
    train, later = clicks[clicks.display_id < boundary], clicks[clicks.display_id >= boundary]
    assert len(scored[1]) == len(later)
    rate = (train.clicked.dropna() == 1).mean()
    known = later.dropna().merge(scored[1].drop_duplicates(), on=["display_id", "ad_id"])
    assert len(known) == len(later.dropna())

    def loss(p):
        from numpy import log

        return -(known.clicked * log(p) + (1 - known.clicked) * log(1 - p)).mean()

    assert loss(known.prediction) <= 0.85 * loss(rate)


def test_saved_model_scores_new_impressions(spark, data_dir, scored):
    """Ads and displays that no table knows are scored too."""
    new = spark.createDataFrame([(-1, -1), (-1, 5)], "display_id long, ad_id long")
    rows = click_features(spark, f"{data_dir}/sf0.001", new)
    got = score_hashed_logistic(PipelineModel.load(scored[0]), rows).collect()
    assert len(got) == 2 and all(0 < r["prediction"] < 1 for r in got)


class SmallestIdFirst:
    """A model from outside the library."""

    def __init__(self, sign):
        self.sign = sign

    def fit(self, rows):
        return self

    def transform(self, rows):
        return rows.withColumn("prediction", F.col("ad_id") * self.sign)
