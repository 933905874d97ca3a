"""Logistic regression on hashed categorical features of an impression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Predictions stay inside (0, 1) by this margin, so that their log loss is finite.
MARGIN = 1e-6


def fit_hashed_logistic(
    rows: DataFrame, columns: list[str], label: str = "clicked", buckets: int = 1 << 18, penalty: float = 3.0, steps: int = 40
) -> PipelineModel:
    """Fit on the rows labelled 0 or 1; null values of ``columns`` have no feature.

    The model has one weight per bucket, so its size doesn't depend on the data.
    ``penalty`` weighs the squared weights against the summed loss of all rows, so
    more rows allow larger weights.
    """
    rows = rows.where(F.col(label).isin(0, 1))
    stages = [
        FeatureHasher(inputCols=columns, categoricalCols=columns, outputCol="__features", numFeatures=buckets),
        LogisticRegression(
            featuresCol="__features", labelCol=label, probabilityCol="__probability", rawPredictionCol="__raw",
            predictionCol="__class", regParam=penalty / max(rows.count(), 1), maxIter=steps, standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(rows)


def score_hashed_logistic(model: PipelineModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """``rows`` with the probability of label 1 as ``out``."""
    chance = F.get(vector_to_array("__probability"), F.lit(1))
    scored = model.transform(rows).withColumn(out, F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN)))
    return scored.select(*rows.columns, out)
