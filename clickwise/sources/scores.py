"""Score files written by outside scorers, attached to exported rows by position.

A score file holds one decimal per line and has no keys: line *i* scores the
*i*-th exported example.  Spark does not promise file order, so each line's
ordinal is rebuilt from its file path, the start of the file split it was
read from and its position inside that split, then made dense with
``dense_index``.  The exported rows are numbered the same way in export
order, and the two are joined on that number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.dense import dense_index

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_score_file(spark: SparkSession, path: str, out: str = "prediction") -> DataFrame:
    """``position, prediction`` for every line of the file(s) at ``path``.

    Files are taken in name order and lines in file order; surrounding white
    space is ignored.  A line that is not a number raises an error.
    """
    lines = spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
    )
    text = F.regexp_replace("value", r"^\s+|\s+$", "")
    checked = lines.select(
        "__file",
        "__block",
        "__seq",
        F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("not a score: "), F.col("value"))))
        .alias(out),
    )
    return dense_index(checked, ["__file", "__block", "__seq"], "position").select(
        "position", out
    )


def attach_scores(
    rows: DataFrame, order: Sequence[str], scores: DataFrame, out: str = "prediction"
) -> DataFrame:
    """Give the *i*-th row of ``rows`` in ``order`` the score at position *i*.

    Rows equal in every order key are interchangeable, so any order among
    them gives the same result.  Unequal counts raise ``ValueError``.
    """
    numbered = dense_index(rows, list(order), "position")
    n_rows, n_scores = numbered.count(), scores.count()
    if n_rows != n_scores:
        raise ValueError(f"{n_scores} scores for {n_rows} rows")
    return numbered.join(scores.select("position", out), "position").drop("position")
