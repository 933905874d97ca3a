"""Evaluation of scores produced outside Spark for an exported feature set.

An outside scorer reads the exported text examples and writes one score per
line.  ``attach_score_file`` gives each exported row its score by position;
``evaluate_scores_to`` computes pooled ROC AUC and MAP@12 on the validation
split, writes the metrics as JSON and the validation and test rankings as
``display_id,ad_id`` CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.idlists import format_id_list
from clickwise.operators.metrics import mean_average_precision, roc_auc
from clickwise.operators.ranking import rank_lists
from clickwise.plans.features import EXPORT_ORDER, FEATURE_SETS, in_each_split
from clickwise.sources.exports import write_ranking_csv
from clickwise.session import fresh_dir, materialize
from clickwise.sources.scores import attach_scores, read_score_file


def export_table(spark: SparkSession, root: str, name: str = "basic") -> DataFrame:
    """``split, display_id, ad_id, label`` of every exported split, written once
    to the shared checkpoint folder so later steps reuse it."""
    rows = in_each_split(FEATURE_SETS[name](spark, root)).select("split", "display_id", "ad_id", "label")
    return materialize(rows, fresh_dir(spark, "export-rows"))


def exported_rows(
    spark: SparkSession, root: str, split: str, name: str = "basic", table: DataFrame | None = None
) -> DataFrame:
    """The rows of one exported split: ``display_id, ad_id, label``.

    ``table`` is an ``export_table`` result to reuse; without it the
    feature set is computed.
    """
    if table is None:
        table = in_each_split(FEATURE_SETS[name](spark, root))
    return table.where(F.col("split") == split).select("display_id", "ad_id", "label")


def attach_score_file(
    spark: SparkSession,
    root: str,
    score_path: str,
    split: str = "cv",
    name: str = "basic",
    table: DataFrame | None = None,
) -> DataFrame:
    """``display_id, ad_id, label, prediction``: score *i* on the *i*-th exported row.

    A count mismatch between the file and the rows raises ``ValueError``.
    """
    rows = exported_rows(spark, root, split, name, table)
    return attach_scores(rows, EXPORT_ORDER, read_score_file(spark, score_path))


def evaluate_scores_to(
    spark: SparkSession,
    root: str,
    scores_dir: str,
    out_dir: str,
    name: str = "basic",
    mode: str = "errorifexists",
    table: DataFrame | None = None,
) -> DataFrame:
    """Metrics of the score files ``scores_dir/cv`` and ``scores_dir/test``.

    Writes ``out_dir/metrics`` (JSON ``roc_auc, map12``) and the rankings
    ``out_dir/ranking_cv`` and ``out_dir/ranking_test``; returns the metrics row.
    """
    if table is None:
        table = export_table(spark, root, name)
    scored = {
        s: attach_score_file(spark, root, f"{scores_dir}/{s}", s, name, table) for s in ("cv", "test")
    }
    cv = scored["cv"].withColumnRenamed("label", "clicked")
    auc = roc_auc(cv).first()["roc_auc"]
    mapk = mean_average_precision(cv, 12).first()["map12"]
    metrics = spark.createDataFrame([(auc, mapk)], "roc_auc double, map12 double")
    metrics.write.mode(mode).option("ignoreNullFields", "false").json(f"{out_dir}/metrics")
    for s, rows in scored.items():
        ranking = rank_lists(rows, out="__ids").select(
            "display_id", format_id_list(F.col("__ids")).alias("ad_id")
        )
        write_ranking_csv(ranking, f"{out_dir}/ranking_{s}", mode)
    return spark.read.schema("roc_auc double, map12 double").json(f"{out_dir}/metrics")
