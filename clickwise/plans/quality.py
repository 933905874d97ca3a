"""Validation of the labelled click log.

Row reasons: ``null_clicked``, ``bad_label`` (not 0 or 1), ``repeat`` (each
copy of an identical row after the first), ``unknown_display`` and
``unknown_ad`` (dangling references).  Display reason ``clicks_not_one``:
among the display's distinct rows, the number clicked is not exactly one;
every row of such a display carries it.

Identical rows are counted by aggregation, never ranked with a window, so a
group of copies holding a large share of the log costs one pre-summed row
per task; quarantined copies are re-expanded in chunks spread over
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.relational import expand_copies
from clickwise.session import fresh_dir, materialize, read_table
from clickwise.sources.parquet import write_parquet

BASE_REASONS = ("null_clicked", "bad_label", "unknown_display", "unknown_ad", "clicks_not_one")
ROW_KEYS = ["display_id", "ad_id", "clicked"]


def flag_distinct_rows(clicks: DataFrame, displays: DataFrame, ads: DataFrame) -> DataFrame:
    """Distinct rows with their copy count ``n`` and one boolean per base reason.

    The known keys are written first, because only a join with a plain scan can be
    split where one ad has very many rows.
    """
    counted = clicks.groupBy(*ROW_KEYS).agg(F.count(F.lit(1)).alias("n"))
    per_display = counted.groupBy("display_id").agg(
        F.count_if(F.col("clicked") == 1).alias("__clicked_rows")
    )
    spark = clicks.sparkSession
    known_displays = displays.select("display_id").distinct().withColumn("__display_known", F.lit(True))
    known_displays = materialize(known_displays, fresh_dir(spark, "known-displays"))
    known_ads = ads.select("ad_id").distinct().withColumn("__ad_known", F.lit(True))
    known_ads = materialize(known_ads, fresh_dir(spark, "known-ads"))
    flagged = (
        counted.join(per_display, "display_id")
        .join(known_displays, "display_id", "left")
        .join(known_ads, "ad_id", "left")
    )
    return flagged.select(
        *ROW_KEYS,
        "n",
        F.col("clicked").isNull().alias("null_clicked"),
        (F.col("clicked").isNotNull() & ~F.col("clicked").isin(0, 1)).alias("bad_label"),
        F.col("__display_known").isNull().alias("unknown_display"),
        F.col("__ad_known").isNull().alias("unknown_ad"),
        (F.col("__clicked_rows") != 1).alias("clicks_not_one"),
    )


def reason_summary(flagged: DataFrame) -> DataFrame:
    """``reason, rows, displays`` for every reason that occurs."""
    aggs = []
    for r in BASE_REASONS:
        aggs += [
            F.sum(F.when(F.col(r), F.col("n"))).alias(f"{r}__rows"),
            F.count_distinct(F.when(F.col(r), F.col("display_id"))).alias(f"{r}__displays"),
        ]
    aggs += [
        F.sum(F.when(F.col("n") > 1, F.col("n") - 1)).alias("repeat__rows"),
        F.count_distinct(F.when(F.col("n") > 1, F.col("display_id"))).alias("repeat__displays"),
    ]
    wide = flagged.agg(*aggs)
    reasons = list(BASE_REASONS) + ["repeat"]
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("reason"),
                        F.col(f"{r}__rows").cast("bigint").alias("rows"),
                        F.col(f"{r}__displays").cast("bigint").alias("displays"),
                    )
                    for r in reasons
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.where(F.col("rows") > 0)


def _reasons_array(with_repeat: bool):
    items = [F.when(F.col(r), F.lit(r)) for r in BASE_REASONS]
    if with_repeat:
        items.append(F.lit("repeat"))
    return F.array_compact(F.array(*items))


def validate_to(spark: SparkSession, root: str, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write the clean table and the quarantine (rows with their reasons) under
    ``out_dir`` and return the per-reason summary."""
    flagged = flag_distinct_rows(
        read_table(spark, root, "clicks_train"),
        read_table(spark, root, "displays"),
        read_table(spark, root, "promoted_content"),
    ).checkpoint(eager=True)
    clean_flag = ~F.greatest(*[F.col(r) for r in BASE_REASONS])
    write_parquet(flagged.where(clean_flag).select(*ROW_KEYS), f"{out_dir}/clean", mode)
    firsts = flagged.where(~clean_flag).select(*ROW_KEYS, _reasons_array(False).alias("reasons"), F.lit(1).cast("bigint").alias("__copies"))
    repeats = flagged.where(F.col("n") > 1).select(
        *ROW_KEYS, _reasons_array(True).alias("reasons"), (F.col("n") - 1).alias("__copies")
    )
    quarantine = expand_copies(firsts.unionByName(repeats), "__copies")
    write_parquet(quarantine, f"{out_dir}/quarantine", mode)
    return reason_summary(flagged)


def validate_click_log(spark: SparkSession, root: str) -> DataFrame:
    """``validate_to`` into a fresh folder under the checkpoint directory."""
    return validate_to(spark, root, fresh_dir(spark, "validated"))


VALIDATE_CLICK_LOG_SQL = """
WITH c AS (SELECT display_id, ad_id, clicked, COUNT(*) AS n FROM clicks_train GROUP BY display_id, ad_id, clicked),
d AS (SELECT display_id, COUNT(*) FILTER (WHERE clicked = 1) AS c1 FROM c GROUP BY display_id),
f AS (
  SELECT c.*, clicked IS NULL AS null_clicked,
         clicked IS NOT NULL AND clicked NOT IN (0, 1) AS bad_label,
         display_id NOT IN (SELECT display_id FROM displays) AS unknown_display,
         ad_id NOT IN (SELECT ad_id FROM promoted_content) AS unknown_ad,
         d.c1 <> 1 AS clicks_not_one
  FROM c JOIN d USING (display_id)),
s AS (
  SELECT 'null_clicked' AS reason, SUM(n) AS rows, COUNT(DISTINCT display_id) AS displays FROM f WHERE null_clicked
  UNION ALL SELECT 'bad_label', SUM(n), COUNT(DISTINCT display_id) FROM f WHERE bad_label
  UNION ALL SELECT 'unknown_display', SUM(n), COUNT(DISTINCT display_id) FROM f WHERE unknown_display
  UNION ALL SELECT 'unknown_ad', SUM(n), COUNT(DISTINCT display_id) FROM f WHERE unknown_ad
  UNION ALL SELECT 'clicks_not_one', SUM(n), COUNT(DISTINCT display_id) FROM f WHERE clicks_not_one
  UNION ALL SELECT 'repeat', SUM(n - 1), COUNT(DISTINCT display_id) FROM f WHERE n > 1)
SELECT reason, CAST(rows AS BIGINT) AS rows, CAST(displays AS BIGINT) AS displays FROM s WHERE rows > 0
"""
