"""Splits of the labelled log and sparse feature-set exports.

A feature set is a name owning four splits of examples: ``train`` and
``cv`` (the two sides of the 80 % display-id split), ``full_train`` (all
labelled impressions) and ``test`` (the unlabelled impressions).  The
``basic`` set describes an impression by its user code and its ad id; the
``rich`` set gives user, ad, advertiser, page and platform a field each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.sparse import format_example
from clickwise.operators.dense import dense_index
from clickwise.operators.dictionary import apply_dictionary, shared_dictionary
from clickwise.operators.relational import DISPLAY_CONTEXT, attach_display_context, stack_train_test
from clickwise.operators.splits import (
    key_fraction_threshold,
    label_group_holdout,
    max_value,
    split_by_boundary,
    split_by_key_fraction,
)
from clickwise.session import fresh_dir, materialize, read_table
from clickwise.sources.exports import write_csv, write_sorted_texts
from clickwise.sources.parquet import write_parquet

TRAIN_FRACTION = "0.8"
SPLITS = ("train", "cv", "full_train", "test")
EXPORT_ORDER = ["display_id", "ad_id"]


def split_train_validation_to(
    spark: SparkSession, root: str, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Split the labelled log at 80 % of the largest display id and write both
    sides as Parquet and as headered CSV under ``out_dir``."""
    clicks = read_table(spark, root, "clicks_train")
    labelled = split_by_key_fraction(clicks, "display_id", TRAIN_FRACTION, "train", "validation")
    for side in ("train", "validation"):
        rows = labelled.where(F.col("split") == side).drop("split")
        write_parquet(rows, f"{out_dir}/parquet/{side}", mode)
        write_csv(rows, f"{out_dir}/csv/{side}", mode)
    return labelled


def split_train_validation(spark: SparkSession, root: str) -> DataFrame:
    """``split_train_validation_to`` into a fresh folder under the checkpoint directory."""
    return split_train_validation_to(spark, root, fresh_dir(spark, "split"))


SPLIT_TRAIN_VALIDATION_SQL = """
SELECT display_id, ad_id, clicked,
       CASE WHEN display_id < (SELECT FLOOR(MAX(display_id) * 0.8) FROM clicks_train) THEN 'train' ELSE 'validation' END AS split
FROM clicks_train
"""


def stacked_split_by_boundary(spark: SparkSession, root: str, boundary: int | None = None) -> DataFrame:
    """Stack labelled and unlabelled impressions and split them back at ``boundary``
    (default: the largest labelled display id), which belongs to training."""
    train = read_table(spark, root, "clicks_train")
    test = read_table(spark, root, "clicks_test")
    if boundary is None:
        boundary = max_value(train, "display_id")
    stacked = stack_train_test(train, test, split_col=None)
    return split_by_boundary(stacked, boundary)


SPLIT_BY_BOUNDARY_SQL = """
SELECT display_id, ad_id, clicked,
       CASE WHEN display_id <= (SELECT MAX(display_id) FROM clicks_train) THEN 'train' ELSE 'test' END AS split
FROM (SELECT display_id, ad_id, clicked FROM clicks_train
      UNION ALL SELECT display_id, ad_id, CAST(NULL AS INTEGER) FROM clicks_test)
"""


def split_group_holdout(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Every labelled impression marked 'holdout' or 'fit' by whole display."""
    clicks = read_table(spark, root, "clicks_train")
    return label_group_holdout(clicks, "display_id", seed).select(
        "display_id", "ad_id", "clicked", "split"
    )


SPLIT_GROUP_HOLDOUT_SQL = """
WITH d AS (SELECT DISTINCT display_id FROM clicks_train),
h AS (SELECT display_id FROM (
        SELECT display_id, ROW_NUMBER() OVER (ORDER BY md5('0:' || CAST(display_id AS VARCHAR)), display_id) AS r FROM d)
      WHERE r <= (SELECT COUNT(*) // 10 FROM d))
SELECT display_id, ad_id, clicked,
       CASE WHEN display_id IN (SELECT display_id FROM h) THEN 'holdout' ELSE 'fit' END AS split
FROM clicks_train
"""


def union_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Training and test impressions stacked, with each display's context attached."""
    stacked = stack_train_test(
        read_table(spark, root, "clicks_train"), read_table(spark, root, "clicks_test"), split_col=None
    )
    displays = read_table(spark, root, "displays").select("display_id", *DISPLAY_CONTEXT)
    return attach_display_context(stacked, displays)


UNION_TRAIN_TEST_SQL = """
SELECT s.display_id, s.ad_id, s.clicked, d.uuid, d.document_id, d.timestamp, d.platform, d.geo_location
FROM (SELECT display_id, ad_id, clicked FROM clicks_train
      UNION ALL SELECT display_id, ad_id, CAST(NULL AS INTEGER) FROM clicks_test) s
JOIN displays d USING (display_id)
"""


def user_codes(spark: SparkSession, root: str) -> DataFrame:
    """``display_id, user_code``: each display's uuid coded by the shared
    displays-and-page-views user dictionary."""
    displays = read_table(spark, root, "displays")
    dictionary = shared_dictionary(
        displays.select(F.col("uuid").alias("value")),
        read_table(spark, root, "page_views").select(F.col("uuid").alias("value")),
    )
    return apply_dictionary(
        displays.select("display_id", "uuid"), dictionary, "uuid", "keep", out="user_code"
    ).select("display_id", "user_code")


def impressions(spark: SparkSession, root: str) -> DataFrame:
    """``display_id, ad_id, label`` of all impressions but labelled rows with a missing label; test rows have none."""
    clicks = read_table(spark, root, "clicks_train").where(F.col("clicked").isNotNull())
    test = read_table(spark, root, "clicks_test").select("display_id", "ad_id", F.lit(None).cast("int"))
    return clicks.select("display_id", "ad_id", F.col("clicked").alias("label")).union(test)


def basic_examples(spark: SparkSession, root: str) -> DataFrame:
    """``splits, display_id, ad_id, label, features``: user code and ad id, both in field 0."""
    rows = attach_display_context(impressions(spark, root), user_codes(spark, root))
    features = F.array(
        F.struct(F.lit(0).alias("field"), F.col("user_code").alias("feature"), F.lit(1.0).alias("value")),
        F.struct(F.lit(0).alias("field"), F.col("ad_id").alias("feature"), F.lit(1.0).alias("value")),
    )
    return _with_splits(spark, root, rows, features)


#: The columns of the 'rich' set; a column's place is its field number.
RICH_FIELDS = ("uuid", "ad_id", "advertiser_id", "document_id", "platform")


def rich_examples(spark: SparkSession, root: str) -> DataFrame:
    """``splits, display_id, ad_id, label, features``: one field for each of ``RICH_FIELDS``.

    All fields share one dictionary, numbered by field and then value over the
    impressions of all splits, so that no two fields have a number in common.  A
    missing value gives no feature.  Displays and ads get their numbers before they
    are joined to the many impressions.
    """
    displays = read_table(spark, root, "displays").select("display_id", "uuid", "document_id", "platform")
    rows = impressions(spark, root).join(displays.select("display_id"), "display_id", "left_semi")
    rows = materialize(rows, fresh_dir(spark, "rich-impressions"))
    displays = displays.join(rows.select("display_id").distinct(), "display_id", "left_semi")
    displays = materialize(displays, fresh_dir(spark, "rich-displays"))
    ads = rows.select("ad_id").where("ad_id IS NOT NULL").distinct()
    ads = ads.join(read_table(spark, root, "promoted_content").select("ad_id", "advertiser_id"), "ad_id", "left")
    ads = materialize(ads, fresh_dir(spark, "rich-ads"))

    def values(table: DataFrame) -> DataFrame:
        def entry(column: str) -> Column:
            text = column == "uuid"
            return F.struct(
                F.lit(RICH_FIELDS.index(column)).alias("field"),
                (F.lit(None) if text else F.col(column)).cast("long").alias("number"),
                (F.col(column) if text else F.lit(None)).cast("string").alias("text"),
            )

        entries = F.explode(F.array(*[entry(c) for c in table.columns if c in RICH_FIELDS]))
        return table.select(entries.alias("v")).select("v.*").where("number is not null or text is not null")

    dictionary = materialize(
        dense_index(values(displays).union(values(ads)).distinct(), ["field", "number", "text"], "code"),
        fresh_dir(spark, "rich-dictionary"),
    )

    def coded(table: DataFrame, key: str) -> DataFrame:
        """``key`` and a column ``code<field>`` for each field of ``table``."""
        own = [(i, c) for i, c in enumerate(RICH_FIELDS) if c in table.columns]
        for i, c in own:
            codes = dictionary.where(F.col("field") == i)
            codes = codes.select(F.col("text" if c == "uuid" else "number").alias(c), F.col("code").alias(f"code{i}"))
            table = table.join(codes, c, "left")
        return table.select(key, *[f"code{i}" for i, _ in own])

    rows = attach_display_context(rows, coded(displays, "display_id")).join(coded(ads, "ad_id"), "ad_id", "left")
    features = F.array(
        *[
            F.struct(F.lit(i).alias("field"), F.col(f"code{i}").alias("feature"), F.lit(1.0).alias("value"))
            for i in range(len(RICH_FIELDS))
        ]
    )
    return _with_splits(spark, root, rows, F.filter(features, lambda f: f["feature"].isNotNull()))


def _with_splits(spark: SparkSession, root: str, rows: DataFrame, features: Column) -> DataFrame:
    """One row per impression with the ``splits`` that it belongs to; test rows get label 0.

    A labelled row belongs to two: its side of the 80 % boundary, and all labelled rows.
    """
    threshold = key_fraction_threshold(max_value(read_table(spark, root, "clicks_train"), "display_id"), TRAIN_FRACTION)
    side = F.when(F.col("display_id") < threshold, "train").otherwise("cv")
    splits = F.when(F.col("label").isNull(), F.array(F.lit("test"))).otherwise(F.array(side, F.lit("full_train")))
    return rows.select(
        splits.alias("splits"), "display_id", "ad_id", F.coalesce("label", F.lit(0)).alias("label"), features.alias("features")
    )


def in_each_split(examples: DataFrame) -> DataFrame:
    """``split, display_id, ad_id, label, features, line``: each example once for each of its ``splits``."""
    return examples.select(
        F.explode("splits").alias("split"), "display_id", "ad_id", "label", "features",
        format_example(F.col("label"), F.col("features")).alias("line"),
    )


FEATURE_SETS = {"basic": basic_examples, "rich": rich_examples}


def saved_examples(spark: SparkSession, root: str, name: str = "basic") -> DataFrame:
    """The examples of feature set ``name`` in each split, computed once and written for every later use."""
    return in_each_split(materialize(FEATURE_SETS[name](spark, root), fresh_dir(spark, f"examples-{name}")))


def write_split_texts(examples: DataFrame, names: Sequence[str], out_dir: str) -> None:
    """Write the lines of the splits ``names`` in export order under ``out_dir/<split>``; ``examples`` has one row per example."""
    lines = examples.select("splits", *EXPORT_ORDER, format_example(F.col("label"), F.col("features")).alias("line"))
    write_sorted_texts(lines, "splits", names, EXPORT_ORDER, "line", out_dir)


def build_feature_set(spark: SparkSession, root: str, out_dir: str, name: str = "basic") -> DataFrame:
    """Write feature set ``name`` as one sorted text output per split under
    ``out_dir/<name>/<split>`` and return ``split, display_id, ad_id, line``."""
    examples = materialize(FEATURE_SETS[name](spark, root), fresh_dir(spark, f"examples-{name}"))
    write_split_texts(examples, SPLITS, f"{out_dir}/{name}")
    return in_each_split(examples).select("split", "display_id", "ad_id", "line")


def build_sparse_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """``build_feature_set('basic')`` into a fresh folder under the checkpoint directory."""
    return build_feature_set(spark, root, fresh_dir(spark, "features"))


def ffm_feature_set_rich(spark: SparkSession, root: str) -> DataFrame:
    """``build_feature_set('rich')`` into a fresh folder under the checkpoint directory."""
    return build_feature_set(spark, root, fresh_dir(spark, "features"), "rich")


BASIC_EXAMPLES_CTE = """
codes AS (
  SELECT value, ROW_NUMBER() OVER (ORDER BY value) - 1 AS code
  FROM (SELECT uuid AS value FROM displays UNION SELECT uuid FROM page_views) WHERE value IS NOT NULL),
disp AS (SELECT d.display_id, c.code AS user_code FROM displays d LEFT JOIN codes c ON d.uuid = c.value),
lab AS (SELECT t.display_id, t.ad_id, t.clicked AS label, disp.user_code
        FROM clicks_train t JOIN disp USING (display_id) WHERE t.clicked IS NOT NULL),
thr AS (SELECT FLOOR(MAX(display_id) * 0.8) AS t FROM clicks_train),
examples AS (
  SELECT 'train' AS split, * FROM lab WHERE display_id < (SELECT t FROM thr)
  UNION ALL SELECT 'cv', * FROM lab WHERE display_id >= (SELECT t FROM thr)
  UNION ALL SELECT 'full_train', * FROM lab
  UNION ALL SELECT 'test', x.display_id, x.ad_id, 0, disp.user_code FROM clicks_test x JOIN disp USING (display_id))
"""

BUILD_SPARSE_FEATURE_SET_SQL = (
    "WITH" + BASIC_EXAMPLES_CTE
    + "SELECT split, display_id, ad_id, label || ' 0:' || user_code || ':1 0:' || ad_id || ':1' AS line FROM examples"
)

FFM_FEATURE_SET_RICH_SQL = """
WITH thr AS (SELECT FLOOR(MAX(display_id) * 0.8) AS t FROM clicks_train),
imp AS (
  SELECT CASE WHEN display_id < (SELECT t FROM thr) THEN 'train' ELSE 'cv' END AS split, display_id, ad_id, clicked AS label
  FROM clicks_train WHERE clicked IS NOT NULL
  UNION ALL SELECT 'full_train', display_id, ad_id, clicked FROM clicks_train WHERE clicked IS NOT NULL
  UNION ALL SELECT 'test', display_id, ad_id, 0 FROM clicks_test),
r AS (
  SELECT i.*, d.uuid, p.advertiser_id, d.document_id, d.platform
  FROM imp i JOIN displays d USING (display_id) LEFT JOIN promoted_content p ON i.ad_id = p.ad_id),
v AS (
  SELECT 0 AS f, CAST(NULL AS BIGINT) AS n, uuid AS s FROM r WHERE uuid IS NOT NULL
  UNION SELECT 1, ad_id, NULL FROM r WHERE ad_id IS NOT NULL
  UNION SELECT 2, advertiser_id, NULL FROM r WHERE advertiser_id IS NOT NULL
  UNION SELECT 3, document_id, NULL FROM r WHERE document_id IS NOT NULL
  UNION SELECT 4, platform, NULL FROM r WHERE platform IS NOT NULL),
k AS (SELECT *, ROW_NUMBER() OVER (ORDER BY f, n, s) - 1 AS c FROM v)
SELECT r.split, r.display_id, r.ad_id,
       r.label || COALESCE(' 0:' || k0.c || ':1', '') || COALESCE(' 1:' || k1.c || ':1', '') || COALESCE(' 2:' || k2.c || ':1', '')
       || COALESCE(' 3:' || k3.c || ':1', '') || COALESCE(' 4:' || k4.c || ':1', '') AS line
FROM r LEFT JOIN k k0 ON k0.f = 0 AND k0.s = r.uuid LEFT JOIN k k1 ON k1.f = 1 AND k1.n = r.ad_id
LEFT JOIN k k2 ON k2.f = 2 AND k2.n = r.advertiser_id LEFT JOIN k k3 ON k3.f = 3 AND k3.n = r.document_id
LEFT JOIN k k4 ON k4.f = 4 AND k4.n = r.platform
"""
