"""Ingestion jobs over raw text: typed cells from CSV lines, rejects, Parquet round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.session import fresh_dir, read_table
from clickwise.sources.csv import split_lines_to
from clickwise.sources.parquet import roundtrip


def csv_scan_first_row(spark: SparkSession, root: str) -> DataFrame:
    """Accepted cells of the raw CSV lines, typed from each file's first data row."""
    accepted, _ = split_lines_to(spark, read_table(spark, root, "csv_lines"), fresh_dir(spark, "csv-lines"))
    return accepted


def csv_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV lines rejected for width or type, written beside the accepted cells."""
    _, rejects = split_lines_to(spark, read_table(spark, root, "csv_lines"), fresh_dir(spark, "csv-lines"))
    return rejects


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The displays table written to a new Parquet location and read back."""
    return roundtrip(spark, read_table(spark, root, "displays"), fresh_dir(spark, "roundtrip"))


PARQUET_ROUNDTRIP_SQL = "SELECT * FROM displays"

RAW_LINES_CTES = r"""
hdr AS (SELECT file_name, line_text AS header, string_split(line_text, ',') AS names FROM csv_lines WHERE line_no = 1),
dat AS (
  SELECT l.file_name, l.line_no, l.line_text, string_split(l.line_text, ',') AS cells, h.names
  FROM csv_lines l JOIN hdr h USING (file_name) WHERE l.line_text <> h.header),
fst AS (
  SELECT file_name, arg_min(cells, line_no) AS first_cells FROM dat WHERE len(cells) = len(names) GROUP BY file_name),
typ AS (
  SELECT file_name,
         list_transform(first_cells, lambda c: CASE
           WHEN c = '' OR c = '\N' THEN 'string'
           WHEN regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL THEN 'bigint'
           WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'double'
           ELSE 'string' END) AS types
  FROM fst),
chk AS (
  SELECT d.*, t.types,
         len(d.cells) = len(d.names) AS same_width,
         len(d.cells) = len(d.names) AND list_bool_and(list_transform(range(1, len(d.cells) + 1), lambda i:
             d.cells[i] = '' OR d.cells[i] = '\N' OR t.types[i] = 'string'
             OR (t.types[i] = 'bigint' AND regexp_full_match(d.cells[i], '[+-]?[0-9]+') AND TRY_CAST(d.cells[i] AS BIGINT) IS NOT NULL)
             OR (t.types[i] = 'double' AND regexp_full_match(d.cells[i], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))) AS ok
  FROM dat d LEFT JOIN typ t USING (file_name))
"""

CSV_BAD_ROWS_SQL = (
    "WITH" + RAW_LINES_CTES
    + "SELECT file_name, line_no, line_text, CASE WHEN NOT same_width THEN 'width' ELSE 'type' END AS reason "
    "FROM chk WHERE NOT COALESCE(ok, FALSE)"
)

CSV_SCAN_FIRST_ROW_SQL = (
    "WITH" + RAW_LINES_CTES
    + """, acc AS (SELECT * FROM chk WHERE ok)
SELECT file_name, line_no, names[i] AS column_name, types[i] AS column_type,
       CASE WHEN cells[i] = '' OR cells[i] = '\\N' THEN NULL ELSE cells[i] END AS value
FROM acc, range(1, len(cells) + 1) AS r(i)
"""
)
