"""Cases at the edges of the input formats and outputs; all rows are made up for the tests."""

from pathlib import Path

import pytest

from clickwise.plans import stats
from clickwise.sources import  records, scores


def test_audit_has_every_stage_even_without_rows(spark, data_dir):
    rows = stats.join_coverage_audit(spark, f"{data_dir}/sf0.001").collect()
    assert len({(r.split, r.stage) for r in rows}) == len(rows) == 8


def test_records_with_text_after_the_object_are_rejected(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', "", None, ' {"a": 1} ']
    table = spark.createDataFrame(list(enumerate(texts)), "record_no long, text string")
    report = records.check_records(table, {"a": 1}).orderBy("record_no").collect()
    assert [r.accepted for r in report] == [True, False, False, False, False, False, True]


def test_scores_may_have_tabs_around_them(spark, tmp_path):
    path = tmp_path / "scores.txt"
    path.write_text("\t0.25\t\n 0.5 \n")
    assert [r.prediction for r in scores.read_score_file(spark, str(path)).orderBy("position").collect()] == [0.25, 0.5]
