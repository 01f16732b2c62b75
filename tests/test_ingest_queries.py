"""Line decoding and per-file checks against their reference SQL."""

from __future__ import annotations

import pytest

from laneflow.plans import ingest
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "decode_report_lines": (ingest.decode_report_lines_query, ingest.DECODE_REPORT_LINES_SQL),
    "report_line_rejects": (ingest.report_line_rejects_query, ingest.REPORT_LINE_REJECTS_SQL),
    "report_line_job_validity": (ingest.report_line_job_validity_query, ingest.REPORT_LINE_JOB_VALIDITY_SQL),
    "report_file_quality": (ingest.report_file_quality_query, ingest.REPORT_FILE_QUALITY_SQL),
    "relanded_files": (ingest.relanded_files_query, ingest.RELANDED_FILES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    tables = data_dir(scale)
    assert assert_same(query(spark, tables), tables, sql) > 0


def test_file_quality_chunking_does_not_change_results(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/report_lines.parquet")
    whole = sorted(map(tuple, ingest.report_file_quality(lines).collect()))
    chunked = sorted(map(tuple, ingest.report_file_quality(lines, chunk_lines=7).collect()))
    assert whole == chunked


def test_write_reports_and_quarantine(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('odd')}/report_lines.parquet")
    ingest.write_reports_and_quarantine(lines, f"{scratch}/reports", f"{scratch}/quarantine")
    good = spark.read.parquet(f"{scratch}/reports")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert good.count() + bad.count() == lines.count()
    assert sorted(map(tuple, good.collect())) == sorted(map(tuple, ingest.decode_report_lines(lines).collect()))
