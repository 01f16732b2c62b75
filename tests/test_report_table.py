"""The table of clean reports: repeated runs, corrections and what a job reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from laneflow.plans import report_table, speeding
from laneflow.sources.tables import POSITION_REPORTS_SCHEMA
from tests.conftest import data_dir


def test_repeated_runs_add_nothing_and_a_segment_is_read_alone(spark, scratch):
    rows = [(i, i // 10, 10 * i, i % 7, 50, 0, 1, 0, i % 5, None if i % 3 else i) for i in range(60)]
    reports = spark.createDataFrame(rows + rows[5:25], POSITION_REPORTS_SCHEMA)
    path = f"{scratch}/reports"
    for first, last in [(0, 1), (2, 5), (2, 5), (0, 1)]:
        report_table.add_run(reports.where(F.col("batch_id").between(first, last)), path, f"{first}-{last}")
    stored = report_table.read_reports(spark, path)
    assert stored.schema == reports.schema
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[0]) == rows
    files = stored.where("seg between 2 and 3").select(F.input_file_name().alias("f")).distinct().collect()
    assert {part for r in files for part in r.f.split("/") if part.startswith("seg=")} == {"seg=2", "seg=3"}
    scan = stored.where("seg = 2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(seg" in scan and "Exchange" not in scan


def test_corrections_turn_the_report_into_the_backfill(spark):
    reports = spark.read.parquet(f"{data_dir('sf0.01')}/position_reports.parquet")
    listed = {(r.window_start, r.vid) for r in speeding.corridor_speeders(reports).collect()}
    changes = speeding.speeding_corrections(reports).collect()
    added = {(r.window_start, r.vid) for r in changes if r.change == "add"}
    removed = {(r.window_start, r.vid) for r in changes if r.change == "remove"}
    assert changes and not added & listed and removed <= listed
    full = {(r.window_start, vid) for r in speeding.speeding_report_backfill(reports).collect() for vid in r.vids}
    assert (listed | added) - removed == full
