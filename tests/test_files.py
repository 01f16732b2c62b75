"""Landed text files, CSV sinks and the whole text jobs on made-up files."""

from __future__ import annotations

import os

import pytest

from laneflow.plans import jobs
from laneflow.sources.landed import read_landed_lines
from laneflow.sources.sinks import write_csv


def _land(root, name, lines, mtime):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_line_numbers_across_many_splits(spark, scratch):
    # Made-up landed file: 300 lines with trailing \r, blanks and junk.
    lines = [f"{i},1,2,3\r" if i % 3 == 0 else ("" if i % 5 == 0 else f"{i},x") for i in range(1, 301)]
    _land(scratch, "feed/a/0000.csv", lines, 1_000)
    _land(scratch, "feed/b/0010.csv", ["only", "two"], 2_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = sorted((r.file_name, r.line_no, r.line) for r in read_landed_lines(spark, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted([("feed/a/0000.csv", i + 1, s) for i, s in enumerate(lines)]
                  + [("feed/b/0010.csv", 1, "only"), ("feed/b/0010.csv", 2, "two")])
    assert got == want


def test_csv_sink_exact_text_single_file_and_no_overwrite(spark, scratch):
    df = spark.createDataFrame([(3600, 0, 1, "[ 6 ]"), (10, 0, 3, "[ 1 - 2 - 6 ]")],
                               "first_time long, xway long, n_vehicles long, vids string")
    out = os.path.join(scratch, "report")
    write_csv(df, out, single_file=True, sort_by="first_time")
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.read() == "10,0,3,[ 1 - 2 - 6 ]\n3600,0,1,[ 6 ]\n"
    with pytest.raises(Exception):
        write_csv(df, out)


def test_lane_count_job_counts_copies_drops_late_and_quarantines(spark, scratch):
    # Made-up landed files: the second is a re-landed copy of the first.
    first = ["10,1,60,0,4,0,52", "20,2,60,0,4", "x,2,60,0,4", "30,2,60,0,3"]
    _land(scratch, "in/0000.csv", first, 1_000)
    _land(scratch, "in/0000-retry.csv", first, 2_000)
    _land(scratch, "in/0010.csv", ["3700,3,50,0,4,0,52"], 3_000)
    _land(scratch, "in/0020.csv", ["40,3,50,0,4,0,52", ""], 4_000)
    out, quarantine = os.path.join(scratch, "out"), os.path.join(scratch, "quarantine")
    jobs.run_exit_lane_count_job(spark, os.path.join(scratch, "in"), output=out, quarantine=quarantine)
    text = sorted(
        line
        for f in os.listdir(out) if f.startswith("part-")
        for line in open(os.path.join(out, f), encoding="utf-8").read().splitlines()
    )
    assert text == ["10,0,4,4", "3700,0,4,1"]
    bad = sorted((r.file_name, r.line_no, r.field, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert bad == [("0000-retry.csv", 3, 0, "not_integer"), ("0000.csv", 3, 0, "not_integer"),
                   ("0020.csv", 2, 0, "not_integer")]


def test_jobs_reject_bad_parameters_before_running(spark, scratch):
    with pytest.raises(ValueError):
        jobs.run_speeding_report_job(spark, scratch, startSegment=51, endSegment=53, time=3600, speed=60.5)
    with pytest.raises(ValueError):
        jobs.run_speeding_report_job(spark, scratch, startSegment=51, endSegment=53, time=0, speed=60)
    with pytest.raises(ValueError):
        jobs.run_segment_speed_job(spark, scratch, segment="52")


# Made-up golden input: 14 reports covering window bounds, ties, truncation,
# direction and segment-range edges.  The eighth field is ignored.
GOLDEN = """10,1,60,0,4,0,52,274560
20,2,90,1,1,0,52,274600
40,1,61,0,4,0,52,277200
50,2,95,1,4,0,52,278500
60,3,99,1,2,1,52,279000
70,4,60,0,1,0,51,269300
80,5,100,0,1,0,54,285200
3599,6,70,0,4,0,53,279900
3600,6,80,0,4,0,53,280000
3610,7,99,2,1,0,52,274700
3640,7,100,1,1,0,52,277000
3650,8,65,1,1,0,51,269400
36000,9,30,1,0,0,52,274560
36030,10,50,2,4,1,52,279000""".split("\n")


def _csv_rows(folder):
    return sorted(
        line
        for f in os.listdir(folder) if f.startswith("part-")
        for line in open(os.path.join(folder, f), encoding="utf-8").read().splitlines()
    )


def test_golden_jobs(spark, scratch):
    _land(scratch, "in/golden.csv", GOLDEN, 1_000)
    src = os.path.join(scratch, "in")
    jobs.run_exit_lane_count_job(spark, src, output=os.path.join(scratch, "q1"))
    jobs.run_speeding_report_job(spark, src, startSegment=51, endSegment=53, time=3600, speed=60,
                                 output=os.path.join(scratch, "q2"))
    jobs.run_segment_speed_job(spark, src, segment=52, output1=os.path.join(scratch, "q3"),
                               output2=os.path.join(scratch, "q4"))
    assert _csv_rows(os.path.join(scratch, "q1")) == sorted(["10,0,4,3", "50,1,4,1", "3600,0,4,1", "36030,2,4,1"])
    assert _csv_rows(os.path.join(scratch, "q2")) == ["10,0,3,[ 1 - 2 - 6 ]", "3600,0,3,[ 6 - 7 - 8 ]"]
    assert _csv_rows(os.path.join(scratch, "q3")) == sorted(["1,0,60", "2,1,92", "3,1,99", "7,2,99", "9,1,30", "10,2,50"])
    assert _csv_rows(os.path.join(scratch, "q4")) == sorted(["3,0,99", "10,1,50"])


def test_job_quarantine_equals_rejects_for_its_fields(spark):
    from laneflow.plans import ingest
    from tests.conftest import data_dir

    lines = spark.read.parquet(f"{data_dir('odd')}/report_lines.parquet").select(
        "file_name", "file_mtime", "line_no", "line"
    )
    cases = [
        (jobs.lane_count_result(lines)[1], ingest.LANE_COUNT_FIELDS),
        (jobs.speeding_result(lines, 51, 53, 3600, 60)[1], ingest.SPEEDING_FIELDS),
        (jobs.segment_hourly(lines, 52)[1], ingest.SEGMENT_SPEED_FIELDS),
    ]
    for bad, fields in cases:
        want = ingest.rejects(ingest.decode_lines(lines), fields).select(*jobs.QUARANTINE_COLUMNS)
        assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, want.collect()))
