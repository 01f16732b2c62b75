"""Job-request validation and per-request runs against their reference SQL."""

from __future__ import annotations

import pytest

from laneflow.plans import requests
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "job_request_validation": (requests.job_request_validation_query, requests.JOB_REQUEST_VALIDATION_SQL),
    "speeding_reports_requested": (requests.speeding_reports_requested_query, requests.SPEEDING_REPORTS_REQUESTED_SQL),
    "segment_speeds_requested": (requests.segment_speeds_requested_query, requests.SEGMENT_SPEEDS_REQUESTED_SQL),
    "segment_fastest_requested": (requests.segment_fastest_requested_query, requests.SEGMENT_FASTEST_REQUESTED_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    tables = data_dir(scale)
    assert assert_same(query(spark, tables), tables, sql) > 0


def test_problems(spark):
    # Made-up submissions covering each kind of flag problem.
    rows = [
        (1, "speeding_report", "-input in -startSegment 5 -endSegment 2 -time 60 -speed 70", None),
        (2, "speeding_report", "--input in  -startSegment x -time 0 -speed 60.5", None),
        (3, "segment_speeds", "-input in -Segment 4", None),
        (4, "segment_speeds", "-input in --segment -7 -output2 o", None),
        (5, "exit_lane_counts", "-output o", None),
        (6, "speeding_report", "-input in -startSegment 1 -endSegment 2 -time 60 -speed 2147483648", None),
    ]
    df = spark.createDataFrame(rows, "request_id long, job string, args string, submitted_at timestamp")
    got = {r.request_id: r for r in requests.job_request_validation(df).collect()}
    assert got[1].valid and got[1].start_segment == 5 and got[1].end_segment == 2
    assert got[2].problems == ["bad:speed", "bad:startSegment", "bad:time", "missing:endSegment"]
    assert got[3].problems == ["missing:segment"]
    assert got[4].valid and got[4].segment == -7
    assert got[5].problems == ["missing:input"]
    assert got[6].problems == ["bad:speed"] and got[6].speed_limit is None


def test_request_outputs_and_cli(spark, scratch):
    import os

    from laneflow import cli
    from laneflow.sources.tables import read_job_requests, read_position_reports

    tables = data_dir("sf0.001")
    reqs, reports = read_job_requests(spark, tables), read_position_reports(spark, tables)
    result = requests.speeding_reports_requested(reports, reqs)
    written = requests.write_request_outputs(result, reqs, scratch, "speeding_report")
    assert written and all(os.path.isdir(p) for p in written)
    # Made-up command lines: one valid, one with a non-integer speed.
    landed = os.path.join(scratch, "feed")
    os.makedirs(landed)
    with open(os.path.join(landed, "0000.csv"), "w") as fh:
        fh.write("10,1,70,0,4,0,52\n20,1,80,0,4,0,52\n")
        fh.write("spoilt line\n")
    out, aside = os.path.join(scratch, "speeding report"), os.path.join(scratch, "set aside")
    flags = ["-input", landed, "-startSegment", "51", "-endSegment", "53", "-time", "3600", "-speed", "+60", "-quarantine", aside, "-output", out]
    assert cli.run(spark, "speeding_report", flags) == 0
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    assert text == "10,0,1,[ 1 ]\n"
    assert [r.line for r in spark.read.parquet(aside).collect()] == ["spoilt line"]
    assert cli.run(spark, "speeding_report", flags[:-6] + ["60.5"]) == 2


def test_one_output_folder_per_distinct_path(spark, scratch):
    import os

    from laneflow.sources.tables import read_job_requests, read_position_reports

    tables = data_dir("sf0.01")
    reqs, reports = read_job_requests(spark, tables), read_position_reports(spark, tables)
    valid = requests.validate_requests(reqs).where("job = 'speeding_report' AND valid AND output IS NOT NULL")
    paths = {r.output for r in valid.select("output").collect()}
    firsts = {r.output: r.request_id for r in valid.groupBy("output").agg({"request_id": "min"})
              .withColumnRenamed("min(request_id)", "request_id").collect()}
    result = requests.speeding_reports_requested(reports, reqs).persist()
    written = requests.write_request_outputs(result, reqs, scratch, "speeding_report")
    assert sorted(written) == sorted(os.path.join(scratch, p) for p in paths)
    for path in paths:
        back = spark.read.schema("first_time long, xway long, n_vehicles long, vids string").csv(os.path.join(scratch, path))
        want = result.where(result.request_id == firsts[path]).drop("request_id")
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    result.unpersist()
