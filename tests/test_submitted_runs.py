"""All submitted runs from one decoded copy, against SQL and the single jobs."""

from __future__ import annotations

import os

from laneflow.plans import jobs, runs
from laneflow.sources.tables import read_job_requests, read_report_lines
from tests.compare import assert_same
from tests.conftest import data_dir

REQUESTS = "request_id long, job string, args string, submitted_at timestamp"


def test_log_matches_reference_sql(spark, scratch):
    tables = data_dir("sf0.001")
    log = runs.run_submitted(read_job_requests(spark, tables), read_report_lines(spark, tables), f"{scratch}/out")
    assert assert_same(log, tables, runs.SUBMITTED_RUNS_SQL) > 40


def _csv(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_outputs_match_the_single_jobs(spark, scratch):
    # Made-up submissions: two ask for the same path, one of them with other parameters.
    speeding = "-input feed -startSegment 51 -endSegment {} -time 3600 -speed 60 -output same"
    rows = [(1, "exit_lane_counts", "-input feed -output lanes"), (2, "speeding_report", speeding.format(53)),
            (3, "speeding_report", speeding.format(53)), (4, "speeding_report", speeding.format(55)),
            (5, "segment_speeds", "-input feed -segment 52 -output1 a/hourly -output2 a/fastest"), (6, "segment_speeds", "-segment 52")]
    requests = spark.createDataFrame([(*row, None) for row in rows], REQUESTS)
    lines = read_report_lines(spark, data_dir("sf0.001")).select("file_name", "file_mtime", "line_no", "line")
    log = {r.request_id: r for r in runs.run_submitted(requests, lines, scratch).collect()}

    results = {"lanes": jobs.lane_count_result(lines)[0]}
    for path, end in (("same", 53), ("same-4", 55)):
        results[path] = jobs.speeding_result(lines, 51, end, 3600, 60)[0]
    hourly, bad = jobs.segment_hourly(lines, 52)
    results |= {"a/hourly": hourly.select("vid", "xway", "avg_speed"), "a/fastest": jobs.segment_fastest_from_hourly(hourly)}
    for path, expected in results.items():
        assert _csv(spark, f"{scratch}/{path}") == sorted(",".join(map(str, row)) for row in expected.collect())
    aside = spark.read.parquet(f"{scratch}/quarantine").where("job = 'segment_speeds'").drop("job")
    assert sorted(map(str, aside.collect())) == sorted(map(str, bad.collect()))
    assert log[5].n_quarantined == bad.count() and not log[6].started and log[6].n_selected is None
    assert not os.path.exists(f"{scratch}/same-3")
