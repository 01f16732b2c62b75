"""Landed text files: names, line numbers and extreme values."""

from __future__ import annotations

import os

from laneflow.plans import jobs
from laneflow.sources.landed import read_landed_lines


def _land(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write("\n".join(lines))


def test_lines_survive_a_change_of_cores_between_planning_and_reading(spark, scratch):
    _land(f"{scratch}/my feed", "a+b.csv", [f"line {i}" for i in range(200_000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        lines = read_landed_lines(spark, f"{scratch}/my feed")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "330k")
        assert lines.where("line = concat('line ', line_no - 1) and file_name = 'a+b.csv'").count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_of_a_pattern_keep_their_names(spark, scratch):
    for day in ("day1", "day2"):
        _land(f"{scratch}/feed/{day}", "x.csv", [day])
    found = read_landed_lines(spark, f"{scratch}/feed/day*").select("file_name", "line").collect()
    assert sorted(map(tuple, found)) == [("day1/x.csv", "day1"), ("day2/x.csv", "day2")]


def test_jobs_finish_with_extreme_numbers(spark, scratch):
    top = 2**63 - 1
    _land(f"{scratch}/feed", "a.csv", [f"10,1,{top},0,4,0,52,0", f"20,1,{top},0,4,0,52,0", f"{top},2,50,0,4,0,52,0", f"{-top - 1},3,50,0,4,0,52,0"])
    jobs.run_exit_lane_count_job(spark, f"{scratch}/feed", output=f"{scratch}/lanes")
    assert spark.read.text(f"{scratch}/lanes").count() == 3
    jobs.run_speeding_report_job(spark, f"{scratch}/feed", startSegment=52, endSegment=52, time=3600, speed=60, output=f"{scratch}/fast")
    assert [r.value for r in spark.read.text(f"{scratch}/fast").collect()] == ["10,0,1,[ 1 ]"]
    jobs.run_segment_speed_job(spark, f"{scratch}/feed", segment=52, output1=f"{scratch}/hourly", output2=f"{scratch}/best")
    assert f"1,0,{top}" in [r.value for r in spark.read.text(f"{scratch}/hourly").collect()]
