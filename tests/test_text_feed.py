"""The text jobs on a live feed equal the same jobs on all files at once."""

from __future__ import annotations

import os

import pytest

from laneflow.plans import jobs
from laneflow.sources.landed import landed_text_stream
from laneflow.streaming import reports, text_feed
from laneflow.streaming.windows import run_available
from tests.conftest import data_dir


def _land(rows, folder):
    """Write lines as files, with their landing times."""
    files = {}
    for row in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        files.setdefault((row.file_name, row.file_mtime), []).append(row.line)
    for (name, landed), lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(path, (landed.timestamp(),) * 2)


def _feed(spark, scratch):
    return text_feed.TextFeed(spark, f"{scratch}/landed", {
        "lanes": (f"{scratch}/lanes", text_feed.lane_job()),
        "speeding": (f"{scratch}/speeding", text_feed.speeding_job()),
        "segment": (f"{scratch}/segment", text_feed.segment_job()),
    })


def _rows(df):
    return sorted(map(str, df.collect()))


def test_all_jobs_follow_one_feed(spark, scratch):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/report_lines.parquet").collect()
    times = sorted({row.file_mtime for row in table})
    half = times[len(times) // 2]
    for part in ([r for r in table if r.file_mtime < half], [r for r in table if r.file_mtime >= half]):
        _land(part, f"{scratch}/landed")
        feed = _feed(spark, scratch)  # a new handler, as after a stop
        stream = landed_text_stream(spark, f"{scratch}/landed", max_files_per_trigger=45)
        if part[0].file_mtime >= half:
            del feed.jobs["segment"]  # stopped in the middle of a micro-batch: one job has not had it
            with pytest.raises(Exception, match="stopped"):
                run_available(spark, stream, lambda batch, epoch: (feed(batch, epoch), _stop()), f"{scratch}/checkpoint")
            feed = _feed(spark, scratch)
        run_available(spark, stream, feed, f"{scratch}/checkpoint")
    feed.flush()
    feed.flush()

    lines = f"{scratch}/landed"
    lanes = jobs.run_exit_lane_count_job(spark, lines, quarantine=f"{scratch}/bad_lanes")
    speeders = jobs.run_speeding_report_job(spark, lines, 51, 53, 3600, 60, quarantine=f"{scratch}/bad_speeding")
    hourly, fastest = jobs.run_segment_speed_job(spark, lines, 52, quarantine=f"{scratch}/bad_segment")
    found = feed.jobs
    assert _rows(found["lanes"].read_output(reports.EXIT_LANE_SCHEMA)) == _rows(lanes)
    assert _rows(found["speeding"].read_output(reports.SPEEDING_SCHEMA)) == _rows(speeders)
    assert _rows(found["segment"].read_output(reports.SEGMENT_SCHEMA, "hourly")) == _rows(hourly)
    assert _rows(found["segment"].read_output(reports.SEGMENT_SCHEMA, "fastest")) == _rows(fastest)
    for name, job in found.items():
        assert _rows(job.read_rejects()) == _rows(spark.read.parquet(f"{scratch}/bad_{name}"))


def _stop():
    raise RuntimeError("stopped")
