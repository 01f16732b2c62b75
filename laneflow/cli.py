"""Run a job from raw flags, as submitted: ``spark-submit laneflow/cli.py JOB FLAGS...``.

JOB is ``exit_lane_counts``, ``speeding_report`` or ``segment_speeds``; FLAGS
are ``-name value`` pairs (``-input feed/ -output out/ ...``).  The flags go
through the same validation as submitted requests (``plans/requests.py``),
so a missing or non-integer parameter is reported before any job starts.
``-quarantine FOLDER`` keeps the lines that the job can't use, with the reason.
"""

from __future__ import annotations

import sys
from urllib.parse import quote

from pyspark.sql import SparkSession

from laneflow.plans import jobs
from laneflow.plans.requests import validate_requests
from laneflow.session import configure
from laneflow.sources.tables import JOB_REQUESTS_SCHEMA


def parse(spark: SparkSession, job: str, flags: list[str]):
    """The validated request row for one submission."""
    row = [(0, job, " ".join(quote(flag, safe="/+") for flag in flags), None)]  # a value may hold blanks
    return validate_requests(spark.createDataFrame(row, JOB_REQUESTS_SCHEMA)).collect()[0]


def run(spark: SparkSession, job: str, flags: list[str]) -> int:
    req = parse(spark, job, flags)
    if job not in ("exit_lane_counts", "speeding_report", "segment_speeds"):
        print(f"unknown job {job!r}", file=sys.stderr)
        return 2
    if not req["valid"]:
        print("invalid flags: " + ", ".join(req["problems"]), file=sys.stderr)
        return 2
    given: dict[str, str] = {}
    for name, value in zip(flags[0::2], flags[1::2]):
        given.setdefault(name.lstrip("-"), value)  # the first one counts, as in validation
    source, aside = given["input"], given.get("quarantine")
    if job == "exit_lane_counts":
        jobs.run_exit_lane_count_job(spark, source, output=given.get("output"), quarantine=aside)
    elif job == "speeding_report":
        jobs.run_speeding_report_job(
            spark, source, startSegment=req["start_segment"], endSegment=req["end_segment"],
            time=req["window_s"], speed=req["speed_limit"], output=given.get("output"), quarantine=aside,
        )
    else:
        jobs.run_segment_speed_job(
            spark, source, segment=req["segment"], output1=given.get("output1"), output2=given.get("output2"), quarantine=aside
        )
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if not argv:
        print(__doc__, file=sys.stderr)
        return 2
    spark = configure(SparkSession.builder.appName(f"laneflow-{argv[0]}").getOrCreate())
    return run(spark, argv[0], argv[1:])


if __name__ == "__main__":
    sys.exit(main())
