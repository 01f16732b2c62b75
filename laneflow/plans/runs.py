"""Every submitted job run on the landed text files, from one decoded copy.

Lines are decoded once and stored; all runs of a job then share one plan, in
which each line meets only the runs that select it.  Each run writes the outputs
that it names, as the text jobs of ``laneflow.plans.jobs`` define them.  Lines
that a job can't use are put aside once for all its runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneflow.functions.fields import REPORT_FIELDS, fields_parse, first_bad_field
from laneflow.operators.joins import join_small
from laneflow.operators.lateness import is_late, with_watermark
from laneflow.plans import exit_lanes, requests as submitted, segment_speeds, speeding
from laneflow.plans.ingest import DECODED_LINES_SQL, LANE_COUNT_FIELDS, SEGMENT_SPEED_FIELDS, SPEEDING_FIELDS, decode_lines
from laneflow.session import checkpoint_root
from laneflow.sources.sinks import write_table

JOB_FIELDS = {"exit_lane_counts": LANE_COUNT_FIELDS, "speeding_report": SPEEDING_FIELDS, "segment_speeds": SEGMENT_SPEED_FIELDS}


def _decoded(lines: DataFrame) -> DataFrame:
    """Decoded lines, stored, with the arrival rank of their file as ``batch_id``."""
    files = lines.groupBy("file_name").agg(F.min("file_mtime").alias("file_mtime"))
    ranked = files.selectExpr("file_name", "cast(row_number() over (order by file_mtime, file_name) as bigint) as batch_id")
    checkpoint_root(lines.sparkSession)
    return join_small(decode_lines(lines), ranked, "file_name").checkpoint()


def _unusable(decoded: DataFrame) -> DataFrame:
    """A row for each job and line that it can't use, with the first bad field."""
    found = []
    for job, fields in JOB_FIELDS.items():
        field, reason = first_bad_field("n_fields", fields)
        row = F.struct(F.lit(job).alias("job"), field.alias("field"), reason.alias("reason"))
        found.append(F.when(~fields_parse(fields), row))
    bad = decoded.withColumn("bad", F.explode(F.array_compact(F.array(*found))))
    return bad.select("bad.job", "file_name", "line_no", "line", "bad.field", "bad.reason")


def run_submitted(requests: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Run all requests on ``lines`` (file_name, file_mtime, line_no, line).

    Outputs go to the paths that the requests name, relative ones below
    ``output_dir``; no output is overwritten (see
    ``requests.write_request_outputs``).  Unusable lines go to
    ``output_dir/quarantine``, by job.  Returns one log row a request: was it
    ``started``, and how many lines it could not use (``n_quarantined``),
    selected (``n_selected``) and dropped as late (``n_late``).  The counts are
    null for requests with missing or bad parameters, which don't start.
    """
    decoded = _decoded(lines)
    write_table(_unusable(decoded), f"{output_dir}/quarantine", partition_by="job")
    unusable = decoded.sparkSession.read.parquet(f"{output_dir}/quarantine").groupBy("job").agg(F.count(F.lit(1)).alias("n_quarantined"))

    # Text can hold any 64-bit speed, so speeds are summed as decimals.
    reports = decoded.withColumn("report_seq", F.col("line_no")).withColumn("spd", F.col("spd").cast("decimal(19,0)"))
    usable = {job: reports.where(fields_parse(fields)).select("batch_id", "report_seq", *REPORT_FIELDS) for job, fields in JOB_FIELDS.items()}

    lanes = usable["exit_lane_counts"].where(F.col("lane") == exit_lanes.EXIT_LANE)
    lanes = with_watermark(lanes, ["batch_id"], ["batch_id"], position="report_seq").withColumn("late", is_late(exit_lanes.HOUR_S))
    lane_runs = F.broadcast(submitted.valid_requests(requests, "exit_lane_counts").select("request_id", "job"))

    def for_each_lane_run(rows: DataFrame) -> DataFrame:
        """All lane-count runs have the same parameters, and so the same rows."""
        return lane_runs.join(rows.withColumn("job", F.lit("exit_lane_counts")), "job").drop("job")

    counts = exit_lanes.finish_window_counts(exit_lanes.window_counts(lanes.where("not late"), exit_lanes.HOUR_S), exit_lanes.EXIT_LANE)
    submitted.write_request_outputs(for_each_lane_run(counts), requests, output_dir, "exit_lane_counts")

    fast = usable["speeding_report"].where(F.col("dir") == speeding.EASTBOUND)
    fast = submitted.selected_per_request(
        fast, submitted.speeding_params(requests), submitted.in_requested_range, F.col("window_s"), copies=False)
    submitted.write_request_outputs(submitted.speeding_rows(fast), requests, output_dir, "speeding_report", single_file=True, sort_by="first_time")

    segments = submitted.valid_requests(requests, "segment_speeds").select("request_id", "segment")
    segment = submitted.selected_per_request(
        usable["segment_speeds"], segments, lambda seg: seg == F.col("segment"), segment_speeds.HOUR_S, copies=False)
    hourly = submitted.hourly_rows(segment).persist()
    submitted.write_request_outputs(hourly.select("request_id", "vid", "xway", "avg_speed"), requests, output_dir, "segment_speeds", "output1")
    submitted.write_request_outputs(submitted.fastest_rows(hourly), requests, output_dir, "segment_speeds", "output2")
    hourly.unpersist()

    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_selected"), F.count_if("late").alias("n_late"))

    selected = counted(fast, "request_id").union(counted(segment, "request_id")).union(for_each_lane_run(counted(lanes)))
    log = submitted.validate_requests(requests).select("request_id", "job", F.col("valid").alias("started"))
    log = log.join(F.broadcast(unusable), "job", "left").join(selected, "request_id", "left")
    return log.select("request_id", "job", "started", *[
        F.when(F.col("started"), F.coalesce(c, F.lit(0))).alias(c) for c in ("n_quarantined", "n_selected", "n_late")])


def _sql() -> str:
    """Reference SQL (DuckDB) over views job_requests and report_lines."""
    usable = {job: " AND ".join(f"vals[{i + 1}] IS NOT NULL" for i in fields) for job, fields in JOB_FIELDS.items()}
    return DECODED_LINES_SQL + f"""
, req AS ({submitted.JOB_REQUEST_VALIDATION_SQL}),
bad AS (
  SELECT {", ".join(f"count(*) FILTER (WHERE NOT ({ok})) AS {job}" for job, ok in usable.items())} FROM p
),
sel AS (
  SELECT request_id, coalesce(window_s, 3600) AS size, vals[1] AS t, dense_rank() OVER (ORDER BY file_mtime, file_name) AS ford
  FROM p JOIN req ON valid AND CASE job
    WHEN 'exit_lane_counts' THEN {usable["exit_lane_counts"]} AND vals[5] = 4
    WHEN 'speeding_report' THEN {usable["speeding_report"]} AND vals[7] BETWEEN start_segment AND end_segment AND vals[6] = 0
    ELSE {usable["segment_speeds"]} AND vals[7] = segment END
),
marks AS (
  SELECT request_id, ford,
         max(last) OVER (PARTITION BY request_id ORDER BY ford ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT request_id, ford, max(t) AS last FROM sel GROUP BY 1, 2)
),
n AS (
  SELECT request_id, count(*) AS n_selected, count(*) FILTER (WHERE wm >= size * (t // size + 1)) AS n_late
  FROM sel JOIN marks USING (request_id, ford) GROUP BY 1
)
SELECT request_id, job, valid AS started,
       CASE WHEN valid THEN CASE job WHEN 'exit_lane_counts' THEN exit_lane_counts WHEN 'speeding_report' THEN speeding_report
                            ELSE segment_speeds END END AS n_quarantined,
       CASE WHEN valid THEN coalesce(n_selected, 0) END AS n_selected, CASE WHEN valid THEN coalesce(n_late, 0) END AS n_late
FROM req CROSS JOIN bad LEFT JOIN n USING (request_id)
"""


SUBMITTED_RUNS_SQL = _sql()
