"""Submitted job runs: flag validation and running every valid request.

``args`` holds flags as typed, ``-name value`` or ``--name value`` pairs
separated by runs of spaces.  Names are case-sensitive; unknown or miscased
names are ignored, and the first occurrence of a flag wins.  Parsing is a
Spark job over the request table (explode the tokens, pair them, pivot the
known flags), so validation runs before any traffic job starts.

The ``*_requested`` queries run one job per valid request in a single plan:
requests become a small parameter table that is joined to the reports, and
the request id joins the grouping keys of every aggregate.  A report is read
once and contributes to each request whose parameters select it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.functions.arrival import idiv
from laneflow.operators.dedup import distinct_reports
from laneflow.operators.joins import bounded_side
from laneflow.operators.lateness import attach_watermarks, is_late, summary_watermarks, unit_summary
from laneflow.plans import segment_speeds, speeding
from laneflow.session import new_run_dir
from laneflow.sources.sinks import through_table, write_csv
from laneflow.sources.tables import read_job_requests, read_position_reports

FLAGS = ("input", "output", "startSegment", "endSegment", "time", "speed", "segment", "output1", "output2")
REQUIRED = {
    "exit_lane_counts": ("input",),
    "speeding_report": ("input", "startSegment", "endSegment", "time", "speed"),
    "segment_speeds": ("input", "segment"),
}
PARAMETERS = ("start_segment", "end_segment", "window_s", "speed_limit", "segment")
ABSOLUTE = re.compile(r"/|[A-Za-z][A-Za-z0-9+.-]*:")
INT64 = r"^[+-]?[0-9]+\z"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def request_flags(requests: DataFrame) -> DataFrame:
    """(request_id, job, submitted_at, has_<flag>, <flag>) for every known flag."""
    tokens = requests.select(
        "request_id", "job", "submitted_at", F.posexplode(F.split(F.trim(F.col("args")), " +")).alias("pos", "tok")
    )
    pairs = tokens.groupBy("request_id", "job", "submitted_at", idiv("pos", 2).alias("pair")).agg(
        F.max(F.when(F.col("pos") % 2 == 0, F.col("tok"))).alias("name"),
        F.max(F.when(F.col("pos") % 2 == 1, F.col("tok"))).alias("value"),
    )
    named = pairs.withColumn("flag", F.regexp_extract("name", r"^--?([^-].*)\z", 1))
    aggs = []
    for flag in FLAGS:
        hit = F.col("flag") == flag
        aggs.append(F.max(hit).alias(f"has_{flag}"))
        aggs.append(F.min_by("value", F.when(hit, F.col("pair"))).alias(flag))
    return named.groupBy("request_id", "job", "submitted_at").agg(*aggs)


def _int64(value: Column) -> Column:
    return F.when(value.rlike(INT64), value.try_cast("bigint"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parsed flags plus problems, validity and typed parameters.

    problems: sorted ``missing:NAME`` for each absent required flag and
    ``bad:NAME`` for each unparsable or out-of-range one (segments and window
    are signed 64-bit, speed signed 32-bit, window > 0).  start > end is
    valid: such a request just selects nothing.
    """
    flags = request_flags(requests)
    job = F.col("job")
    start, end, window, seg = (_int64(F.col(f)) for f in ("startSegment", "endSegment", "time", "segment"))
    speed_wide = _int64(F.col("speed"))
    speed = F.when(speed_wide.between(INT32_MIN, INT32_MAX), speed_wide)
    checks = {
        "input": F.lit(True),
        "startSegment": start.isNotNull(),
        "endSegment": end.isNotNull(),
        "time": window.isNotNull() & (window > 0),
        "speed": speed.isNotNull(),
        "segment": seg.isNotNull(),
    }
    problems = []
    for job_name, required in REQUIRED.items():
        for flag in required:
            problems.append(
                F.when(job == job_name, F.when(~F.col(f"has_{flag}"), F.lit(f"missing:{flag}"))
                       .when(~checks[flag], F.lit(f"bad:{flag}")))
            )
    problem_list = F.array_sort(F.array_compact(F.array(*problems)))
    is_speeding, is_segment = job == "speeding_report", job == "segment_speeds"
    return flags.select(
        "request_id",
        "job",
        (F.size(problem_list) == 0).alias("valid"),
        problem_list.alias("problems"),
        F.when(is_speeding, start).alias("start_segment"),
        F.when(is_speeding, end).alias("end_segment"),
        F.when(is_speeding, window).alias("window_s"),
        F.when(is_speeding, speed).cast("bigint").alias("speed_limit"),
        F.when(is_segment, seg).alias("segment"),
        *[F.col(f) for f in ("output", "output1", "output2")],
    )


def job_request_validation(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).select(
        "request_id", "job", "valid", "problems", "start_segment", "end_segment", "window_s", "speed_limit", "segment"
    )


def valid_requests(requests: DataFrame, job: str) -> DataFrame:
    return validate_requests(requests).where((F.col("job") == job) & F.col("valid"))


def selected_per_request(reports: DataFrame, params: DataFrame, covers, window_s, copies: bool = True) -> DataFrame:
    """Reports of every request whose parameters select them, with ``late``.

    ``params`` has one row per valid request; ``covers(seg_col)`` says
    whether a request's segment choice includes a segment.  Segments that no
    request covers are dropped first.  Redeliveries are removed *before* reports are paired with requests, and the per-request
    watermarks are derived from a per-(segment, batch) summary of the
    unpaired reports, so only the final pairing multiplies rows by requests.
    Without ``copies``, equal reports are reports of their own.
    """
    kept = reports.select("report_seq", "batch_id", "time", "vid", "spd", "xway", "seg")
    per_seg, _ = bounded_side(unit_summary(kept, ["batch_id"], ["batch_id"], ["seg"], position="report_seq"))
    segs = per_seg.select("seg").distinct()
    params, _ = bounded_side(params)
    pairs = segs.join(params, covers(F.col("seg"))).drop(
        *[c for c in params.columns if c not in ("request_id", "window_s", "speed_limit")]
    )
    pairs, _ = bounded_side(pairs)
    per_request = per_seg.join(pairs.select("seg", "request_id"), "seg").groupBy("request_id", "batch_id").agg(
        F.max("_unit_max").alias("_unit_max"), F.min("_pmin").alias("_pmin"), F.max("_pmax").alias("_pmax")
    )
    marks = summary_watermarks(per_request, ["batch_id"], ["batch_id"], ["request_id"])
    requested, _ = bounded_side(pairs.select("seg").distinct())
    kept = kept.join(requested, "seg", "left_semi")
    paired = (distinct_reports(kept) if copies else kept).join(pairs, "seg")
    live = attach_watermarks(paired, marks, ["batch_id"], ["request_id"], position="report_seq")
    return live.withColumn("late", is_late(window_s))


def speeding_params(requests: DataFrame) -> DataFrame:
    return valid_requests(requests, "speeding_report").select(
        "request_id", "start_segment", "end_segment", "window_s", "speed_limit"
    )


def in_requested_range(seg: Column) -> Column:
    return (seg >= F.col("start_segment")) & (seg <= F.col("end_segment"))


def speeding_rows(selected: DataFrame) -> DataFrame:
    """Each request's speeding report from its selected reports."""
    keys = ["request_id", "window_s", "speed_limit"]
    stats = speeding.vehicle_window_stats(selected.where("not late"), F.col("window_s"), keys=keys)
    fast = speeding.speeders(stats, F.col("speed_limit"))
    return speeding.summarize_windows(fast, keys=["request_id"]).select(
        "request_id", "first_time", "xway", "n_vehicles", "vids"
    )


def hourly_rows(selected: DataFrame) -> DataFrame:
    """Each request's hourly speeds from its selected reports."""
    stats = segment_speeds.hourly_stats(selected.where("not late"), segment_speeds.HOUR_S, keys=["request_id"])
    return segment_speeds.with_truncated_average(stats)


def fastest_rows(hourly: DataFrame) -> DataFrame:
    """Each request's fastest vehicle per 10-hour period from its hourly speeds."""
    periods = segment_speeds.period_partials(hourly, segment_speeds.HOUR_S, segment_speeds.ROLLUP_S, keys=["request_id"])
    return segment_speeds.finish_periods(periods, keys=["request_id"]).select("request_id", "vid", "xway", "avg_speed")


def speeding_reports_requested(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """The speeding report once per valid request, with its own parameters.

    Segment ranges become (segment, request) pairs over the segments present
    in the data, so each report meets only the requests covering its segment
    through an equi-join.  Lateness is judged per request with that request's
    window.  (request_id, first_time, xway, n_vehicles, vids).
    """
    eastbound = reports.where(F.col("dir") == speeding.EASTBOUND)
    return speeding_rows(selected_per_request(eastbound, speeding_params(requests), in_requested_range, F.col("window_s")))


def _segment_request_hourly(reports: DataFrame, requests: DataFrame) -> DataFrame:
    params = valid_requests(requests, "segment_speeds").select("request_id", "segment")
    return hourly_rows(selected_per_request(reports, params, lambda seg: seg == F.col("segment"), segment_speeds.HOUR_S))


def segment_speeds_requested(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Hourly one-segment speeds per valid request: (request_id, vid, xway, avg_speed)."""
    return _segment_request_hourly(reports, requests).select("request_id", "vid", "xway", "avg_speed")


def segment_fastest_requested(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Fastest vehicle per 10-hour period per valid request."""
    return fastest_rows(_segment_request_hourly(reports, requests))


def write_request_outputs(results: DataFrame, requests: DataFrame, base_dir: str, job: str,
                          flag: str = "output", **options) -> list[str]:
    """Write each valid request's rows to its own output path, as CSV.

    The paths are those given with ``flag`` (relative paths resolve below
    ``base_dir``); a request without the flag gets no file.  A repeated
    submission leaves the first one's files as they are.  A different request
    that names a path already taken is written beside it, to the path with
    ``-REQUEST_ID`` added.  The list of paths comes from the request table (one
    entry per submission), not from the data.  ``options`` go to ``write_csv``.
    Returns the written folders.
    """
    targets = (
        validate_requests(requests)
        .where((F.col("job") == job) & F.col("valid") & F.col(flag).isNotNull())
        .orderBy("request_id").collect()
    )
    results = results.persist()
    written: dict[str, tuple] = {}
    try:
        for target in targets:
            path = target[flag] if ABSOLUTE.match(target[flag]) else f"{base_dir.rstrip('/')}/{target[flag]}"
            parameters = tuple(target[name] for name in PARAMETERS)
            if written.get(path) == parameters:
                continue
            if path in written:
                path = f"{path.rstrip('/')}-{target['request_id']}"
            write_csv(results.where(F.col("request_id") == target["request_id"]).drop("request_id"), path, **options)
            written[path] = parameters
    finally:
        results.unpersist()
    return list(written)


def job_request_validation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_request_validation(read_job_requests(spark, tables_dir))


def speeding_reports_requested_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All requests' rows, also written to the paths that the requests name."""
    requests = read_job_requests(spark, tables_dir)
    rows = through_table(speeding_reports_requested(read_position_reports(spark, tables_dir), requests), "speeding_reports_requested")
    write_request_outputs(rows, requests, new_run_dir(spark, "speeding_reports_requested"), "speeding_report", "output", single_file=True, sort_by="first_time")
    return rows


def segment_speeds_requested_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All requests' rows, also written to the paths that the requests name."""
    requests = read_job_requests(spark, tables_dir)
    rows = through_table(segment_speeds_requested(read_position_reports(spark, tables_dir), requests), "segment_speeds_requested")
    write_request_outputs(rows, requests, new_run_dir(spark, "segment_speeds_requested"), "segment_speeds", "output1")
    return rows


def segment_fastest_requested_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All requests' rows, also written to the paths that the requests name."""
    requests = read_job_requests(spark, tables_dir)
    rows = through_table(segment_fastest_requested(read_position_reports(spark, tables_dir), requests), "segment_fastest_requested")
    write_request_outputs(rows, requests, new_run_dir(spark, "segment_fastest_requested"), "segment_speeds", "output2")
    return rows


# Reference SQL (DuckDB) over views job_requests and position_reports.
# When a present flag counts as well formed (s, e, win, lim, g: parsed values).
_FLAG_OK_SQL = {
    "input": "true",
    "startSegment": "s IS NOT NULL",
    "endSegment": "e IS NOT NULL",
    "time": "coalesce(win > 0, false)",
    "speed": "lim IS NOT NULL",
    "segment": "g IS NOT NULL",
}
_FLAGS_SQL = """
WITH t AS (
  SELECT request_id, job, unnest(string_split_regex(trim(args), ' +')) AS tok,
         generate_subscripts(string_split_regex(trim(args), ' +'), 1) - 1 AS pos
  FROM job_requests
), pr AS (
  SELECT request_id, job, pos // 2 AS pair,
         max(CASE WHEN pos % 2 = 0 THEN tok END) AS name, max(CASE WHEN pos % 2 = 1 THEN tok END) AS value
  FROM t GROUP BY 1, 2, 3
), f AS (
  SELECT request_id, job,
""" + ",\n".join(
    f"         bool_or(regexp_extract(name, '^--?([^-].*)$', 1) = '{f}') AS has_{f},\n"
    f"         arg_min(value, pair) FILTER (WHERE regexp_extract(name, '^--?([^-].*)$', 1) = '{f}') AS \"{f}\""
    for f in FLAGS
) + """
  FROM pr GROUP BY 1, 2
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match("startSegment", '[+-]?[0-9]+') THEN TRY_CAST("startSegment" AS BIGINT) END AS s,
    CASE WHEN regexp_full_match("endSegment", '[+-]?[0-9]+') THEN TRY_CAST("endSegment" AS BIGINT) END AS e,
    CASE WHEN regexp_full_match("time", '[+-]?[0-9]+') THEN TRY_CAST("time" AS BIGINT) END AS win,
    CASE WHEN regexp_full_match(speed, '[+-]?[0-9]+') THEN TRY_CAST(speed AS INTEGER) END AS lim,
    CASE WHEN regexp_full_match("segment", '[+-]?[0-9]+') THEN TRY_CAST("segment" AS BIGINT) END AS g
  FROM f
), pb AS (
  SELECT *, list_sort(list_filter([
""" + ",\n".join(
    f"      CASE WHEN job = '{job}' THEN CASE WHEN NOT coalesce(has_{flag}, false) THEN 'missing:{flag}' "
    f"WHEN NOT ({_FLAG_OK_SQL[flag]}) THEN 'bad:{flag}' END END"
    for job, flags in REQUIRED.items() for flag in flags
) + """
  ], lambda x: x IS NOT NULL)) AS problems
  FROM v
), validated AS (
  SELECT request_id, job, len(problems) = 0 AS valid, problems,
         CASE WHEN job = 'speeding_report' THEN s END AS start_segment,
         CASE WHEN job = 'speeding_report' THEN e END AS end_segment,
         CASE WHEN job = 'speeding_report' THEN win END AS window_s,
         CAST(CASE WHEN job = 'speeding_report' THEN lim END AS BIGINT) AS speed_limit,
         CASE WHEN job = 'segment_speeds' THEN g END AS segment
  FROM pb
)
"""

JOB_REQUEST_VALIDATION_SQL = _FLAGS_SQL + "SELECT * FROM validated"

SPEEDING_REPORTS_REQUESTED_SQL = _FLAGS_SQL + """
, q AS (SELECT * FROM validated WHERE job = 'speeding_report' AND valid),
r AS (
  SELECT q.request_id, q.window_s, q.speed_limit, p.*
  FROM (SELECT DISTINCT * FROM position_reports WHERE dir = 0) p
  JOIN q ON p.seg BETWEEN q.start_segment AND q.end_segment
),
marks AS (
  SELECT request_id, batch_id,
         max(bmax) OVER (PARTITION BY request_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT request_id, batch_id, max("time") AS bmax FROM r GROUP BY 1, 2)
),
live AS (
  SELECT r.* FROM r JOIN marks USING (request_id, batch_id)
  WHERE marks.wm IS NULL OR marks.wm < window_s * (trunc("time" / window_s) + 1)
),
vw AS (
  SELECT request_id, CAST(trunc("time" / window_s) AS BIGINT) AS w, vid, any_value(speed_limit) AS lim,
         count(*) AS n, sum(spd) AS sm,
         arg_min("time", (batch_id, report_seq)) AS first_time, arg_min(xway, (batch_id, report_seq)) AS xway,
         min((batch_id, report_seq)) AS fa
  FROM live GROUP BY 1, 2, 3
)
SELECT request_id, min(first_time) AS first_time, arg_min(xway, fa) AS xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY fa) || ' ]' AS vids
FROM vw WHERE sm > lim * n GROUP BY request_id, w
"""

_SEGMENT_REQUESTED_SQL = _FLAGS_SQL + """
, q AS (SELECT * FROM validated WHERE job = 'segment_speeds' AND valid),
r AS (SELECT q.request_id, p.* FROM (SELECT DISTINCT * FROM position_reports) p JOIN q ON p.seg = q.segment),
marks AS (
  SELECT request_id, batch_id,
         max(bmax) OVER (PARTITION BY request_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT request_id, batch_id, max("time") AS bmax FROM r GROUP BY 1, 2)
),
live AS (
  SELECT r.* FROM r JOIN marks USING (request_id, batch_id)
  WHERE marks.wm IS NULL OR marks.wm < 3600 * ("time" // 3600 + 1)
),
h AS (
  SELECT request_id, "time" // 3600 AS w, vid, CAST(trunc(sum(spd) / count(*)) AS BIGINT) AS avg_speed,
         arg_min(xway, (batch_id, report_seq)) AS xway,
         arg_min(batch_id, (batch_id, report_seq)) AS fb, arg_min(report_seq, (batch_id, report_seq)) AS fs
  FROM live GROUP BY 1, 2, 3
)
"""

SEGMENT_SPEEDS_REQUESTED_SQL = _SEGMENT_REQUESTED_SQL + "SELECT request_id, vid, xway, avg_speed FROM h"

SEGMENT_FASTEST_REQUESTED_SQL = _SEGMENT_REQUESTED_SQL + """
SELECT request_id, arg_max(vid, (avg_speed, -w, -fb, -fs)) AS vid, arg_min(xway, (w, fb, fs)) AS xway,
       max(avg_speed) AS avg_speed
FROM h GROUP BY request_id, w // 10
"""
