"""The three whole jobs: landed text files in, CSV results out.

Each job reads every landed file as text lines, decodes the fields it needs
(other fields are not checked), quarantines lines it cannot use with file,
line number and reason instead of failing, and writes CSV without header or
quotes.  Arrival order is file by file in (file_mtime, file_name) order, then
line by line; a re-landed copy of a file is another arrival and counts again.
A line is dropped as late when a kept line of an earlier-arriving file had
already passed the end of its window.  The input is finite, so every open
window is flushed at the end.

Parameters are validated before any Spark job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.functions.fields import REPORT_FIELDS, fields_parse, first_bad_field
from laneflow.operators.filtering import keep_rows
from laneflow.operators.lateness import drop_late
from laneflow.plans import exit_lanes, segment_speeds, speeding
from laneflow.plans.ingest import LANE_COUNT_FIELDS, SEGMENT_SPEED_FIELDS, SPEEDING_FIELDS, decode_lines
from laneflow.session import checkpoint_root
from laneflow.sources.landed import read_landed_lines
from laneflow.sources.sinks import write_csv, write_table

FILE_ORDER = ["file_mtime", "file_name"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "field", "reason"]


def _require_int(name: str, value, bits: int = 64) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1):
        raise ValueError(f"{name} is outside signed {bits}-bit range: {value}")
    return value


def _decode_once(lines: DataFrame, fields, keep, columns) -> tuple[DataFrame, DataFrame]:
    """Kept lines and quarantined lines from one decoding pass.

    Every line is decoded once; the lines the job keeps (its fields parse and
    ``keep`` holds) and the lines it cannot use (a field it reads is missing
    or bad) are tagged and checkpointed together to the shared checkpoint
    folder.  Both outputs then read that table, so the landed text is not
    read and decoded again for the quarantine or for the watermark summary.
    Returns (kept rows with ``columns``, quarantine rows).
    """
    decoded = decode_lines(lines)
    ok = fields_parse(fields)
    field, reason = first_bad_field("n_fields", fields)
    tagged = keep_rows(
        decoded,
        (ok & keep) | ~ok,
        [
            ok.alias("_ok"),
            "file_name",
            "file_mtime",
            "line_no",
            F.when(~ok, F.col("line")).alias("line"),
            field.alias("field"),
            reason.alias("reason"),
            *[c for c in REPORT_FIELDS if c in columns],
        ],
    )
    checkpoint_root(lines.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    kept = tagged.where(F.col("_ok")).select("file_name", "file_mtime", "line_no", *columns)
    bad = tagged.where(~F.col("_ok")).select(*QUARANTINE_COLUMNS)
    return kept, bad


def _arrivals(kept: DataFrame, window_s: int) -> DataFrame:
    """Late lines dropped; arrival columns named like report columns.

    The file's arrival rank becomes ``batch_id`` and the line number
    ``report_seq``, so the report aggregates apply unchanged.  Text can hold
    any 64-bit speed, so speeds are summed as decimals.
    """
    return like_reports(drop_late(kept, window_s, unit_cols=["file_name"], order_cols=FILE_ORDER, position="line_no"))


def like_reports(live: DataFrame) -> DataFrame:
    """Lines in time, with the columns that order reports by arrival."""
    if "spd" in live.columns:
        live = live.withColumn("spd", F.col("spd").cast("decimal(19,0)"))
    return live.withColumn("batch_id", F.col("unit_ord")).withColumn("report_seq", F.col("line_no"))


def lane_count_result(lines: DataFrame, lane: int = 4, window_s: int = 3600) -> tuple[DataFrame, DataFrame]:
    """(counts, quarantine) of the lane-count job over landed lines."""
    kept, bad = _decode_once(lines, LANE_COUNT_FIELDS, F.col("lane") == lane, ["time", "xway"])
    counts = exit_lanes.finish_window_counts(exit_lanes.window_counts(_arrivals(kept, window_s), window_s), lane)
    return counts, bad


def speeding_result(lines: DataFrame, start_segment: int, end_segment: int, window_s: int,
                    speed_limit: int, direction: int = 0) -> tuple[DataFrame, DataFrame]:
    """(report, quarantine) of the speeding job over landed lines."""
    seg = F.col("seg")
    keep = (seg >= start_segment) & (seg <= end_segment) & (F.col("dir") == direction)
    kept, bad = _decode_once(lines, SPEEDING_FIELDS, keep, ["time", "vid", "spd", "xway"])
    stats = speeding.vehicle_window_stats(_arrivals(kept, window_s), window_s)
    report = speeding.summarize_windows(speeding.speeders(stats, speed_limit))
    return report.select("first_time", "xway", "n_vehicles", "vids"), bad


def segment_hourly(lines: DataFrame, segment: int, window_s: int = 3600) -> tuple[DataFrame, DataFrame]:
    """(hourly stage, quarantine) of the segment job over landed lines."""
    kept, bad = _decode_once(lines, SEGMENT_SPEED_FIELDS, F.col("seg") == segment, ["time", "vid", "spd", "xway"])
    hourly = segment_speeds.with_truncated_average(segment_speeds.hourly_stats(_arrivals(kept, window_s), window_s))
    return hourly, bad


def segment_fastest_from_hourly(hourly: DataFrame, window_s: int = 3600, rollup_s: int = 36000) -> DataFrame:
    periods = segment_speeds.period_partials(hourly, window_s, rollup_s)
    return segment_speeds.finish_periods(periods).select("vid", "xway", "avg_speed")


def run_exit_lane_count_job(spark: SparkSession, input: str, output: str | None = None,
                            quarantine: str | None = None, lane: int = 4, window_s: int = 3600) -> DataFrame:
    """Count exit-lane lines per expressway and hour; returns the result DataFrame.

    Writes ``output`` (CSV ``first_time,xway,lane,n_reports``) and
    ``quarantine`` (Parquet) when given; refuses to overwrite either.
    """
    _require_int("lane", lane)
    if _require_int("window_s", window_s) <= 0:
        raise ValueError("window_s must be positive")
    counts, bad = lane_count_result(read_landed_lines(spark, input), lane, window_s)
    if output:
        write_csv(counts, output)
    if quarantine:
        write_table(bad, quarantine)
    return counts


def run_speeding_report_job(spark: SparkSession, input: str, startSegment, endSegment, time, speed,
                            output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Eastbound speeders per window on a segment range, as one CSV file.

    ``speed`` must be a 32-bit integer (``60.5`` is rejected) and ``time`` a
    positive window in seconds; missing parameters are rejected before any
    Spark job runs.  Rows are written ascending by first_time.
    """
    start, end = _require_int("startSegment", startSegment), _require_int("endSegment", endSegment)
    window_s, limit = _require_int("time", time), _require_int("speed", speed, bits=32)
    if window_s <= 0:
        raise ValueError("time must be positive")
    report, bad = speeding_result(read_landed_lines(spark, input), start, end, window_s, limit)
    if output:
        write_csv(report, output, single_file=True, sort_by="first_time")
    if quarantine:
        write_table(bad, quarantine)
    return report


def run_segment_speed_job(spark: SparkSession, input: str, segment, output1: str | None = None,
                          output2: str | None = None, quarantine: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Hourly speeds (output1) and 10-hour fastest vehicles (output2) in one segment.

    Both outputs come from one hourly stage, persisted once; each is written
    only when its path is given.  Returns (hourly rows, fastest rows).
    """
    seg = _require_int("segment", segment)
    hourly, bad = segment_hourly(read_landed_lines(spark, input), seg)
    hourly_rows = hourly.select("vid", "xway", "avg_speed")
    fastest = segment_fastest_from_hourly(hourly)
    if output1 or output2:
        hourly.persist()
        try:
            if output1:
                write_csv(hourly_rows, output1)
            if output2:
                write_csv(fastest, output2)
        finally:
            hourly.unpersist()
    if quarantine:
        write_table(bad, quarantine)
    return hourly_rows, fastest
