"""Intermediate results of the jobs as queries of their own.

Each function returns one step of the exit-lane, speeding or segment job over
the whole report table, so the step can be inspected or checked on real data:
the kept reports of each filter, the reports with their event time and
window, and the per-vehicle exact averages before the speeding limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.functions.arrival import window_index
from laneflow.operators.dedup import distinct_reports
from laneflow.operators.lateness import drop_late
from laneflow.plans import exit_lanes, segment_speeds, speeding
from laneflow.sources.tables import read_position_reports

JOB_FIELDS = ["report_seq", "batch_id", "time", "vid", "spd", "xway", "lane", "dir", "seg"]


def job_fields(reports: DataFrame) -> DataFrame:
    """Each report once, narrowed to the positional fields the jobs read."""
    return distinct_reports(reports.select(*JOB_FIELDS))


def with_event_time(reports: DataFrame, window_s: int = 3600) -> DataFrame:
    """Reports with their event time and tumbling window bounds as timestamps."""
    start = window_index("time", window_s) * window_s
    return job_fields(reports).select(
        *JOB_FIELDS,
        F.timestamp_seconds("time").alias("event_time"),
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + window_s).alias("window_end"),
    )


def corridor_vehicle_averages(reports: DataFrame, window_s: int = speeding.WINDOW_S) -> DataFrame:
    """Every vehicle's exact average speed per window in the corridor, speeder or not."""
    kept = speeding.corridor_reports(reports)
    live = distinct_reports(drop_late(kept, window_s))
    stats = speeding.vehicle_window_stats(live, window_s)
    return stats.select(
        (F.col("w") * window_s).alias("window_start"),
        "vid",
        "first_time",
        "xway",
        "n_reports",
        (F.col("spd_sum") / F.col("n_reports")).cast("double").alias("avg_speed"),
    )


def job_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_fields(read_position_reports(spark, tables_dir))


def event_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_event_time(read_position_reports(spark, tables_dir))


def exit_lane_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_reports(exit_lanes.exit_lane_reports(read_position_reports(spark, tables_dir)))


def corridor_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_reports(speeding.corridor_reports(read_position_reports(spark, tables_dir)))


def segment_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_reports(segment_speeds.segment_reports(read_position_reports(spark, tables_dir)))


def corridor_vehicle_averages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corridor_vehicle_averages(read_position_reports(spark, tables_dir))


# Reference SQL (DuckDB) over a view position_reports.
JOB_FIELDS_SQL = f"SELECT DISTINCT {', '.join(JOB_FIELDS)} FROM position_reports".replace(" time,", ' "time",')

EVENT_TIME_SQL = """
SELECT report_seq, batch_id, "time", vid, spd, xway, lane, dir, seg,
       make_timestamp("time" * 1000000) AS event_time,
       make_timestamp(("time" // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((("time" // 3600) * 3600 + 3600) * 1000000) AS window_end
FROM (SELECT DISTINCT report_seq, batch_id, "time", vid, spd, xway, lane, dir, seg FROM position_reports)
"""

EXIT_LANE_REPORTS_SQL = """
SELECT DISTINCT report_seq, batch_id, "time", xway, vid FROM position_reports WHERE lane = 4
"""

CORRIDOR_REPORTS_SQL = """
SELECT DISTINCT report_seq, batch_id, "time", vid, spd, xway FROM position_reports
WHERE seg BETWEEN 51 AND 53 AND dir = 0
"""

SEGMENT_REPORTS_SQL = """
SELECT DISTINCT report_seq, batch_id, "time", vid, spd, xway, seg FROM position_reports WHERE seg = 52
"""

CORRIDOR_VEHICLE_AVERAGES_SQL = speeding._CORRIDOR_SQL + """
SELECT w * 3600 AS window_start, vid, first_time, xway, n_reports, CAST(spd_sum AS DOUBLE) / n_reports AS avg_speed
FROM v
"""
