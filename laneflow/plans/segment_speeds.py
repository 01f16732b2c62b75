"""Per-vehicle hourly speeds in a segment, and the fastest vehicle per period.

The hourly average is truncated: ``sum(spd) div count`` (99.5 gives 99,
-2.5 gives -2), and the comparison for the fastest vehicle uses that truncated
value.  The hourly rows carry the expressway of the vehicle's first-arriving
report; the hour itself is not output, so equal rows of different hours are
all kept.

The fastest-vehicle rollup groups the hourly rows into periods of
``rollup_s`` (ten hours by default).  Hourly rows are ordered by hour, then by
arrival of their first report; the highest average wins and the earliest row
in that order wins ties.  The period row's expressway is that of the period's
*first* hourly row, not the winner's: the period is labelled by where its
traffic was first seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.functions.arrival import arrival_key, with_arrival, idiv, window_index
from laneflow.operators.dedup import distinct_reports
from laneflow.operators.lateness import drop_late
from laneflow.sources.sinks import through_csv
from laneflow.sources.tables import read_position_reports

SEGMENT, HOUR_S, ROLLUP_S = 52, 3600, 36000


def segment_reports(reports: DataFrame, segment=SEGMENT) -> DataFrame:
    seg = segment if isinstance(segment, Column) else F.lit(segment)
    return reports.where(F.col("seg") == seg).select("report_seq", "batch_id", "time", "vid", "spd", "xway", "seg")


def hourly_stats(live: DataFrame, window_s=HOUR_S, keys=()) -> DataFrame:
    """Partial per-(keys, w, vid) stats; mergeable with ``merge_hourly_stats``."""
    keyed = with_arrival(live).withColumn("w", window_index("time", window_s))
    return keyed.groupBy(*keys, "w", "vid").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("spd").alias("spd_sum"),
        F.min("arrival").alias("first_arrival"),
        F.min_by("xway", "arrival").alias("xway"),
    )


def merge_hourly_stats(partials: DataFrame, keys=()) -> DataFrame:
    return partials.groupBy(*keys, "w", "vid").agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("spd_sum").alias("spd_sum"),
        F.min("first_arrival").alias("first_arrival"),
        F.min_by("xway", "first_arrival").alias("xway"),
    )


def with_truncated_average(stats: DataFrame) -> DataFrame:
    return stats.withColumn("avg_speed", idiv("spd_sum", F.col("n_reports")))


def period_partials(hourly: DataFrame, window_s=HOUR_S, rollup_s=ROLLUP_S, keys=()) -> DataFrame:
    """Partial per-(keys, period) state: first hourly row and best hourly row.

    ``first`` is the least (w, first_arrival); ``best`` the greatest
    (avg_speed, -w, -first_arrival), i.e. the highest average, earliest row
    first on ties.
    """
    hours_per_period = rollup_s // window_s
    return hourly.groupBy(*keys, idiv("w", hours_per_period).alias("p")).agg(
        F.min(F.struct("w", "first_arrival", "xway")).alias("first"),
        F.max(
            F.struct(
                F.col("avg_speed").alias("avg_speed"),
                (-F.col("w")).alias("neg_w"),
                (-F.col("first_arrival")).alias("neg_arrival"),
                F.col("vid").alias("vid"),
            )
        ).alias("best"),
    )


def merge_period_partials(partials: DataFrame, keys=()) -> DataFrame:
    return partials.groupBy(*keys, "p").agg(F.min("first").alias("first"), F.max("best").alias("best"))


def finish_periods(periods: DataFrame, keys=()) -> DataFrame:
    return periods.select(
        *keys,
        "p",
        F.col("best.vid").alias("vid"),
        F.col("first.xway").alias("xway"),
        F.col("best.avg_speed").alias("avg_speed"),
    )


def hourly_segment_speeds(reports: DataFrame, segment=SEGMENT, window_s: int = HOUR_S) -> DataFrame:
    """Hourly stage: (w, vid, n_reports, spd_sum, first_arrival, xway, avg_speed)."""
    kept = segment_reports(reports, segment)
    live = distinct_reports(drop_late(kept, window_s))
    return with_truncated_average(hourly_stats(live, window_s))


def segment_vehicle_speeds(reports: DataFrame, segment=SEGMENT, window_s: int = HOUR_S) -> DataFrame:
    """(vid, xway, avg_speed) per vehicle and hour in one segment."""
    return hourly_segment_speeds(reports, segment, window_s).select("vid", "xway", "avg_speed")


def segment_fastest_vehicle(reports: DataFrame, segment=SEGMENT, window_s: int = HOUR_S,
                            rollup_s: int = ROLLUP_S) -> DataFrame:
    """(vid, xway, avg_speed) per period: the fastest hourly average."""
    if rollup_s % window_s:
        raise ValueError("rollup_s must be a multiple of window_s")
    hourly = hourly_segment_speeds(reports, segment, window_s)
    return finish_periods(period_partials(hourly, window_s, rollup_s)).select("vid", "xway", "avg_speed")


def segment_vehicle_speeds_all_segments(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Hourly speeds for every segment at once; lateness is judged per segment.

    (seg, hour_start, vid, xway, n_reports, avg_speed).
    """
    kept = reports.select("report_seq", "batch_id", "time", "vid", "spd", "xway", "seg")
    live = distinct_reports(drop_late(kept, window_s, group_cols=["seg"]))
    hourly = with_truncated_average(hourly_stats(live, window_s, keys=["seg"]))
    return hourly.select(
        "seg", (F.col("w") * window_s).alias("hour_start"), "vid", "xway", "n_reports", "avg_speed"
    )


def segment_fastest_all_segments(reports: DataFrame, window_s: int = HOUR_S, rollup_s: int = ROLLUP_S) -> DataFrame:
    """Fastest vehicle per (segment, period): (seg, period_start, vid, xway, avg_speed)."""
    kept = reports.select("report_seq", "batch_id", "time", "vid", "spd", "xway", "seg")
    live = distinct_reports(drop_late(kept, window_s, group_cols=["seg"]))
    hourly = with_truncated_average(hourly_stats(live, window_s, keys=["seg"]))
    periods = finish_periods(period_partials(hourly, window_s, rollup_s, keys=["seg"]), keys=["seg"])
    return periods.select("seg", (F.col("p") * rollup_s).alias("period_start"), "vid", "xway", "avg_speed")


def segment_vehicle_speeds_backfill(reports: DataFrame, segment=SEGMENT, window_s: int = HOUR_S) -> DataFrame:
    """Hourly speeds over the whole history, late reports included.

    (hour_start, vid, xway of the report with least (time, report_seq),
    n_reports, avg_speed).
    """
    kept = distinct_reports(segment_reports(reports, segment))
    stats = kept.groupBy((window_index("time", window_s) * window_s).alias("hour_start"), "vid").agg(
        F.min_by("xway", arrival_key("time", "report_seq")).alias("xway"),
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("spd").alias("spd_sum"),
    )
    return stats.select("hour_start", "vid", "xway", "n_reports", idiv("spd_sum", F.col("n_reports")).alias("avg_speed"))


def segment_vehicle_speeds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly speeds written as CSV."""
    return through_csv(segment_vehicle_speeds(read_position_reports(spark, tables_dir)), "segment_vehicle_speeds")


def segment_fastest_vehicle_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest vehicles written as CSV."""
    return through_csv(segment_fastest_vehicle(read_position_reports(spark, tables_dir)), "segment_fastest_vehicle")


def segment_vehicle_speeds_all_segments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_vehicle_speeds_all_segments(read_position_reports(spark, tables_dir))


def segment_fastest_all_segments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_fastest_all_segments(read_position_reports(spark, tables_dir))


def segment_vehicle_speeds_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_vehicle_speeds_backfill(read_position_reports(spark, tables_dir))


# Reference SQL (DuckDB) over a view position_reports.  DuckDB's integer
# division floors; ``trunc_div`` gives the truncating division of the queries.
_HOURLY_ALL_SQL = """
WITH r AS (SELECT DISTINCT * FROM position_reports),
marks AS (
  SELECT seg, batch_id,
         max(bmax) OVER (PARTITION BY seg ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT seg, batch_id, max("time") AS bmax FROM r GROUP BY seg, batch_id)
),
live AS (
  SELECT r.* FROM r JOIN marks USING (seg, batch_id)
  WHERE marks.wm IS NULL OR marks.wm < 3600 * ("time" // 3600 + 1)
),
h AS (
  SELECT seg, "time" // 3600 AS w, vid, count(*) AS n_reports,
         CAST(trunc(sum(spd) / count(*)) AS BIGINT) AS avg_speed,
         arg_min(xway, (batch_id, report_seq)) AS xway,
         arg_min(batch_id, (batch_id, report_seq)) AS fb,
         arg_min(report_seq, (batch_id, report_seq)) AS fs
  FROM live GROUP BY 1, 2, 3
)
"""

SEGMENT_VEHICLE_SPEEDS_ALL_SEGMENTS_SQL = _HOURLY_ALL_SQL + """
SELECT seg, w * 3600 AS hour_start, vid, xway, n_reports, avg_speed FROM h
"""

SEGMENT_VEHICLE_SPEEDS_SQL = _HOURLY_ALL_SQL + """
SELECT vid, xway, avg_speed FROM h WHERE seg = 52
"""

SEGMENT_FASTEST_ALL_SEGMENTS_SQL = _HOURLY_ALL_SQL + """
SELECT seg, (w // 10) * 36000 AS period_start,
       arg_max(vid, (avg_speed, -w, -fb, -fs)) AS vid,
       arg_min(xway, (w, fb, fs)) AS xway,
       max(avg_speed) AS avg_speed
FROM h GROUP BY seg, w // 10
"""

SEGMENT_FASTEST_VEHICLE_SQL = _HOURLY_ALL_SQL + """
SELECT arg_max(vid, (avg_speed, -w, -fb, -fs)) AS vid,
       arg_min(xway, (w, fb, fs)) AS xway,
       max(avg_speed) AS avg_speed
FROM h WHERE seg = 52 GROUP BY w // 10
"""

SEGMENT_VEHICLE_SPEEDS_BACKFILL_SQL = """
SELECT 3600 * ("time" // 3600) AS hour_start, vid, arg_min(xway, ("time", report_seq)) AS xway,
       count(*) AS n_reports, CAST(trunc(sum(spd) / count(*)) AS BIGINT) AS avg_speed
FROM (SELECT DISTINCT * FROM position_reports WHERE seg = 52)
GROUP BY 1, 2
"""
