"""Speeding reports on a stretch of expressway.

Per window, a vehicle's average speed over its eastbound reports in a segment
range is ``sum(spd) / count`` (a real number, compared exactly as
``sum > limit * count``).  Vehicles are keyed by id alone, so one vehicle's
reports on several expressways merge.

``speeding_report`` then folds each window's speeders into one row.  It is
*not* split by expressway: the row carries the expressway of the first
speeder's first report.  Its id list holds every speeder of the window in
arrival order of their first reports; that list is the only per-window state
that grows with the data, so ``corridor_speeders`` (one row per vehicle and
window) is the form to use for very large feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.functions.arrival import with_arrival, window_index
from laneflow.functions.formatting import format_id_list
from laneflow.operators.dedup import distinct_reports
from laneflow.operators.lateness import drop_late, is_late, with_watermark
from laneflow.sources.sinks import through_csv
from laneflow.sources.tables import read_position_reports

START_SEGMENT, END_SEGMENT, WINDOW_S, SPEED_LIMIT, EASTBOUND = 51, 53, 3600, 60, 0


def corridor_reports(reports: DataFrame, start_segment=START_SEGMENT, end_segment=END_SEGMENT,
                     direction: int = EASTBOUND) -> DataFrame:
    """Reports in ``start <= seg <= end`` (inclusive) heading ``direction``."""
    seg = F.col("seg")
    lo = start_segment if isinstance(start_segment, Column) else F.lit(start_segment)
    hi = end_segment if isinstance(end_segment, Column) else F.lit(end_segment)
    return reports.where((seg >= lo) & (seg <= hi) & (F.col("dir") == direction)).select(
        "report_seq", "batch_id", "time", "vid", "spd", "xway"
    )


def vehicle_window_stats(live: DataFrame, window_s=WINDOW_S, keys=()) -> DataFrame:
    """Partial per-(keys, w, vid) stats: reports, speed sum, first report."""
    keyed = with_arrival(live).withColumn("w", window_index("time", window_s))
    return keyed.groupBy(*keys, "w", "vid").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("spd").alias("spd_sum"),
        F.min("arrival").alias("first_arrival"),
        F.min_by("time", "arrival").alias("first_time"),
        F.min_by("xway", "arrival").alias("xway"),
    )


def merge_vehicle_window_stats(partials: DataFrame, keys=()) -> DataFrame:
    return partials.groupBy(*keys, "w", "vid").agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("spd_sum").alias("spd_sum"),
        F.min("first_arrival").alias("first_arrival"),
        F.min_by("first_time", "first_arrival").alias("first_time"),
        F.min_by("xway", "first_arrival").alias("xway"),
    )


def speeders(stats: DataFrame, speed_limit=SPEED_LIMIT) -> DataFrame:
    """Vehicle windows whose average speed is strictly above the limit."""
    limit = speed_limit if isinstance(speed_limit, Column) else F.lit(speed_limit)
    return stats.where(F.col("spd_sum") > limit * F.col("n_reports"))


def summarize_windows(speeding: DataFrame, keys=()) -> DataFrame:
    """One row per (keys, w): first_time, xway, n_vehicles, vids."""
    ordered = F.sort_array(F.collect_list(F.struct("first_arrival", "vid")))
    return speeding.groupBy(*keys, "w").agg(
        F.min("first_time").alias("first_time"),
        F.min_by("xway", "first_arrival").alias("xway"),
        F.count(F.lit(1)).alias("n_vehicles"),
        format_id_list(F.transform(ordered, lambda s: s["vid"])).alias("vids"),
    )


def speeding_report(reports: DataFrame, start_segment=START_SEGMENT, end_segment=END_SEGMENT,
                    window_s: int = WINDOW_S, speed_limit: int = SPEED_LIMIT,
                    direction: int = EASTBOUND) -> DataFrame:
    """(first_time, xway, n_vehicles, vids) per window with speeders."""
    kept = corridor_reports(reports, start_segment, end_segment, direction)
    live = distinct_reports(drop_late(kept, window_s))
    fast = speeders(vehicle_window_stats(live, window_s), speed_limit)
    return summarize_windows(fast).select("first_time", "xway", "n_vehicles", "vids")


def corridor_speeders(reports: DataFrame, start_segment=START_SEGMENT, end_segment=END_SEGMENT,
                      window_s: int = WINDOW_S, speed_limit: int = SPEED_LIMIT,
                      direction: int = EASTBOUND) -> DataFrame:
    """One row per speeding (window, vehicle) with the exact average speed."""
    kept = corridor_reports(reports, start_segment, end_segment, direction)
    live = distinct_reports(drop_late(kept, window_s))
    fast = speeders(vehicle_window_stats(live, window_s), speed_limit)
    return fast.select(
        (F.col("w") * window_s).alias("window_start"),
        "vid",
        "first_time",
        "xway",
        "n_reports",
        (F.col("spd_sum") / F.col("n_reports")).cast("double").alias("avg_speed"),
    )


def speeding_report_backfill(reports: DataFrame, start_segment=START_SEGMENT, end_segment=END_SEGMENT,
                             window_s: int = WINDOW_S, speed_limit: int = SPEED_LIMIT,
                             direction: int = EASTBOUND) -> DataFrame:
    """Hourly speeders over the whole history, late reports included.

    (window_start, first_time = least time of the speeders' reports,
    n_vehicles, vids ascending).
    """
    kept = distinct_reports(corridor_reports(reports, start_segment, end_segment, direction))
    per_vehicle = kept.groupBy((window_index("time", window_s) * window_s).alias("window_start"), "vid").agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum("spd").alias("spd_sum"), F.min("time").alias("min_time")
    )
    fast = speeders(per_vehicle, speed_limit)
    return fast.groupBy("window_start").agg(
        F.min("min_time").alias("first_time"),
        F.count(F.lit(1)).alias("n_vehicles"),
        F.sort_array(F.collect_list("vid")).alias("vids"),
    )


def speeding_corrections(reports: DataFrame, start_segment=START_SEGMENT, end_segment=END_SEGMENT,
                         window_s: int = WINDOW_S, speed_limit: int = SPEED_LIMIT,
                         direction: int = EASTBOUND) -> DataFrame:
    """Vehicles that ``speeding_report`` lists or misses only because it drops late reports.

    ``change`` says what mends the list of the window: ``add`` or ``remove``.
    ``reported_avg`` is the average without late reports (null if all are
    late), ``full_avg`` that of all reports.
    """
    kept = corridor_reports(reports, start_segment, end_segment, direction)
    marked = distinct_reports(with_watermark(kept, ["batch_id"], ["batch_id"]).withColumn("late", is_late(window_s)))
    sums = marked.groupBy((window_index("time", window_s) * window_s).alias("window_start"), "vid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd_sum"),
        F.count_if("late").alias("n_late"), F.sum(F.when(~F.col("late"), F.col("spd"))).alias("timely_sum"),
    ).withColumn("n_timely", F.col("n") - F.col("n_late"))
    listed = F.coalesce(F.col("timely_sum") > speed_limit * F.col("n_timely"), F.lit(False))
    speeds = F.col("spd_sum") > speed_limit * F.col("n")
    return sums.where(listed != speeds).select(
        "window_start", "vid", F.when(speeds, "add").otherwise("remove").alias("change"),
        F.try_divide("timely_sum", "n_timely").alias("reported_avg"), (F.col("spd_sum") / F.col("n")).alias("full_avg"), "n_late",
    )


def speeders_per_xway(reports: DataFrame, start_segment=START_SEGMENT, end_segment=END_SEGMENT,
                      window_s: int = WINDOW_S, speed_limit: int = SPEED_LIMIT,
                      direction: int = EASTBOUND) -> DataFrame:
    """Speeders per (hour, expressway), each expressway judged on its own."""
    kept = distinct_reports(corridor_reports(reports, start_segment, end_segment, direction))
    per_vehicle = kept.groupBy(
        (window_index("time", window_s) * window_s).alias("hour_start"), "xway", "vid"
    ).agg(F.count(F.lit(1)).alias("n_reports"), F.sum("spd").alias("spd_sum"))
    fast = speeders(per_vehicle, speed_limit)
    return fast.groupBy("hour_start", "xway").agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.sort_array(F.collect_list("vid")).alias("vids")
    )


def speeding_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written as one CSV file, by time."""
    report = speeding_report(read_position_reports(spark, tables_dir))
    return through_csv(report, "speeding_report", single_file=True, sort_by="first_time")


def corridor_speeders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corridor_speeders(read_position_reports(spark, tables_dir))


def speeding_report_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeding_report_backfill(read_position_reports(spark, tables_dir))


def speeding_corrections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeding_corrections(read_position_reports(spark, tables_dir))


def speeders_per_xway_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeders_per_xway(read_position_reports(spark, tables_dir))


# Reference SQL (DuckDB) over a view position_reports.
_CORRIDOR_SQL = """
WITH r AS (SELECT DISTINCT * FROM position_reports WHERE seg BETWEEN 51 AND 53 AND dir = 0),
marks AS (
  SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT batch_id, max("time") AS bmax FROM r GROUP BY batch_id)
),
marked AS (
  SELECT r.*, coalesce(marks.wm >= 3600 * ("time" // 3600 + 1), false) AS late FROM r JOIN marks USING (batch_id)
),
live AS (SELECT * FROM marked WHERE NOT late),
v AS (
  SELECT "time" // 3600 AS w, vid, count(*) AS n_reports, sum(spd) AS spd_sum,
         arg_min("time", (batch_id, report_seq)) AS first_time,
         arg_min(xway, (batch_id, report_seq)) AS xway,
         min((batch_id, report_seq)) AS first_arrival
  FROM live GROUP BY 1, 2
),
fast AS (SELECT * FROM v WHERE spd_sum > 60 * n_reports)
"""

SPEEDING_REPORT_SQL = _CORRIDOR_SQL + """
SELECT min(first_time) AS first_time, arg_min(xway, first_arrival) AS xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY first_arrival) || ' ]' AS vids
FROM fast GROUP BY w
"""

CORRIDOR_SPEEDERS_SQL = _CORRIDOR_SQL + """
SELECT w * 3600 AS window_start, vid, first_time, xway, n_reports,
       CAST(spd_sum AS DOUBLE) / n_reports AS avg_speed
FROM fast
"""

SPEEDING_REPORT_BACKFILL_SQL = """
WITH v AS (
  SELECT 3600 * ("time" // 3600) AS window_start, vid, min("time") AS min_time
  FROM (SELECT DISTINCT * FROM position_reports WHERE seg BETWEEN 51 AND 53 AND dir = 0)
  GROUP BY 1, 2 HAVING sum(spd) > 60 * count(*)
)
SELECT window_start, min(min_time) AS first_time, count(*) AS n_vehicles, list(vid ORDER BY vid) AS vids
FROM v GROUP BY window_start
"""

SPEEDING_CORRECTIONS_SQL = _CORRIDOR_SQL + """,
means AS (
  SELECT 3600 * ("time" // 3600) AS window_start, vid, avg(spd) FILTER (WHERE NOT late) AS reported_avg,
         avg(spd) AS full_avg, count(*) FILTER (WHERE late) AS n_late
  FROM marked GROUP BY 1, 2
)
SELECT window_start, vid, CASE WHEN full_avg > 60 THEN 'add' ELSE 'remove' END AS change, reported_avg, full_avg, n_late
FROM means WHERE (full_avg > 60) <> coalesce(reported_avg > 60, false)
"""

SPEEDERS_PER_XWAY_SQL = """
WITH v AS (
  SELECT 3600 * ("time" // 3600) AS hour_start, xway, vid
  FROM (SELECT DISTINCT * FROM position_reports WHERE seg BETWEEN 51 AND 53 AND dir = 0)
  GROUP BY 1, 2, 3 HAVING sum(spd) > 60 * count(*)
)
SELECT hour_start, xway, count(*) AS n_vehicles, list(vid ORDER BY vid) AS vids
FROM v GROUP BY hour_start, xway
"""
