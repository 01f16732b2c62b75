"""Trips: unbroken runs of a vehicle's reports along an expressway.

A trip ends where the vehicle stays silent for more than ``max_gap_s`` seconds.
Two reports of the same ``max_gap_s`` long slot are never further apart than
that, so each slot's reports are first folded into one piece of a trip, with
partial aggregates before the shuffle.  Only these pieces are put in order per
vehicle: an id that many cars share has no more of them than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneflow.functions.arrival import arrival_key, window_index, windows_passed
from laneflow.operators.dedup import distinct_reports
from laneflow.session import new_run_dir
from laneflow.sources.sinks import write_table
from laneflow.sources.tables import read_position_reports

HOUR_S = 3600
MAX_GAP_S = 120
# 100 miles an hour is 440 feet in 3 seconds.
MAX_FEET, MAX_FEET_SECONDS = 440, 3


def _trips(reports: DataFrame, max_gap_s: int) -> DataFrame:
    """Trips with ``n_placed``, the number of their reports that have a ``pos``."""
    kept = distinct_reports(reports.select("report_seq", "time", "vid", "xway", "dir", "seg", "pos"))
    keyed = kept.withColumn("slot", windows_passed("time", max_gap_s)).withColumn("place", arrival_key("time", "report_seq"))
    pieces = keyed.groupBy("vid", "xway", "dir", "slot").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("n_reports"),
        F.min_by("seg", "place").alias("start_seg"), F.max_by("seg", "place").alias("end_seg"),
        F.min("pos").alias("low"), F.max("pos").alias("high"), F.count("pos").alias("n_placed"),
    )
    ordered = Window.partitionBy("vid", "xway", "dir").orderBy("slot")
    silence = F.col("start_time") - F.lag("end_time").over(ordered)
    starts = F.when(silence > max_gap_s, 1).otherwise(0)
    numbered = pieces.withColumn("starts", starts).withColumn("trip", F.sum("starts").over(ordered))
    return numbered.groupBy("vid", "xway", "dir", "trip").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("n_reports").alias("n_reports"),
        F.min_by("start_seg", "slot").alias("start_seg"), F.max_by("end_seg", "slot").alias("end_seg"),
        (F.max("high") - F.min("low")).alias("distance_ft"), F.sum("n_placed").alias("n_placed"),
    ).drop("trip")


def vehicle_trips(reports: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """One row per trip: when and where it began and ended, its reports and distance.

    ``distance_ft`` is null where no report of the trip has a position.
    """
    return _trips(reports, max_gap_s).drop("n_placed")


def write_trips(reports: DataFrame, path: str) -> None:
    """Write the trips as a new Parquet table."""
    write_table(vehicle_trips(reports), path)


def average_distance(reports: DataFrame, direction: int = 0, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Mean distance of the trips that start in an hour, in one direction.

    Trips with fewer than two positions say nothing about distance, and those
    above 100 miles an hour come from ids that several cars share; both are
    left out.
    """
    trips = _trips(reports.where(F.col("dir") == direction), max_gap_s)
    seconds = F.col("end_time") - F.col("start_time")
    possible = MAX_FEET_SECONDS * F.col("distance_ft") <= MAX_FEET * seconds
    return trips.where((F.col("n_placed") >= 2) & possible).groupBy(
        (window_index("start_time", HOUR_S) * HOUR_S).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.avg("distance_ft").alias("avg_distance_ft"))


def _too_fast(before, after):
    """Whether a car would have to go above 100 miles an hour from one (time, pos) to the next."""
    return MAX_FEET_SECONDS * F.abs(after["pos"] - before["pos"]) > MAX_FEET * (after["time"] - before["time"])


def origin_destination_trips(reports: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Number and mean duration of trips from one segment to another.

    Trips of one report say nothing about a journey.  A trip with a step that no
    car can make comes from an id that several cars share.  Both are left out.
    Steps are checked within each slot first, then from slot to slot.
    """
    car = ["vid", "xway", "dir"]
    kept = distinct_reports(reports.select("report_seq", "time", *car, "seg", "pos"))
    keyed = kept.withColumn("slot", windows_passed("time", max_gap_s)).withColumn("place", arrival_key("time", "report_seq"))
    keyed = keyed.withColumn("at", F.when(F.col("pos").isNotNull(), F.struct("time", "pos")))
    in_slot = Window.partitionBy(*car, "slot").orderBy("time", "report_seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = F.when(F.col("pos").isNotNull(), F.col("place"))
    pieces = keyed.withColumn("before", F.last("at", ignorenulls=True).over(in_slot)).groupBy(*car, "slot").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("n_reports"),
        F.min_by("seg", "place").alias("start_seg"), F.max_by("seg", "place").alias("end_seg"),
        F.min_by("at", placed).alias("first_at"), F.max_by("at", placed).alias("last_at"),
        F.max(_too_fast(F.col("before"), F.col("at"))).alias("too_fast"),
    )
    ordered = Window.partitionBy(*car).orderBy("slot")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    silence = F.col("start_time") - F.lag("end_time").over(ordered)
    numbered = pieces.withColumn("starts", F.when(silence > max_gap_s, 1).otherwise(0)).withColumn("trip", F.sum("starts").over(ordered))
    last_at = F.when(F.col("last_at").isNotNull(), F.struct("trip", "last_at.time", "last_at.pos"))
    stepped = numbered.withColumn("before", F.last(last_at, ignorenulls=True).over(earlier))
    step = (F.col("before.trip") == F.col("trip")) & _too_fast(F.col("before"), F.col("first_at"))
    trips = stepped.withColumn("step", step).groupBy(*car, "trip").agg(
        (F.max("end_time") - F.min("start_time")).alias("duration_s"), F.sum("n_reports").alias("n_reports"),
        F.min_by("start_seg", "slot").alias("start_seg"), F.max_by("end_seg", "slot").alias("end_seg"),
        F.coalesce(F.greatest(F.max("too_fast"), F.max("step")), F.lit(False)).alias("too_fast"),
    )
    return trips.where("n_reports > 1 and not too_fast").groupBy("xway", "dir", "start_seg", "end_seg").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("duration_s").alias("avg_duration_s"))


def vehicle_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips written as a table, and read back from it."""
    path = f"{new_run_dir(spark, 'vehicle_trips')}/trips"
    write_trips(read_position_reports(spark, tables_dir), path)
    return spark.read.parquet(path)


def origin_destination_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return origin_destination_trips(read_position_reports(spark, tables_dir))


def eastbound_average_distance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_distance(read_position_reports(spark, tables_dir))


# Reference SQL (DuckDB) over a view position_reports.
_TRIPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM position_reports),
g AS (
  SELECT *, "time" - lag("time") OVER (PARTITION BY vid, xway, dir ORDER BY "time", report_seq) > 120 AS starts FROM r
),
t AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY vid, xway, dir ORDER BY "time", report_seq) AS trip FROM g
),
trips AS (
  SELECT vid, xway, dir, min("time") AS start_time, max("time") AS end_time, count(*) AS n_reports,
         arg_min(seg, ("time", report_seq)) AS start_seg, arg_max(seg, ("time", report_seq)) AS end_seg,
         max(pos) - min(pos) AS distance_ft, count(pos) AS n_placed
  FROM t GROUP BY vid, xway, dir, trip
)
"""

VEHICLE_TRIPS_SQL = _TRIPS_SQL + "SELECT * EXCLUDE (n_placed) FROM trips"

EASTBOUND_AVERAGE_DISTANCE_SQL = _TRIPS_SQL + """
SELECT 3600 * (start_time // 3600) AS hour_start, count(*) AS n_trips, avg(distance_ft) AS avg_distance_ft
FROM trips WHERE dir = 0 AND n_placed >= 2 AND 3 * distance_ft <= 440 * (end_time - start_time)
GROUP BY 1
"""

ORIGIN_DESTINATION_SQL = _TRIPS_SQL + """,
steps AS (
  SELECT vid, xway, dir, trip, 3 * abs(pos - lag(pos) OVER o) > 440 * ("time" - lag("time") OVER o) AS too_fast
  FROM t WHERE pos IS NOT NULL WINDOW o AS (PARTITION BY vid, xway, dir, trip ORDER BY "time", report_seq)
),
routes AS (
  SELECT vid, xway, dir, trip, arg_min(seg, ("time", report_seq)) AS start_seg, arg_max(seg, ("time", report_seq)) AS end_seg,
         max("time") - min("time") AS duration_s
  FROM t GROUP BY vid, xway, dir, trip HAVING count(*) > 1
)
SELECT xway, dir, start_seg, end_seg, count(*) AS n_trips, avg(duration_s) AS avg_duration_s
FROM routes ANTI JOIN (SELECT * FROM steps WHERE too_fast) USING (vid, xway, dir, trip)
GROUP BY ALL
"""
