"""Traffic volume, feed health and transponder checks over position reports.

All of these count every report once (redeliveries removed) and include late
reports: they describe the traffic, not what a streaming job emitted.  Distinct
counts are planned as two-level aggregates (group by the finer key first), so
the partial aggregation before each shuffle absorbs hot vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneflow.functions.arrival import window_index
from laneflow.operators.dedup import distinct_reports
from laneflow.operators.lateness import attach_watermarks, unit_watermarks
from laneflow.sources.sinks import through_table, write_table
from laneflow.sources.tables import read_position_reports

HOUR_S = 3600
# A transponder reports about every 30 seconds: more than this per hour is
# impossible for one vehicle.
MAX_REPORTS_PER_HOUR = 120


def _hour_start(window_s: int = HOUR_S):
    return (window_index("time", window_s) * window_s).alias("hour_start")


def dedup_position_reports(reports: DataFrame) -> DataFrame:
    """Each report once, all columns unchanged."""
    return distinct_reports(reports)


def write_clean_reports(reports: DataFrame, path: str) -> None:
    """Write the deduplicated reports as a Parquet table partitioned by batch.

    Partitioning by arrival batch keeps a later incremental load (new batches)
    to new partitions and lets readers prune by batch range.
    """
    write_table(dedup_position_reports(reports), path, partition_by="batch_id")


def lane_counts_all_lanes(reports: DataFrame) -> DataFrame:
    """(hour_start, xway, lane, n_reports, n_vehicles) for all five lanes."""
    kept = distinct_reports(reports.select("report_seq", "time", "xway", "lane", "vid"))
    per_vehicle = kept.groupBy(_hour_start(), "xway", "lane", "vid").agg(F.count(F.lit(1)).alias("n"))
    return per_vehicle.groupBy("hour_start", "xway", "lane").agg(
        F.sum("n").alias("n_reports"), F.count(F.lit(1)).alias("n_vehicles")
    )


def vehicles_per_hour(reports: DataFrame, exit_lane: int = 4) -> DataFrame:
    """(hour_start, xway, n_vehicles, n_exiting, n_reports)."""
    kept = distinct_reports(reports.select("report_seq", "time", "xway", "lane", "vid"))
    per_vehicle = kept.groupBy(_hour_start(), "xway", "vid").agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("lane") == exit_lane).cast("int")).alias("exited")
    )
    return per_vehicle.groupBy("hour_start", "xway").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.sum("exited").cast("bigint").alias("n_exiting"),
        F.sum("n").alias("n_reports"),
    )


def vehicles_per_hour_approx(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(hour_start, xway, n_reports exact, n_vehicles_est from HyperLogLog++).

    The distinct-vehicle estimate keeps a fixed-size sketch per group however
    many vehicles there are; ``rsd`` is its relative standard deviation.
    """
    kept = distinct_reports(reports.select("report_seq", "time", "xway", "vid"))
    return kept.groupBy(_hour_start(), "xway").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.approx_count_distinct("vid", rsd).cast("double").alias("n_vehicles_est"),
    )


def impossible_report_rates(reports: DataFrame, max_per_hour: int = MAX_REPORTS_PER_HOUR) -> DataFrame:
    """Vehicle-hours with more reports than one transponder can send.

    (hour_start, vid, n_reports, n_xways, n_same_second); ``n_same_second``
    counts reports that share their second with another report of the vehicle.
    """
    kept = distinct_reports(reports.select("report_seq", "time", "vid", "xway"))
    # Sets of expressways are short, and an hour has 3600 seconds at most.
    per_second = kept.groupBy(_hour_start(), "vid", "time").agg(
        F.count(F.lit(1)).alias("c"), F.array_sort(F.collect_set("xway")).alias("xways")
    )
    return per_second.groupBy("hour_start", "vid").agg(
        F.sum("c").alias("n_reports"),
        F.size(F.array_distinct(F.flatten(F.collect_set("xways")))).cast("bigint").alias("n_xways"),
        F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(F.lit(0))).alias("n_same_second"),
    ).where(F.col("n_reports") > max_per_hour)


def top_reporting_vehicles(reports: DataFrame, k: int = 10) -> DataFrame:
    """The k vehicles with most reports: (rank, vid, n_reports, share).

    Ties rank the smaller id first.  The top-k is a distributed
    take-ordered; the share's denominator is a scalar subquery over the same
    per-vehicle aggregate, whose shuffle Spark reuses.
    """
    kept = distinct_reports(reports.select("report_seq", "vid"))
    per_vehicle = kept.groupBy("vid").agg(F.count(F.lit(1)).alias("n_reports"))
    total = per_vehicle.select(F.sum("n_reports")).scalar()
    top = per_vehicle.orderBy(F.col("n_reports").desc(), F.col("vid").asc()).limit(k)
    ranked = Window.orderBy(F.col("n_reports").desc(), F.col("vid").asc())
    return top.select(
        F.row_number().over(ranked).cast("bigint").alias("rank"),
        "vid",
        "n_reports",
        (F.col("n_reports") / total).cast("double").alias("share"),
    )


def top_reporting_vehicles_approx(reports: DataFrame, min_share: float = 0.01,
                                  support: float = 0.005) -> DataFrame:
    """Heavy hitters: vehicles with at least ``min_share`` of all reports.

    Candidates come from Spark's frequent-items sketch (bounded counters per
    partition, merged; every id above ``support`` is kept, false positives
    possible).  The candidate set has at most ``1 / support`` ids, so it is
    broadcast safely; only the candidates' reports are deduplicated and counted.
    The number of all reports is an estimate, so ids a little below ``min_share``
    may stay.  (vid, n_reports_est).
    """
    ids = reports.select("report_seq", "vid")
    candidates = ids.freqItems(["vid"], support).select(F.explode("vid_freqItems").alias("vid"))
    total = ids.select(F.approx_count_distinct("report_seq", 0.02)).scalar()
    kept = distinct_reports(ids.join(F.broadcast(candidates), "vid", "left_semi"))
    counted = kept.groupBy("vid").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= F.lit(0.9 * min_share) * total).select(
        "vid", F.col("n").cast("double").alias("n_reports_est")
    )


def segment_speed_quantiles_approx(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(seg, dir, n_reports, p50_spd, p85_spd) from Spark's quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    speeds of the group; rank error is at most ``1 / accuracy`` of the count.
    """
    kept = distinct_reports(reports.select("report_seq", "seg", "dir", "spd"))
    quantiles = F.percentile_approx("spd", [0.5, 0.85], accuracy)
    return kept.groupBy("seg", "dir").agg(F.count(F.lit(1)).alias("n_reports"), quantiles.alias("q")).select(
        "seg", "dir", "n_reports", F.col("q")[0].alias("p50_spd"), F.col("q")[1].alias("p85_spd")
    )


def arrival_lag_by_batch(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Per batch: reports, time range, watermark, late and out-of-order counts.

    ``watermark`` is the greatest time of all earlier batches; a report is late
    when its hour had closed (``window end <= watermark``) and out of order
    when its time is below the watermark.
    """
    landed = reports.select("report_seq", "batch_id", "time")
    marks = unit_watermarks(landed, ["batch_id"], ["batch_id"])  # copies don't change a maximum
    marked = attach_watermarks(distinct_reports(landed), marks, ["batch_id"])
    end = (window_index("time", window_s) + 1) * window_s
    wm = F.col("watermark")
    return marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.first("watermark").alias("watermark"),
        F.count(F.when(wm.isNotNull() & (end <= wm), F.lit(1))).alias("n_late"),
        F.count(F.when(wm.isNotNull() & (F.col("time") < wm), F.lit(1))).alias("n_out_of_order"),
    )


def dedup_position_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports written as a table."""
    return through_table(dedup_position_reports(read_position_reports(spark, tables_dir)), "dedup_position_reports")


def lane_counts_all_lanes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lane_counts_all_lanes(read_position_reports(spark, tables_dir))


def vehicles_per_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicles_per_hour(read_position_reports(spark, tables_dir))


def vehicles_per_hour_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicles_per_hour_approx(read_position_reports(spark, tables_dir))


def impossible_report_rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impossible_report_rates(read_position_reports(spark, tables_dir))


def top_reporting_vehicles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_reporting_vehicles(read_position_reports(spark, tables_dir))


def top_reporting_vehicles_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_reporting_vehicles_approx(read_position_reports(spark, tables_dir))


def segment_speed_quantiles_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_speed_quantiles_approx(read_position_reports(spark, tables_dir))


def arrival_lag_by_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_lag_by_batch(read_position_reports(spark, tables_dir))


# Reference SQL (DuckDB) over a view position_reports.
DEDUP_POSITION_REPORTS_SQL = "SELECT DISTINCT * FROM position_reports"

LANE_COUNTS_ALL_LANES_SQL = """
SELECT 3600 * ("time" // 3600) AS hour_start, xway, lane, count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles
FROM (SELECT DISTINCT * FROM position_reports) GROUP BY 1, 2, 3
"""

VEHICLES_PER_HOUR_SQL = """
SELECT 3600 * ("time" // 3600) AS hour_start, xway, count(DISTINCT vid) AS n_vehicles,
       count(DISTINCT vid) FILTER (WHERE lane = 4) AS n_exiting, count(*) AS n_reports
FROM (SELECT DISTINCT * FROM position_reports) GROUP BY 1, 2
"""

IMPOSSIBLE_REPORT_RATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM position_reports),
s AS (SELECT vid, "time", count(*) AS c FROM r GROUP BY vid, "time")
SELECT 3600 * (r."time" // 3600) AS hour_start, r.vid, count(*) AS n_reports,
       count(DISTINCT r.xway) AS n_xways, count(*) FILTER (WHERE s.c > 1) AS n_same_second
FROM r JOIN s USING (vid, "time")
GROUP BY 1, 2 HAVING count(*) > 120
"""

TOP_REPORTING_VEHICLES_SQL = """
WITH r AS (SELECT DISTINCT report_seq, vid FROM position_reports),
v AS (SELECT vid, count(*) AS n_reports FROM r GROUP BY vid)
SELECT row_number() OVER (ORDER BY n_reports DESC, vid) AS rank, vid, n_reports,
       n_reports / (SELECT count(*) FROM r) AS share
FROM v ORDER BY n_reports DESC, vid LIMIT 10
"""

ARRIVAL_LAG_BY_BATCH_SQL = """
WITH r AS (SELECT DISTINCT report_seq, batch_id, "time" FROM position_reports),
marks AS (
  SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT batch_id, max("time") AS bmax FROM r GROUP BY batch_id)
)
SELECT batch_id, count(*) AS n_reports, min("time") AS min_time, max("time") AS max_time,
       any_value(wm) AS watermark,
       count(*) FILTER (WHERE 3600 * ("time" // 3600 + 1) <= wm) AS n_late,
       count(*) FILTER (WHERE "time" < wm) AS n_out_of_order
FROM r JOIN marks USING (batch_id) GROUP BY batch_id
"""
