"""Exit-lane report counts per expressway and hour.

The count is of *reports*, not vehicles: a vehicle that sends several exit-lane
reports in an hour adds each of them.  The row's time is that of the
first-arriving report of the group (lowest ``(batch_id, report_seq)``), not the
window start and not the least time.

Whether a report is late depends on its batch and hour alone.  So reports are
counted per batch, hour and expressway first, and late groups are dropped from
that small table.  One read of the reports serves both the counts and the table
of closing batches, which has one row per hour.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneflow.functions.arrival import window_index, windows_passed, with_arrival
from laneflow.operators.dedup import distinct_reports
from laneflow.operators.lateness import is_late, with_watermark
from laneflow.session import new_run_dir
from laneflow.sources.sinks import through_csv, write_table
from laneflow.sources.tables import read_position_reports

EXIT_LANE = 4
HOUR_S = 3600


def exit_lane_reports(reports: DataFrame, lane: int = EXIT_LANE) -> DataFrame:
    return reports.where(F.col("lane") == lane).select("report_seq", "batch_id", "time", "xway", "vid")


def window_counts(live: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Partial counts per (w, xway); mergeable with ``merge_window_counts``."""
    keyed = with_arrival(live).withColumn("w", window_index("time", window_s))
    return keyed.groupBy("w", "xway").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("arrival").alias("first_arrival"),
        F.min_by("time", "arrival").alias("first_time"),
    )


def merge_window_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("w", "xway").agg(
        F.sum("n_reports").alias("n_reports"),
        F.min("first_arrival").alias("first_arrival"),
        F.min_by("first_time", "first_arrival").alias("first_time"),
    )


def finish_window_counts(counts: DataFrame, lane: int = EXIT_LANE) -> DataFrame:
    return counts.select(
        F.col("first_time").cast("bigint").alias("first_time"),
        F.col("xway").cast("bigint").alias("xway"),
        F.lit(lane).cast("bigint").alias("lane"),
        F.col("n_reports").cast("bigint").alias("n_reports"),
    )


def exit_lane_counts(reports: DataFrame, lane: int = EXIT_LANE, window_s: int = HOUR_S) -> DataFrame:
    """(first_time, xway, lane, n_reports) per (hour, xway); late reports dropped."""
    kept = distinct_reports(exit_lane_reports(reports, lane).drop("vid"))
    groups = kept.groupBy("batch_id", "xway", window_index("time", window_s).alias("w")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min_by("time", "report_seq").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    live = groups.join(closing_batches(groups, window_s), "w").where("closed_by is null or closed_by >= batch_id")
    counts = live.groupBy("w", "xway").agg(
        F.sum("n_reports").alias("n_reports"), F.min_by("first_time", "batch_id").alias("first_time")
    )
    return finish_window_counts(counts, lane)


def closing_batches(groups: DataFrame, window_s: int) -> DataFrame:
    """For every window ``w`` the first batch with a time at or past its end (``closed_by``).

    Reports of later batches are late.  Null while no batch has closed it.
    """
    reached = F.struct(windows_passed("last_time", window_s).alias("w"), F.col("batch_id"))
    wanted = F.struct("w", F.lit(None).cast("long").alias("batch_id"))
    first = groups.select(F.inline(F.array(reached, wanted))).groupBy("w").agg(F.min("batch_id").alias("batch_id"))
    later = Window.orderBy("w").rangeBetween(1, Window.unboundedFollowing)
    return first.select("w", F.min("batch_id").over(later).alias("closed_by"))


def exit_lane_counts_backfill(reports: DataFrame, lane: int = EXIT_LANE, window_s: int = HOUR_S) -> DataFrame:
    """Recount every hour over the whole history, late reports included.

    (hour_start, xway, first_time = least time, lane, n_reports).
    """
    kept = distinct_reports(exit_lane_reports(reports, lane))
    w = window_index("time", window_s)
    return kept.groupBy((w * window_s).alias("hour_start"), "xway").agg(
        F.min("time").alias("first_time"),
        F.lit(lane).cast("bigint").alias("lane"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def write_backfill(counts: DataFrame, path: str) -> str:
    """Add a backfill to the table at ``path``; it replaces the same hours.

    Each backfill is written as a new version folder (``run=<id>``, ids sort
    by time), partitioned by ``hour_start``; nothing earlier is deleted.
    ``read_backfill`` returns, per hour, the rows of the newest version that
    has that hour, so a backfill replaces exactly the hours it recomputed and
    leaves every other hour as it was.  Returns the version folder.
    """
    version = f"{path.rstrip('/')}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_table(counts, version, partition_by="hour_start")
    return version


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """The backfill table: per hour, the newest version's rows.

    Versions that are still being written have no success file and don't count.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = spark.read.option("basePath", path).parquet(*[file.getPath().getParent().toString() for file in found])
    newest = versions.groupBy("hour_start").agg(F.max("run").alias("run"))
    return versions.join(newest, ["hour_start", "run"], "left_semi").select(
        "hour_start", "xway", "first_time", "lane", "n_reports"
    )


def late_exit_lane_reports(reports: DataFrame, lane: int = EXIT_LANE, window_s: int = HOUR_S) -> DataFrame:
    """The exit-lane reports that ``exit_lane_counts`` drops as late.

    ``closing_time`` is the greatest time of exit-lane reports of earlier
    batches (the time that had closed the hour); ``delay_s`` how far the
    report's time lies behind it.
    """
    kept = exit_lane_reports(reports, lane)
    marked = with_watermark(kept, ["batch_id"], ["batch_id"])
    late = distinct_reports(marked.where(is_late(window_s)))
    return late.select(
        "report_seq",
        "batch_id",
        "time",
        "vid",
        "xway",
        (window_index("time", window_s) * window_s).alias("hour_start"),
        F.col("watermark").alias("closing_time"),
        (F.col("watermark") - F.col("time")).alias("delay_s"),
    )


def exit_lane_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts written as CSV."""
    return through_csv(exit_lane_counts(read_position_reports(spark, tables_dir)), "exit_lane_counts")


def exit_lane_counts_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recounted hours written as a table, in place of an earlier recount of theirs."""
    path = new_run_dir(spark, "exit_lane_counts_backfill")
    write_backfill(exit_lane_counts_backfill(read_position_reports(spark, tables_dir)), path)
    return read_backfill(spark, path)


def late_exit_lane_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_exit_lane_reports(read_position_reports(spark, tables_dir))


# Reference SQL (DuckDB) for the results above, over a view position_reports.
_EXIT_LANE_LIVE_SQL = """
WITH r AS (SELECT DISTINCT * FROM position_reports WHERE lane = 4),
marks AS (
  SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT batch_id, max("time") AS bmax FROM r GROUP BY batch_id)
),
m AS (SELECT r.*, marks.wm FROM r JOIN marks USING (batch_id))
"""

EXIT_LANE_COUNTS_SQL = _EXIT_LANE_LIVE_SQL + """
SELECT arg_min("time", (batch_id, report_seq)) AS first_time, xway, 4 AS lane, count(*) AS n_reports
FROM m WHERE wm IS NULL OR wm < 3600 * ("time" // 3600 + 1)
GROUP BY "time" // 3600, xway
"""

LATE_EXIT_LANE_REPORTS_SQL = _EXIT_LANE_LIVE_SQL + """
SELECT report_seq, batch_id, "time", vid, xway, 3600 * ("time" // 3600) AS hour_start,
       wm AS closing_time, wm - "time" AS delay_s
FROM m WHERE wm >= 3600 * ("time" // 3600 + 1)
"""

EXIT_LANE_COUNTS_BACKFILL_SQL = """
SELECT 3600 * ("time" // 3600) AS hour_start, xway, min("time") AS first_time, 4 AS lane, count(*) AS n_reports
FROM (SELECT DISTINCT * FROM position_reports WHERE lane = 4)
GROUP BY 1, 2
"""
