"""Live results with Spark's own event-time watermark.

For an unbounded feed: each window is appended to the output as soon as the
watermark passes its end, and reports arriving after that are dropped by the
state store.  The speeding report and the fastest vehicle chain a second
windowed aggregate onto the first (``window_time`` of the closed window puts
each per-vehicle row back into event time), so both stages are Spark state
that survives a restart from the checkpoint.  Unlike ``BatchOrderedWindows`` this uses Spark's watermark,
which trails the batch-ordered rule by up to one micro-batch (a report in the
micro-batch right after the one that closed its hour may still count), and it
never flushes: the newest hour stays open while the feed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneflow.functions.arrival import arrival_key, idiv
from laneflow.functions.formatting import format_id_list

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STATE_PARTITIONS_PER_CORE = 2


def exit_lane_counts_live(reports: DataFrame, lane: int = 4, window_s: int = 3600,
                          delay: str = "0 seconds") -> DataFrame:
    """Streaming (first_time, xway, lane, n_reports) per closed hour."""
    def keep(df):
        return df.where(F.col("lane") == lane).select("report_seq", "batch_id", "time", "xway")

    counts = _live_reports(reports, keep, window_s, delay).groupBy("window", "xway").agg(
        F.min_by("time", arrival_key("batch_id", "report_seq")).alias("first_time"),
        F.count(F.lit(1)).alias("n_reports"),
    )
    return counts.select("first_time", "xway", F.lit(lane).cast("bigint").alias("lane"), "n_reports")


def _live_reports(reports: DataFrame, keep, window_s: int, delay: str) -> DataFrame:
    """Kept reports with their ``window``, each once.

    Copies are dropped per window, so that a report counts as long as its
    window is open, however far the watermark has moved within it.
    """
    kept = keep(reports).withColumn("event_time", F.timestamp_seconds("time")).withWatermark("event_time", delay)
    return kept.withColumn("window", F.window("event_time", f"{window_s} seconds")).dropDuplicates(["report_seq", "window"])


def speeding_report_live(reports: DataFrame, start_segment: int = 51, end_segment: int = 53,
                         window_s: int = 3600, speed_limit: int = 60, direction: int = 0,
                         delay: str = "0 seconds") -> DataFrame:
    """Streaming (first_time, xway, n_vehicles, vids) per closed window."""
    from laneflow.plans import speeding

    def keep(df):
        return speeding.corridor_reports(df, start_segment, end_segment, direction).select(
            "report_seq", "batch_id", "time", "vid", "spd", "xway"
        )

    arrival = arrival_key("batch_id", "report_seq")
    per_vehicle = _live_reports(reports, keep, window_s, delay).groupBy("window", "vid").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("spd").alias("spd_sum"),
        F.min(arrival).alias("first_arrival"),
        F.min_by("time", arrival).alias("first_time"),
        F.min_by("xway", arrival).alias("xway"),
    )
    fast = speeding.speeders(per_vehicle, speed_limit)
    summary = fast.groupBy(F.window(F.window_time("window"), f"{window_s} seconds").alias("w")).agg(
        F.min("first_time").alias("first_time"),
        F.min_by("xway", "first_arrival").alias("xway"),
        F.count(F.lit(1)).alias("n_vehicles"),
        format_id_list(
            F.transform(F.sort_array(F.collect_list(F.struct("first_arrival", "vid"))), lambda v: v["vid"])
        ).alias("vids"),
    )
    return summary.select("first_time", "xway", "n_vehicles", "vids")


def _segment_hourly_live(reports: DataFrame, segment: int, window_s: int, delay: str) -> DataFrame:
    from laneflow.plans import segment_speeds

    def keep(df):
        return segment_speeds.segment_reports(df, segment).select(
            "report_seq", "batch_id", "time", "vid", "spd", "xway"
        )

    arrival = arrival_key("batch_id", "report_seq")
    hourly = _live_reports(reports, keep, window_s, delay).groupBy("window", "vid").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("spd").alias("spd_sum"),
        F.min(arrival).alias("first_arrival"),
        F.min_by("xway", arrival).alias("xway"),
    )
    return hourly.withColumn("avg_speed", idiv("spd_sum", F.col("n_reports")))


def segment_speeds_live(reports: DataFrame, segment: int = 52, window_s: int = 3600,
                        delay: str = "0 seconds") -> DataFrame:
    """Streaming (vid, xway, avg_speed) per vehicle and closed hour."""
    return _segment_hourly_live(reports, segment, window_s, delay).select("vid", "xway", "avg_speed")


def segment_fastest_live(reports: DataFrame, segment: int = 52, window_s: int = 3600,
                         rollup_s: int = 36000, delay: str = "0 seconds") -> DataFrame:
    """Streaming (vid, xway, avg_speed) per closed period of ``rollup_s``.

    The highest hourly average wins, the earliest hourly row (by hour, then
    first arrival) on ties; the expressway is that of the period's first
    hourly row.
    """
    hourly = _segment_hourly_live(reports, segment, window_s, delay)
    start = F.col("window.start")
    periods = hourly.groupBy(F.window(F.window_time("window"), f"{rollup_s} seconds").alias("p")).agg(
        F.min(F.struct(start.alias("w"), "first_arrival", "xway")).alias("first"),
        F.max(
            F.struct(
                F.col("avg_speed").alias("avg_speed"),
                (-F.unix_seconds(start)).alias("neg_w"),
                (-F.col("first_arrival")).alias("neg_arrival"),
                F.col("vid").alias("vid"),
            )
        ).alias("best"),
    )
    return periods.select(
        F.col("best.vid").alias("vid"), F.col("first.xway").alias("xway"), F.col("best.avg_speed").alias("avg_speed")
    )


def start_csv(counts: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append closed hours as CSV (exactly once through the file sink's log).

    State is kept in ``STATE_PARTITIONS_PER_CORE`` partitions a core at most.
    Each has a fixed cost in every micro-batch, and each of its tasks reports on
    all of them, so their cost grows with the square of their number.  A restart
    keeps the number of the checkpoint.
    """
    writer = (
        counts.writeStream.outputMode("append").format("csv")
        .option("header", "false").option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = counts.sparkSession
    configured = spark.conf.get(PARTITIONS_SETTING)
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(PARTITIONS_SETTING, str(min(int(configured), most)))
    try:
        return writer.start(output)  # the stream takes a copy of the settings
    finally:
        spark.conf.set(PARTITIONS_SETTING, configured)
