"""Restartable streaming versions of the report queries.

``report_stream`` reads landed report files (whole arrival batches, oldest
modification time first).  The ``*_spec`` builders describe each query to
``BatchOrderedWindows`` using the batch queries' own functions, so the stream
and the batch query give equal rows.

Typical use::

    handler = BatchOrderedWindows(spark, job_dir, exit_lane_spec())
    run_available(spark, report_stream(spark, landed), handler, checkpoint)
    handler.flush()          # only when the input is finished
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneflow.plans import exit_lanes, segment_speeds, speeding
from laneflow.sources.tables import POSITION_REPORTS_SCHEMA
from laneflow.streaming.windows import WindowOutput, WindowSpec

EXIT_LANE_SCHEMA = "first_time long, xway long, lane long, n_reports long"
SPEEDING_SCHEMA = "first_time long, xway long, n_vehicles long, vids string"
SEGMENT_SCHEMA = "vid long, xway long, avg_speed long"


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed position-report Parquet files as a stream, oldest first."""
    return (
        spark.readStream.schema(POSITION_REPORTS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def exit_lane_spec(lane: int = exit_lanes.EXIT_LANE, window_s: int = exit_lanes.HOUR_S) -> WindowSpec:
    return WindowSpec(
        keep=lambda df: exit_lanes.exit_lane_reports(df, lane).drop("vid"),
        window_s=window_s,
        outputs={"output": WindowOutput(window_s, lambda live: lane_counts(live, lane, window_s))},
    )


def speeding_spec(start_segment: int = speeding.START_SEGMENT, end_segment: int = speeding.END_SEGMENT,
                  window_s: int = speeding.WINDOW_S, speed_limit: int = speeding.SPEED_LIMIT,
                  direction: int = speeding.EASTBOUND) -> WindowSpec:
    return WindowSpec(
        keep=lambda df: speeding.corridor_reports(df, start_segment, end_segment, direction),
        window_s=window_s,
        outputs={"output": WindowOutput(window_s, lambda live: speeding_rows(live, window_s, speed_limit))},
    )


def segment_spec(segment: int = segment_speeds.SEGMENT, window_s: int = segment_speeds.HOUR_S,
                 rollup_s: int = segment_speeds.ROLLUP_S) -> WindowSpec:
    """Hourly speeds (output ``hourly``) and the fastest vehicle of each longer period (``fastest``)."""
    return WindowSpec(
        keep=lambda df: segment_speeds.segment_reports(df, segment).drop("seg"),
        window_s=window_s,
        outputs=segment_outputs(window_s, rollup_s),
    )


def lane_counts(live: DataFrame, lane: int, window_s: int) -> DataFrame:
    return exit_lanes.finish_window_counts(exit_lanes.window_counts(live, window_s), lane)


def speeding_rows(live: DataFrame, window_s: int, speed_limit: int) -> DataFrame:
    fast = speeding.speeders(speeding.vehicle_window_stats(live, window_s), speed_limit)
    return speeding.summarize_windows(fast).select("first_time", "xway", "n_vehicles", "vids")


def segment_outputs(window_s: int, rollup_s: int) -> dict[str, WindowOutput]:
    if rollup_s % window_s:
        raise ValueError("rollup_s must be a multiple of window_s")

    def hourly(live: DataFrame) -> DataFrame:
        return segment_speeds.with_truncated_average(segment_speeds.hourly_stats(live, window_s))

    def fastest(live: DataFrame) -> DataFrame:
        return segment_speeds.finish_periods(segment_speeds.period_partials(hourly(live), window_s, rollup_s))

    columns = ["vid", "xway", "avg_speed"]
    return {"hourly": WindowOutput(window_s, lambda live: hourly(live).select(*columns)),
            "fastest": WindowOutput(rollup_s, lambda live: fastest(live).select(*columns))}
