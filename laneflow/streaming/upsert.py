"""Tables of window results kept current run by run, late reports included.

Each run brings the reports of some arrival batches:

* the kept ones are stored with the window that they belong to;
* windows that got a report not seen before are computed anew from all stored
  reports of theirs, copies counted once, by the function that also recomputes
  the whole history;
* these windows are written as a new version, an empty mark for those without
  any row left, and the run is committed.  Other windows are not written.

A committed run is skipped, so repeating one after a failure changes nothing,
even after later runs; an attempt that failed before its commit is never read.
Readers take each window's latest version.  After the last run the table equals
the whole-history query, however the batches were split.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from laneflow.functions.arrival import window_index
from laneflow.operators.joins import join_small
from laneflow.plans import exit_lanes, speeding
from laneflow.streaming.commits import CommitLog


@dataclass
class WindowQuery:
    """``result`` has one or more rows a window, whose start is in column ``window``."""

    keep: Callable[[DataFrame], DataFrame]  # must keep report_seq and time
    result: Callable[[DataFrame], DataFrame]
    window: str
    window_s: int


def exit_lane_query(lane: int = exit_lanes.EXIT_LANE, window_s: int = exit_lanes.HOUR_S) -> WindowQuery:
    return WindowQuery(
        keep=lambda reports: reports.where(F.col("lane") == lane).select("report_seq", "batch_id", "time", "vid", "xway", "lane"),
        result=lambda reports: exit_lanes.exit_lane_counts_backfill(reports, lane, window_s),
        window="hour_start",
        window_s=window_s,
    )


def speeding_query(start_segment: int = speeding.START_SEGMENT, end_segment: int = speeding.END_SEGMENT,
                   window_s: int = speeding.WINDOW_S, speed_limit: int = speeding.SPEED_LIMIT,
                   direction: int = speeding.EASTBOUND) -> WindowQuery:
    chosen = F.col("seg").between(start_segment, end_segment) & (F.col("dir") == direction)
    return WindowQuery(
        keep=lambda reports: reports.where(chosen).select("report_seq", "batch_id", "time", "vid", "spd", "xway", "seg", "dir"),
        result=lambda reports: speeding.speeding_report_backfill(
            reports, start_segment, end_segment, window_s, speed_limit, direction),
        window="window_start",
        window_s=window_s,
    )


class WindowTable:
    """A stored result of a ``WindowQuery``; ``merge_run`` adds reports, ``current`` reads it."""

    def __init__(self, spark: SparkSession, table_dir: str, query: WindowQuery):
        self.spark = spark
        self.query = query
        self.log = CommitLog(spark, table_dir)

    def _read(self, kind: str, schema: StructType, runs: list[tuple[str, str]]) -> DataFrame:
        """Rows of the given runs in one scan; ``run`` names each row's attempt."""
        schema = StructType([*schema.fields, StructField("version", StringType()), StructField("of_window", LongType())])
        if not runs:
            return self.spark.createDataFrame([], schema).withColumnRenamed("version", "run")
        folders = [self.log.version_folder(kind, run, attempt) for run, attempt in runs]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.log.job_dir}/{kind}").parquet(*folders)
        return rows.withColumn("run", F.regexp_extract("version", r"-([0-9a-f]+)$", 1)).drop("version")

    def _result_schema(self) -> StructType:
        from laneflow.sources.tables import POSITION_REPORTS_SCHEMA

        empty = self.spark.createDataFrame([], POSITION_REPORTS_SCHEMA)
        return self.query.result(self.query.keep(empty)).schema

    def current(self) -> DataFrame:
        """The table: each window's rows in the version committed last."""
        schema = self._result_schema()
        rows = self._read("results", schema, self.log.committed())
        latest = rows.groupBy("of_window").agg(F.max("run").alias("run"))
        rows = rows.where(F.col(self.query.window).isNotNull())
        return join_small(rows, latest, ["of_window", "run"]).select(*schema.names)

    def merge_run(self, run_id: str, reports: DataFrame) -> bool:
        """Add one run's reports; False if the run was already committed."""
        committed = self.log.committed()
        if run_id in dict(committed):
            return False
        attempt = f"{len(committed):08x}{self.log.new_attempt()}"  # attempts sort in the order of commits
        query, log = self.query, self.log
        kept = query.keep(reports)
        window = (window_index("time", query.window_s) * query.window_s).alias("of_window")
        self._write(kept.select("*", window), log.version_folder("reports", run_id, attempt))

        stored = self._read("reports", kept.schema, [*committed, (run_id, attempt)])
        arrived = self._read("reports", kept.schema, [(run_id, attempt)]).select("of_window").distinct()
        stored = join_small(stored, arrived, "of_window", "left_semi")
        first_seen = stored.groupBy("of_window", "report_seq").agg(F.min("run").alias("run"))
        changed = first_seen.where(F.col("run") == attempt).select("of_window").distinct()
        rows = query.result(join_small(stored, changed, "of_window", "left_semi").drop("of_window", "run"))
        versions = changed.join(rows.withColumn("of_window", F.col(query.window)), "of_window", "left")
        self._write(versions, log.version_folder("results", run_id, attempt))
        log.commit(run_id, attempt)
        return True

    @staticmethod
    def _write(rows: DataFrame, path: str) -> None:
        rows.hint("rebalance", "of_window").write.partitionBy("of_window").parquet(path)


def run_ranges(reports: DataFrame, n_runs: int) -> list[tuple[int, int]]:
    """About ``n_runs`` consecutive batch_id ranges covering all batches."""
    row = reports.select(
        F.percentile_approx("batch_id", [i / n_runs for i in range(1, n_runs)], 10000).alias("q"),
        F.min("batch_id").alias("lo"),
        F.max("batch_id").alias("hi"),
    ).collect()[0]
    lo, hi = int(row["lo"]), int(row["hi"])
    cuts = sorted({int(x) for x in row["q"] if lo <= int(x) < hi})
    edges = [lo - 1, *cuts, hi]
    return [(edges[i] + 1, edges[i + 1]) for i in range(len(edges) - 1)]


def merge_in_runs(table: WindowTable, reports: DataFrame, n_runs: int = 4) -> DataFrame:
    """Feed ``reports`` batch range by batch range into the table; return it."""
    for lo, hi in run_ranges(reports, n_runs):
        table.merge_run(f"{lo:020d}-{hi:020d}", reports.where(F.col("batch_id").between(lo, hi)))
    return table.current()
