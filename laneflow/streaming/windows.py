"""Windows of a feed, each written once, as soon as nothing later can change it.

The stream reads landed reports in the order of their arrival units (batches or
files).  For each micro-batch ``foreachBatch``

1. appends the rows that the query keeps to a table of the job;
2. finds how far the feed has come: the greatest kept time of all units but the
   newest, of which more may still come;
3. takes the windows that this closes from the table, drops their late rows and
   copies, and hands them to the batch query's own functions;
4. appends their results as CSV and commits the micro-batch.

The commit names the folders that open windows still need and the first open
window of each output.  A restart goes on from there, and a repeated micro-batch
finds its commit and does nothing.  Nothing is merged or rewritten, so the
result equals the batch query on the same rows, wherever the micro-batches cut.
Units must arrive in ascending order.  ``flush`` writes the windows still open
at the end of a finite input.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from laneflow.functions.arrival import window_index
from laneflow.operators.dedup import distinct_reports
from laneflow.operators.lateness import attach_bounded, bounded_watermarks, is_late, unit_watermarks
from laneflow.sources.sinks import write_csv, write_table
from laneflow.streaming.commits import CommitLog


@dataclass
class WindowOutput:
    """Results of tumbling windows of ``size_s`` seconds."""

    size_s: int
    result: Callable[[DataFrame], DataFrame]  # rows of closed windows, late ones dropped -> output rows


@dataclass
class WindowSpec:
    """A query over a feed.

    A row is late by ``window_s``; each output's size is a multiple of it.
    ``unit`` names an arrival unit, ``order`` sorts units and ``position``
    sorts the rows of one.
    """

    keep: Callable[[DataFrame], DataFrame]
    window_s: int
    outputs: dict[str, WindowOutput]
    unit: tuple[str, ...] = ("batch_id",)
    order: tuple[str, ...] = ("batch_id",)
    position: str = "report_seq"
    arrived: Callable[[DataFrame], DataFrame] = distinct_reports
    rejects: Callable[[DataFrame], DataFrame] | None = None  # rows to put aside, with the reason


class BatchOrderedWindows:
    """``foreachBatch`` handler; see the module's text."""

    def __init__(self, spark: SparkSession, job_dir: str, spec: WindowSpec):
        self.spark = spark
        self.spec = spec
        self.log = CommitLog(spark, job_dir)

    def _progress(self) -> tuple[dict[str, int], dict[str, int]]:
        """Folders of kept rows with their greatest time, and the first open window of each output."""
        done = [e for e in self.log.epochs() if e != "final"]
        return tuple(json.loads(self.log.note_of(done[-1]))) if done else ({}, {})

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        epoch = f"{epoch_id:010d}"
        if self.log.attempt_of(epoch) is not None:
            return  # already applied before a restart
        attempt = self.log.new_attempt()
        folders, first_open = self._progress()
        kept = self.log.folder("kept", epoch, attempt)
        seen = Observation()
        write_table(self.spec.keep(batch).observe(seen, F.max("time").alias("latest")), kept)
        if self.spec.rejects:
            write_table(self.spec.rejects(batch), self.log.folder("quarantine", epoch, attempt))
        latest = seen.get["latest"]
        if latest is not None:
            folders[kept] = latest
            first_open = self._write_closed(folders, first_open, epoch, attempt)
        needed = {folder: latest for folder, latest in folders.items() if self._is_needed(latest, first_open)}
        self.log.commit(epoch, attempt, json.dumps([needed, first_open]))

    def _is_needed(self, latest: int, first_open: dict[str, int]) -> bool:
        return not first_open or any(latest // output.size_s >= first_open[name] for name, output in self.spec.outputs.items())

    def _write_closed(self, folders: dict[str, int], first_open: dict[str, int], epoch: str, attempt: str,
                      final: bool = False) -> dict[str, int]:
        """Write the windows that are closed now; returns the windows that are open then."""
        spec, outputs = self.spec, self.spec.outputs
        if not final and first_open == {name: max(folders.values()) // o.size_s for name, o in outputs.items()}:
            return first_open  # no window has ended
        rows = self.spark.read.parquet(*folders)
        if first_open:  # rows before all open windows can't matter
            rows = rows.where(F.col("time") > min((first_open[name] - 1) * o.size_s for name, o in outputs.items()))
        marks = unit_watermarks(rows, spec.unit, spec.order, position=spec.position)
        marks, found = bounded_watermarks(marks, spec.position)
        if found["watermark"] is None and not final:
            return first_open  # one unit so far
        ends = {name: None if final else found["watermark"] // output.size_s for name, output in outputs.items()}
        if not final and ends == first_open:
            return first_open
        live = attach_bounded(rows, marks, found, spec.unit, position=spec.position)
        live = spec.arrived(live.where(~is_late(spec.window_s)))
        for name, output in outputs.items():
            closed = live.where(_between(window_index("time", output.size_s), first_open.get(name), ends[name]))
            write_csv(output.result(closed), self.log.folder(name, epoch, attempt))
        return ends

    def flush(self) -> None:
        """Write every window still open at the end of the input; runs once."""
        if self.log.attempt_of("final") is not None:
            return
        attempt = self.log.new_attempt()
        folders, first_open = self._progress()
        if folders:
            self._write_closed(folders, first_open, "final", attempt, final=True)
        self.log.commit("final", attempt)

    def read_output(self, schema: str, kind: str | None = None) -> DataFrame:
        """Committed rows of an output."""
        folders = self.log.committed_folders(kind or "output")
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).csv(folders)

    def read_rejects(self) -> DataFrame | None:
        """Rows put aside by committed micro-batches; None before the first."""
        folders = self.log.committed_folders("quarantine")
        return self.spark.read.parquet(*folders) if folders else None


def _between(window: Column, first: int | None, end: int | None) -> Column:
    """Is the window at or after ``first`` and before ``end``?"""
    return (F.lit(True) if first is None else window >= first) & (F.lit(True) if end is None else window < end)


def run_available(spark: SparkSession, source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
