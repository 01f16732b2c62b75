"""The three text jobs on one live feed of landed files.

``TextFeed`` reads files as they land, numbers and decodes their lines once per
micro-batch, and passes them to any number of jobs.  Each job keeps its own
windows, quarantine and commits in a folder of its own, so a stop between two
jobs loses and repeats nothing.  Results equal those of ``laneflow.plans.jobs``
on the same files::

    feed = TextFeed(spark, landed, {"lanes": (lanes_dir, lane_job()), "speeding": (speeding_dir, speeding_job())})
    run_available(spark, landed_text_stream(spark, landed), feed, checkpoint)
    feed.flush()          # only when the input is finished
    feed.jobs["speeding"].read_output(SPEEDING_SCHEMA)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.functions.fields import fields_parse, first_bad_field
from laneflow.operators.filtering import keep_rows
from laneflow.plans import exit_lanes, segment_speeds, speeding
from laneflow.plans.ingest import LANE_COUNT_FIELDS, SEGMENT_SPEED_FIELDS, SPEEDING_FIELDS, decode_lines
from laneflow.plans.jobs import FILE_ORDER, like_reports
from laneflow.sources.landed import number_lines
from laneflow.streaming.reports import lane_counts, segment_outputs, speeding_rows
from laneflow.streaming.windows import BatchOrderedWindows, WindowOutput, WindowSpec

ORIGIN = ["file_name", "file_mtime", "line_no"]


def _text_job(fields: Sequence[int], chosen: Column, columns: list[str], window_s: int, outputs: dict[str, WindowOutput]) -> WindowSpec:
    """A job on decoded lines: those that it can use and has ``chosen`` count, the unusable ones are put aside."""
    usable = fields_parse(fields)
    field, reason = first_bad_field("n_fields", fields)
    return WindowSpec(
        keep=lambda decoded: keep_rows(decoded, usable & chosen, [*ORIGIN, *columns]),
        window_s=window_s,
        outputs=outputs,
        unit=("file_name",),
        order=tuple(FILE_ORDER),
        position="line_no",
        arrived=like_reports,  # equal lines are reports of their own
        rejects=lambda decoded: keep_rows(decoded, ~usable, ["file_name", "line_no", "line", field.alias("field"), reason.alias("reason")]),
    )


def lane_job(lane: int = exit_lanes.EXIT_LANE, window_s: int = exit_lanes.HOUR_S) -> WindowSpec:
    outputs = {"output": WindowOutput(window_s, lambda live: lane_counts(live, lane, window_s))}
    return _text_job(LANE_COUNT_FIELDS, F.col("lane") == lane, ["time", "xway"], window_s, outputs)


def speeding_job(start_segment: int = speeding.START_SEGMENT, end_segment: int = speeding.END_SEGMENT,
                 window_s: int = speeding.WINDOW_S, speed_limit: int = speeding.SPEED_LIMIT,
                 direction: int = speeding.EASTBOUND) -> WindowSpec:
    chosen = F.col("seg").between(start_segment, end_segment) & (F.col("dir") == direction)
    outputs = {"output": WindowOutput(window_s, lambda live: speeding_rows(live, window_s, speed_limit))}
    return _text_job(SPEEDING_FIELDS, chosen, ["time", "vid", "spd", "xway"], window_s, outputs)


def segment_job(segment: int = segment_speeds.SEGMENT, window_s: int = segment_speeds.HOUR_S,
                rollup_s: int = segment_speeds.ROLLUP_S) -> WindowSpec:
    """Outputs ``hourly`` and ``fastest``."""
    columns = ["time", "vid", "spd", "xway"]
    return _text_job(SEGMENT_SPEED_FIELDS, F.col("seg") == segment, columns, window_s, segment_outputs(window_s, rollup_s))


class TextFeed:
    """``foreachBatch`` handler that gives each landed line to all jobs."""

    def __init__(self, spark: SparkSession, root: str, jobs: dict[str, tuple[str, WindowSpec]]):
        """``root`` is the feed's folder; ``jobs`` names each job's own folder and query."""
        self.root = root
        self.jobs = {name: BatchOrderedWindows(spark, folder, spec) for name, (folder, spec) in jobs.items()}

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        decoded = decode_lines(number_lines(batch, self.root)).persist()
        try:
            for job in self.jobs.values():
                job(decoded, epoch_id)
        finally:
            decoded.unpersist()

    def flush(self) -> None:
        """Write all windows still open at the end of the input."""
        for job in self.jobs.values():
            job.flush()
