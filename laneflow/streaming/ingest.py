"""Streaming ingest of landed report lines into a report table and a quarantine.

Each micro-batch decodes its lines once (persisted) and writes both the typed
reports and the rejected lines, into folders of that micro-batch's attempt,
then commits.  A restart resumes from the checkpoint; a replayed micro-batch
finds its commit and writes nothing, so no line is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneflow.plans.ingest import REJECT_COLUMNS, REPORT_COLUMNS, decode_lines, rejects, typed_reports
from laneflow.sources.tables import REPORT_LINES_SCHEMA
from laneflow.streaming.commits import CommitLog

REPORT_TABLE_SCHEMA = (
    "line_id long, file_name string, line_no long, time long, vid long, spd long, xway long, "
    "lane long, dir long, seg long, pos long"
)
QUARANTINE_SCHEMA = "line_id long, file_name string, line_no long, line string, field long, reason string"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 2) -> DataFrame:
    """Landed report_lines files (Parquet, fixed schema) as a stream, oldest first."""
    return (
        spark.readStream.schema(REPORT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


class LineIngest:
    """``foreachBatch`` handler appending reports and rejects exactly once."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.log = CommitLog(spark, job_dir)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        epoch = f"{epoch_id:010d}"
        if self.log.attempt_of(epoch) is not None:
            return
        attempt = self.log.new_attempt()
        decoded = decode_lines(batch).persist()
        try:
            typed_reports(decoded).select(*REPORT_COLUMNS).write.mode("errorifexists").parquet(
                self.log.folder("reports", epoch, attempt)
            )
            rejects(decoded).select(*REJECT_COLUMNS).write.mode("errorifexists").parquet(
                self.log.folder("quarantine", epoch, attempt)
            )
        finally:
            decoded.unpersist()
        self.log.commit(epoch, attempt)

    def _read(self, kind: str, schema: str) -> DataFrame:
        folders = self.log.committed_folders(kind)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def reports(self) -> DataFrame:
        return self._read("reports", REPORT_TABLE_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)


def run_ingest(stream: DataFrame, handler: LineIngest, checkpoint: str) -> None:
    """Drain what has landed, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
