"""A clean table of all reports, stored by segment.

Jobs on a few segments open only the folders of those segments, and need not
remove redelivered copies again.  Each run adds its batches of reports.  Its
rows have partitions of their own, named by the run, and a run that is repeated
after a failure replaces just these.

All copies of a report arrive in one batch, so removing them within a run is
enough as long as no batch is split between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneflow.operators.dedup import distinct_reports
from laneflow.session import new_run_dir
from laneflow.sources.tables import POSITION_REPORTS_SCHEMA, read_position_reports
from laneflow.streaming.upsert import run_ranges

STORED_SCHEMA = T.StructType([*POSITION_REPORTS_SCHEMA.fields, T.StructField("run", T.StringType())])


def add_run(reports: DataFrame, path: str, run: str) -> None:
    """Add a run's reports to the table at ``path``, or replace them if the run was there.

    A repeated run must bring the same batches.  Within a segment rows are
    sorted by time, so that jobs on a few hours skip row groups too.
    """
    rows = distinct_reports(reports).withColumn("run", F.lit(run)).hint("rebalance", "seg")
    rows = rows.sortWithinPartitions("seg", "run", "time")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("seg", "run").parquet(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Every report of the table once, in the columns in which it arrived."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*POSITION_REPORTS_SCHEMA.names)


def segment_contents(reports: DataFrame) -> DataFrame:
    """What a table of distinct reports holds of each segment, over all expressways and directions."""
    return reports.groupBy("seg").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("vid").alias("n_vehicles"),
        F.count_if(F.col("pos").isNull()).alias("n_without_pos"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def segment_report_table_query(spark: SparkSession, tables_dir: str, n_runs: int = 4) -> DataFrame:
    """Store all reports run by run, and show what the table then holds."""
    reports = read_position_reports(spark, tables_dir)
    path = f"{new_run_dir(spark, 'segment_report_table')}/reports"
    for first, last in run_ranges(reports, n_runs):
        add_run(reports.where(F.col("batch_id").between(first, last)), path, f"{first}-{last}")
    return segment_contents(read_reports(spark, path))


# Reference SQL (DuckDB) over a view position_reports.
SEGMENT_CONTENTS_SQL = """
SELECT seg, count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles, count(*) FILTER (WHERE pos IS NULL) AS n_without_pos,
       min("time") AS min_time, max("time") AS max_time
FROM (SELECT DISTINCT * FROM position_reports) GROUP BY seg
"""
