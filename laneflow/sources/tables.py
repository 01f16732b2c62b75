"""Parquet tables of landed reports.

Each table is a folder or file ``<tables_dir>/<name>.parquet``.  The readers
pass the fixed schema so that no inference job runs and a streaming read of
the same files gets the same columns.  Column pruning and filter pushdown into
the Parquet scan come from Catalyst: callers select and filter, and the scan
reads only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSITION_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("report_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("vid", T.LongType()),
        T.StructField("spd", T.LongType()),
        T.StructField("xway", T.LongType()),
        T.StructField("lane", T.LongType()),
        T.StructField("dir", T.LongType()),
        T.StructField("seg", T.LongType()),
        T.StructField("pos", T.LongType()),
    ]
)

REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_mtime", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

JOB_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("args", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_reports", POSITION_REPORTS_SCHEMA)


def read_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines", REPORT_LINES_SCHEMA)


def read_job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_requests", JOB_REQUESTS_SCHEMA)
