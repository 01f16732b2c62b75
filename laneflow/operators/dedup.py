"""Redelivery removal.

A redelivered report repeats its ``report_seq`` and is equal in every column,
so any copy may stand for the report.  Callers filter and project first: the
shuffle on ``report_seq`` then moves only the rows and columns a query uses.
Nearly every key is new, so rows are shuffled before any are compared: a task
that read a large file would otherwise keep all of its rows in memory.  A task
then holds one shuffle partition, of which there are
``spark.sql.shuffle.partitions``; fewer, merged ones would need as much memory.
The key is near-unique, so this shuffle has no hot partition even when one
vehicle sends a large share of all reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_reports(reports: DataFrame, key: str = "report_seq") -> DataFrame:
    """One row per ``key``."""
    partitions = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reports.repartition(partitions, key).dropDuplicates([key])
