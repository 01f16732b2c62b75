"""Result sinks: CSV without header or quotes, and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from laneflow.session import new_run_dir


def write_csv(df: DataFrame, path: str, single_file: bool = False, sort_by=None) -> None:
    """Write CSV lines without header, refusing to overwrite ``path``.

    ``single_file`` gives one data file.  ``sort_by`` orders the rows: over all
    files, or within the single one, whose task does nothing but sort and write.
    """
    keys = [] if sort_by is None else [sort_by] if isinstance(sort_by, str) else list(sort_by)
    out = df.repartition(1) if single_file else df
    if keys:
        out = out.sortWithinPartitions(*keys) if single_file else out.orderBy(*keys)
    out.write.mode("errorifexists").option("header", "false").option("quote", "\u0000").csv(path)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write a new Parquet table at ``path`` (refuses to overwrite).

    Rows of a partition are brought together first, so that it gets few files.
    """
    keys = [] if partition_by is None else [partition_by] if isinstance(partition_by, str) else list(partition_by)
    if keys:
        df = df.hint("rebalance", *keys)
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*keys) if keys else writer).parquet(path)


def through_csv(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to a new CSV folder of the shared checkpoint folder, and read it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/output"
    write_csv(df, path, **options)
    return df.sparkSession.read.schema(df.schema).csv(path)


def through_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table of the shared checkpoint folder, and read it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
