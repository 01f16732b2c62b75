"""Binary files and checkpoints on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def write_binary_files(blobs: DataFrame, column: str, path: str) -> None:
    """Write each row's bytes as a file of its own, through Spark's committer.

    The text writer puts a string's bytes down as they are and ends the file
    with one line feed, which readers of the formats here ignore.
    """
    blobs.select(F.col(column).cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Column ``content``: the bytes of each file."""
    return spark.read.format("binaryFile").load(path).select("content")
