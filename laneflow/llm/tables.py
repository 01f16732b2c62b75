"""Readers for the text and vector tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARK_BATCH_BYTES = "67108864b"  # Spark's default
BATCH_BYTES = "8m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bound_text_batches() -> None:
    """Have the session send rows to Python in batches of at most ``BATCH_BYTES``.

    Spark's default of 64 MB is held several times at once, by the executor and
    by each of its workers.  A setting of the user's own stays.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_SETTING) == SPARK_BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR.

    The folder is expected at the same path on every node.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
