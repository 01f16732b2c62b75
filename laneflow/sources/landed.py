"""Landed report files read as text lines with file and line provenance.

Files are read with Spark's line reader, split into many tasks (a big file is
never one task), with ``\\n`` as the only line separator so a trailing ``\\r``
stays part of its line.  Line numbers are rebuilt without gathering a file:
within a split, rows come in file order, so a row's position is its
per-partition row id minus the split's first row id; the lines of a file's
earlier splits are added from a small per-split count table (one row per
split), joined back through ``join_small``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneflow.operators.joins import join_small
from laneflow.session import new_run_dir

LINE_COLUMNS = ["file_name", "file_mtime", "line_no", "line"]


def relative_name(path: Column, root: str) -> Column:
    """``path`` (a file URI) relative to ``root``, a folder or a path pattern.

    A pattern's files are named from the last folder before its first wildcard.
    """
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/"))
    fixed = re.split(r"[*?\[{]", bare, maxsplit=1)
    folder = bare if len(fixed) == 1 else fixed[0].rpartition("/")[0]
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    name = F.regexp_extract(decoded, re.escape(folder) + r"/(.*)$", 1)
    return F.when(name == "", decoded).otherwise(name)


def _text_options(reader):
    return reader.option("lineSep", "\n").option("recursiveFileLookup", "true")


def _with_origin(text: DataFrame) -> DataFrame:
    """Text rows with the file, its modification time and the split that they come from."""
    return text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def landed_text_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Text files as they land below ``root``, oldest first, whole files at a time.

    ``foreachBatch`` handlers get line numbers with ``number_lines``.
    """
    reader = _text_options(spark.readStream).option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_origin(reader.text(root))


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, file_mtime, line_no, line) for every file below ``root``."""
    return number_lines(_with_origin(_text_options(spark.read).text(root)), root)


def number_lines(text: DataFrame, root: str) -> DataFrame:
    """(file_name, file_mtime, line_no, line) of text rows with their origin.

    The text is read once and stored with its row ids below the shared
    checkpoint folder: where Spark cuts files depends on the cores it has at
    the time, so two reads may number lines differently.
    """
    spark = text.sparkSession
    stored = new_run_dir(spark, "landed_lines")
    text.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    splits = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = join_small(rows, offsets, ["_path", "_block"])
    return numbered.select(
        relative_name(F.col("_path"), root).alias("file_name"),
        "file_mtime",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
