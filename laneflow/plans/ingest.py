"""Ingest of landed text lines: decode, quarantine, per-file checks.

A landed line is ``time,vid,spd,xway,lane,dir,seg,pos``; see
``laneflow.functions.fields`` for the field rules.  One decoding pass gives
every field's parsed value and the field count, and the per-job validity,
quarantine reason and typed report are all read off it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneflow.functions.arrival import idiv
from laneflow.functions.fields import (
    FULL_REPORT_FIELDS,
    REPORT_FIELDS,
    field_values,
    fields_parse,
    first_bad_field,
    line_fields,
)
from laneflow.operators.filtering import keep_rows
from laneflow.operators.joins import join_small
from laneflow.session import new_run_dir
from laneflow.sources.sinks import write_table
from laneflow.sources.tables import read_report_lines

# Fields each job reads (0 time, 1 vid, 2 spd, 3 xway, 4 lane, 5 dir, 6 seg).
LANE_COUNT_FIELDS = (0, 3, 4)
SPEEDING_FIELDS = (0, 1, 2, 3, 5, 6)
SEGMENT_SPEED_FIELDS = (0, 1, 2, 3, 6)

REPORT_COLUMNS = ["line_id", "file_name", "line_no", *REPORT_FIELDS]
REJECT_COLUMNS = ["line_id", "file_name", "line_no", "line", "field", "reason"]


def decode_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``n_fields`` and the eight parsed values (null = missing or bad)."""
    split = lines.withColumn("_fields", line_fields("line"))
    return split.select(
        *lines.columns, F.size("_fields").cast("bigint").alias("n_fields"), *field_values("_fields")
    )


def typed_reports(decoded: DataFrame, indexes=FULL_REPORT_FIELDS) -> DataFrame:
    """Lines whose listed fields parse, with the eight report values."""
    keep = [c for c in ("line_id", "file_name", "file_mtime", "line_no") if c in decoded.columns]
    return keep_rows(decoded, fields_parse(indexes), [*keep, *REPORT_FIELDS])


def decode_report_lines(lines: DataFrame) -> DataFrame:
    """Typed reports of the lines whose fields 0-6 all parse; pos may be null."""
    return typed_reports(decode_lines(lines)).select(*REPORT_COLUMNS)


def rejects(decoded: DataFrame, indexes=FULL_REPORT_FIELDS) -> DataFrame:
    """Lines where a listed field is missing or bad, with the first such field."""
    field, reason = first_bad_field("n_fields", indexes)
    keep = [c for c in ("line_id", "file_name", "line_no", "line") if c in decoded.columns]
    return keep_rows(decoded, ~fields_parse(indexes), [*keep, field.alias("field"), reason.alias("reason")])


def report_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: (line_id, file_name, line_no, line, field, reason)."""
    return rejects(decode_lines(lines)).select(*REJECT_COLUMNS)


def split_reports_and_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decode once, persisted, and derive both the reports and the quarantine.

    Returns (reports, rejects, decoded); unpersist ``decoded`` after writing.
    """
    decoded = decode_lines(lines).persist()
    return typed_reports(decoded).select(*REPORT_COLUMNS), rejects(decoded).select(*REJECT_COLUMNS), decoded


def write_reports_and_quarantine(lines: DataFrame, reports_path: str, quarantine_path: str) -> None:
    """Decode once and write the typed reports and the quarantine as tables."""
    good, bad, decoded = split_reports_and_rejects(lines)
    try:
        write_table(good, reports_path)
        write_table(bad, quarantine_path)
    finally:
        decoded.unpersist()


def report_line_job_validity(lines: DataFrame) -> DataFrame:
    """Per line: which job can use it (every field that job reads parses)."""
    decoded = decode_lines(lines)
    return decoded.select(
        "line_id",
        fields_parse(LANE_COUNT_FIELDS).alias("for_lane_counts"),
        fields_parse(SPEEDING_FIELDS).alias("for_speeding"),
        fields_parse(SEGMENT_SPEED_FIELDS).alias("for_segment_speeds"),
        fields_parse(FULL_REPORT_FIELDS).alias("full_report"),
    )


def report_file_quality(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Per landed file: line counts, valid time range, in-file disorder.

    ``n_late_in_file`` counts valid lines whose time is below the greatest
    time of a valid line earlier in the same file.  The running maximum is
    computed in two levels so no task holds a whole file: lines are cut into
    chunks of ``chunk_lines`` line numbers; a per-chunk maximum is prefixed
    over each file's chunks (a table of one row per chunk, joined back
    through ``join_small``), and a window runs only within a chunk.
    """
    decoded = decode_lines(lines).select(
        "file_name", "file_mtime", "line_no", fields_parse().alias("_valid"), "time"
    )
    rows = decoded.withColumn("_t", F.when(F.col("_valid"), F.col("time"))).withColumn(
        "_chunk", idiv("line_no", chunk_lines)
    )
    per_chunk = rows.groupBy("file_name", "_chunk").agg(F.max("_t").alias("_chunk_max"))
    earlier_chunks = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("file_name", "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_carried"))
    earlier_lines = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = join_small(rows, carried, ["file_name", "_chunk"]).withColumn(
        "_prev_max", F.greatest(F.max("_t").over(earlier_lines), F.col("_carried"))
    )
    return marked.groupBy("file_name").agg(
        F.first("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("n_valid"),
        F.count(F.when(~F.col("_valid"), F.lit(1))).alias("n_invalid"),
        F.min("_t").alias("min_time"),
        F.max("_t").alias("max_time"),
        F.count(F.when(F.col("_t") < F.col("_prev_max"), F.lit(1))).alias("n_late_in_file"),
    )


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier-landed file with another name.

    Content is the file's lines in line order, compared as exact text.  Each
    file gets an order-aware fingerprint (XOR of two hashes of every
    (line_no, line) pair, a commutative aggregate with map-side combine, so
    no file's lines are gathered in one place).  Files with equal line count
    and fingerprint are candidates; each candidate is then confirmed line by
    line against the earliest-landed file of its group.
    (file_name, first_file_name, n_lines).
    """
    per_file = lines.groupBy("file_name").agg(
        F.first("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("fp1"),
        F.bit_xor(F.hash("line_no", "line").cast("bigint")).alias("fp2"),
    )
    groups = per_file.groupBy("n_lines", "fp1", "fp2").agg(
        F.min_by("file_name", F.struct("file_mtime", "file_name")).alias("first_file_name"),
        F.count(F.lit(1)).alias("n_files"),
    ).where(F.col("n_files") > 1)
    candidates = per_file.join(groups, ["n_lines", "fp1", "fp2"]).where(
        F.col("file_name") != F.col("first_file_name")
    ).select("file_name", "first_file_name", "n_lines")
    mine = lines.select("file_name", "line_no", "line").join(candidates, "file_name")
    firsts = candidates.select("first_file_name").distinct()
    first = lines.select(
        F.col("file_name").alias("first_file_name"), "line_no", F.col("line").alias("first_line")
    ).join(firsts, "first_file_name", "left_semi")
    matched = mine.join(first, ["first_file_name", "line_no"]).where(F.col("line") == F.col("first_line"))
    confirmed = matched.groupBy("file_name", "first_file_name", "n_lines").agg(F.count(F.lit(1)).alias("n_same"))
    return confirmed.where(F.col("n_same") == F.col("n_lines")).select("file_name", "first_file_name", "n_lines")


def decode_report_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports and rejected lines, each written as a table."""
    path = new_run_dir(spark, "decode_report_lines")
    write_reports_and_quarantine(read_report_lines(spark, tables_dir), f"{path}/reports", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/reports")


def report_line_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_line_rejects(read_report_lines(spark, tables_dir))


def report_line_job_validity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_line_job_validity(read_report_lines(spark, tables_dir))


def report_file_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_file_quality(read_report_lines(spark, tables_dir))


def relanded_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relanded_files(read_report_lines(spark, tables_dir))


# Reference SQL (DuckDB) over a view report_lines.  ``p`` rebuilds the field
# rules with DuckDB string functions: strip trailing commas, split, accept an
# optional sign plus Unicode decimal digits within 64 bits.  ``vals[i + 1]``
# is field i's value, null when missing or bad.
def _decoded_sql() -> str:
    from laneflow.functions.fields import _DIGITS_FROM, _DIGITS_TO

    return rf"""
WITH f AS (
  SELECT *,
         CASE WHEN strpos(line, ',') = 0 THEN [line]
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM report_lines
),
p AS (
  SELECT *, CAST(len(fields) AS BIGINT) AS n_fields,
         list_transform(fields, lambda x: CASE
              WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT)
              WHEN regexp_full_match(x, '[+-]?\p{{Nd}}+')
              THEN TRY_CAST(translate(x, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS BIGINT) END) AS vals
  FROM f
)
"""


def _all_sql(indexes) -> str:
    return " AND ".join(f"vals[{i + 1}] IS NOT NULL" for i in indexes)


def _first_bad_sql(indexes) -> str:
    whens = " ".join(f"WHEN vals[{i + 1}] IS NULL THEN {i}" for i in indexes)
    return f"CASE {whens} END"


DECODED_LINES_SQL = _decoded_sql()

DECODE_REPORT_LINES_SQL = DECODED_LINES_SQL + f"""
SELECT line_id, file_name, line_no, vals[1] AS "time", vals[2] AS vid, vals[3] AS spd, vals[4] AS xway,
       vals[5] AS lane, vals[6] AS dir, vals[7] AS seg, vals[8] AS pos
FROM p WHERE {_all_sql(FULL_REPORT_FIELDS)}
"""

REPORT_LINE_REJECTS_SQL = DECODED_LINES_SQL + f"""
SELECT line_id, file_name, line_no, line, CAST(idx AS BIGINT) AS field,
       CASE WHEN idx >= n_fields THEN 'missing' ELSE 'not_integer' END AS reason
FROM (SELECT *, {_first_bad_sql(FULL_REPORT_FIELDS)} AS idx FROM p) WHERE idx IS NOT NULL
"""

REPORT_LINE_JOB_VALIDITY_SQL = DECODED_LINES_SQL + f"""
SELECT line_id, {_all_sql(LANE_COUNT_FIELDS)} AS for_lane_counts, {_all_sql(SPEEDING_FIELDS)} AS for_speeding,
       {_all_sql(SEGMENT_SPEED_FIELDS)} AS for_segment_speeds, {_all_sql(FULL_REPORT_FIELDS)} AS full_report
FROM p
"""

REPORT_FILE_QUALITY_SQL = DECODED_LINES_SQL + f"""
, v AS (
  SELECT file_name, file_mtime, line_no, {_all_sql(FULL_REPORT_FIELDS)} AS ok,
         CASE WHEN {_all_sql(FULL_REPORT_FIELDS)} THEN vals[1] END AS t
  FROM p
), m AS (
  SELECT *, max(t) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM v
)
SELECT file_name, any_value(file_mtime) AS file_mtime, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_valid,
       count(*) FILTER (WHERE NOT ok) AS n_invalid, min(t) AS min_time, max(t) AS max_time,
       count(*) FILTER (WHERE t < prev) AS n_late_in_file
FROM m GROUP BY file_name
"""

RELANDED_FILES_SQL = """
WITH c AS (
  SELECT file_name, any_value(file_mtime) AS file_mtime, count(*) AS n_lines,
         list(line ORDER BY line_no) AS content, list(line_no ORDER BY line_no) AS nums
  FROM report_lines GROUP BY file_name
), g AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content, nums ORDER BY file_mtime, file_name) AS first_file_name
  FROM c
)
SELECT file_name, first_file_name, n_lines FROM g WHERE file_name <> first_file_name
"""
