"""Batch-ordered lateness: dropping reports whose window had already closed.

Reports land in arrival units (batches of a feed, or landed files) in a known
order.  A report of window ``w = time div window_s`` is *late* when some kept
report of an earlier-arriving unit already had ``time >= window_s * (w + 1)``:
by then the window was closed and emitted.  Reports of the same unit never
close each other's window.

The rule needs, per unit, the greatest event time over all earlier units -- a
prefix maximum.  It is computed on a per-unit summary (one row per unit and
group, a partial-aggregated scan), so the only global ordering step works on a
table whose size is the number of arrival units, not the number of reports;
the summary is then joined back through ``attach_watermarks`` (a
size-checked broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from laneflow.functions.arrival import arrival_key, window_index, windows_passed
from laneflow.operators.joins import bounded_side

# Packed arrival keys use at most this many bits (a non-negative long).
_PACKED_BITS = 62


def unit_summary(kept: DataFrame, unit_cols: Sequence[str], order_cols: Sequence[str],
                 group_cols: Sequence[str] = (), time: str = "time", position: str | None = None) -> DataFrame:
    """One row per (group, unit): greatest time, position range, order columns.

    Columns ``_unit_max`` and, with ``position``, ``_pmin`` / ``_pmax``.  The
    aggregate is partial before its shuffle, so it costs one pass over the
    kept columns and yields a table sized by units, not reports.
    """
    group_cols, unit_cols = list(group_cols), list(unit_cols)
    extra = [c for c in order_cols if c not in unit_cols]
    spans = [F.min(position).alias("_pmin"), F.max(position).alias("_pmax")] if position else []
    return kept.groupBy(*group_cols, *unit_cols).agg(
        F.max(time).alias("_unit_max"), *spans, *[F.first(c).alias(c) for c in extra]
    )


def summary_watermarks(summary: DataFrame, unit_cols: Sequence[str], order_cols: Sequence[str],
                       group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, unit): ``unit_ord`` (1-based arrival rank) and ``watermark``.

    ``watermark`` is the greatest time of kept rows in strictly earlier units
    of the same group, null for the group's first unit.  Without groups the
    window runs in one task over the unit table (one row per arrival unit).
    """
    ordered = Window.partitionBy(*group_cols).orderBy(*order_cols)
    spans = [c for c in ("_pmin", "_pmax") if c in summary.columns]
    return summary.select(
        *group_cols,
        *unit_cols,
        F.row_number().over(ordered).cast("bigint").alias("unit_ord"),
        F.max("_unit_max").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("watermark"),
        *spans,
    )


def unit_watermarks(kept: DataFrame, unit_cols: Sequence[str], order_cols: Sequence[str],
                    group_cols: Sequence[str] = (), time: str = "time", position: str | None = None) -> DataFrame:
    """``summary_watermarks`` of ``unit_summary``."""
    summary = unit_summary(kept, unit_cols, order_cols, group_cols, time, position)
    return summary_watermarks(summary, unit_cols, order_cols, group_cols)


def attach_watermarks(kept: DataFrame, marks: DataFrame, unit_cols: Sequence[str],
                      group_cols: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """Join per-unit ``marks`` onto ``kept`` (size-checked broadcast).

    With ``position`` (the order within a unit), also adds ``arrival``: one
    key ordering rows by (unit_ord, position).  When the unit count and the
    position range fit in 62 bits together -- known from the marks table, at
    no extra pass -- the key is the exact packed long
    ``unit_ord << b | (position - min)``, which keeps arg-min aggregates on
    fast long arithmetic; otherwise it is the decimal ``arrival_key``.
    """
    return attach_bounded(kept, *bounded_side(marks, *_arrival_range(position)), unit_cols, group_cols, position)


def _arrival_range(position: str | None) -> list[Column]:
    spans = [F.min("_pmin").alias("_lo"), F.max("_pmax").alias("_hi")] if position else []
    return [F.max("unit_ord").alias("_units"), *spans]


def bounded_watermarks(marks: DataFrame, position: str | None = None) -> tuple[DataFrame, Row]:
    """``marks`` for ``attach_bounded``, with their greatest ``watermark``."""
    return bounded_side(marks, *_arrival_range(position), F.max("watermark").alias("watermark"))


def attach_bounded(kept: DataFrame, side: DataFrame, row: Row, unit_cols: Sequence[str],
                   group_cols: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """``attach_watermarks`` for marks that have gone through ``bounded_side``."""
    joined = kept.join(side, [*group_cols, *unit_cols], "inner")
    if not position:
        return joined
    joined = joined.drop("_pmin", "_pmax")
    if row["_rows"] == 0:
        return joined.withColumn("arrival", F.lit(0).cast("bigint"))
    unit_bits = int(row["_units"]).bit_length()
    pos_bits = (int(row["_hi"]) - int(row["_lo"])).bit_length()
    if unit_bits + pos_bits <= _PACKED_BITS:
        packed = F.shiftleft(F.col("unit_ord"), pos_bits) + (F.col(position) - F.lit(int(row["_lo"])))
        return joined.withColumn("arrival", packed)
    return joined.withColumn("arrival", arrival_key("unit_ord", position))


def with_watermark(kept: DataFrame, unit_cols: Sequence[str], order_cols: Sequence[str],
                   group_cols: Sequence[str] = (), time: str = "time", position: str | None = None) -> DataFrame:
    """``kept`` with its unit's ``unit_ord`` and ``watermark`` (and ``arrival``)."""
    marks = unit_watermarks(kept, unit_cols, order_cols, group_cols, time, position)
    return attach_watermarks(kept, marks, unit_cols, group_cols, position)


def is_late(window_s, time: str = "time", watermark: str = "watermark") -> Column:
    """The watermark had passed the end of the row's window."""
    return F.col(watermark).isNotNull() & (windows_passed(watermark, window_s) > window_index(time, window_s))


def drop_late(kept: DataFrame, window_s, unit_cols: Sequence[str] = ("batch_id",),
              order_cols: Sequence[str] = ("batch_id",), group_cols: Sequence[str] = (),
              time: str = "time", position: str | None = "report_seq") -> DataFrame:
    """Rows of ``kept`` whose window was still open when their unit arrived.

    Adds ``unit_ord`` (arrival rank of the row's unit), ``watermark`` and,
    with ``position``, the ``arrival`` order key.  ``window_s`` may be a
    number or a column (a per-group window size).
    """
    marked = with_watermark(kept, unit_cols, order_cols, group_cols, time, position)
    return marked.where(~is_late(window_s, time))
