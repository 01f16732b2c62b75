"""Event-time buckets and arrival order as column expressions.

Reports are ordered by when they *arrived*, not by their event time: the
arrival unit (a landing batch, or a landed file) first, then the position in
that unit (the collector's sequence number, or the line number).  Queries take
"the first-arriving report" of a group, which is an arg-min over that order.

``arrival_key`` packs the two-level order into one ``decimal(38,0)`` so the
arg-min runs as ``min_by(value, key)`` inside a hash aggregate with map-side
partial aggregation; ordering by a struct would force a sort-based aggregate.
The packing is exact while the unit ordinal's magnitude stays below 5.4e18
(the position may be any 64-bit value); beyond that, ANSI mode raises instead
of returning a wrong order.  Decimal arithmetic is slower than long
arithmetic, so batch queries use the packed long key built by
``operators.lateness.with_watermark`` whenever the data's ranges allow, and
fall back to this key (as streaming state does, whose keys must compare
across micro-batches).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 2**64  # room for a whole 64-bit position below the unit ordinal
_OFFSET = 2**63  # moves signed 64-bit positions into [0, 2**64)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(numerator, denominator) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    den = denominator if isinstance(denominator, Column) else F.lit(denominator)
    return F.call_function("div", _col(numerator), den)


def window_index(time="time", window_s=3600) -> Column:
    """Tumbling window number ``time div window_s`` (windows are aligned to 0)."""
    return idiv(time, window_s)


def windows_passed(time, window_s=3600) -> Column:
    """Windows that end at or before ``time``: all with a smaller index.

    Rounds down, unlike ``window_index``, and holds for any 64-bit time.
    """
    size = window_s if isinstance(window_s, Column) else F.lit(window_s)
    return idiv(time, size) - (_col(time) % size < 0).cast("long")


def arrival_key(unit="batch_id", position="report_seq") -> Column:
    """Single sortable key for the order (unit, position)."""
    dec = "decimal(38,0)"
    return _col(unit).cast(dec) * F.lit(Decimal(_SHIFT)) + (
        _col(position).cast(dec) + F.lit(Decimal(_OFFSET))
    )


def with_arrival(rows, unit="batch_id", position="report_seq"):
    """``rows`` with an ``arrival`` key, keeping one computed upstream."""
    if "arrival" in rows.columns:
        return rows
    return rows.withColumn("arrival", arrival_key(unit, position))
