"""Joins against small derived tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from laneflow.session import checkpoint_root

# Largest derived table that is broadcast (rows of a few longs: tens of MB).
MAX_BROADCAST_ROWS = 1_000_000


def bounded_side(small: DataFrame, *stats: Column, max_rows: int | None = None) -> tuple[DataFrame, Row]:
    """Materialize a derived table and decide how it may be joined.

    ``small`` is checkpointed to the shared checkpoint folder (its lineage --
    a scan and an aggregate -- is cut, so a lost executor does not repeat
    it).  One pass over the checkpointed rows counts them (``_rows``) and
    computes ``stats``.  At or below ``max_rows`` (default
    ``MAX_BROADCAST_ROWS``) the table comes back with a broadcast hint; above,
    it is left to a shuffle join.
    """
    if max_rows is None:
        max_rows = MAX_BROADCAST_ROWS
    checkpoint_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    row = small.agg(F.count(F.lit(1)).alias("_rows"), *stats).collect()[0]
    return (F.broadcast(small) if row["_rows"] <= max_rows else small), row


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int | None = None) -> DataFrame:
    """Join ``big`` with a derived ``small`` table through ``bounded_side``."""
    side, _ = bounded_side(small, max_rows=max_rows)
    return big.join(side, on, how)
