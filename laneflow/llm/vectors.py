"""Shared steps of the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows that have a direction.

    Vectors that are null, empty, zero or hold null or non-finite components
    are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0))


def as_matrix(vectors) -> np.ndarray:
    """Rows of a pandas column of arrays in double precision."""
    return np.stack(list(vectors)).astype(np.float64)


def with_blocks(rows: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Adds ``n_blocks``: how many blocks of ``block_rows`` the rows of a key fill.

    The key must take few values (cells of an index): their counts are
    broadcast.
    """
    counts = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("n_blocks"))
    return rows.join(F.broadcast(counts), key)
