"""Bounded samples that every run chooses alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, size: int, column: str, seed: int = 0) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``column``; all if there are fewer."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
