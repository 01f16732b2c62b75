"""Row filters that keep an expensive projection evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column, columns) -> DataFrame:
    """``df.where(condition).select(columns)``, evaluated above ``df``.

    Catalyst pushes an ordinary filter below the projection that computes its
    columns, substituting each column's full expression into the predicate.
    For decoded text that means parsing every line twice or more.  Emitting
    the kept rows through a generator (``inline`` of a zero- or one-element
    array) is a boundary the predicate is not pushed through, so the decoding
    projection runs once per line and stays in whole-stage code generation.
    """
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array())))
