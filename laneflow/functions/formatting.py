"""Output formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_id_list(ids: Column) -> Column:
    """Render ids as ``[ 7 ]`` or ``[ 1 - 2 - 6 ]`` (exactly these spaces)."""
    return F.concat(F.lit("[ "), F.array_join(ids.cast("array<string>"), " - "), F.lit(" ]"))
