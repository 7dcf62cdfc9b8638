"""Size checks before a broadcast.

A side is broadcast only when its row count is known to be below a bound;
beyond it the join falls back to a shuffle join, so the plan stays correct
when a "small" table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The count runs a cheap job over an already small side (a grid or a
    reference table); a side over the bound is returned unmarked."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
