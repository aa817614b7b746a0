"""Joins against small dimensions, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A road's camera dimension has tens to thousands of rows; past this bound the planner
# chooses the join strategy itself (shuffle hash or sort-merge).
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs a small count that stops after ``max_rows + 1`` rows. Streaming inputs are
    returned unchanged, since they cannot be counted.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
