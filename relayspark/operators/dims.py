"""Broadcast only frames whose size is checked: the node registry and what derives from it.

The registry, identity claims and routes hold one row per node, process or
node pair, so they are broadcast to the tasks scanning the queue instead of
shuffling the queue.  The bound is checked before the hint, with a count
that stops after ``max_rows + 1`` rows; a larger frame is joined without a
hint and Spark picks a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest frame hinted for broadcast (rows); registries are far smaller.
MAX_BROADCAST_ROWS = 100_000


def small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
