"""Selecting and ordering queued changes.

These are the scans each pass starts with.  They are plain filters and
projections, so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayspark.operators.dims import small
from relayspark import schemas


def is_pending(df: DataFrame | None = None) -> Column:
    """A change an inbound or web pass applies: range exactly '1' and no error.

    An empty error text is still an error; a range of ' 1' is not '1'.  For filters and counts, which take
    null (no range) as false; written so that the Parquet scan can apply it.
    """
    return (F.col("target_range") == "1") & F.col("error").isNull()


def active_codes(nodes: DataFrame, roles=None) -> DataFrame:
    """Codes of active registry rows, optionally limited to some roles."""
    cond = F.col("active") == "1"
    if roles is not None:
        cond = cond & F.col("role").isin(list(roles))
    return nodes.filter(cond).select(F.col("code").alias("destination"), "role")


def pending_changes(changes: DataFrame, destinations: DataFrame) -> DataFrame:
    """Pending changes whose destination is among ``destinations``.

    ``destinations`` has a ``destination`` column and is a slice of the node
    registry (one row per node), so Spark broadcasts it; the join is a
    map-side filter on the queue.
    """
    dests = small(destinations)
    return changes.filter(is_pending()).join(dests, "destination", "left_semi")


def outbound_projection(changes: DataFrame) -> DataFrame:
    """A change as it is sent: its id and the eleven forwarded columns, error dropped."""
    return changes.select("origin", "seq", *schemas.FORWARDED_COLUMNS)


def order_changes(changes: DataFrame, by=("destination",)) -> DataFrame:
    """Number each group's changes in replay order, from 1 without gaps.

    Replay order is tran_date, tran_time, then the change id (origin, seq),
    strings compared by code point.  A window must see a whole group, so the
    group is one task; use this only where a gap-free position is the
    product, as in ordered export feeds.  Replay itself does not need it.
    """
    w = Window.partitionBy(*by).orderBy(*schemas.REPLAY_ORDER)
    return changes.withColumn("position", F.row_number().over(w).cast("bigint"))
