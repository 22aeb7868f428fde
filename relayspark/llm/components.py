"""Connected components of a graph given as an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For every id in ``edges`` (``a``, ``b``) the smallest id it is connected to.

    Returns ``id`` and ``component``.  Each step joins every node to the
    neighbour, or itself, with the smallest rank of that step, and the edges between
    joined nodes vanish.  Ranks are the ids, which ends stars around their smallest
    id at once, and in every second step random, so that a long chain shrinks by a
    constant factor too.  No edges give no rows.
    """
    left = stored(edges.select("a", "b").filter("a <> b").distinct(), "graph-edges")
    labels = None
    step = 0
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        drawn = lambda c: F.xxhash64(F.lit(step), F.col(c)) if step % 2 else F.lit(0).cast("bigint")
        rank = lambda c: F.struct(drawn(c).alias("rank"), F.col(c).alias("id"))
        joined = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(rank("b")).alias("near"))
                        .select("id", F.least(F.col("near"), rank("id"))["id"].alias("label")), "graph-step")
        if labels is None:
            labels = joined
        else:
            moved = joined.select(F.col("id").alias("label"), F.col("label").alias("next"))
            labels = stored(labels.join(moved, "label", "left").select(
                "id", F.coalesce("next", "label").alias("label")), "graph-labels")
        ends = [joined.select(F.col("id").alias(c), F.col("label").alias(f"to_{c}")) for c in ("a", "b")]
        left = stored(left.join(ends[0], "a").join(ends[1], "b").filter("to_a <> to_b")
                      .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "graph-edges")
        step += 1
    if labels is None:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest, "label").select("id", "component")
