"""Streaming jobs: the passes driven by a file stream of the queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayspark.jobs.common import HUB, load, output_root
from relayspark.streaming import passes


def stream_sync_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and forward as a stream, never delivering a change twice."""
    nodes, claims, delivered = load(spark, data_dir, "sync_nodes", "node_claims", "delivered_ids")
    root = output_root(spark, "stream_sync_out")
    passes.stream_sync_out(spark, passes.table_stream(spark, data_dir), nodes, claims, delivered, root, sender=HUB)
    return passes.final_outcomes(spark, root).select("origin", "seq", "destination", "outcome")


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish web changes continuously, retrying failures on every batch."""
    member, nodes = load(spark, data_dir, "member_rows", "sync_nodes")
    root = output_root(spark, "stream_publish")
    passes.stream_publish(spark, passes.table_stream(spark, data_dir), member, nodes, root)
    return passes.final_outcomes(spark, root).select("origin", "seq", "destination", "row_key", "outcome")
