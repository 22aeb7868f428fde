"""What a full cycle stores between its steps."""

from pyspark.sql import functions as F

from relayspark.plans import flows
from relayspark.sources.tables import read_tables


def test_cycle_routes_without_the_statements(spark, small, monkeypatch):
    stored = []
    keep = flows.store_once
    monkeypatch.setattr(flows, "store_once", lambda df: stored.append(df.columns) or keep(df))
    tables = read_tables(spark, small, "change_queue", "member_rows", "sync_nodes", "node_claims", "delivered_ids")
    assert flows.sync_cycle(*tables).filter(F.col("final_outcome") == "applied").count()
    assert stored and not any("statement" in columns for columns in stored)
