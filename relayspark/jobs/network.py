"""Jobs over the network: identities, routes, forwarding, relays and full cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.operators.dims import small
from relayspark import schemas
from relayspark.functions.protect import decrypt_text, key_from_hex
from relayspark.jobs.common import HUB, PROTECTION_KEY_HEX, load, output_root
from relayspark.operators import reports
from relayspark.operators import routing
from relayspark.plans import flows
from relayspark.plans.outbound import mark_delivered, outbound_outcomes, sync_out
from relayspark.sources.queue import distinct_changes
from relayspark.sources.sinks import AppendTable
from relayspark.sources.storage import store_once


def verify_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every node identity claim against the registry."""
    claims, nodes = load(spark, data_dir, "node_claims", "sync_nodes")
    return routing.verify_nodes(claims, nodes)


def build_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sending node's active peers by the hub, branch and web role rules."""
    claims, nodes = load(spark, data_dir, "node_claims", "sync_nodes")
    return routing.build_routes(claims, nodes)


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change fanned out from its producing node: forwarded, held, unrouted or local."""
    queue, claims, nodes = load(spark, data_dir, "change_queue", "node_claims", "sync_nodes")
    routes = routing.build_routes(claims, nodes)
    return routing.route_changes(distinct_changes(queue), routes, nodes).select(
        "origin", "seq", "source", "destination", "outcome")


def sync_out_pass(spark: SparkSession, data_dir: str, sender: str = HUB) -> DataFrame:
    """One outbound pass of the hub's queue, with inboxes, history and queue written."""
    queue, claims, nodes, delivered = load(spark, data_dir, "change_queue", "node_claims", "sync_nodes",
                                           "delivered_ids")
    root = output_root(spark, "sync_out")
    result = sync_out(queue, nodes, claims, delivered, sender=sender)
    AppendTable(spark, f"{root}/inbox").append(result.inbox, batch_id=1, partition_by=["destination"])
    AppendTable(spark, f"{root}/delivered").append(
        result.delivered.withColumn("delivered_at", F.current_timestamp().cast("timestamp_ntz")), batch_id=1)
    AppendTable(spark, f"{root}/queue").append(result.queue, batch_id=1)
    return result.outcomes.select("origin", "seq", "destination", "outcome")


def enqueue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded changes of the hub with whether each was appended or already delivered."""
    queue, claims, nodes, delivered = load(spark, data_dir, "change_queue", "node_claims", "sync_nodes",
                                           "delivered_ids")
    forwarded = outbound_outcomes(queue, nodes, claims, HUB).filter(F.col("outcome") == "forwarded")
    flagged = store_once(mark_delivered(forwarded, delivered))
    root = output_root(spark, "inbox")
    AppendTable(spark, f"{root}/inbox").append(
        flagged.filter("appended").select("origin", "seq", *schemas.FORWARDED_COLUMNS,
                                          F.lit(None).cast("string").alias("error")),
        batch_id=1, partition_by=["destination"])
    AppendTable(spark, f"{root}/delivered").append(
        flagged.filter("appended").select("destination", "origin", "seq",
                                          F.current_timestamp().cast("timestamp_ntz").alias("delivered_at")),
        batch_id=1)
    return flagged.select("destination", "origin", "seq", "appended")


def held_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an outbound pass of the hub leaves queued, per destination and reason."""
    queue, claims, nodes = load(spark, data_dir, "change_queue", "node_claims", "sync_nodes")
    return reports.outcome_backlog(outbound_outcomes(queue, nodes, claims, HUB))


def forward_after_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and forward across an outage: held rows go out once peers are back."""
    queue, claims, nodes = load(spark, data_dir, "change_queue", "node_claims", "sync_nodes")
    return flows.forward_after_recovery(queue, nodes, claims, HUB)


def _decrypted_registry(nodes: DataFrame) -> DataFrame:
    key = key_from_hex(PROTECTION_KEY_HEX)
    return nodes.select("code", *[decrypt_text(F.col(c), key).alias(c) for c in schemas.CONNECTION_FIELDS])


def decrypt_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry's connection fields decrypted; null where a value does not decrypt."""
    return _decrypted_registry(load(spark, data_dir, "sync_nodes"))


def peer_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each route, the peer's decrypted connection fields (never the password)."""
    claims, nodes = load(spark, data_dir, "node_claims", "sync_nodes")
    routes = routing.build_routes(claims, nodes)
    conn = _decrypted_registry(nodes).withColumnRenamed("code", "peer")
    return routes.join(small(conn), "peer", "left").select(
        "sender", "peer", "db_host", "db_port", "db_user", "db_name")


def relay_to_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch changes for the web consumer, routed through the hub host and published."""
    queue, nodes, claims, member = load(spark, data_dir, "change_queue", "sync_nodes", "node_claims", "member_rows")
    return flows.relay_to_web(queue, member, nodes, claims)


def sync_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full cycle: verify, forward, apply inbound everywhere, publish to the web."""
    claims, nodes, queue, member, delivered = load(spark, data_dir, "node_claims", "sync_nodes", "change_queue",
                                                   "member_rows", "delivered_ids")
    return flows.sync_cycle(queue, member, nodes, claims, delivered)
