"""Jobs that run a service over many days, finish what a stop interrupted, or keep copies in step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.jobs.common import HUB, load, materialize, output_root
from relayspark.jobs.replay import classify_any
from relayspark.operators.dims import small
from relayspark.operators import compare, history, outages as downtime, reports, routing
from relayspark.plans import flows, services
from relayspark.plans.inbound import classify_network, sync_in
from relayspark.plans.outbound import outbound_outcomes
from relayspark.sources.queue import distinct_changes
from relayspark.sources.sinks import AppendTable, VersionedTable, changed_destinations
from relayspark.streaming.passes import stream_days_in


def _write_members(spark: SparkSession, root: str, service: services.ReplayService, member: DataFrame) -> None:
    """Write the member copies that a service leaves, for the destinations it changed."""
    table = VersionedTable(spark, f"{root}/member", member)
    table.commit(service.member_copies(member), changed_destinations(service.outcomes()), batch_id=1)


def forward_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each change of the hub's queue leaves, with a pass every minute and peers that come and go.

    The changes are written by outcome and destination: the forwarded part of a destination is what its
    inbox receives, with the error dropped, and the rest stays queued.
    """
    queue, nodes, claims, outages = load(spark, data_dir, "change_queue", "sync_nodes", "node_claims", "node_outages")
    routes = routing.build_routes(claims, nodes)
    routed = routing.route_changes(distinct_changes(queue), routes, nodes, sender=HUB, reachable_override=True)
    reached = downtime.reach_peers(routed, outages).withColumn(
        "error", F.when(F.col("outcome") != "forwarded", F.col("error")))
    table = AppendTable(spark, output_root(spark, "forward_service"))
    table.append(reached, 1, partition_by=["outcome", "destination"])
    return table.read().select("origin", "seq", "destination", "outcome", "forwarded_at", "missed")


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each member copy with the time it was valid."""
    queue, member = load(spark, data_dir, "change_queue", "member_rows")
    return history.member_history(materialize(classify_any(queue, member)), member)


def stream_sync_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inbound service as a stream: each arrival day is one batch on the copies that the day before left."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    root = output_root(spark, "stream_sync_in")
    service = services.inbound_service(spark, root, queue, member, nodes)
    stream_days_in(spark, services.days_of(queue), service, root)
    _write_members(spark, root, service, member)
    return service.outcomes().select("origin", "seq", "destination", "row_key", "outcome")


def publish_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web publisher run day after day, retrying failures until a pass settles nothing."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    root = output_root(spark, "publish_service")
    service = services.publish_service(spark, root, queue, member, nodes)
    _write_members(spark, root, service, member)
    return service.outcomes().select("origin", "seq", "outcome", "attempts", "settled_in")


def network_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole network run day after day: where each change got to and when it was last tried."""
    queue, member, nodes, claims, outages = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes", "node_claims",
                                                 "node_outages")
    root = output_root(spark, "network_service")
    service, places = services.network_service(spark, root, queue, member, nodes, claims, outages)
    _write_members(spark, root, service, member)
    days = F.array(*[F.lit(day) for day in services.days_of(queue)])
    tried = service.outcomes().select("origin", "seq", "outcome", F.get(days, F.col("last_run").cast("int") - 1).alias("last_run"))
    still = F.when(F.col("place").isin("held", "unrouted"), F.col("place"))
    return places.join(tried, ["origin", "seq"], "left").select(
        "origin", "seq", "destination", F.coalesce("outcome", still).alias("outcome"), "last_run")


def relay_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish a relay from branches through the hub to the web, repeating no delivery on either hop."""
    queue, nodes, claims, member, done = load(spark, data_dir, "change_queue", "sync_nodes", "node_claims", "member_rows",
                                              "hop_deliveries")
    root = output_root(spark, "relay_after_crash")
    relay = flows.resume_relay(queue, member, nodes, claims, done, HUB)
    outcomes = materialize(relay.outcomes)
    AppendTable(spark, f"{root}/hop_deliveries").append(flows.new_deliveries(outcomes, HUB), 1)
    AppendTable(spark, f"{root}/ledger").append(relay.ledger, 1)
    VersionedTable(spark, f"{root}/member", member).commit(relay.member, changed_destinations(outcomes), 1)
    return outcomes.select("origin", "seq", "hop", "outcome")


def reconcile_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue an update for every member copy that differs from the copy saved last."""
    member, nodes = load(spark, data_dir, "member_rows", "sync_nodes")
    updates = materialize(compare.drifted_copies(member).withColumn("op", F.lit("U")))
    AppendTable(spark, output_root(spark, "reconcile") + "/queue").append(compare.as_queued(updates, nodes, "reconcile"), 1)
    return updates.select(*schemas.MEMBER_KEY, "source", "assignments")


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue what changed in each node's members between two snapshots, once for each of the node's peers."""
    before, after, nodes, claims = load(spark, data_dir, "member_rows", "member_snapshot", "sync_nodes", "node_claims")
    found = compare.differences(before, after).withColumnRenamed("destination", "source")
    routes = routing.build_routes(claims, nodes).select(F.col("sender").alias("source"), F.col("peer").alias("destination"))
    saved = after.select(F.col("destination").alias("source"), "db_name", "row_key", "updated_at")
    # A deleted member has no time of its own: the snapshot's latest stands for it.
    taken = after.agg(F.max("updated_at")).first()[0]
    changes = materialize(found.join(saved, ["source", "db_name", "row_key"], "left").withColumn(
        "updated_at", F.coalesce("updated_at", F.lit(taken).cast("timestamp_ntz"))).join(small(routes), "source"))
    AppendTable(spark, output_root(spark, "capture") + "/queue").append(compare.as_queued(changes, nodes, "capture"), 1)
    return changes.select("source", "destination", "db_name", "row_key", "op", "assignments")


def compact_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the pending changes of each node by one net change per member."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    root = output_root(spark, "compact")
    result = sync_in(queue, member, nodes, persist=True)
    after = materialize(result.member)
    applied = result.outcomes.filter("outcome = 'applied'").groupBy(*schemas.MEMBER_KEY).agg(F.count("*").alias("replaced"))
    net = materialize(compare.differences(member, after).join(applied, schemas.MEMBER_KEY).join(
        after.select(*schemas.MEMBER_KEY, "updated_at"), schemas.MEMBER_KEY, "left").withColumns({
            "source": F.lit(HUB), "updated_at": F.coalesce("updated_at", F.current_timestamp().cast("timestamp_ntz"))}))
    AppendTable(spark, f"{root}/archive").append(result.side, 1)
    AppendTable(spark, f"{root}/queue").append(
        result.queue.unionByName(compare.as_queued(net, nodes, "compact")), 1)
    return net.select(*schemas.MEMBER_KEY, "op", "assignments", "replaced")


def pass_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log what goes wrong in one inbound, one outbound and one publish pass, and raise one alert per node."""
    queue, member, nodes, claims = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes", "node_claims")
    lines = materialize(reports.replay_lines(classify_network(queue, member, nodes)).unionByName(
        reports.held_lines(outbound_outcomes(queue, nodes, claims, HUB), HUB)))
    root = output_root(spark, "pass_log")
    log = AppendTable(spark, f"{root}/run_log")
    log.append(reports.as_run_log(lines, pass_id=1), 1, partition_by=["processor"])
    AppendTable(spark, f"{root}/alerts").append(reports.alert_digest(log.read()), 1)
    return lines
