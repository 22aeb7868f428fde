"""Jobs that replay member changes: inbound passes, web passes and their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.jobs.common import load, output_root
from relayspark.operators import changes as ch
from relayspark.operators import replay as rp
from relayspark.operators import settle
from relayspark.plans import flows
from relayspark.plans.inbound import classify_inbound, classify_network, parse_inbound, publish, sync_in, web_member
from relayspark.plans.runs import commit_changed, read_member, run_publish, run_sync_in
from relayspark.sources.queue import with_origin
from relayspark.sources.sinks import AppendTable, VersionedTable, changed_destinations
from relayspark.sources.storage import store_once

OUTCOME_COLUMNS = ["origin", "seq", "destination", "row_key", "outcome"]


def classify_any(queue: DataFrame, member: DataFrame) -> DataFrame:
    """Pending changes at any destination, read as written (no quote rewrite)."""
    pending = with_origin(queue).filter(ch.is_pending())
    return rp.classify_parsed(rp.parse_changes(pending), member)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pending change applied, not found or error by ordered replay."""
    queue, member = load(spark, data_dir, "change_queue", "member_rows")
    return classify_any(queue, member).select("origin", "seq", "destination", "db_name", "row_key", "outcome")


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member copies after replaying the applied changes, written as a new version."""
    queue, member = load(spark, data_dir, "change_queue", "member_rows")
    classified = store_once(classify_any(queue, member))
    table = VersionedTable(spark, output_root(spark, "member"), member)
    table.commit(rp.apply_changes(member, classified), changed_destinations(classified), batch_id=1)
    return table.read()


def upsert_member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a pass into a versioned member table, twice with the same batch id.

    The second commit of batch 1 is a no-op, which is what makes a rerun safe.
    """
    queue, member = load(spark, data_dir, "change_queue", "member_rows")
    table = VersionedTable(spark, output_root(spark, "member"), member)
    current = table.read()
    classified = store_once(classify_any(queue, current))
    for _ in range(2):
        commit_changed(table, current, classified, batch_id=1)
    return table.read()


def sync_in_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inbound pass over active hub and branch nodes, with all outputs written."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    return run_sync_in(spark, output_root(spark, "sync_in"), queue, member, nodes, batch_id=1)


def sync_in_member_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table an inbound pass writes (web and inactive copies untouched)."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    root = output_root(spark, "sync_in")
    run_sync_in(spark, root, queue, member, nodes, batch_id=1)
    return read_member(spark, root, member)


def node_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied, not-found and failed changes per node after one inbound and one web pass."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    outcomes = classify_network(queue, member, nodes)
    return outcomes.groupBy("destination", "outcome").agg(F.count(F.lit(1)).alias("count"))


def acknowledge_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue after an inbound pass removes its applied and not-found changes."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    outcomes = classify_inbound(queue, member, nodes)
    return settle.acknowledge(queue, outcomes)


def park_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every queued change with its parked flag and error text after an inbound pass."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    outcomes = classify_inbound(queue, member, nodes)
    return settle.park_failed(queue, outcomes).select("origin", "seq", "destination", "parked", "error")


ARCHIVE_COLUMNS = ["origin", "seq", *[c for c in schemas.QUEUE_COLUMNS if c not in ("origin", "seq")]]


def archive_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an inbound pass's not-found changes to the archive; read it back."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    outcomes = classify_inbound(queue, member, nodes)
    archive = AppendTable(spark, output_root(spark, "archive"))
    archive.append(settle.archive_rows(queue, outcomes), batch_id=1)
    return archive.read().select(*ARCHIVE_COLUMNS)


def publish_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One web publish pass, with the web copy, ledger and queue written."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    return run_publish(spark, output_root(spark, "publish"), queue, member, nodes, batch_id=1)


def publish_member_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web member copy after a publish pass's applied changes."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    root = output_root(spark, "publish")
    run_publish(spark, root, queue, member, nodes, batch_id=1)
    return web_member(read_member(spark, root, member), nodes)


def record_publish_errors(spark: SparkSession, data_dir: str, pass_id: int = 1) -> DataFrame:
    """Append one ledger row per change that failed in a web pass; read the ledger back."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    result = publish(queue, member, nodes, pass_id)
    ledger = AppendTable(spark, output_root(spark, "ledger"))
    ledger.append(result.side, batch_id=pass_id)
    return ledger.read().select(*settle.LEDGER_COLUMNS)


def publish_retry_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three web passes in a row; failed changes are retried on each."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    return flows.publish_retry_passes(queue, member, nodes, passes=3).select(
        "origin", "seq", "outcome", "passes", "ledger_rows")


def arrival_batched_sync_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one inbound pass per arrival day; late changes apply after newer ones."""
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    outcomes, member_after = flows.arrival_batched_sync_in(queue, member, nodes)
    table = VersionedTable(spark, output_root(spark, "member"), member)
    table.commit(member_after, changed_destinations(outcomes), batch_id=1)
    return outcomes.select("origin", "seq", "batch_date", "outcome")


def verified_sync_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify node claims, log failures, then replay only at verified nodes."""
    queue, member, nodes, claims = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes", "node_claims")
    AppendTable(spark, output_root(spark, "run_log")).append(
        flows.failed_verification_log(claims, nodes), batch_id=1, partition_by=["processor"])
    return flows.verified_sync_in(queue, member, nodes, claims).select(*OUTCOME_COLUMNS)


def arrival_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member keys whose copy ends differently when the queue is replayed by arrival day.

    Compares the member table after one inbound pass in transaction order
    with the table after the arrival-batched passes: what late changes cost.
    """
    queue, member, nodes = load(spark, data_dir, "change_queue", "member_rows", "sync_nodes")
    parsed = rp.store_parsed(parse_inbound(flows.by_arrival(queue), nodes))
    by_time = rp.apply_changes(member, rp.classify_parsed(parsed, member))
    _, by_arrival = flows.replay_by_arrival(parsed, member)
    return flows.order_effects(by_time, by_arrival).select(
        "destination", "db_name", "row_key", "by_time_present", "by_arrival_present", "differing")
