"""Flows made of several passes: retries, arrival batches, outages, relays, cycles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.operators.dims import small
from relayspark import schemas
from relayspark.operators.changes import active_codes
from relayspark.operators.replay import apply_changes, classify_parsed
from relayspark.operators.routing import build_routes, route_changes, verify_nodes
from relayspark.plans.inbound import (
    WEB_ROLES, classify_inbound, classify_network, classify_web, parse_inbound, publish, web_member)
from relayspark.plans.outbound import outbound_outcomes
from relayspark.sources.queue import distinct_changes, with_origin
from relayspark.sources.storage import store_once


def publish_retry_passes(queue: DataFrame, member: DataFrame, nodes: DataFrame, passes: int = 3) -> DataFrame:
    """Run ``passes`` web publish passes; failures stay pending and are retried.

    Pass k+1 runs on the queue and web copy pass k left; only errored
    changes remain between passes.  Returns one row per pending web change:
    the outcome of the last pass that tried it, how many passes tried it and
    how many error-ledger rows it produced.  Each pass's state is
    checkpointed so the plan does not grow with the number of passes.
    """
    web = store_once(web_member(member, nodes))
    current_queue = queue
    tries = []
    for pass_id in range(1, passes + 1):
        result = publish(current_queue, web, nodes, pass_id, persist=True)
        tried = store_once(result.outcomes.select("origin", "seq", "outcome", F.lit(pass_id).alias("pass_id")))
        tries.append(tried)
        web = store_once(apply_changes(web, result.outcomes))
        current_queue = store_once(result.queue)
    all_tries = reduce(DataFrame.unionByName, tries)
    return all_tries.groupBy("origin", "seq").agg(
        F.max_by("outcome", "pass_id").alias("outcome"),
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.col("outcome") == "error").alias("ledger_rows"),
    )


def arrival_day() -> F.Column:
    """The day a change arrived in the queue: the date part of created_at."""
    return F.substring(F.col("created_at"), 1, 10)


ARRIVAL_ORDER = ["batch_date", *schemas.REPLAY_ORDER]


def arrival_batched_sync_in(queue: DataFrame, member: DataFrame, nodes: DataFrame):
    """Replay the queue one inbound pass per arrival day, day after day.

    An inbound pass parks failures for good and carries nothing but the
    member state into the next pass, so running the days one after another
    equals one ordered replay whose order starts with the arrival day.  That
    is one scan instead of one pass per day, and a change that arrives late
    still runs in its arrival batch, after newer changes that ran earlier.
    Returns ``(outcomes, member_after)``; the outcomes are stored.
    """
    return replay_by_arrival(parse_inbound(by_arrival(queue), nodes), member)


def by_arrival(queue: DataFrame) -> DataFrame:
    """The queue with the day on which each change arrived."""
    return with_origin(queue).withColumn("batch_date", arrival_day())


def replay_by_arrival(parsed: DataFrame, member: DataFrame):
    """``(outcomes, member_after)`` of parsed changes replayed one arrival day after another."""
    classified = store_once(classify_parsed(parsed, member, order=ARRIVAL_ORDER))
    return classified, apply_changes(member, classified, order=ARRIVAL_ORDER)


def forward_after_recovery(queue: DataFrame, nodes: DataFrame, claims: DataFrame, sender: str = "00") -> DataFrame:
    """Two outbound passes: with current reachability, then with every peer back.

    Returns one row per distinct change with the outcome after pass two and
    the pass that forwarded it (null if none).
    """
    first = outbound_outcomes(queue, nodes, claims, sender)
    routes = build_routes(claims, nodes)
    left = first.filter(F.col("outcome") != "forwarded").drop("outcome")
    second = route_changes(left, routes, nodes, sender=sender, reachable_override=True)
    one = first.filter(F.col("outcome") == "forwarded").select(
        "origin", "seq", "destination", "outcome", F.lit(1).cast("bigint").alias("forwarded_in"))
    two = second.select(
        "origin", "seq", "destination", "outcome",
        F.when(F.col("outcome") == "forwarded", F.lit(2)).cast("bigint").alias("forwarded_in"))
    return one.unionByName(two)


def _checked_codes(claims: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node code, whether a controller and an inbound claim verify, and its claims that do not (a few per node)."""
    verified = F.col("status") == "verified"
    holds = lambda profile: F.coalesce(F.bool_or((F.col("profile") == profile) & verified), F.lit(False))
    claim = F.concat_ws(" ", "profile", F.lit("claim"), F.col("claim_id").cast("string"), "status")
    return verify_nodes(claims, nodes).groupBy("code").agg(
        (holds("controller") & holds("inbound")).alias("passed"),
        F.array_join(F.sort_array(F.collect_list(F.when(~verified, claim))), ", ").alias("failures"))


def verified_destinations(claims: DataFrame, nodes: DataFrame) -> DataFrame:
    """Active hub and branch codes (with their role) whose controller and inbound claims both verify."""
    per_code = _checked_codes(claims, nodes).filter("passed").select(F.col("code").alias("destination"))
    return active_codes(nodes, ("S", "C")).join(per_code, "destination", "left_semi")


def failed_verification_log(claims: DataFrame, nodes: DataFrame, pass_id: int = 1) -> DataFrame:
    """One run-log line per node that failed verification."""
    return _checked_codes(claims, nodes).filter("not passed").select(
        F.lit("sync_in").alias("processor"),
        F.col("code").alias("node"),
        F.lit(pass_id).cast("bigint").alias("pass_id"),
        F.current_timestamp().cast("timestamp_ntz").alias("ts"),
        F.concat_ws(" ", F.lit("(sync_in) verification failed for node"), "code", "failures").alias("message"),
        F.lit(True).alias("failed"),
    )


def verified_sync_in(queue: DataFrame, member: DataFrame, nodes: DataFrame, claims: DataFrame) -> DataFrame:
    """Verify node claims first, then replay only at nodes that passed."""
    return classify_inbound(queue, member, nodes, destinations=verified_destinations(claims, nodes))


def _as_received(routed: DataFrame, outcome: str) -> DataFrame:
    """Changes as their destination holds them: a forwarded one arrives without its sender's error text."""
    return routed.withColumn("error", F.when(F.col(outcome) == "local", F.col("error"))).drop(outcome)


def relay_to_web(queue: DataFrame, member: DataFrame, nodes: DataFrame, claims: DataFrame) -> DataFrame:
    """Branch changes for the web consumer: forwarded to the hub's host, then published.

    A branch routes by its own queue (sender = source); a change addressed to
    the web consumer reaches the hub host with its destination unchanged and
    is replayed there by the web publisher together with what the hub
    already holds for it.  Returns, for every change addressed to an active
    web consumer, its routing outcome and, when it reached the hub, its
    publish outcome.
    """
    web = active_codes(nodes, ("R",)).select("destination")
    to_web = distinct_changes(queue.join(small(web), "destination", "left_semi"))
    routes = build_routes(claims, nodes)
    routed = route_changes(to_web, routes, nodes)
    at_hub = _as_received(routed.filter(F.col("outcome").isin("forwarded", "local")), "outcome")
    published = classify_web(at_hub, web_member(member, nodes), nodes)
    return routed.select("origin", "seq", "source", "destination", F.col("outcome").alias("route_outcome")).join(
        published.select("origin", "seq", F.col("outcome").alias("publish_outcome")), ["origin", "seq"], "left")


@dataclass
class Relay:
    outcomes: DataFrame  # one row per change for the web: hop, outcome, and source, destination and statement facts
    ledger: DataFrame    # one row per change that failed at the web
    member: DataFrame    # the web copies afterwards


def resume_relay(queue: DataFrame, member: DataFrame, nodes: DataFrame, claims: DataFrame, delivered: DataFrame,
                 hub: str) -> Relay:
    """Carry web changes through the hub, leaving out the hops that ``delivered`` says they crossed.

    ``delivered`` has ``sender``, ``receiver``, ``origin`` and ``seq``.  ``hop`` tells how a change got to the hub and
    ``outcome`` how it ended at the web; ``delivered`` stands for a hop crossed before.
    """
    web = active_codes(nodes, ("R",)).select("destination")
    changes = distinct_changes(queue.join(small(web), "destination", "left_semi"))
    crossed = delivered.select("sender", "receiver", "origin", "seq").distinct()
    first = crossed.filter(F.col("receiver") == hub).select(F.col("sender").alias("source"), "origin", "seq", F.lit(True).alias("_in"))
    second = crossed.filter(F.col("sender") == hub).select(F.col("receiver").alias("destination"), "origin", "seq", F.lit(True).alias("_out"))
    routed = route_changes(changes, build_routes(claims, nodes), nodes).join(first, ["source", "origin", "seq"], "left").join(
        second, ["destination", "origin", "seq"], "left")
    placed = store_once(routed.withColumn("hop", F.when(F.col("_in"), "delivered").otherwise(F.col("outcome"))).drop("outcome", "_in"))
    at_hub = F.col("hop").isin("delivered", "forwarded", "local")
    waiting = placed.filter(at_hub & F.col("_out").isNull()).withColumn("error", F.when(F.col("hop") == "local", F.col("error")))
    result = publish(waiting.select(*schemas.QUEUE_COLUMNS), member, nodes, persist=True)
    tried = result.outcomes.select("origin", "seq", F.col("outcome").alias("_tried"))
    outcomes = placed.join(tried, ["origin", "seq"], "left").select(
        "origin", "seq", "source", "destination", "hop",
        F.when(at_hub & F.col("_out").isNotNull(), "delivered").otherwise(F.col("_tried")).alias("outcome"))
    return Relay(outcomes, result.side, result.member)


def new_deliveries(outcomes: DataFrame, hub: str) -> DataFrame:
    """What a relay adds to the delivery history: changes forwarded to the hub, and those settled at the web."""
    now = F.current_timestamp().cast("timestamp_ntz").alias("delivered_at")
    inward = outcomes.filter("hop = 'forwarded'").select(
        F.col("source").alias("sender"), F.lit(hub).alias("receiver"), "origin", "seq", now)
    outward = outcomes.filter("outcome in ('applied', 'not_found')").select(
        F.lit(hub).alias("sender"), F.col("destination").alias("receiver"), "origin", "seq", now)
    return inward.unionByName(outward)


def sync_cycle(queue: DataFrame, member: DataFrame, nodes: DataFrame, claims: DataFrame,
               delivered: DataFrame) -> DataFrame:
    """One cycle across the network, reported per change.

    1. verify node claims;
    2. every change is routed from its producing node (forwarded, held,
       unrouted or local); a forwarded change whose id the destination
       already received is a duplicate and is not delivered again;
    3. changes that reached their destination are replayed inbound at
       verified hub and branch nodes;
    4. changes for the web consumer are published at the hub.

    Returns origin, seq, source, destination, route outcome and the final
    outcome (the replay or publish outcome, or why the change did not run).
    """
    # Routing needs no statements, so their texts are moved only once, for the changes that are replayed.
    changes = distinct_changes(queue, ["origin", "source", "destination"])
    routes = build_routes(claims, nodes)
    routed = route_changes(changes, routes, nodes)
    seen = delivered.select("destination", "origin", "seq").dropDuplicates().withColumn("_dup", F.lit(True))
    routed = store_once(routed.join(seen, ["destination", "origin", "seq"], "left").withColumn(
        "route_outcome",
        F.when((F.col("outcome") == "forwarded") & F.col("_dup").isNotNull(), F.lit("duplicate"))
        .otherwise(F.col("outcome")),
    ).drop("_dup", "outcome"))
    here = routed.filter(F.col("route_outcome").isin("forwarded", "local")).select("seq", "route_outcome")
    arrived = distinct_changes(_as_received(queue.filter("target_range = '1'").join(here, "seq"), "route_outcome"))
    dests = verified_destinations(claims, nodes).unionByName(active_codes(nodes, WEB_ROLES))
    applied = classify_network(arrived, member, nodes, dests).select("origin", "seq", "outcome")
    out = routed.join(applied, ["origin", "seq"], "left")
    final = F.coalesce(
        F.col("outcome"),
        F.when(F.col("route_outcome").isin("forwarded", "local"), F.lit("not_run")).otherwise(F.col("route_outcome")),
    )
    return out.select("origin", "seq", "source", "destination", "route_outcome", final.alias("final_outcome"))


def order_effects(by_time: DataFrame, by_arrival: DataFrame) -> DataFrame:
    """Member keys whose copy differs between two replays of the same queue.

    One full outer join on the member key; a key is reported when it exists
    in only one result or when any value column differs (nulls compare
    equal).  ``differing`` names the columns that differ.
    """
    values = schemas.MEMBER_VALUE_COLUMNS
    a = by_time.select(*schemas.MEMBER_KEY, *[F.col(c).alias(f"_t_{c}") for c in values],
                       F.lit(True).alias("_t"))
    b = by_arrival.select(*schemas.MEMBER_KEY, *[F.col(c).alias(f"_a_{c}") for c in values],
                          F.lit(True).alias("_a"))
    joined = a.join(b, schemas.MEMBER_KEY, "full_outer")
    both = F.col("_t").isNotNull() & F.col("_a").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(both & ~F.col(f"_t_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in values]))
    out = joined.select(
        *schemas.MEMBER_KEY,
        F.col("_t").isNotNull().alias("by_time_present"),
        F.col("_a").isNotNull().alias("by_arrival_present"),
        differing.alias("differing"),
    )
    return out.filter((F.col("by_time_present") != F.col("by_arrival_present")) | (F.size("differing") > 0))
