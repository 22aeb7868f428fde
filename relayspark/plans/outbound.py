"""The outbound pass: forward a sender's queue to its peers.

Every queued row addressed to a peer is forwarded whatever its range or
error (the receiving node decides what to apply), with its error dropped so
it arrives unparked and with its change id kept.  Rows for an unreachable
peer are held and offered again next pass; rows for no peer are unrouted;
rows for the sender itself (or, at the hub, for the web consumer it hosts)
are local.  Held, unrouted and local rows stay queued.

Delivery is deduplicated against the append-only history of change ids
already delivered to each destination, so a rerun or a redelivered copy
never reaches an inbox twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.operators.routing import build_routes, route_changes
from relayspark.sources.queue import distinct_changes
from relayspark.sources.storage import store_once

def outbound_outcomes(queue: DataFrame, nodes: DataFrame, claims: DataFrame, sender: str = "00",
                      reachable_override: bool | None = None) -> DataFrame:
    """Each distinct change of the sender's queue with its routing outcome."""
    routes = build_routes(claims, nodes)
    return route_changes(distinct_changes(queue), routes, nodes, sender=sender,
                         reachable_override=reachable_override)


def mark_delivered(forwarded: DataFrame, delivered: DataFrame) -> DataFrame:
    """Flag forwarded changes whose id the destination already received.

    ``appended`` is false when the delivered history holds the same
    (destination, origin, seq); repeats in the history do not matter.
    """
    seen = delivered.select("destination", "origin", "seq").dropDuplicates().withColumn("_seen", F.lit(True))
    return forwarded.join(seen, ["destination", "origin", "seq"], "left").withColumn(
        "appended", F.col("_seen").isNull()
    ).drop("_seen")


@dataclass
class OutboundResult:
    outcomes: DataFrame   # one row per distinct change with its routing outcome
    inbox: DataFrame      # rows appended to peers' inboxes (forwarded, not yet delivered)
    delivered: DataFrame  # (destination, origin, seq) of the appended rows
    queue: DataFrame      # the sender's queue after the pass


def sync_out(queue: DataFrame, nodes: DataFrame, claims: DataFrame, delivered: DataFrame,
             sender: str = "00", reachable_override: bool | None = None) -> OutboundResult:
    """One outbound pass of ``sender``'s queue.

    The routed rows are stored once, so the statement texts are shuffled once and every output is a filter on them.
    """
    outcomes = store_once(outbound_outcomes(queue, nodes, claims, sender, reachable_override))
    forwarded = outcomes.filter(F.col("outcome") == "forwarded")
    flagged = mark_delivered(forwarded, delivered)
    inbox = flagged.filter("appended").select(
        "origin", "seq", *schemas.FORWARDED_COLUMNS, F.lit(None).cast("string").alias("error")
    )
    remaining = outcomes.filter(F.col("outcome") != "forwarded").select(*schemas.QUEUE_COLUMNS)
    return OutboundResult(
        outcomes=outcomes,
        inbox=inbox,
        delivered=inbox.select("destination", "origin", "seq"),
        queue=remaining,
    )
