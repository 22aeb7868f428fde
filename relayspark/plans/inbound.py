"""The inbound pass: replay pending member changes at hub and branch nodes.

One pass takes the changes pending at every active hub (``S``) and branch
(``C``) node, renders each statement for its database, collapses doubled
apostrophes on branch databases, replays them in order per member key and
settles each change:

* ``applied``   -- removed from the queue;
* ``not_found`` -- copied to the not-found archive, then removed;
* ``error``     -- parked: the error text is written onto the queue row so
  later passes skip it.

Rows that are not pending stay in the queue untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.operators.dims import small
from relayspark.functions.templates import strip_backslashes, unescape_for_role
from relayspark.operators.changes import active_codes, pending_changes
from relayspark.operators.replay import apply_changes, classify_parsed, parse_changes
from relayspark.operators.settle import ledger_rows, left_queued, not_found, settle_web_queue, unapplied
from relayspark.sources.queue import with_origin
from relayspark.sources.storage import store_once

INBOUND_ROLES = ("S", "C")
WEB_ROLES = ("R",)
OUTCOME_COLUMNS = ["origin", "seq", "destination", "row_key", "outcome"]


def inbound_destinations(nodes: DataFrame, roles=INBOUND_ROLES) -> DataFrame:
    return active_codes(nodes, roles)


def pending_for(queue: DataFrame, destinations: DataFrame) -> DataFrame:
    """Pending queue rows at the given destinations, with each node's role."""
    return pending_changes(with_origin(queue), destinations.select("destination")).join(
        small(destinations.select("destination", "role")), "destination", "left"
    )


def parse_inbound(queue: DataFrame, nodes: DataFrame, destinations: DataFrame | None = None) -> DataFrame:
    """The changes pending at active hub and branch nodes, parsed as their databases receive them."""
    pending = pending_for(queue, destinations if destinations is not None else inbound_destinations(nodes))
    return parse_changes(pending, rewrite=lambda t: unescape_for_role(t, F.col("role")))


def classify_inbound(queue: DataFrame, member: DataFrame, nodes: DataFrame,
                     destinations: DataFrame | None = None, order=None) -> DataFrame:
    """Outcome of every pending change at active hub and branch nodes."""
    return classify_parsed(parse_inbound(queue, nodes, destinations), member, order=order)


def classify_web(queue: DataFrame, member: DataFrame, nodes: DataFrame,
                 destinations: DataFrame | None = None) -> DataFrame:
    """Outcome of every pending change at active web consumers.

    The web database receives statements with backslashes removed and
    apostrophes left as they are.
    """
    dests = destinations if destinations is not None else active_codes(nodes, WEB_ROLES)
    pending = pending_for(queue, dests)
    parsed = parse_changes(pending, rewrite=strip_backslashes)
    return classify_parsed(parsed, member)


def rewrite_for_role(text, role):
    """The text each node's database receives: web nodes strip backslashes,
    branches collapse doubled apostrophes, the hub takes it as rendered."""
    return F.when(F.coalesce(role == "R", F.lit(False)), strip_backslashes(text)).otherwise(
        unescape_for_role(text, role))


def classify_network(queue: DataFrame, member: DataFrame, nodes: DataFrame, destinations: DataFrame | None = None) -> DataFrame:
    """Outcomes of the inbound pass and the web pass together, in one ordered scan.

    The replay key includes the destination, so hub, branch and web changes
    never meet; each keeps the rewrite of its own node's database.
    """
    dests = destinations if destinations is not None else active_codes(nodes, INBOUND_ROLES + WEB_ROLES)
    pending = pending_for(queue, dests)
    parsed = parse_changes(pending, rewrite=lambda t: rewrite_for_role(t, F.col("role")))
    return classify_parsed(parsed, member)


@dataclass
class PassResult:
    """Everything one pass produces; each frame is computed lazily."""

    outcomes: DataFrame      # one row per pending change with its outcome
    member: DataFrame        # the member table after the pass
    queue: DataFrame         # the queue after the pass
    side: DataFrame          # not-found archive rows (inbound) or ledger rows (web)


def sync_in(queue: DataFrame, member: DataFrame, nodes: DataFrame,
            destinations: DataFrame | None = None, persist: bool = False) -> PassResult:
    """One inbound pass; see the module docstring for how changes settle.

    With ``persist`` the outcomes and the changes that were not applied are stored once, so writing the
    pass's several outputs neither replays the queue again nor moves its texts again for each.
    """
    classified = classify_inbound(queue, member, nodes, destinations)
    if persist:
        classified = store_once(classified)
    rest = unapplied(queue, classified)
    if persist:
        rest = store_once(rest)
    return PassResult(
        outcomes=classified,
        member=apply_changes(member, classified),
        queue=left_queued(rest),
        side=not_found(rest),
    )


def web_member(member: DataFrame, nodes: DataFrame) -> DataFrame:
    """The member copies held at active web consumers."""
    dests = active_codes(nodes, WEB_ROLES).select("destination")
    return member.join(small(dests), "destination", "left_semi")


def publish(queue: DataFrame, member: DataFrame, nodes: DataFrame, pass_id: int = 1,
            persist: bool = False) -> PassResult:
    """One web publish pass.

    Applied and not-found changes leave the queue (a change that touched no
    row counts as done and is not archived); failed changes get one error
    ledger row each and stay pending, to be retried by the next pass.
    ``member`` holds the web copies (other copies are ignored).
    """
    web = web_member(member, nodes)
    classified = classify_web(queue, web, nodes)
    if persist:
        classified = store_once(classified)
    return PassResult(
        outcomes=classified,
        member=apply_changes(web, classified),
        queue=settle_web_queue(queue, classified),
        side=ledger_rows(queue, classified, pass_id),
    )
