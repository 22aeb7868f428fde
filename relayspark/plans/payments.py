"""One inbound pass over a queue that carries payments as well as members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.functions.account_statements import parse_account_changes
from relayspark.functions.templates import unescape_for_role
from relayspark.operators.accounts import (
    account_error,
    account_rows,
    accounts_after,
    replay_accounts,
    stored_accounts,
    table_rows,
)
from relayspark.operators.settle import left_queued, not_found, unapplied
from relayspark.plans.inbound import inbound_destinations, pending_for
from relayspark.sources.sinks import AppendTable, VersionedTable, changed_destinations
from relayspark.sources.storage import store_once

OUTCOME_COLUMNS = ["origin", "seq", "destination", "outcome"]
# Queue columns that the replay and its readers do not need.
_UNUSED = ("source", "row_key", "op", "target_range", "trigger_name", "error", "role")


def replay_payments(queue: DataFrame, stored: DataFrame, nodes: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Outcomes of the changes pending at active hub and branch nodes; a redelivered change counts once."""
    pending = pending_for(queue, inbound_destinations(nodes))
    parsed = parse_account_changes(pending, rewrite=lambda text: unescape_for_role(text, F.col("role")))
    return replay_accounts(store_once(parsed.drop(*_UNUSED)), stored, num_ranges)


def account_tables(spark: SparkSession, root: str, stored: DataFrame) -> dict[str, VersionedTable]:
    """The written member and payment tables; before the first pass they are the stored rows."""
    return {name: VersionedTable(spark, f"{root}/{name}", table_rows(stored, name)) for name in ("member", "payment")}


def run_payments_in(spark: SparkSession, root: str, queue: DataFrame, member: DataFrame, payments: DataFrame,
                    nodes: DataFrame, batch_id: int = 1) -> DataFrame:
    """Run the pass once and write its outputs under ``root``; returns the outcomes as written.

    Written are both tables at the destinations that changed, the not-found archive, the queue that is left
    (failed changes parked with their error) and the outcomes, which come last: a run that was stopped before
    them is repeated and skips what it had committed.
    """
    outcomes = AppendTable(spark, f"{root}/outcomes")
    if not outcomes.is_committed(batch_id):
        stored = stored_accounts(member, payments)
        replayed = store_once(replay_payments(queue, account_rows(member, payments), nodes))
        rest = store_once(unapplied(queue, replayed, account_error()))
        AppendTable(spark, f"{root}/archive").append(not_found(rest), batch_id)
        AppendTable(spark, f"{root}/queue").append(left_queued(rest), batch_id)
        after = accounts_after(replayed, stored)
        for name, table in account_tables(spark, root, stored).items():
            changed = changed_destinations(replayed.filter(F.col("table") == name))
            # The write samples its rows first, which would compute them twice.
            table.commit(store_once(table_rows(after, name)), changed, batch_id)
        outcomes.append(replayed.select(OUTCOME_COLUMNS), batch_id)
    return outcomes.read().select(OUTCOME_COLUMNS)
