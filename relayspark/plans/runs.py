"""Passes that persist their outputs, as a scheduler runs them.

Each run writes under ``root``:

* ``member/``   -- the member table, versioned per batch; only destinations
  with applied changes get a new version;
* ``queue/``    -- the queue left by the pass (a new snapshot per batch);
* ``archive/``  -- not-found changes (inbound), appended once per batch;
* ``ledger/``   -- one row per failed web attempt, appended once per batch;
* ``outcomes/`` -- the pass's outcome per change, appended once per batch.

A batch id that is already committed is skipped, so rerunning a batch
after a failure writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.operators.replay import apply_changes
from relayspark.plans.inbound import OUTCOME_COLUMNS, publish, sync_in
from relayspark.sources.sinks import AppendTable, VersionedTable, changed_destinations

OUTCOME_SCHEMA_COLUMNS = OUTCOME_COLUMNS


def member_table(spark: SparkSession, root: str, base: DataFrame) -> VersionedTable:
    return VersionedTable(spark, f"{root}/member", base.select(*schemas.MEMBER_ROWS.fieldNames()))


def commit_changed(members: VersionedTable, current: DataFrame, outcomes: DataFrame, batch_id) -> bool:
    """Write the member copies of the destinations a pass changed, as batch ``batch_id``.

    Only those destinations get a new version, so only their rows are read
    and merged with the applied changes; the others keep their stored files.
    """
    changed = changed_destinations(outcomes)
    touched = current.filter(F.col("destination").isin(changed)) if changed else current.limit(0)
    return members.commit(apply_changes(touched, outcomes), changed, batch_id)


def run_sync_in(spark: SparkSession, root: str, queue: DataFrame, member_base: DataFrame,
                nodes: DataFrame, batch_id: int = 0, destinations: DataFrame | None = None) -> DataFrame:
    """Run one inbound pass and persist its outputs; returns the outcomes as written."""
    members = member_table(spark, root, member_base)
    outcomes_table = AppendTable(spark, f"{root}/outcomes")
    if not outcomes_table.is_committed(batch_id):
        current = members.read(before=batch_id)
        result = sync_in(queue, current, nodes, destinations, persist=True)
        outcomes = result.outcomes.select(*OUTCOME_COLUMNS)
        AppendTable(spark, f"{root}/archive").append(result.side, batch_id)
        AppendTable(spark, f"{root}/queue").append(result.queue, batch_id)
        commit_changed(members, current, result.outcomes, batch_id)
        outcomes_table.append(outcomes, batch_id)
    return outcomes_table.read()


def run_publish(spark: SparkSession, root: str, queue: DataFrame, member_base: DataFrame,
                nodes: DataFrame, batch_id: int = 0, pass_id: int = 1) -> DataFrame:
    """Run one web publish pass and persist its outputs; returns the outcomes as written."""
    members = member_table(spark, root, member_base)
    outcomes_table = AppendTable(spark, f"{root}/outcomes")
    if not outcomes_table.is_committed(batch_id):
        current = members.read(before=batch_id)
        result = publish(queue, current, nodes, pass_id, persist=True)
        AppendTable(spark, f"{root}/ledger").append(result.side, batch_id)
        AppendTable(spark, f"{root}/queue").append(result.queue, batch_id)
        commit_changed(members, current, result.outcomes, batch_id)
        outcomes_table.append(result.outcomes.select(*OUTCOME_COLUMNS), batch_id)
    return outcomes_table.read()


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return AppendTable(spark, f"{root}/{name}").read()


def read_member(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    return member_table(spark, root, base).read()


__all__ = ["run_sync_in", "run_publish", "read_output", "read_member", "F"]
