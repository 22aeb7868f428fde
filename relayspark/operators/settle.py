"""Settling a pass: what leaves the queue, what is parked, what is archived.

All of these look up the queue's rows in the pass's outcomes by ``seq``, which has no hot
values, so the joins shuffle evenly.  Redelivered copies are dropped after the join: its rows are already
dealt by ``seq``, so the statement texts are moved once, and only those of rows that are kept are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.operators.replay import error_message
from relayspark.sources.queue import distinct_changes

SETTLED = ("applied", "not_found")


def _seqs(outcomes: DataFrame, *which: str) -> DataFrame:
    return outcomes.filter(F.col("outcome").isin(list(which))).select("seq")


def _failures(outcomes: DataFrame, message: Column | None = None) -> DataFrame:
    """The changes that failed, each with its error text as ``message``."""
    return outcomes.filter(F.col("outcome") == "error").select(
        "seq", (error_message(outcomes) if message is None else message).alias("message"))


def acknowledge(queue: DataFrame, outcomes: DataFrame, settled=SETTLED) -> DataFrame:
    """The queue without the changes whose outcome is settled; other rows unchanged."""
    return distinct_changes(queue.join(_seqs(outcomes, *settled), "seq", "left_anti")).select(*schemas.QUEUE_COLUMNS)


def park_failed(queue: DataFrame, outcomes: DataFrame, message: Column | None = None) -> DataFrame:
    """Write an error message onto changes that failed, so later scans skip them.

    Returns every distinct change with ``parked`` (error non-null after the
    pass) and the error text.  Changes that did not fail keep their error.
    ``message`` replaces the error text of a pass on members.
    """
    joined = distinct_changes(queue.join(_failures(outcomes, message), "seq", "left"))
    return joined.withColumn("error", F.coalesce("message", "error")).withColumn("parked", F.col("error").isNotNull()).drop("message")


def unapplied(queue: DataFrame, outcomes: DataFrame, message: Column | None = None) -> DataFrame:
    """Every distinct change that an inbound pass did not apply, with its ``outcome`` (null: not tried); failed ones are parked.

    :func:`left_queued` and :func:`not_found` are the two parts of it, so a caller that writes both should store it.
    """
    text = error_message(outcomes) if message is None else message
    tried = outcomes.select("seq", "outcome", F.when(F.col("outcome") == "error", text).alias("message"))
    rest = queue.join(tried, "seq", "left").filter(F.coalesce(F.col("outcome") != "applied", F.lit(True)))
    return distinct_changes(rest).withColumn("error", F.coalesce("message", "error")).select(*schemas.QUEUE_COLUMNS, "outcome")


def left_queued(rest: DataFrame) -> DataFrame:
    """The queue an inbound pass leaves: settled rows removed, failed rows parked."""
    return rest.filter(F.coalesce(F.col("outcome") != "not_found", F.lit(True))).drop("outcome")


def not_found(rest: DataFrame) -> DataFrame:
    """Not-found changes as archived: change id and the queue's other columns."""
    return rest.filter(F.col("outcome") == "not_found").drop("outcome")


def settle_web_queue(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The queue a web pass leaves: settled rows removed, failed rows still pending."""
    return acknowledge(queue, outcomes)


def archive_rows(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Not-found changes as archived: change id and the queue's other columns."""
    return distinct_changes(queue.join(_seqs(outcomes, "not_found"), "seq", "left_semi")).select(*schemas.QUEUE_COLUMNS)


LEDGER_COLUMNS = ["ref", "origin", *schemas.FORWARDED_COLUMNS, "message", "pass_id"]


def ledger_rows(queue: DataFrame, outcomes: DataFrame, pass_id: int) -> DataFrame:
    """One error-ledger row per failed change of a web pass: ``ref`` is the seq."""
    return distinct_changes(queue.join(_failures(outcomes), "seq")).select(
        F.col("seq").alias("ref"), "origin", *schemas.FORWARDED_COLUMNS, "message",
        F.lit(pass_id).cast("bigint").alias("pass_id"))
