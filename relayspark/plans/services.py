"""Passes that run day after day on stored state, and can stop and go on at any point.

The statements of a queue are parsed once and stored by the day on which their node can first try
them.  A pass reads that day's changes and the failures that the pass before left to retry, and
writes one row per attempt.  That single write is all a pass leaves behind, so a pass has happened
or not, and everything else is read from the attempts:

* the changes still queued are those without a settled attempt;
* the failed attempts are the error ledger, the not-found ones the archive;
* the keys that exist follow from the member table and the changes of earlier days, found once when the queue is
  stored; where failures are retried, the latest attempt on each key corrects them;
* the member copies are the member table with the applied changes folded in, pass by pass.

Attempts hold keys and outcomes, not statements or values; those are joined once, for applied changes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from relayspark import schemas
from relayspark.operators.changes import active_codes, is_pending
from relayspark.operators.dims import small
from relayspark.operators.replay import apply_changes, error_message, member_presence, parse_changes, store_parsed
from relayspark.operators.routing import build_routes, route_changes
from relayspark.operators.scan import last_state_before
from relayspark.plans.flows import arrival_day
from relayspark.plans.inbound import rewrite_for_role
from relayspark.sources.queue import distinct_changes
from relayspark.sources.sinks import AppendTable
from relayspark.sources.storage import store_once

KEY, ORDER = schemas.MEMBER_KEY, schemas.REPLAY_ORDER
# Passes with more changes than this look for large keys, which they split over tasks.
RANGE_ROWS = 500_000

_text = lambda *names: [StructField(n, StringType()) for n in names]
# What a pass needs of a change: its key, its place in the order and what it does to the key.
_CHANGE = StructType(
    _text("origin") + [StructField("seq", LongType())] + _text(*KEY, "tran_date", "tran_time", "stmt_op", "table")
    + [StructField(n, BooleanType()) for n in ("valid", "row_ok", "stored", "retries")])
# `run` is the pass of the attempt; a failure whose node is away is passed on by later passes as it is.
ATTEMPT = StructType(_CHANGE.fields + [StructField("state", BooleanType())] + _text("outcome", "message")
                     + [StructField("run", LongType()), StructField("pass", LongType())])
_OUTCOME = """CASE WHEN NOT row_ok THEN 'error'
    WHEN stmt_op = 'N' THEN 'not_found'
    WHEN stmt_op = 'I' THEN if(coalesce(state_before, stored), 'error', 'applied')
    ELSE if(coalesce(state_before, stored), 'applied', 'not_found') END"""


def days_of(queue: DataFrame) -> dict[str, int]:
    """The days on which changes arrived, in order, with their numbers of rows (one entry per day)."""
    return dict(sorted(map(tuple, queue.groupBy(arrival_day()).count().collect())))


class _OwnTable(AppendTable):
    """A table that only this object writes while it runs, so what is committed is listed once."""

    _found: dict[str, str] | None = None

    def commits(self) -> dict[str, str]:
        if self._found is None:
            self._found = super().commits()
        return self._found

    def _commit(self, attempt: str, text: str = "") -> None:
        super()._commit(attempt, text)
        self.commits().setdefault(attempt.split("-", 1)[0], attempt)


class ReplayService:
    """The stored state of a service under ``root``; a second object on the same folder goes on where the first stopped."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.changes = _OwnTable(spark, f"{root}/changes")
        self.attempts = _OwnTable(spark, f"{root}/attempts")
        self._read = None

    def prepared(self) -> DataFrame:
        """The parsed changes, listed once."""
        self._read = self._read or self.changes.read()
        return self._read

    def prepare(self, pending: DataFrame, member: DataFrame) -> None:
        """Parse the ``pending`` changes (distinct, with ``role`` of their node and ``day``) and store them by day."""
        if self.changes.is_committed(0):
            return
        parsed = parse_changes(pending, rewrite=lambda text: rewrite_for_role(text, F.col("role")))
        # Without retries a key's state follows from the earlier changes alone, so one scan finds it for all passes.
        known = last_state_before(store_parsed(parsed), KEY, ["day", *ORDER], "state", initial=member_presence(member))
        rows = known.withColumns({"stored": F.coalesce("state_before", F.lit(False)), "retries": F.col("role") == "R"}).drop(
            "state", "state_before")
        pieces = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.changes.append(rows.repartitionByRange(pieces, "day", "seq"), 0, partition_by=["day"])

    def _attempts(self, before: int | None = None, last: bool = False) -> DataFrame:
        found = self.attempts.read(schema=ATTEMPT, before=before, last=last)
        return self.spark.createDataFrame([], ATTEMPT) if found is None else found

    def run(self, run: int, day: str | None, rows: int = 0, away: list[str] = ()) -> None:
        """Pass number ``run``: the changes of ``day`` and the failures left to retry, except at nodes that are ``away``.

        ``rows`` is about how many changes the pass meets.  A pass that has already run does nothing.
        """
        if self.attempts.is_committed(run):
            return
        names = _CHANGE.fieldNames()
        earlier = self._attempts(before=run)
        left = earlier.filter(f"pass = {run - 1} AND retries AND outcome = 'error'")
        tried = left.filter(~F.col("destination").isin(list(away))) if away else left
        tried = tried.selectExpr(*names)
        if day is not None:
            tried = tried.unionAll(self.prepared().filter(F.col("day") == day).selectExpr(*names))
        keys = earlier.filter("state IS NOT NULL AND retries").groupBy(*KEY).agg(
            F.expr(f"max_by(state, struct(run, {', '.join(ORDER)})) AS state"))
        change = tried.selectExpr("*", "CASE WHEN row_ok AND stmt_op IN ('I', 'D') THEN stmt_op = 'I' END AS state")
        scanned = last_state_before(change, KEY, ORDER, "state", initial=keys, num_ranges=1 if rows <= RANGE_ROWS else None)
        done = scanned.selectExpr(*names, "state", f"{_OUTCOME} AS outcome").select(
            "*", F.when(F.col("outcome") == "error", error_message(scanned)).alias("message"),
            F.expr(f"{run}L AS run"), F.expr(f"{run}L AS pass"))
        if away:
            waits = left.filter(F.col("destination").isin(list(away))).withColumn("pass", F.lit(run).cast("bigint"))
            done = done.unionAll(waits)
        self.attempts.append(done, run)

    def settled(self, run: int) -> int:
        """How many changes pass ``run`` settled."""
        return self._attempts(before=run + 1, last=True).filter(f"run = {run} AND outcome <> 'error'").count()

    def outcomes(self) -> DataFrame:
        """Per change the outcome and pass of its last attempt, its attempts, and the pass that settled it."""
        # A failure that waited for its node stands in several passes with the number of its attempt.
        tries = self._attempts().select("origin", "seq", "destination", "row_key", "outcome", "run").distinct()
        return tries.groupBy("origin", "seq", "destination").agg(
            F.max_by("row_key", "run").alias("row_key"), F.max_by("outcome", "run").alias("outcome"),
            F.count("*").alias("attempts"), F.max(F.when(F.col("outcome") != "error", F.col("run"))).alias("settled_in"),
            F.max("run").alias("last_run"))

    def ledger(self) -> DataFrame:
        """One row per failed attempt: ``ref`` (the seq), ``origin``, ``message`` and ``pass_id``."""
        return self._attempts().filter("outcome = 'error'").select(
            F.col("seq").alias("ref"), "origin", "message", F.col("run").alias("pass_id")).distinct()

    def member_copies(self, member: DataFrame) -> DataFrame:
        """``member`` after the applied changes of all passes."""
        applied = self._attempts().filter("outcome = 'applied'").select("origin", "seq", "run", "outcome")
        return apply_changes(member, self.prepared().join(applied, ["origin", "seq"]), order=["run", *ORDER])


def _pending_at(queue: DataFrame, nodes: DataFrame, roles) -> DataFrame:
    """Distinct pending changes at active nodes with one of ``roles``, with the node's role and the day they arrived."""
    return (distinct_changes(queue.filter(is_pending())).join(small(active_codes(nodes, roles)), "destination")
            .withColumn("day", arrival_day()))


def inbound_service(spark: SparkSession, root: str, queue: DataFrame, member: DataFrame, nodes: DataFrame) -> ReplayService:
    """The inbound service, ready to run its first pass."""
    service = ReplayService(spark, root)
    service.prepare(_pending_at(queue, nodes, ("S", "C")), member)
    return service


def publish_service(spark: SparkSession, root: str, queue: DataFrame, member: DataFrame, nodes: DataFrame) -> ReplayService:
    """Run the web publisher: a pass per arrival day, then passes without arrivals until one settles nothing."""
    service = ReplayService(spark, root)
    service.prepare(_pending_at(queue, nodes, ("R",)), member)
    days = days_of(queue)
    for run, (day, rows) in enumerate(days.items(), 1):
        service.run(run, day, rows)
    run = len(days) + 1
    service.run(run, None)
    while service.settled(run):
        run += 1
        service.run(run, None)
    return service


def days_away(nodes: DataFrame, outages: DataFrame, days: Iterable[str], at: str = "07:00:00") -> DataFrame:
    """Per node and run day: whether the node is ``away`` then, and the next day, or the same, on which it is not (``ready``)."""
    calendar = nodes.select("code", F.explode(F.array(*[F.lit(d) for d in days])).alias("run_day"))
    time = F.concat_ws(" ", "run_day", F.lit(at)).cast("timestamp_ntz")
    down = outages.withColumnRenamed("code", "_code")
    hit = (F.col("code") == F.col("_code")) & (F.col("down_from") <= time) & (F.col("up_at").isNull() | (F.col("up_at") > time))
    flagged = calendar.join(small(down), hit, "left").groupBy("code", "run_day").agg(F.bool_or(F.col("_code").isNotNull()).alias("away"))
    onward = Window.partitionBy("code").orderBy("run_day").rowsBetween(0, Window.unboundedFollowing)
    return flagged.withColumn("ready", F.min(F.when(~F.col("away"), F.col("run_day"))).over(onward))


def network_service(spark: SparkSession, root: str, queue: DataFrame, member: DataFrame, nodes: DataFrame,
                    claims: DataFrame, outages: DataFrame) -> tuple[ReplayService, DataFrame]:
    """Run the whole network, one run per arrival day; returns the service and where each change got to.

    A forwarded change reaches its peer in the first run that finds the peer there, so that run is looked up
    instead of offering the change anew each day.  Hub and branch changes are tried once, in the run in
    which they arrive; web changes when the web consumer is there, again and again until they settle.
    The second result has the change id, ``destination`` and ``place``: ``held`` or ``unrouted`` if still at the source.
    """
    service = ReplayService(spark, root)
    days = days_of(queue)
    calendar = store_once(days_away(nodes, outages, days))
    routes = build_routes(claims, nodes)
    roles = small(active_codes(nodes))
    narrow = distinct_changes(queue, ["origin", "source", "destination", "created_at", "target_range", "error"])
    routed = route_changes(narrow, routes, nodes, reachable_override=True).withColumn("run_day", arrival_day())
    ready = small(calendar.select(F.col("code").alias("destination"), "run_day", "ready"))
    placed = routed.join(ready, ["destination", "run_day"], "left").join(roles, "destination", "left")
    sent = F.col("outcome") == "forwarded"
    placed = store_once(placed.withColumns({
        "place": F.when(sent & F.col("ready").isNull(), "held").otherwise(F.col("outcome")),
        "day": F.when(sent | (F.col("role") == "R"), F.col("ready")).otherwise(F.col("run_day")),
        # A forwarded change arrives without its sender's error.
        "waits": F.coalesce((F.col("target_range") == "1") & (sent | F.col("error").isNull()), F.lit(False)),
    }).select("origin", "seq", "destination", "role", "place", "day", "waits"))
    reaches = placed.filter("waits and role is not null and day is not null and place in ('forwarded', 'local')")
    arriving = queue.filter("target_range = '1'").join(reaches.select("seq", "role", "day"), "seq")
    service.prepare(distinct_changes(arriving), member)
    away = {row["run_day"]: row["codes"] for row in calendar.filter("away").join(roles, F.col("code") == F.col("destination"))
            .filter("role = 'R'").groupBy("run_day").agg(F.collect_set("code").alias("codes")).collect()}
    for run, (day, rows) in enumerate(days.items(), 1):
        service.run(run, day, rows, away.get(day, []))
    return service, placed.select("origin", "seq", "destination", "place")

