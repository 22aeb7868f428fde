"""Reports over the queue and the run log.

All are aggregations with partial (map-side) combining, so a destination
holding a third of the queue costs one partial row per task, not a third
of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayspark.operators.changes import is_pending
from relayspark.operators.replay import error_message
from relayspark.sources.queue import distinct_changes


def queue_backlog(queue: DataFrame) -> DataFrame:
    """Per destination: total, pending, parked and other distinct changes."""
    changes = distinct_changes(queue, ["destination", "target_range", "error"])
    return changes.groupBy("destination").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_pending()).alias("pending"),
        F.count_if(F.col("error").isNotNull()).alias("parked"),
    ).withColumn("other", F.col("total") - F.col("pending") - F.col("parked"))


def _stamp():
    return F.concat_ws(" ", F.col("tran_date"), F.col("tran_time"))


def parked_report(queue: DataFrame) -> DataFrame:
    """Parked changes per destination and exact error text, with first and last time."""
    changes = distinct_changes(queue, ["destination", "error", "tran_date", "tran_time"])
    return (
        changes.filter(F.col("error").isNotNull())
        .groupBy("destination", "error")
        .agg(F.count(F.lit(1)).alias("count"), F.min(_stamp()).alias("first_at"),
             F.max(_stamp()).alias("last_at"))
    )


def redelivered_copies(queue: DataFrame) -> DataFrame:
    """Changes present more than once in the queue, with the number of copies."""
    return (
        queue.groupBy("seq")
        .agg(F.first("destination").alias("destination"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def outcome_backlog(outcomes: DataFrame, which=("held", "unrouted")) -> DataFrame:
    """What a pass leaves queued, per destination and outcome, with the oldest time."""
    return (
        outcomes.filter(F.col("outcome").isin(list(which)))
        .groupBy("destination", "outcome")
        .agg(F.count(F.lit(1)).alias("count"), F.min(_stamp()).alias("oldest"))
    )


def alert_digest(run_log: DataFrame) -> DataFrame:
    """One alert per node and pass: the pass's messages in time order and a failure flag.

    Exact repeated log rows count once.  A pass's lines are gathered into one
    message because the alert is one message; a pass writes a bounded
    number of lines (one per job step or skipped key), not a share of the
    data.
    """
    rows = run_log.dropDuplicates()
    return rows.groupBy("node", "pass_id").agg(
        F.min("processor").alias("processor"),
        F.min("ts").alias("started"),
        F.count(F.lit(1)).alias("lines"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("ts", "message"))), lambda r: r["message"]),
            "\n",
        ).alias("message"),
        F.bool_or(F.coalesce(F.col("failed"), F.lit(False))).alias("failed"),
    )


def replay_lines(classified: DataFrame) -> DataFrame:
    """A log line for each change that failed in an inbound or web pass (``role`` tells which)."""
    return classified.filter(F.col("outcome") == "error").select(
        F.when(F.col("role") == "R", "web_publish").otherwise("sync_in").alias("processor"),
        F.col("destination").alias("node"), F.col("seq").cast("string").alias("subject"),
        F.concat(F.lit("change failed: "), F.coalesce(error_message(classified), F.lit("unknown reason"))).alias("message"))


def held_lines(routed: DataFrame, sender: str) -> DataFrame:
    """A log line for each peer that an outbound pass of ``sender`` could not reach."""
    held = routed.filter(F.col("outcome") == "held").groupBy("destination").agg(F.count(F.lit(1)).alias("held"))
    return held.select(
        F.lit("sync_out").alias("processor"), F.lit(sender).alias("node"), F.col("destination").alias("subject"),
        F.concat(F.lit("peer unreachable, changes held: "), F.col("held").cast("string")).alias("message"))


def as_run_log(lines: DataFrame, pass_id: int) -> DataFrame:
    """Log lines as rows of the run log, all failed, at the current time."""
    return lines.select(
        "processor", "node", F.lit(pass_id).cast("bigint").alias("pass_id"),
        F.current_timestamp().cast("timestamp_ntz").alias("ts"),
        F.concat(F.lit("("), "processor", F.lit(") "), "subject", F.lit(": "), "message").alias("message"),
        F.lit(True).alias("failed"))


def replay_lag(changes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per destination, how long after its transaction time a change reached the queue.

    A change's lag is ``created_at`` minus ``tran_date tran_time`` in
    seconds; rows whose times do not parse are counted but not timed.  Late
    changes (lag of at least ``late_after_seconds``) are the ones an
    arrival-batched replay applies after newer changes.  The quantiles are
    approximate sketches, merged map-side like the counts.
    """
    tran = F.try_to_timestamp(F.concat_ws(" ", F.col("tran_date"), F.col("tran_time")),
                              F.lit("yyyy-MM-dd HH:mm:ss"))
    made = F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss"))
    lag = (F.unix_timestamp(made) - F.unix_timestamp(tran)).alias("lag")
    timed = changes.select("destination", lag)
    return timed.groupBy("destination").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count("lag").alias("timed"),
        F.count_if(F.col("lag") >= late_after_seconds).alias("late"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
        F.percentile_approx("lag", 0.5).cast("bigint").alias("p50_lag_seconds"),
        F.percentile_approx("lag", 0.95).cast("bigint").alias("p95_lag_seconds"),
    )


def hot_keys(changes: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` member keys of each destination by number of changes.

    Ties go to the smaller database name and key.  Spark drops keys below the top before
    the ranking's shuffle, so a destination with very many keys is no large task.
    """
    counts = changes.groupBy("destination", "db_name", "row_key").agg(F.count(F.lit(1)).alias("changes"))
    totals = changes.groupBy("destination").agg(F.count(F.lit(1)).alias("_total"))
    order = Window.partitionBy("destination").orderBy(
        F.col("changes").desc(), F.col("db_name").asc_nulls_first(), F.col("row_key").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "destination").select(
        "destination", F.col("rank").cast("bigint").alias("rank"), "db_name", "row_key", "changes",
        (F.col("changes") / F.col("_total")).alias("share"),
    )
