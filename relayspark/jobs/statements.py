"""Jobs over the queue's statements and its bookkeeping columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.operators.dims import small
from relayspark import schemas
from relayspark.functions.statements import assignments_map, literal_text, parse_statement_columns
from relayspark.functions.templates import strip_backslashes, unescape_for_role, with_rendered
from relayspark.functions.timefmt import date_text, in_service_window, time_text
from relayspark.jobs.common import WINDOW_DATES, WINDOW_TIMES, load, output_root
from relayspark.operators import changes as ch
from relayspark.operators import reports
from relayspark.operators.scan import running_position
from relayspark.sources import queue as q
from relayspark.sources.sinks import read_feed, write_feeds


def read_change_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue with its declared schema: valid changes once, origin filled.

    Malformed rows (impossible dates, bad times, empty destination or key)
    go to a quarantine table instead.
    """
    load(spark, data_dir, "change_queue")
    quarantine = output_root(spark, "quarantine")
    return q.read_change_queue(spark, data_dir, quarantine_path=quarantine)


def quarantined_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue rows that fail read validation, with the first failing check."""
    load(spark, data_dir, "change_queue")
    checked = q.classify_queue_rows(spark, data_dir)
    return checked.filter(F.col("reason").isNotNull()).select("seq", "origin", "reason")


def redelivered_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that reached the queue more than once."""
    return reports.redelivered_copies(load(spark, data_dir, "change_queue"))


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes an inbound pass picks up at active nodes."""
    queue, nodes = load(spark, data_dir, "change_queue", "sync_nodes")
    changes = q.distinct_changes(queue.filter(ch.is_pending()), ["origin", "destination", "target_range", "error"])
    dests = ch.active_codes(nodes).select("destination")
    return ch.pending_changes(changes, dests).select("origin", "seq", "destination")


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each destination's changes numbered in replay order, 1 to n."""
    queue = load(spark, data_dir, "change_queue")
    changes = q.distinct_changes(queue, ["origin", "destination", *schemas.REPLAY_ORDER])
    return running_position(changes, ["destination"], schemas.REPLAY_ORDER).select(
        "origin", "seq", "destination", "position")


def outbound_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every queued row for the hub's peers, as sent: unparked, any range."""
    queue, nodes = load(spark, data_dir, "change_queue", "sync_nodes")
    peers = ch.active_codes(nodes, ("C",)).select("destination")
    # Copies are alike, so those for other nodes go before the shuffle that removes them.
    rows = q.distinct_changes(queue.join(small(peers), "destination", "left_semi"))
    return ch.outbound_projection(rows)


def _rendered(queue: DataFrame) -> DataFrame:
    return with_rendered(q.distinct_changes(queue))


def render_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement with its database filled in, or invalid."""
    return _rendered(load(spark, data_dir, "change_queue")).select(
        "origin", "seq", F.col("render_valid").alias("valid"), "rendered")


def unescape_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered statements as each destination's database receives them."""
    queue, nodes = load(spark, data_dir, "change_queue", "sync_nodes")
    roles = small(nodes.select(F.col("code").alias("destination"), "role").dropDuplicates(["destination"]))
    r = _rendered(queue).filter("render_valid").join(roles, "destination", "left")
    return r.select("origin", "seq", "destination", unescape_for_role(F.col("rendered"), F.col("role")).alias("statement"))


def sanitize_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered statements with backslashes stripped, as the web database takes them."""
    r = _rendered(load(spark, data_dir, "change_queue")).filter("render_valid")
    return r.select("origin", "seq", strip_backslashes(F.col("rendered")).alias("statement"))


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each queued statement as table, operation, key and assigned columns."""
    r = _rendered(load(spark, data_dir, "change_queue"))
    p = parse_statement_columns(r, "rendered", prefix="p_")
    valid = F.col("render_valid") & F.col("p_valid")
    return p.select(
        "origin", "seq", valid.alias("valid"),
        F.when(valid, F.col("p_table")).alias("table"),
        F.when(valid, F.col("p_op")).alias("op"),
        F.when(valid, literal_text(F.col("p_key_literal"))).alias("row_key"),
        F.when(valid, assignments_map(F.col("p_columns"), F.col("p_literals"))).alias("assignments"),
    )


def export_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ordered feed of ready-to-run statements per destination; read it back."""
    queue = load(spark, data_dir, "change_queue")
    pending = q.distinct_changes(queue.filter(ch.is_pending()))
    r = with_rendered(pending).filter("render_valid").withColumn("statement", strip_backslashes(F.col("rendered")))
    ordered = running_position(r.select("origin", "seq", "destination", "statement", *schemas.REPLAY_ORDER[:2]),
                               ["destination"], schemas.REPLAY_ORDER)
    path = output_root(spark, "export_statements")
    write_feeds(ordered.select("destination", "position", "origin", "seq", "statement"), path)
    return read_feed(spark, path).select("destination", "position", "origin", "seq", "statement")


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: queued, pending, parked and other changes."""
    return reports.queue_backlog(load(spark, data_dir, "change_queue")).select(
        "destination", "total", "pending", "parked", "other")


def parked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parked changes per destination and error text, so stuck rows are visible."""
    return reports.parked_report(load(spark, data_dir, "change_queue"))


def _window_flag() -> F.Column:
    return in_service_window(F.col("tran_date"), F.col("tran_time"), WINDOW_DATES[0], WINDOW_DATES[1],
                             WINDOW_TIMES[0], WINDOW_TIMES[1])


def service_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each change by whether its transaction time is inside the service window."""
    queue = load(spark, data_dir, "change_queue")
    changes = q.distinct_changes(queue, ["origin", "tran_date", "tran_time"])
    return changes.select("origin", "seq", _window_flag().alias("in_window"))


def runnable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending changes per active node, split into inside and outside the service window."""
    queue, nodes = load(spark, data_dir, "change_queue", "sync_nodes")
    changes = q.distinct_changes(queue.filter(ch.is_pending()),
                                 ["origin", "destination", "target_range", "error", "tran_date", "tran_time"])
    pending = ch.pending_changes(changes, ch.active_codes(nodes).select("destination"))
    return pending.groupBy("destination").agg(
        F.count(F.lit(1)).alias("pending"), F.count_if(_window_flag()).alias("in_window")
    ).withColumn("waiting", F.col("pending") - F.col("in_window"))


def split_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sortable date and time text of each run-log timestamp."""
    log = load(spark, data_dir, "run_log")
    return log.select("processor", "pass_id", "ts", date_text(F.col("ts")).alias("log_date"),
                      time_text(F.col("ts")).alias("log_time"))


def replay_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination, how late changes reach the queue after their transaction time."""
    queue = load(spark, data_dir, "change_queue")
    changes = q.distinct_changes(queue, ["destination", "tran_date", "tran_time", "created_at"])
    return reports.replay_lag(changes).select(
        "destination", "changes", "timed", "late", "max_lag_seconds", "p50_lag_seconds", "p95_lag_seconds")


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member keys holding the most pending changes at each active node."""
    queue, nodes = load(spark, data_dir, "change_queue", "sync_nodes")
    changes = q.distinct_changes(queue.filter(ch.is_pending()),
                                 ["destination", "db_name", "row_key", "target_range", "error"])
    pending = ch.pending_changes(changes, ch.active_codes(nodes).select("destination"))
    return reports.hot_keys(pending).select("destination", "rank", "db_name", "row_key", "changes", "share")
