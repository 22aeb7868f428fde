"""The change queue: read, fill the change id, drop redelivered copies, validate.

Every queued row is identified by ``(origin, seq)``: ``seq`` is the local row
id and ``origin`` the node whose queue first held the change.  Older rows lack
an origin; for them the producing node (``source``) is the origin.  A change
redelivered by an interrupted forward shows up as an identical row with the
same ``seq``; those copies count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.sources.tables import read_table


def with_origin(queue: DataFrame) -> DataFrame:
    """Take the producing node as origin where the queue row has none."""
    return queue.withColumn("origin", F.coalesce(F.col("origin"), F.col("source")))


def distinct_changes(queue: DataFrame, columns=None) -> DataFrame:
    """One row per change: origin filled, redelivered copies dropped.

    Copies are identical rows, so one shuffle on ``seq`` over only the
    columns the caller needs is enough; the wide statement text is not moved
    unless asked for.
    """
    df = with_origin(queue)
    if columns is not None:
        keep = list(dict.fromkeys(["seq", *columns]))
        df = df.select(*keep)
    return df.dropDuplicates(["seq"])


# Reasons a queue row fails read validation, in the order they are checked.
QUARANTINE_REASONS = ["bad_date", "bad_time", "no_destination", "no_row_key"]


def valid_date_text(c: Column) -> Column:
    """True when ``c`` is a real calendar date written exactly yyyy-MM-dd."""
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2}$")
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))
    return F.coalesce(shaped & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == c), F.lit(False))


def valid_time_text(c: Column) -> Column:
    """True when ``c`` is HH:mm:ss from 00:00:00 to 23:59:59."""
    return F.coalesce(c.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"), F.lit(False))


def quarantine_reason(df: DataFrame) -> Column:
    """The first failing read check of a queue row, or null when it is valid."""
    empty = lambda c: F.col(c).isNull() | (F.col(c) == "")
    return (
        F.when(~valid_date_text(F.col("tran_date")), "bad_date")
        .when(~valid_time_text(F.col("tran_time")), "bad_time")
        .when(empty("destination"), "no_destination")
        .when(empty("row_key"), "no_row_key")
    )


def classify_queue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes with their quarantine reason (null when valid)."""
    queue = read_table(spark, root, "change_queue")
    return distinct_changes(queue).withColumn("reason", quarantine_reason(queue))


def read_change_queue(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Read the queue with its declared schema and keep only valid changes.

    Rows that fail validation are written to ``quarantine_path`` (when given)
    with their reason, so nothing is silently lost.
    """
    checked = classify_queue_rows(spark, root)
    if quarantine_path is not None:
        (checked.filter(F.col("reason").isNotNull())
         .write.mode("append").parquet(quarantine_path))
    return checked.filter(F.col("reason").isNull()).select(*schemas.QUEUE_COLUMNS)
