"""When the outbound service reaches a peer: outages counted in passes, not in time.

Passes start at every full minute of the daily service window, and they are numbered
through from 1970.  An outage then is a range of pass numbers, and outages that overlap, repeat or
follow each other without a pass between them are one range.  The pass that takes a change is
found by one lookup, however many passes found the peer down before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayspark.operators.dims import small

# First and last pass of a day in minutes after midnight: 07:00 and 19:00, both included.
FIRST_MINUTE, LAST_MINUTE = 7 * 60, 19 * 60
PASSES_A_DAY = LAST_MINUTE - FIRST_MINUTE + 1
# The end of an outage that has none.
NEVER = 2**62


def first_pass(time: Column) -> Column:
    """Number of the first pass that starts at or after ``time``."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time)
    place = F.ceil((seconds - FIRST_MINUTE * 60) / 60)
    # Past the last pass of a day comes the first of the next, which has the next number.
    return (F.unix_date(time.cast("date")).cast("bigint") * PASSES_A_DAY
            + F.greatest(F.lit(0), F.least(F.lit(PASSES_A_DAY), place))).cast("bigint")


def pass_start(number: Column) -> Column:
    """The time at which pass ``number`` starts."""
    day = F.date_from_unix_date(F.floor(number / PASSES_A_DAY).cast("int")).cast("timestamp_ntz")
    return day + F.make_dt_interval(mins=(F.pmod(number, F.lit(PASSES_A_DAY)) + FIRST_MINUTE).cast("int"))


def missed_ranges(outages: DataFrame) -> DataFrame:
    """Per node the separate ranges of passes that find it down: ``code``, ``first`` and ``until`` (not included)."""
    ranges = outages.select("code", first_pass(F.col("down_from")).alias("first"),
                            F.coalesce(first_pass(F.col("up_at")), F.lit(NEVER)).alias("until")).filter("first < until")
    in_order = Window.partitionBy("code").orderBy("first", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    numbered = starts.withColumn("range", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("code", "range").agg(F.min("first").alias("first"), F.max("until").alias("until")).drop("range")


def reach_peers(changes: DataFrame, outages: DataFrame) -> DataFrame:
    """Settle when each change whose ``outcome`` is ``forwarded`` leaves, by its ``created_at``.

    Adds ``forwarded_at`` and ``missed`` (passes that found the peer down before).  A change whose
    peer never comes back is ``held``; both are null for it and for all other outcomes.
    """
    down = missed_ranges(outages).select(F.col("code").alias("_code"), "first", F.col("until").alias("_until"))
    timed = changes.withColumn("_wanted", F.when(
        F.col("outcome") == "forwarded", first_pass(F.col("created_at").try_cast("timestamp_ntz"))))
    found = timed.join(small(down), (F.col("destination") == F.col("_code")) & (F.col("_wanted") >= F.col("first"))
                       & (F.col("_wanted") < F.col("_until")), "left")
    taken = F.coalesce("_until", "_wanted")
    leaves = F.coalesce(taken < NEVER, F.lit(False))
    return found.withColumns({
        "outcome": F.when((F.col("outcome") == "forwarded") & ~leaves, "held").otherwise(F.col("outcome")),
        "forwarded_at": F.when(leaves, pass_start(taken)),
        "missed": F.when(leaves, taken - F.col("_wanted")),
    }).drop("_code", "first", "_until", "_wanted")
