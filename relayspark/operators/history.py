"""Every version of each member copy, as ordered replay makes them.

A version needs the latest value of each column up to its change and the time of the next
change on its key.  Both are running values over the key's applied changes, so they are computed like
the replay itself: by one window per key where a key is of ordinary size.  A hot key is spread over many tasks, on balanced
ranges of (key, order), with a small summary per key and range that carries values forward and the next
change's time back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.functions.statements import assignments_map
from relayspark.operators.scan import SEGMENT, range_count, segment_rows, split_hot

KEY, ORDER, VALUES = schemas.MEMBER_KEY, schemas.REPLAY_ORDER, schemas.MEMBER_VALUE_TYPES
HISTORY_COLUMNS = [*KEY, "version", "valid_from", "valid_to", "origin", "seq", *VALUES]


def member_history(classified: DataFrame, member: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """One row per version of every member key, numbered from 1 in replay order.

    ``classified`` are the outcomes of a replay on ``member`` and should be stored, as they are read
    twice.  A stored row is its key's first version; each applied insert or update starts another,
    and the next applied change ends it.  Versions with a null ``valid_to`` are the table after the replay.
    Large keys are split over ranges; all keys are if ``num_ranges`` is given.
    """
    assigned = F.col("_assigned")
    applied = (classified.filter(F.col("outcome") == "applied")
               .withColumn("_assigned", assignments_map(F.col("columns"), F.col("literals"))))
    # A column's assignment is a struct, so that an assigned NULL differs from no assignment.
    sets = {name: F.when((F.col("stmt_op") == "I") | F.array_contains("columns", name),
                         F.struct(F.element_at(assigned, F.lit(name)).cast(typ).alias("v"))) for name, typ in VALUES.items()}
    as_sets = lambda rows: rows.select(
        *KEY, *ORDER, (F.col("stmt_op") != "D").alias("_lives"), F.concat_ws(" ", "tran_date", "tran_time").alias("_at"),
        *[c.alias(name) for name, c in sets.items()])
    base = member.dropDuplicates(KEY)
    if num_ranges:
        return _by_range(as_sets(applied), base, num_ranges)
    rest, hot = split_hot(applied, KEY)
    if hot is None:
        return _by_key(as_sets(rest), base)
    large = hot.select(*KEY).distinct()
    return _by_key(as_sets(rest), base.join(large, KEY, "left_anti")).unionByName(
        _by_range(as_sets(hot), base.join(large, KEY, "left_semi"), range_count(hot.sparkSession)))


def _by_key(changes: DataFrame, base: DataFrame) -> DataFrame:
    """The versions by one window per key, in which the stored row stands in front of the changes."""
    held = base.select(*KEY, F.lit(True).alias("_lives"), F.lit(False).alias("_changed"),
                       *[F.struct(F.col(name).alias("v")).alias(name) for name in VALUES])
    rows = changes.withColumn("_changed", F.lit(True)).unionByName(held, allowMissingColumns=True)
    in_key = Window.partitionBy(*KEY).orderBy("_changed", *ORDER)
    so_far = in_key.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        *KEY, "_lives", F.count_if("_lives").over(so_far).alias("version"), F.col("_at").alias("valid_from"),
        F.lead("_at").over(in_key).alias("valid_to"), "origin", "seq",
        *[F.last(name, ignorenulls=True).over(so_far)["v"].alias(name) for name in VALUES]).filter("_lives").select(HISTORY_COLUMNS)


def _by_range(rows: DataFrame, base: DataFrame, num_ranges: int) -> DataFrame:
    """The versions on balanced ranges of the (key, order) line."""
    changes = segment_rows(rows, KEY, ORDER, num_ranges)
    at = F.struct(*ORDER)
    ranges = changes.groupBy(*KEY, SEGMENT).agg(
        F.count_if("_lives").alias("_made"), F.min_by("_at", at).alias("_first"),
        *[F.max(F.when(F.col(name).isNotNull(), F.struct(*ORDER, F.col(name).alias("_set"))))["_set"].alias(name)
          for name in VALUES])
    by_range = Window.partitionBy(*KEY).orderBy(SEGMENT)
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    held = base.select(*KEY, F.lit(1).alias("_held"), *[F.struct(F.col(name).alias("v")).alias(f"_held_{name}") for name in VALUES])
    carried = ranges.select(
        *KEY, SEGMENT, F.coalesce(F.sum("_made").over(before), F.lit(0)).alias("_made"),
        F.lead("_first").over(by_range).alias("_later"),
        *[F.last(name, ignorenulls=True).over(before).alias(f"_set_{name}") for name in VALUES],
    ).join(held, KEY, "left").select(
        *KEY, SEGMENT, (F.col("_made") + F.coalesce("_held", F.lit(0))).alias("_made"), "_later",
        *[F.coalesce(f"_set_{name}", f"_held_{name}").alias(f"_set_{name}") for name in VALUES])

    in_range = Window.partitionBy(*KEY, SEGMENT).orderBy(*ORDER)
    so_far = in_range.rowsBetween(Window.unboundedPreceding, 0)
    made = changes.join(carried, [*KEY, SEGMENT]).select(
        *KEY, "_lives", (F.count_if("_lives").over(so_far) + F.col("_made")).alias("version"), F.col("_at").alias("valid_from"),
        F.coalesce(F.lead("_at").over(in_range), "_later").alias("valid_to"), "origin", "seq",
        *[F.coalesce(F.last(name, ignorenulls=True).over(so_far), f"_set_{name}")["v"].alias(name) for name in VALUES])
    firsts = ranges.groupBy(*KEY).agg(F.min_by("_first", SEGMENT).alias("valid_to"))
    stored = base.join(firsts, KEY, "left").withColumns({
        "version": F.lit(1).cast("bigint"), "valid_from": F.lit(None).cast("string"),
        "origin": F.lit(None).cast("string"), "seq": F.lit(None).cast("bigint")})
    return stored.select(HISTORY_COLUMNS).unionByName(made.filter("_lives").select(HISTORY_COLUMNS))
