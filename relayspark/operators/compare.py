"""Compare member copies, and queue what brings one state to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.functions.writer import change_statement
from relayspark.operators.dims import small

KEY, VALUES = schemas.MEMBER_KEY, schemas.MEMBER_VALUE_COLUMNS


def _assigned(values: dict[str, Column]) -> Column:
    """A map of the columns whose value (a struct with one text) is not null."""
    entries = F.array(*[F.when(v.isNotNull(), F.struct(F.lit(name).alias("key"), v["text"].alias("value")))
                        for name, v in values.items()])
    return F.map_from_entries(F.array_compact(entries))


def _changed(before: str, after: str, always: Column) -> Column:
    """The values of struct ``after`` that differ from those of ``before``, or all, as a map of texts.

    Null differs from every value, and text compares exactly.
    """
    return _assigned({name: F.when(always | ~F.col(before)[name].eqNullSafe(F.col(after)[name]),
                                   F.struct(F.col(after)[name].cast("string").alias("text"))) for name in VALUES})


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per member key whose copy differs: the key, ``op`` and ``assignments``.

    ``I`` assigns all value columns, ``U`` those that differ, ``D`` none; ``updated_at`` alone is no difference.
    """
    side = lambda df, name: df.dropDuplicates(KEY).select(*KEY, F.struct(*VALUES).alias(name))
    both = side(before, "_before").join(side(after, "_after"), KEY, "full_outer")
    op = F.when(F.col("_before").isNull(), "I").when(F.col("_after").isNull(), "D").otherwise("U")
    found = both.withColumn("op", op).withColumn(
        "assignments", F.when(op == "D", F.create_map().cast("map<string,string>")).otherwise(
            _changed("_before", "_after", op == "I")))
    return found.filter((F.col("op") != "U") | (F.size("assignments") > 0)).select(*KEY, "op", "assignments")


def drifted_copies(member: DataFrame) -> DataFrame:
    """Updates that bring all copies of a member in step with the one saved last.

    A member is known by ``db_name`` and ``row_key``; among copies saved at the same time the smallest
    destination leads.  Returns the copy's key, ``source`` (where the leading copy is), ``assignments`` and the
    leading copy's ``updated_at``.
    """
    person = ["db_name", "row_key"]
    copies = member.dropDuplicates(KEY).select(*KEY, "updated_at", F.struct(*VALUES).alias("_own"))
    age = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.lit("2100-01-01").cast("timestamp_ntz"))
    leading = copies.groupBy(*person).agg(F.min_by(
        F.struct(F.col("destination").alias("source"), F.col("updated_at").alias("at"), "_own"), F.struct(age, "destination")).alias("_first"))
    found = copies.join(leading, person).filter(F.col("destination") != F.col("_first.source"))
    found = found.withColumn("_lead", F.col("_first._own")).withColumn("assignments", _changed("_own", "_lead", F.lit(False)))
    return found.filter(F.size("assignments") > 0).select(
        *KEY, F.col("_first.source").alias("source"), "assignments", F.col("_first.at").alias("updated_at"))


def as_queued(changes: DataFrame, nodes: DataFrame, trigger: str) -> DataFrame:
    """Queue rows for ``changes``: key, ``source``, ``op``, ``assignments`` and ``updated_at``, the time of the change.

    The seq is drawn from the change itself, so the same change gets the same id when it is found again.
    """
    roles = small(nodes.select(F.col("code").alias("destination"), "role"))
    time = lambda form: F.date_format("updated_at", form)
    seq = F.xxhash64("source", *KEY, "op", "updated_at", F.to_json("assignments")).bitwiseAND(F.lit(2**63 - 1))
    return changes.join(roles, "destination", "left").select(
        seq.alias("seq"), F.col("source").alias("origin"), time("yyyy-MM-dd").alias("tran_date"), time("HH:mm:ss").alias("tran_time"),
        "source", "destination", "db_name", "row_key", "op",
        change_statement(F.col("op"), F.col("row_key"), F.col("assignments"), F.col("role")).alias("statement"),
        F.lit("1").alias("target_range"), time("yyyy-MM-dd HH:mm:ss").alias("created_at"),
        F.lit(trigger).alias("trigger_name"), F.lit(None).cast("string").alias("error"))
