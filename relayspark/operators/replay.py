"""Replay queued member changes as an ordered, set-based computation.

A node applies its queue one statement at a time; a failure never stops the
statements after it.  The outcome of a change depends only on whether its
key exists just before it, and existence is decided by the last earlier
insert or delete on the key that passed the row checks (an insert leaves the
key present even when it failed because the key existed; a delete leaves it
absent), or else by the member table.  So the whole replay is:

* parse every statement and run the row checks (column expressions);
* for each change, find the last earlier insert/delete state on its key --
  an ordered scan, done with :func:`relayspark.operators.scan.last_state_before`
  so a hot key is split across tasks;
* label ``applied``, ``not_found`` or ``error``;
* fold the applied changes per key with partial aggregates (last value per
  column, last operation) and merge them into the member table.

No step iterates, collects or runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.functions.statements import (
    assignments_map,
    literal_kind,
    literal_text,
    parse_statement_columns,
)
from relayspark.functions.templates import materialize, with_rendered
from relayspark.operators.scan import last_state_before
from relayspark.sources.storage import store_once

KEY = schemas.MEMBER_KEY
ORDER = schemas.REPLAY_ORDER
TARGET_TABLE = "member"

NUMERIC_COLUMNS = {"balance": "decimal(12,2)", "points": "bigint"}


def _literal_of(name: str) -> Column:
    """The literal assigned to column ``name`` (null when not assigned)."""
    at = F.array_position(F.col("columns"), F.lit(name)).cast("int")
    return F.try_element_at(F.col("literals"), F.when(at > 0, at))


def _assignments_fit() -> Column:
    """Row check of all assignments: known columns, and literals their types can hold.

    Written with array functions rather than a lambda per element so the
    check stays inside generated code.
    """
    balance, points = _literal_of("balance"), _literal_of("points")
    balance_ok = balance.isNull() | (literal_kind(balance) == "null") | (
        (literal_kind(balance) == "number") & balance.try_cast("decimal(12,2)").isNotNull())
    points_ok = points.isNull() | (literal_kind(points) == "null") | (
        (literal_kind(points) == "number") & points.rlike(r"^-?\d+$") & points.try_cast("bigint").isNotNull())
    known = F.size(F.array_except(F.col("columns"), F.array(*[F.lit(c) for c in schemas.MEMBER_VALUE_COLUMNS]))) == 0
    return known & balance_ok & points_ok


def parse_changes(changes: DataFrame, rewrite=None) -> DataFrame:
    """Render and parse each change's statement and run the row checks.

    ``rewrite`` optionally transforms the rendered text before parsing (the
    quote collapse of branch databases, the backslash strip of the web
    database).  Adds ``valid`` (the statement parsed), ``table``, ``stmt_op``,
    ``stmt_key``, ``columns``, ``literals`` and ``row_ok`` (all row checks
    passed), and replaces ``row_key`` by the statement's id where it has one.
    """
    df = with_rendered(changes, valid="_rvalid", rendered="_text")
    if rewrite is not None:
        df = materialize(df.withColumn("_text", rewrite(F.col("_text"))), "_text")
    df = parse_statement_columns(df, "_text", prefix="_p_")
    df = df.select(
        *[c for c in changes.columns],
        (F.col("_rvalid") & F.col("_p_valid")).alias("valid"),
        F.col("_p_table").alias("table"),
        # N: the statement names no key (id = NULL), so it touches no row whatever the queue's key says.
        F.when((F.col("_p_op") != "I") & literal_text(F.col("_p_key_literal")).isNull(), "N").otherwise(F.col("_p_op")).alias("stmt_op"),
        literal_text(F.col("_p_key_literal")).alias("stmt_key"),
        F.col("_p_columns").alias("columns"),
        F.col("_p_literals").alias("literals"),
    )
    row_ok = (
        F.col("valid")
        & (F.col("table") == TARGET_TABLE)
        & F.col("db_name").isNotNull()
        & F.coalesce(_assignments_fit(), F.lit(False))
    )
    return df.withColumn("row_ok", F.coalesce(row_ok, F.lit(False))).withColumn(
        "row_key", F.coalesce(F.col("stmt_key"), F.col("row_key"))
    )


def member_presence(member: DataFrame) -> DataFrame:
    """One row per member key with ``state`` true (the key exists)."""
    return member.groupBy(*KEY).agg(F.lit(True).alias("state"))


# Columns that no reader of the outcomes needs; the statement's key is part of ``row_key``.
_UNUSED = ("statement", "op", "target_range", "trigger_name", "error", "stmt_key")


def store_parsed(parsed: DataFrame) -> DataFrame:
    """The parsed changes written once, with the ``state`` each leaves its key in.

    Replays read them several times and would otherwise run every regular expression again.
    """
    return store_once(parsed.drop(*_UNUSED).withColumn(
        "state",
        F.when(F.col("row_ok"), F.when(F.col("stmt_op") == "I", F.lit(True))
               .when(F.col("stmt_op") == "D", F.lit(False))),
    ))


def classify_parsed(parsed: DataFrame, member: DataFrame, num_ranges=None, order=None) -> DataFrame:
    """Label each parsed change ``applied``, ``not_found`` or ``error``.

    Redelivered copies (same ``seq``) count once.  Rows that fail the row
    checks are errors; they ride through the ordered scan without a state.
    Keeps the parse columns so :func:`apply_changes` can fold the applied ones.
    ``parsed`` may come from :func:`store_parsed`, so that several replays share one parse.  ``order`` replaces the
    replay order (for example to replay arrival batches one after another).
    """
    order = list(order) if order is not None else ORDER
    with_state = parsed if "state" in parsed.columns else store_parsed(parsed)
    scanned = last_state_before(
        with_state, KEY, order, "state", initial=member_presence(member), num_ranges=num_ranges, ident="seq"
    )
    exists = F.coalesce(F.col("state_before"), F.lit(False))
    outcome = (
        F.when(~F.col("row_ok"), F.lit("error"))
        .when(F.col("stmt_op") == "I", F.when(exists, "error").otherwise("applied"))
        .when(F.col("stmt_op") == "N", "not_found")
        .otherwise(F.when(exists, "applied").otherwise("not_found"))
    )
    return scanned.withColumn("outcome", outcome).drop("state", "state_before", "_seg")


def error_message(classified: DataFrame) -> Column:
    """Why a change failed, for parking and the error ledger."""
    return (
        F.when(~F.col("valid"), F.lit("unsupported or malformed statement"))
        .when(F.col("table") != TARGET_TABLE, F.concat(F.lit("unknown table "), F.col("table")))
        .when(F.col("db_name").isNull(), F.lit("no database name"))
        .when(~F.col("row_ok"), F.lit("unknown column or value out of range"))
        .when(F.col("stmt_op") == "I", F.lit("duplicate key on insert"))
        .otherwise(F.lit("statement failed"))
    )


def applied_timestamp() -> Column:
    ts = F.concat_ws(" ", F.col("tran_date"), F.col("tran_time")).try_cast("timestamp_ntz")
    return F.coalesce(ts, F.col("created_at").try_cast("timestamp_ntz"))


def fold_applied(classified: DataFrame, order=None) -> DataFrame:
    """Per key, the last applied operation and the last applied value of each column.

    Values are wrapped in a struct ordered by replay order, so an assigned
    NULL is kept apart from "not assigned".  ``max`` is a partial aggregate:
    a hot key is combined map-side before the shuffle.
    """
    applied = classified.filter(F.col("outcome") == "applied").withColumn(
        "_assign", assignments_map(F.col("columns"), F.col("literals"))
    )
    order_fields = [F.col(o) for o in (order or ORDER)]
    aggs = [F.max(F.struct(*order_fields, F.col("stmt_op").alias("v")))["v"].alias("_last_op"),
            F.max(F.struct(*order_fields, applied_timestamp().alias("v")))["v"].alias("_last_ts")]
    for name, typ in schemas.MEMBER_VALUE_TYPES.items():
        assigns = (F.col("stmt_op") == "I") | F.array_contains(F.col("columns"), name)
        value = F.element_at(F.col("_assign"), F.lit(name)).cast(typ)
        aggs.append(F.max(F.when(assigns, F.struct(*order_fields, value.alias("v"))))
                    .alias(f"_set_{name}"))
    return applied.groupBy(*KEY).agg(*aggs)


def apply_changes(member: DataFrame, classified: DataFrame, order=None) -> DataFrame:
    """The member table after the applied changes, in replay order.

    Keys without an applied change keep their row; a key whose last applied
    change is a delete disappears; otherwise each column takes its last
    applied assignment or keeps the stored value.  ``updated_at`` of a
    changed key is the time of its last applied change.
    """
    folded = fold_applied(classified, order)
    base = member.dropDuplicates(KEY)
    merged = base.alias("m").join(folded.alias("f"), KEY, "full_outer")
    changed = F.col("f._last_op").isNotNull()
    cols = [F.col(k) for k in KEY]
    for name in schemas.MEMBER_VALUE_COLUMNS:
        setter = F.col(f"f._set_{name}")
        cols.append(F.when(setter.isNotNull(), setter["v"]).otherwise(F.col(f"m.{name}")).alias(name))
    cols.append(
        F.when(changed, F.coalesce(F.col("f._last_ts"), F.col("m.updated_at"), F.current_timestamp().cast("timestamp_ntz")))
        .otherwise(F.col("m.updated_at"))
        .alias("updated_at")
    )
    keep = ~changed | (F.col("f._last_op") != "D")
    return merged.filter(keep).select(*cols)
