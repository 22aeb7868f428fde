"""Replay changes to members and payments, with running values and statements on whole slips.

A slip's lines are separate rows, but one statement can touch all of them.  Writing such a change out for every
line would multiply a busy slip's changes by its lines.  Instead, the slip's own changes are
summed once, and each line looks up what they add:

* a slip's deletions cut its history into spans; a line exists before a change if the last insert or delete of the
  line in the same span says so, or, in the first span, the stored table;
* a change to a whole slip touches a row if the count of its lines, kept like a balance, is above zero;
* a number is its last assigned value plus everything added since, and what was added since is the
  difference of two running totals.

All running values come from ordered scans; a member or slip with very many changes is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.functions.account_statements import RUNNING, TABLES, VALUE_TYPES
from relayspark.operators.replay import applied_timestamp
from relayspark.operators.scan import SEGMENT, hot_keys, last_state_before, range_count, running_totals
from relayspark.sources.storage import store_once

ORDER = schemas.REPLAY_ORDER
OWNER = ["destination", "db_name", "table", "owner"]
LINE = [*OWNER, "line"]
SPAN = [*OWNER, "_span"]


def account_rows(member: DataFrame, payments: DataFrame) -> DataFrame:
    """Both tables under one key, with every value column (null where a table lacks it)."""
    def rows(df: DataFrame, table: str, owner: str, line: Column) -> DataFrame:
        values = [(F.col(c) if c in df.columns else F.lit(None)).cast(RUNNING.get(c, typ)).alias(c) for c, typ in VALUE_TYPES.items()]
        updated = F.col("updated_at") if "updated_at" in df.columns else F.lit(None).cast("timestamp_ntz")
        return df.select(
            "destination", "db_name", F.lit(table).alias("table"), F.col(owner).alias("owner"), line.alias("line"), *values,
            updated.alias("updated_at"))
    return rows(member, "member", "row_key", F.lit("")).unionByName(rows(payments, "payment", "slip_no", F.col("line")))


def stored_accounts(member: DataFrame, payments: DataFrame) -> DataFrame:
    """:func:`account_rows` with one row per key."""
    return account_rows(member.dropDuplicates(schemas.MEMBER_KEY), payments.dropDuplicates(schemas.PAYMENT_KEY))


def replay_accounts(parsed: DataFrame, stored: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """The outcome of every change, with the running totals that :func:`accounts_after` needs.

    ``parsed`` comes from ``parse_account_changes`` and should be stored; rows with the same ``seq`` are copies and
    count once, and so do ``stored`` rows with the same key.  Members and slips of ordinary size are replayed by :func:`_replay_owners`, larger ones over ranges;
    all are if ``num_ranges`` is given and above 1.
    """
    idle = parsed.filter(~F.col("row_ok") | F.col("owner").isNull()).dropDuplicates(["seq"]).withColumn(
        "outcome", F.when(F.col("row_ok"), "not_found").otherwise("error"))
    live = parsed.filter(F.col("row_ok") & F.col("owner").isNotNull())
    if num_ranges == 1:
        return _replay_owners(live, stored).unionByName(idle, allowMissingColumns=True)
    if num_ranges:
        return _replay_ranges(live.dropDuplicates(["seq"]), stored, num_ranges).unionByName(idle, allowMissingColumns=True)
    # A slip's stored lines are replayed beside its changes, so they count as well.
    sizes = live.select(*OWNER).unionByName(stored.filter("table = 'payment'").select(*OWNER))
    hot = hot_keys(sizes, OWNER)
    if hot is None:
        return _replay_owners(live, stored).unionByName(idle, allowMissingColumns=True)
    large = live.join(hot, OWNER, "left_semi").dropDuplicates(["seq"])
    return _replay_owners(live.join(hot, OWNER, "left_anti"), stored.join(hot, OWNER, "left_anti")).unionByName(
        _replay_ranges(large, stored.join(hot, OWNER, "left_semi"), range_count(parsed.sparkSession)), allowMissingColumns=True).unionByName(
        idle, allowMissingColumns=True)


def _whole_slips(live: DataFrame) -> DataFrame:
    """The changes to payments with what a slip's own changes add to: deletions, assigned amounts, added amounts."""
    whole = F.col("line").isNull()
    return live.filter("table = 'payment'").withColumns({
        "cut": F.when(whole & (F.col("stmt_op") == "D"), 1).otherwise(0),
        "reset": F.when(whole & F.col("set_amount").isNotNull(), 1).otherwise(0),
        "shared": F.when(whole, F.col("add_amount")),
    })


def _members(live: DataFrame) -> DataFrame:
    """The changes to members, which have one span and nothing shared."""
    return live.filter("table = 'member'").withColumns({
        "_span": F.lit(0).cast("bigint"), "_last_span": F.lit(True), "_after_reset": F.lit(True), "_shared": F.lit(0).cast("decimal(38,2)")})


def _line_outcome() -> Column:
    """The outcome of a change to one row, given whether the row exists before it."""
    exists = F.coalesce("state_before", F.lit(False))
    return (F.when(F.col("stmt_op") == "I", F.when(exists, "error").otherwise("applied"))
            .otherwise(F.when(exists, "applied").otherwise("not_found")))


def _lines_created() -> Column:
    return F.when(F.col("outcome") == "applied", F.when(F.col("stmt_op") == "I", 1).when(F.col("stmt_op") == "D", -1))


def _replay_owners(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Replay with all rows of a member or slip in one task: they are moved once, and each window sorts them in place.

    The stored rows stand in front of the changes, as their order columns are null.
    """
    zero = lambda c: F.coalesce(c, F.lit(0))
    held = F.col("_held").isNotNull()

    def ordered(rows: DataFrame, table: str) -> DataFrame:
        others = [c for c in VALUE_TYPES if c not in TABLES[table][1]]
        rows = rows.drop(*[f"{effect}_{c}" for effect in ("set", "add") for c in others])
        start = stored.filter(F.col("table") == table).select(*LINE, F.lit(True).alias("_held"))
        return rows.unionByName(start, allowMissingColumns=True)

    def once(rows: DataFrame, keys: list[str]) -> DataFrame:
        copy = F.lag("seq").over(Window.partitionBy(*keys).orderBy(*ORDER)) == F.col("seq")
        return rows.withColumn("_copy", F.coalesce(copy, F.lit(False))).filter("NOT _copy").drop("_copy")

    def tried(rows: DataFrame, keys: list[str], running: list[str]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
        state = F.when(held | (F.col("stmt_op") == "I"), True).when(F.col("stmt_op") == "D", False)
        return rows.withColumn("state", state).withColumns({
            "state_before": F.last("state", ignorenulls=True).over(before),
            **{f"before_add_{name}": zero(F.sum(f"add_{name}").over(before)) for name in running},
        }).withColumn("outcome", _line_outcome())

    members = tried(once(ordered(_members(live), "member"), LINE), LINE, ["balance", "points"]).filter(~held)

    owner = Window.partitionBy(*OWNER).orderBy(*ORDER)
    before, total = owner.rowsBetween(Window.unboundedPreceding, -1), owner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    slips = once(ordered(_whole_slips(live), "payment"), OWNER).withColumns({
        **{f"before_{name}": zero(F.sum(name).over(before)) for name in ("cut", "reset", "shared")},
        **{f"total_{name}": zero(F.sum(name).over(total)) for name in ("cut", "reset")},
    }).withColumns({
        "_span": F.col("before_cut"), "_last_span": F.col("before_cut") == F.col("total_cut"),
        "_after_reset": F.col("before_reset") == F.col("total_reset"), "_shared": F.col("before_shared")})
    # Lines of the slip at each of its own changes; a stored line that comes twice counts once.
    created = F.when(held, F.when(F.col("state_before").isNull(), 1)).when(F.col("line").isNotNull(), _lines_created())
    lines = F.sum("_created").over(Window.partitionBy(*SPAN).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1))
    payments = tried(slips, [*LINE, "_span"], ["amount"]).withColumn("_created", created).withColumn("_lines", zero(lines)).withColumn(
        "outcome", F.when(F.col("line").isNotNull(), F.col("outcome")).when(F.col("_lines") > 0, "applied").otherwise("not_found")).filter(~held)
    unused = ["_held", "state", "state_before"]
    return members.drop(*unused).unionByName(payments.drop(
        *unused, "_created", "_lines", "cut", "reset", "shared", "before_cut", "total_cut", "before_reset", "total_reset", "before_shared"),
        allowMissingColumns=True)


def _replay_ranges(live: DataFrame, stored: DataFrame, num_ranges: int) -> DataFrame:
    """Replay with the rows of each member or slip spread over ``num_ranges`` ranges; ``live`` has no copies."""
    whole, stored = F.col("line").isNull(), stored.select(*LINE).distinct()
    # What a slip's own changes add up to before each change; only payments have any.
    slips = store_once(running_totals(_whole_slips(live), OWNER, ORDER, ["cut", "reset", "shared"], num_ranges=num_ranges).select(
        *live.columns, F.col("before_cut").alias("_span"), (F.col("before_cut") == F.col("total_cut")).alias("_last_span"),
        (F.col("before_reset") == F.col("total_reset")).alias("_after_reset"), F.col("before_shared").alias("_shared")))
    single = slips.filter(~whole).unionByName(_members(live)).withColumn(
        "state", F.when(F.col("stmt_op") == "I", True).when(F.col("stmt_op") == "D", False))
    first_span = F.lit(0).cast("bigint").alias("_span")
    start = stored.select(*LINE, first_span, F.lit(True).alias("state"))
    adds = [f"add_{name}" for name in RUNNING]
    known = last_state_before(single, [*LINE, "_span"], ORDER, "state", num_ranges=num_ranges, initial=start)
    single = store_once(running_totals(known, [*LINE, "_span"], ORDER, adds, num_ranges=num_ranges).withColumn(
        "outcome", _line_outcome()).drop(SEGMENT, "state", "state_before", *[f"total_{a}" for a in adds]))

    # Lines of the slip at each of its own changes.
    lines = single.filter("table = 'payment'").select(*SPAN, *ORDER, _lines_created().alias("lines"), F.lit(False).alias("_whole"))
    held = stored.filter("table = 'payment'").groupBy(*OWNER).agg(F.count(F.lit(1)).alias("lines")).withColumn("_span", first_span)
    counted = running_totals(
        lines.unionByName(slips.filter(whole).select(*SPAN, *ORDER, F.lit(0).alias("lines"), F.lit(True).alias("_whole"))),
        SPAN, ORDER, ["lines"], initial=held, num_ranges=num_ranges).filter("_whole").select("origin", "seq", "before_lines")
    touched = slips.filter(whole).join(counted, ["origin", "seq"]).withColumn(
        "outcome", F.when(F.col("before_lines") > 0, "applied").otherwise("not_found")).drop("before_lines")
    return single.unionByName(touched, allowMissingColumns=True)


def _latest(value: Column) -> Column:
    """The last non-null ``value`` in replay order, with its place."""
    return F.max(F.when(value.isNotNull(), F.struct(*ORDER, value.alias("set"))))


def accounts_after(replayed: DataFrame, stored: DataFrame) -> DataFrame:
    """Both tables after the replay, in the columns of :func:`stored_accounts`; numbers are exact.

    A line takes each value from the later of its own last assignment and its slip's. Only changes after the
    slip's last deletion count.
    """
    live = replayed.filter(F.col("row_ok") & F.col("owner").isNotNull())
    single, whole = live.filter(F.col("line").isNotNull()), live.filter(F.col("line").isNull())
    applied, recent = F.col("outcome") == "applied", F.col("_last_span")
    zero = lambda c: F.coalesce(c, F.lit(0))
    shared = lambda name: F.col("_shared") if name == "amount" else F.lit(0)
    own, slip = [], []
    for name in VALUE_TYPES:
        value = F.col(f"set_{name}")
        if name not in RUNNING:
            own.append(_latest(F.when(applied, value)).alias(f"own_{name}"))
            slip.append(_latest(F.when(recent, value)).alias(f"slip_{name}"))
            continue
        # An assigned value less all that was added before it: adding the final totals gives the final value.
        own.append(_latest(F.when(applied & value.isNotNull(), F.struct(
            (value["v"] - F.col(f"before_add_{name}") - shared(name)).alias("v")))).alias(f"own_{name}"))
        slip.append(_latest(F.when(recent & value.isNotNull(), F.struct((value["v"] - shared(name)).alias("v")))).alias(f"slip_{name}"))
        own += [zero(F.sum(f"add_{name}")).alias(f"added_{name}"),
                zero(F.sum(F.when(F.col("_after_reset"), F.col(f"add_{name}")))).alias(f"recent_{name}")]
    lives = F.struct((F.col("stmt_op") == "I").alias("v"))
    folded = single.filter(recent).groupBy(*LINE).agg(
        _latest(F.when(F.col("stmt_op") != "U", lives)).alias("_lives"),
        _latest(F.when(applied, F.struct(applied_timestamp().alias("v")))).alias("_at"), *own)
    slips = whole.groupBy(*OWNER).agg(
        F.max(F.col("stmt_op") == "D").alias("_cut"), zero(F.sum("add_amount")).alias("shared_amount"), *slip)

    merged = stored.withColumn("_stored", F.lit(True)).join(folded, LINE, "full_outer").join(slips, OWNER, "left")
    exists = F.coalesce(F.col("_lives")["set"]["v"], F.col("_stored") & ~F.coalesce("_cut", F.lit(False)), F.lit(False))
    values = []
    for name, typ in VALUE_TYPES.items():
        mine, theirs = F.col(f"own_{name}"), F.col(f"slip_{name}")
        place = lambda c: F.struct(*[c[o] for o in ORDER])
        from_slip = theirs.isNotNull() & (mine.isNull() | (place(theirs) > place(mine)))
        value = F.when(from_slip, theirs["set"]["v"]).when(mine.isNotNull(), mine["set"]["v"]).otherwise(F.col(name))
        if name in RUNNING:
            added = F.when(from_slip, F.col(f"recent_{name}")).otherwise(F.col(f"added_{name}"))
            value = value + zero(added) + (zero(F.col("shared_amount")) if name == "amount" else F.lit(0))
        values.append(value.cast(RUNNING.get(name, typ)).alias(name))
    return merged.filter(exists).select(*LINE, *values, F.coalesce(F.col("_at")["set"]["v"], "updated_at").alias("updated_at"))


def table_rows(accounts: DataFrame, table: str) -> DataFrame:
    """One of the two tables in its own columns; running values keep their wide type."""
    rows = accounts.filter(F.col("table") == table)
    if table == "member":
        return rows.select("destination", "db_name", F.col("owner").alias("row_key"), *schemas.MEMBER_VALUE_TYPES, "updated_at")
    return rows.select("destination", "db_name", F.col("owner").alias("slip_no"), "line", *schemas.PAYMENT_VALUE_TYPES)


def member_balances(member: DataFrame, payments: DataFrame) -> DataFrame:
    """Each member copy with its balance, points, and the number and sum of its payments at the same node."""
    paid = payments.groupBy("destination", "db_name", F.col("member_id").alias("row_key")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    return member.join(paid, schemas.MEMBER_KEY, "left").select(
        *schemas.MEMBER_KEY, F.col("balance").cast("decimal(38,2)"), F.col("points").cast("decimal(38,0)"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"))


def account_error() -> Column:
    """Why a change failed, for the queue row it parks."""
    return (F.when(~F.col("table").isin(list(TABLES)), F.concat(F.lit("unknown table "), F.col("table")))
            .when(~F.col("valid"), "unsupported or malformed statement")
            .when(F.col("db_name").isNull(), "no database name")
            .when(~F.col("row_ok"), "unknown column or value out of range")
            .otherwise("duplicate key on insert"))
