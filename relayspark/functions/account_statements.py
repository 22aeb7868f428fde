"""Read statements on members and payments, with running values and whole slips.

Besides the forms of :mod:`relayspark.functions.statements`, a statement may change a number by an
amount (``balance = balance - 12.50``) and may address a payment by its slip and line, or every line of a
slip at once::

    UPDATE d.payment SET amount = amount - 1.50 WHERE slip_no = 7
    DELETE FROM d.payment WHERE line = 2 AND slip_no = 7

Each statement is turned into what it does to each column, so that the replay needs no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.functions.statements import (
    BEFORE_KEYWORD,
    INSERT_FORM,
    LIST_SEP,
    LITERAL,
    NUMBER,
    TARGET,
    literal_kind,
    literal_text,
)
from relayspark.functions.templates import with_rendered

# Columns that a statement may change by a number, with the type of their exact totals.
RUNNING = {"balance": "decimal(38,2)", "points": "decimal(38,0)", "amount": "decimal(38,2)"}
TABLES = {"member": (["id"], schemas.MEMBER_VALUE_TYPES), "payment": (["slip_no", "line"], schemas.PAYMENT_VALUE_TYPES)}
VALUE_TYPES = {**schemas.MEMBER_VALUE_TYPES, **schemas.PAYMENT_VALUE_TYPES}

_STEP = "|".join(rf"{c}\s*+=\s*+{c}\s*+[+-]\s*+{NUMBER}" for c in RUNNING)
_ASSIGN = rf"(?:{_STEP}|\w+\s*=\s*{LITERAL})"
_KEY = rf"(?:id|slip_no|line)\s*=\s*{LITERAL}"
_WHERE = rf"WHERE\s+({_KEY}(?:{BEFORE_KEYWORD}AND\s+{_KEY})?)\s*$"
_UPDATE = rf"(?i)^\s*UPDATE{TARGET}\s+SET\s+({_ASSIGN}(?:{LIST_SEP}{_ASSIGN})*+){BEFORE_KEYWORD}{_WHERE}"
_DELETE = rf"(?i)^\s*DELETE\s+FROM{TARGET}\s+{_WHERE}"
_PAIRS = rf"(?i)\b(\w++)\s*+=\s*+([a-z]\w*+\s*+[+-]\s*+{NUMBER}|{LITERAL})"
_STEP_PARTS = rf"^\w++\s*+([+-])\s*+({NUMBER})$"


def _once(df: DataFrame, columns: dict[str, Column], keep) -> DataFrame:
    """``keep`` and ``columns``, each computed once per row however many expressions read it later.

    The values pass through a generator, which the optimizer does not copy into their consumers.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _listed(names: str, values: str, name: str) -> Column:
    """The literal that stands beside ``name``, or null when it is not listed."""
    at = F.array_position(F.col(names), F.lit(name)).cast("int")
    return F.try_element_at(F.col(values), F.when(at > 0, at))


def _number(text: Column, column: str) -> Column:
    """``text`` as a number that fits ``column``, else null."""
    whole = text.rlike(r"^-?\d+$") if VALUE_TYPES[column] == "bigint" else F.lit(True)
    return F.when(whole, text.try_cast(VALUE_TYPES[column])).cast(RUNNING[column])


def parse_account_changes(changes: DataFrame, rewrite) -> DataFrame:
    """What each change does, one row per row of ``changes``, without its statement text.

    ``rewrite`` turns the rendered text into the text that the node's database receives. Columns added:
    ``table``; ``stmt_op``; ``owner`` (the member's id or the slip) and ``line`` (empty for members, null for a
    whole slip), both null for a comparison with NULL, which matches nothing; ``valid`` (the form is known) and
    ``row_ok`` (all values fit as well); for each value column ``set_<name>``, a struct of the assigned value
    or null, and for each running column ``add_<name>``, the number added.
    """
    base = [c for c in changes.columns if c != "statement"]
    df = with_rendered(changes, valid="_rendered", rendered="_text")
    df = _once(df, {"_text": rewrite(F.col("_text"))}, [*base, "_rendered"])
    text, op = F.col("_text"), F.col("stmt_op")
    df = _once(df, {"stmt_op": F.when(text.rlike(INSERT_FORM), "I").when(text.rlike(_UPDATE), "U").when(text.rlike(_DELETE), "D")},
               [*base, "_rendered", "_text"])
    found = lambda insert, update, delete: (
        F.when(op == "I", F.regexp_extract(text, INSERT_FORM, insert)).when(op == "U", F.regexp_extract(text, _UPDATE, update))
        .when(op == "D", F.regexp_extract(text, _DELETE, delete)))
    # The names and values of an insert, or the assignments and the condition of an update; a delete has the latter only.
    df = _once(df, {"table": F.lower(found(2, 2, 2)), "_first": found(3, 3, 3), "_second": found(4, 4, 3)}, [*base, "_rendered", "stmt_op"])

    first, second = F.col("_first"), F.col("_second")
    none = F.array().cast("array<string>")
    pairs = lambda c, group: F.regexp_extract_all(c, F.lit(_PAIRS), group)
    df = _once(df, {
        "_names": F.when(op == "I", F.split(F.lower(first), LIST_SEP)).when(op == "U", pairs(F.lower(first), 1)).otherwise(none),
        "_values": F.when(op == "I", F.regexp_extract_all(second, F.lit(rf"(?i)({LITERAL})"), 1)).when(op == "U", pairs(first, 2)).otherwise(none),
        "_keys": F.when(op == "I", none).otherwise(pairs(F.lower(second), 1)),
        "_key_values": F.when(op == "I", none).otherwise(pairs(second, 2)),
    }, [*base, "_rendered", "stmt_op", "table"])
    return _effects(df, base)


def _effects(df: DataFrame, base: list[str]) -> DataFrame:
    """Typed keys and column effects of the listed names and literals."""
    op, table, names, keys = F.col("stmt_op"), F.col("table"), F.col("_names"), F.col("_keys")
    key_names = [k for listed, _ in TABLES.values() for k in listed]
    distinct = lambda c: F.size(F.array_distinct(c)) == F.size(c)
    known = F.lit(False)
    for name, (listed, values) in TABLES.items():
        # A statement on members may set the id it names; a payment keeps its key.
        settable = F.when(F.lit(name == "member") | (op == "I"), F.array(*map(F.lit, [*listed, *values]))).otherwise(F.array(*map(F.lit, values)))
        known = known | ((table == name) & (F.size(F.array_except(names, settable)) == 0))
    df = _once(df, {
        "_listed": distinct(names) & distinct(keys) & (F.size(names) == F.size("_values")), "_known": known, "_keys": keys,
        **{f"_key_{k}": F.when(op == "I", _listed("_names", "_values", k)).otherwise(_listed("_keys", "_key_values", k)) for k in key_names},
        **{f"_lit_{c}": _listed("_names", "_values", c) for c in VALUE_TYPES},
    }, [*base, "_rendered", "stmt_op", "table"])
    # A step such as "balance - 12.50" splits into its sign and number; other numbers have no sign here.
    literals = {c: F.col(f"_lit_{c}") for c in VALUE_TYPES}
    sign = {c: F.regexp_extract(literals[c], _STEP_PARTS, 1) for c in RUNNING}
    df = _once(df, {
        **{f"_sign_{c}": sign[c] for c in RUNNING},
        **{f"_num_{c}": _number(F.when(sign[c] == "", literals[c]).otherwise(F.regexp_extract(literals[c], _STEP_PARTS, 2)), c) for c in RUNNING},
    }, [c for c in df.columns])

    fits, effects = F.lit(True), {}
    for name, literal in literals.items():
        value, assigned = literal_text(literal), literal.isNotNull()
        if name in RUNNING:
            value, step = F.col(f"_num_{name}"), F.col(f"_sign_{name}")
            fits = fits & (literal.isNull() | (F.upper(literal) == "NULL") | value.isNotNull())
            effects[f"add_{name}"] = F.when(step == "-", -value).when(step == "+", value)
            assigned = assigned & (step == "")
        effects[f"set_{name}"] = F.when((op == "I") | assigned, F.struct(value.alias("v")))
    written = lambda name: F.coalesce(literal_kind(F.col(f"_key_{name}")) != "null", F.lit(False))
    has = lambda name: F.array_contains(keys, name)
    keyed = (F.when((table == "member") & (op == "I"), written("id"))
             .when(table == "member", has("id") & (F.size(keys) == 1))
             .when((table == "payment") & (op == "I"), written("slip_no") & written("line"))
             .when(table == "payment", has("slip_no") & ~has("id")))
    valid = F.coalesce(F.col("_rendered") & F.col("_listed") & keyed, F.lit(False))
    line = literal_text(F.col("_key_line"))
    nowhere = has("line") & line.isNull()
    return _once(df, {
        "valid": valid, "row_ok": F.coalesce(valid & F.col("_known") & fits & F.col("db_name").isNotNull(), F.lit(False)),
        "owner": F.when(table == "member", literal_text(F.col("_key_id"))).when(~nowhere, literal_text(F.col("_key_slip_no"))),
        "line": F.when(table == "member", "").otherwise(line), **effects,
    }, [*base, "table", "stmt_op"])
