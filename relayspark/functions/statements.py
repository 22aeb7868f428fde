"""Read single-row INSERT, UPDATE and DELETE statements into structured changes.

Accepted forms, with keywords and names in any case and any white space
between and around tokens (``d`` may be empty)::

    INSERT INTO d.t (id, c1, ...) VALUES (v0, v1, ...)
    UPDATE d.t SET c1 = v1, ... WHERE id = v
    DELETE FROM d.t WHERE id = v

A literal is a number (optional minus, digits, optional point and digits),
``NULL``, or text in apostrophes where two apostrophes stand for one, so
commas, equals signs and ``WHERE`` inside text stay text.  ``WHERE id = NULL``
matches nothing, and an inserted id can't be ``NULL``.  Anything else --
expressions, ``IN`` lists, procedure calls -- is not a single-row change and
is reported as invalid rather than guessed at.

The parse is a handful of anchored regular expressions evaluated by Spark
itself; possessive quantifiers keep multi-kilobyte texts linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r"'(?:[^']++|'')*+'"
NUMBER = r"-?\d++(?:\.\d++)?"
LITERAL = rf"(?:{NUMBER}|NULL\b|{_QUOTED})"
_NAME = r"\w+"
TARGET = rf"(?:\s+({_NAME})|\s*)\s*\.\s*({_NAME})"
LIST_SEP = r"\s*,\s*"
_ASSIGN = rf"{_NAME}\s*=\s*{LITERAL}"
# WHERE must be set apart from the preceding token unless that token is quoted text.
BEFORE_KEYWORD = r"(?:\s+|(?<='))"

INSERT_FORM = (
    rf"(?i)^\s*INSERT\s+INTO{TARGET}\s*\(\s*({_NAME}(?:{LIST_SEP}{_NAME})*+)\s*\)"
    rf"\s*VALUES\s*\(\s*({LITERAL}(?:{LIST_SEP}{LITERAL})*+)\s*\)\s*$"
)
UPDATE_FORM = (
    rf"(?i)^\s*UPDATE{TARGET}\s+SET\s+({_ASSIGN}(?:{LIST_SEP}{_ASSIGN})*+)"
    rf"{BEFORE_KEYWORD}WHERE\s+id\s*=\s*({LITERAL})\s*$"
)
DELETE_FORM = (
    rf"(?i)^\s*DELETE\s+FROM{TARGET}\s+WHERE\s+id\s*=\s*({LITERAL})\s*$"
)

_LITERAL_SCAN = rf"(?i)({LITERAL})"
_ASSIGN_SCAN = rf"(?i)\b(\w++)\s*+=\s*+({LITERAL})"


def literal_text(lit: Column) -> Column:
    """The value a literal stands for: unquoted text, the number as written, or null."""
    quoted = lit.startswith("'")
    inner = F.substring(lit, F.lit(2), F.length(lit) - 2)
    return (
        F.when(quoted, F.replace(inner, F.lit("''"), F.lit("'")))
        .when(F.upper(lit) == "NULL", F.lit(None).cast("string"))
        .otherwise(lit)
    )


def literal_kind(lit: Column) -> Column:
    """``text``, ``null`` or ``number``."""
    return (
        F.when(lit.startswith("'"), F.lit("text"))
        .when(F.upper(lit) == "NULL", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def parse_statement_columns(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Add the parse of statement column ``text`` to ``df`` as plain columns.

    Columns added (each name prefixed with ``prefix``): ``valid``; ``table``
    (lower case); ``op`` (``I``/``U``/``D``); ``key_literal`` (raw id
    literal); ``columns`` (lower-cased names, id left out) and ``literals``
    (their raw literals, aligned with ``columns``).  The statement form is
    found once and every regular expression runs once per row: each step is
    its own projection, so no expression is copied into its consumers.
    """
    t = F.col(text)
    df = df.withColumn("_head", F.upper(F.regexp_extract(t, r"^\s*+(\w{6})", 1)))
    head = F.col("_head")
    # One match per statement takes it apart. A text that does not match stays as it is, and begins with its keyword.
    df = df.withColumn("_parts", F.when(head == "INSERT", F.regexp_replace(t, INSERT_FORM, "|I|$2|$3|$4"))
                       .when(head == "UPDATE", F.regexp_replace(t, UPDATE_FORM, "|U|$2||id=$4,$3"))
                       .when(head == "DELETE", F.regexp_replace(t, DELETE_FORM, "|D|$2||$3")))
    # Only the last part can hold a bar of its own.
    df = df.withColumn("_parts", F.when(F.col("_parts").startswith("|"), F.split("_parts", r"\|", 5)))
    part = lambda i: F.get("_parts", F.lit(i))
    df = df.withColumns({"_kind": part(1), "_table": F.lower(part(2)), "_list1": part(3), "_list2": part(4)})
    k, l1, l2 = F.col("_kind"), F.col("_list1"), F.col("_list2")
    # Column names are ASCII words, so lower-casing the whole list keeps the
    # scan's matches aligned with the values scanned from the original text.
    df = df.withColumns({
        "_names": F.when(k == "I", F.split(F.lower(l1), LIST_SEP))
        .when(k == "U", F.regexp_extract_all(F.lower(l2), F.lit(_ASSIGN_SCAN), 1))
        .when(k == "D", F.array().cast("array<string>")),
        "_values": F.when(k == "I", F.regexp_extract_all(l2, F.lit(_LITERAL_SCAN), 1))
        .when(k == "U", F.regexp_extract_all(l2, F.lit(_ASSIGN_SCAN), 2))
        .when(k == "D", F.array(l2)),
    })
    # An update's first pair and a delete's only value are the condition.
    rest = lambda c: F.slice(c, F.lit(2), F.greatest(F.size(c) - 1, F.lit(0)))
    df = df.withColumns({
        "_where": F.when(k != "I", F.get("_values", F.lit(0))),
        "_names": F.when(k == "U", rest(F.col("_names"))).otherwise(F.col("_names")),
        "_values": F.when(k != "I", rest(F.col("_values"))).otherwise(F.col("_values")),
    })
    names, values = F.col("_names"), F.col("_values")
    # An insert names its key among the columns, and an update may set it: take it out of both lists.
    id_at = F.array_position(names, F.lit("id")).cast("int")
    df = df.withColumns({
        "_id_at": id_at,
        "_ids": F.size(names) - F.size(F.array_remove(names, F.lit("id"))),
        "_unique": F.size(F.array_distinct(names)) == F.size(names),
    })
    at = F.col("_id_at")
    without_id = F.concat(F.slice(values, F.lit(1), at - 1), F.slice(values, at + 1, F.greatest(F.size(values) - at, F.lit(0))))
    df = df.withColumns({
        "_cols": F.array_remove(names, F.lit("id")),
        "_lits": F.when(at > 0, without_id).otherwise(values),
        "_key": F.when(k == "I", F.try_element_at(values, F.when(at > 0, at))).otherwise(F.col("_where")),
        "_shape": F.when(
            k == "I", (F.size(names) == F.size(values)) & (F.col("_ids") == 1),
        ).otherwise(k.isNotNull()),
    })
    cols = F.col("_cols")
    valid = F.coalesce(
        F.col("_shape")
        & F.col("_unique")
        & ((k != "I") | (literal_kind(F.col("_key")) != "null")),
        F.lit(False),
    )
    # Emit the results through a generator: later filters on them stay above
    # it instead of being pushed down and re-inlining the whole parse.
    result = F.struct(
        valid.alias(prefix + "valid"),
        F.when(valid, F.col("_table")).alias(prefix + "table"),
        F.when(valid, k).alias(prefix + "op"),
        F.when(valid, F.col("_key")).alias(prefix + "key_literal"),
        F.when(valid, cols).alias(prefix + "columns"),
        F.when(valid, F.col("_lits")).alias(prefix + "literals"),
    )
    df = df.select("*", F.inline(F.array(result)))
    return df.drop("_head", "_parts", "_where", "_kind", "_table", "_list1", "_list2", "_names", "_values", "_id_at", "_ids", "_unique", "_cols", "_lits",
                   "_key", "_shape")


def assignments_map(columns: Column, literals: Column) -> Column:
    """``map<column, value text>``; an assigned NULL is a null value."""
    return F.map_from_arrays(columns, F.transform(literals, literal_text))
