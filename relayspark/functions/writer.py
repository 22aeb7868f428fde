"""Write changes as queue statements that the receiving node reads back unchanged.

This reverses what happens to a statement on its way: a branch collapses doubled apostrophes, the
template step fills ``{0}`` and turns doubled braces into single ones, and the parser takes two apostrophes
in a text for one.  The web database drops backslashes and nothing can stand for one there, so
texts arrive at it without them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relayspark import schemas

_NUMBERS = [name for name, typ in schemas.MEMBER_VALUE_TYPES.items() if typ != "string"]


def _quoted(text: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))


def _literal(name: Column, value: Column) -> Column:
    return F.when(value.isNull(), "NULL").when(name.isin(_NUMBERS), value).otherwise(_quoted(value))


def change_statement(op: Column, row_key: Column, assignments: Column, role: Column) -> Column:
    """The statement template for one change of a member at a node with ``role``.

    ``assignments`` maps columns to values as text, null for NULL; it must not be empty for an update.
    """
    pairs = F.map_entries(assignments)
    listed = lambda make: F.array_join(F.transform(pairs, make), ", ")
    names = listed(lambda p: p["key"])
    values = listed(lambda p: _literal(p["key"], p["value"]))
    sets = listed(lambda p: F.concat(p["key"], F.lit(" = "), _literal(p["key"], p["value"])))
    where = F.concat(F.lit(" WHERE id = "), _quoted(row_key))
    # The text after the table's name, which alone can hold braces of its own.
    rest = (F.when(op == "I", F.concat(F.lit(" (id, "), names, F.lit(") VALUES ("), _quoted(row_key), F.lit(", "), values, F.lit(")")))
            .when(op == "U", F.concat(F.lit(" SET "), sets, where)).otherwise(where))
    rest = F.replace(F.replace(rest, F.lit("{"), F.lit("{{")), F.lit("}"), F.lit("}}"))
    rest = F.when(role == "C", F.replace(rest, F.lit("'"), F.lit("''"))).otherwise(rest)
    start = F.when(op == "I", "INSERT INTO {0}.member").when(op == "U", "UPDATE {0}.member").otherwise("DELETE FROM {0}.member")
    return F.concat(start, rest)
