"""Statement templates: fill the database placeholder, fix quotes for the target.

A queued statement names its database as ``{0}``; ``{{`` and ``}}`` stand for
literal braces.  The text is read left to right as tokens, so ``{{0}}`` is the
literal ``{0}`` and not a placeholder.  Any other brace (``{1}``, ``{0,5}``, a
lone ``{``) makes the template invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Template tokens: an escaped open brace, an escaped close brace, the database
# placeholder, or a run of text without braces.
TEMPLATE_TOKEN = r"(\{\{|\}\}|\{0\}|[^{}]++)"


def render_template(statement: Column, db_name: Column, tokens: Column | None = None) -> Column:
    """Struct ``(valid, rendered)``: the statement with ``{0}`` filled.

    A null database name renders as empty text.  ``rendered`` is null when
    the template holds a brace that is not one of the three token forms.
    ``tokens`` may pass a column already holding :func:`template_tokens`.
    """
    if tokens is None:
        tokens = template_tokens(statement)
    # Every character must belong to a token; a skipped character is a stray brace.
    valid = F.coalesce(F.array_join(tokens, "") == statement, F.lit(False))
    # Each literal brace, also of the database name, stands between a pair of braces until the placeholders are filled.
    # Without a lambda per token, the render stays in generated code.
    marked = F.regexp_replace(statement, r"(\{)\{|(\})\}|\{(0)\}", "{$1$2$3}")
    db = F.regexp_replace(F.coalesce(db_name, F.lit("")), r"([{}])", "{$1}")
    rendered = F.regexp_replace(F.replace(marked, F.lit("{0}"), db), r"\{([{}])\}", "$1")
    return F.struct(valid.alias("valid"), F.when(valid, rendered).alias("rendered"))


def template_tokens(statement: Column) -> Column:
    """The statement split into template tokens, left to right."""
    return F.regexp_extract_all(statement, F.lit(TEMPLATE_TOKEN), 1)


def with_rendered(df: DataFrame, statement: str = "statement", db_name: str = "db_name",
                  valid: str = "render_valid", rendered: str = "rendered") -> DataFrame:
    """Add the render of ``statement`` as two columns, scanning the text once."""
    text = F.col(statement)
    # Most statements hold no doubled brace: the placeholder is then all there is to find.
    doubled = text.contains("{{") | text.contains("}}")
    df = df.withColumn("_tokens", F.when(doubled, template_tokens(text)))
    rest = F.replace(text, F.lit("{0}"), F.lit(""))
    plain = F.coalesce(~(rest.contains("{") | rest.contains("}")), F.lit(False))
    filled = F.replace(text, F.lit("{0}"), F.coalesce(F.col(db_name), F.lit("")))
    r = F.when(doubled, render_template(text, F.col(db_name), F.col("_tokens"))).otherwise(
        F.struct(plain.alias("valid"), F.when(plain, filled).alias("rendered")))
    # Emit the render through a generator so it is computed once per row:
    # otherwise the optimizer may inline it into every expression that reads it.
    out = df.select("*", F.inline(F.array(r.alias("_render"))))
    return out.withColumnsRenamed({"valid": valid, "rendered": rendered}).drop("_tokens")


def materialize(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` computed once per row, whatever reads it later.

    The value passes through a generator, which the optimizer does not
    inline into the expressions that consume it.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.inline(F.array(F.struct(F.col(column).alias(column)))))


def collapse_quotes(text: Column) -> Column:
    """Every pair of adjacent apostrophes, scanned left to right, becomes one."""
    return F.replace(text, F.lit("''"), F.lit("'"))


def unescape_for_role(text: Column, role: Column) -> Column:
    """Hub (role ``S``) databases take statements as rendered; others collapse ``''``."""
    return F.when(F.coalesce(role == "S", F.lit(False)), text).otherwise(collapse_quotes(text))


def strip_backslashes(text: Column) -> Column:
    """Remove every backslash, as the web database receives statements."""
    return F.replace(text, F.lit("\\"), F.lit(""))
