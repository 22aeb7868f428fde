"""Find secrets: fixed formats, and strings that look random to a character model.

Formats (an assigned credential, an access key, a long hexadecimal run) are
plain patterns.  Other secrets follow no format but are random, so two
first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are compared: a token is a secret when its log-likelihood
ratio per character says that the random model explains it better.  Both models
are two small tables of character pair counts over all labelled samples.  As the
samples of random strings may all be of one format, half of their model is even over
all characters; so a key of letters only is found where the known ones are hexadecimal.

All steps are built-in functions.  Each text is searched once; the found
strings, with their places, are stored and the rest works on those.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayspark.llm.common import stored, text_of

# Formats: name, pattern, group that holds the value, least length of that value.
FORMATS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# Tokens that the character models judge: 20 characters or more, as used for keys and identifiers.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
RANDOM = "random"
KINDS = [name for name, *_ in FORMATS] + [RANDOM]
# The models' alphabet; any other character is symbol 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
# Least log-likelihood ratio per character pair, in nats, of a random string.
LEAST_RATIO = 0.5
# Share of the random model that is even over all symbols, and of the ordinary one that repeats the symbol before.
EVEN, REPEATED = 0.5, 0.1


def _finds(text: Column, kind: int, pattern: str, group: int) -> Column:
    """Matches of one pattern in order, each with the length of the text between it and the one before."""
    rx = F.lit(pattern)
    parts = F.arrays_zip(F.regexp_extract_all(text, rx, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, rx, F.lit(group)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))
    found = F.transform(F.filter(parts, lambda p: p["hit"].isNotNull()), lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("turn"), F.length(p["gap"]).alias("gap"),
        F.length(p["hit"]).alias("size"), p["value"].alias("value")))
    return F.when(text.rlike(pattern), found)


def found_strings(docs: DataFrame) -> DataFrame:
    """Every match of a format or token: ``row``, ``doc_id``, ``kind`` (place in KINDS), ``start``, ``end``, ``value``.

    A row without matches appears once with nulls.  Places count code points from 0, end exclusive.
    """
    text = F.col("body")
    patterns = [(i, p, g) for i, (_, p, g, _) in enumerate(FORMATS)] + [(len(FORMATS), TOKEN, 0)]
    none = F.array().cast("array<struct<kind:int,turn:int,gap:int,size:int,value:string>>")
    found = F.concat(*[F.coalesce(_finds(text, *p), none) for p in patterns])
    rows = (docs.select("doc_id", text_of().alias("body"), F.monotonically_increasing_id().alias("row"))
            .select("row", "doc_id", F.explode_outer(found).alias("f")).select("row", "doc_id", "f.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return rows.select("row", "doc_id", "kind", (end - F.col("size")).alias("start"), end.alias("end"), "value")


def _pairs(value: Column) -> Column:
    """Numbers of the neighbouring symbols of a string; one pass, however long it is."""
    symbols = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.filter(F.zip_with(symbols, F.slice(symbols, 2, F.greatest(F.length(value), F.lit(1))),
                               lambda a, b: a * (len(ALPHABET) + 1) + b), lambda p: p.isNotNull())


def _odds(seen: dict[int, int]) -> list[float]:
    """Probabilities of each symbol after each other one; rare pairs lean on how common the symbol is."""
    n = len(ALPHABET) + 1
    after = [sum(seen.get(a * n + b, 0) for b in range(n)) for a in range(n)]
    alone = [sum(seen.get(a * n + b, 0) for a in range(n)) + 0.5 for b in range(n)]
    total, weight = sum(alone), 10.0
    return [(seen.get(a * n + b, 0) + weight * alone[b] / total) / (after[a] + weight) for a in range(n) for b in range(n)]


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random against ordinary, from labelled samples.

    ``samples`` has ``value`` and ``is_random``.  Ordinary ones count in capitals too,
    as constants are written.  The result holds one number per pair of symbols, row by
    row.  With no samples no string looks random.
    """
    forms = F.when(F.col("is_random"), F.array("value")).otherwise(F.array("value", F.upper("value")))
    counts = (samples.select("is_random", F.explode(forms).alias("value"))
              .select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("is_random", "pair").count().collect())  # two rows per pair of symbols at most
    random, ordinary = ({r["pair"]: r["count"] for r in counts if bool(r["is_random"]) is kind} for kind in (True, False))
    n = len(ALPHABET) + 1
    return [math.log((1 - EVEN) * a + EVEN / n) - math.log((1 - REPEATED) * b + REPEATED * (pair // n == pair % n))
            for pair, (a, b) in enumerate(zip(_odds(random), _odds(ordinary)))]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio per character pair of a string; positive when it looks random."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate(_pairs(value), F.lit(0.0), lambda s, p: s + F.element_at(table, p + 1))
    return F.when(F.length(value) > 1, total / (F.length(value) - 1)).otherwise(F.lit(0.0))


def scan_secrets(docs: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Spans of secrets per row of ``docs``.

    Returns ``doc_id`` and ``spans``, an array of (``start``, ``kind``, ``end``) in
    order of place and kind, where ``kind`` is a place in KINDS.

    The models learn from the whole input: values in a known format are the
    random samples, tokens without digits that are cased like names the ordinary
    ones; the models then judge every token.  A random token
    that overlaps a formatted secret adds nothing and is left out.  A null or
    empty text has no spans; an empty table gives no rows; rows that repeat a
    doc_id are judged one by one.
    """
    found = stored(found_strings(docs), "secret-strings")
    least = F.element_at(F.array(*[F.lit(n) for *_, n in FORMATS], F.lit(0)), F.col("kind") + 1)
    token = F.col("kind") == len(FORMATS)
    real = found.filter(F.col("kind").isNull() | (F.length("value") >= least))
    # In names joined by capitals at least two small letters follow each capital; random letters soon break that.
    worded = ~F.col("value").rlike("[0-9]|[a-z][A-Z]{2}|[A-Z][a-z][A-Z]")
    samples = real.filter((~token & (F.length("value") >= 16)) | (token & worded))
    ratios = train_models(samples.select("value", (~token).alias("is_random")))
    judged = real.withColumn("secret", F.when(
        token, randomness(F.col("value"), ratios) >= least_ratio).otherwise(F.col("kind").isNotNull()))
    span = F.when(F.col("secret"), F.struct("start", "kind", "end"))
    spans = judged.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("all"))
    known = F.filter("all", lambda s: s["kind"] < len(FORMATS))
    apart = F.filter("all", lambda s: (s["kind"] < len(FORMATS)) | ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    rows = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return rows.join(spans.select("row", apart.alias("spans")), "row", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
