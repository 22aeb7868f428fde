"""Mix sources to target weights with pivotal dependent rounding.

Every source gets a share of the mix in words, so each of its documents should
appear a fractional number of times.  Whole copies are drawn so that the words
taken from a source stay at its target: two documents with fractional copies
are paired and words are moved from one to the other, in a random direction
whose odds keep both expectations, until one of them is integral.  The one left
over meets the next document.

The pairing runs as a tree.  A leaf holds a bounded number of documents of one
source, so a source with a third of all rows is many leaves; each leaf leaves at
most one fractional document, and those are paired again on the next level until
a source has one, which is rounded by its own odds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayspark.llm.common import WORD, free_names, stored, text_of

# Weights of the sources in code point order, repeated; share of all words; most copies of a document.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# Documents, or leftovers, that one node of the tree pairs.
NODE_ROWS = 1000

_UNIT = "doc_id bigint, source string, words bigint, text_hash bigint, repeats bigint, part double, whole int, node bigint"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Words to take per source: by weight, at most ``most`` times the source, the excess shared again.

    ``sizes`` has one row per source (``source``, ``source_size``).  With sources
    in rising order of ``most * size / weight``, those that reach their limit come
    first; the first source that does not, and all after it, take what is left
    by weight.  The windows see one row per source, not per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    filled = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before, onward = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
            .withColumn("reach", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything) * float(share))
            .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("turn", F.row_number().over(filled))
            .withColumn("level", F.greatest(F.lit(0.0), F.col("left") / F.sum("weight").over(onward))))
    # The level at the first source that it does not fill holds for all after it.
    open_level = F.min(F.when(F.col("level") < F.col("reach"), F.struct("turn", "level"))).over(everything)["level"]
    return rows.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap"))).alias("target"))


def _pair(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Settle all documents of one node but one; large documents meet first, so small ones absorb the rest."""
    rows = rows.sort_values(["words", "doc_id", "text_hash"], ascending=[False, True, True], ignore_index=True)
    size = (rows["words"] * rows["repeats"]).to_numpy(float)
    part, whole = rows["part"].to_numpy(float, copy=True), rows["whole"].to_numpy(copy=True)
    keys = rows["text_hash"].to_numpy("int64").view("uint64") ^ rows["doc_id"].fillna(-1).to_numpy("int64").view("uint64")
    # One draw per document from its own key: reruns and other partitionings agree.
    mixed = (keys + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    draw = ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(11)).astype(float) / 2.0**53
    held = -1
    for i in np.flatnonzero(part > 0):
        if held < 0:
            held = i
            continue
        a, b = held, i
        up = min((1 - part[a]) * size[a], part[b] * size[b])  # words that b can give to a
        down = min(part[a] * size[a], (1 - part[b]) * size[b])
        words = up if draw[b] * (up + down) < down else -down
        part[a], part[b] = part[a] + words / size[a], part[b] - words / size[b]
        for k in (a, b):
            if part[k] < 1e-9 or part[k] > 1 - 1e-9:
                whole[k] += part[k] > 0.5
                part[k] = 0.0
        held = a if part[a] > 0 else b if part[b] > 0 else -1
    return rows.assign(part=part, whole=whole)


def _round_last(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    rows = _pair(rows, seed)
    left = rows["part"].to_numpy(float)
    odds = ((rows["text_hash"].to_numpy("int64") ^ seed) % 1000003) / 1000003.0
    return rows.assign(whole=rows["whole"] + ((left > 0) & (odds < left)), part=0.0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES, seed: int = 7, node_rows: int = NODE_ROWS) -> DataFrame:
    """How often each document appears in the mix.

    Returns one row per distinct (``doc_id``, ``source``, ``text_hash``) with
    ``repeats`` (rows of ``docs`` like it), ``words``, ``source_size``,
    ``target`` and ``copies`` (0 to ``most``, for each of those rows).

    A null source is a source of its own, last in order.  Null, empty and blank
    texts have no words and no copies.  Rows repeated in all three columns are
    decided together.  An empty table gives no rows.
    """
    text = text_of()
    units = stored(
        docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
                    F.xxhash64(text).alias("text_hash"))
        .groupBy("doc_id", "source", "words", "text_hash").agg(F.count("*").alias("repeats")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum(F.col("words") * F.col("repeats")).alias("source_size"),
                                        F.count("*").alias("units"))
    targets = stored(source_targets(sizes, weights, share, most).join(
        sizes.select(F.col("source").alias("s"), "units"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "mix-targets")
    largest = targets.agg(F.max("units")).first()[0] or 0

    wanted = F.when(F.col("words") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    facts = targets.select(F.col("source").alias("s"), "target", "source_size", "units")
    level = (units.join(facts, F.col("source").eqNullSafe(F.col("s")))
             .withColumn("wanted", wanted).withColumn("whole", F.floor("wanted").cast("int"))
             .withColumn("part", F.col("wanted") - F.col("whole"))
             .withColumn("node", F.expr(f"pmod(xxhash64(doc_id, text_hash), int(ceil(units / {node_rows})))"))
             .select("doc_id", "source", "words", "text_hash", "repeats", "part", "whole", "node"))
    settled, nodes = [], math.ceil(largest / node_rows)
    while nodes > 1:
        done = stored(level.groupBy("source", "node").applyInPandas(lambda rows: _pair(rows, seed), _UNIT), "mix-level")
        settled.append(done.filter("part = 0"))
        nodes = math.ceil(nodes / node_rows)
        level = done.filter("part > 0").withColumn("node", F.col("node") % nodes)
        seed += 1
    last = seed
    settled.append(level.groupBy("source").applyInPandas(lambda rows: _round_last(rows, last), _UNIT))
    out = settled[0]
    for rows in settled[1:]:
        out = out.unionByName(rows)
    return out.join(facts.drop("units"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "text_hash", "repeats", "words", "source_size", "target", F.col("whole").alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` says, all columns unchanged.

    Nulls, empty texts, repeated rows and empty tables as there; columns may have any names.
    """
    by_id, by_source, by_hash, copies, text_hash, turn = free_names(docs, "by_id", "by_source", "by_hash", "copies", "text_hash", "turn")
    wanted = stored(mix_sources(docs, **options).filter("copies > 0").select(
        F.col("doc_id").alias(by_id), F.col("source").alias(by_source), F.col("text_hash").alias(by_hash),
        F.col("copies").alias(copies)), "mix-copies")
    keyed = docs.withColumn(text_hash, F.xxhash64(text_of()))
    same = (F.col("doc_id").eqNullSafe(F.col(by_id)) & F.col("source").eqNullSafe(F.col(by_source))
            & (F.col(text_hash) == F.col(by_hash)))
    turns = keyed.join(wanted, same).withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return turns.select(*[F.col(f"`{c}`") for c in docs.columns])
