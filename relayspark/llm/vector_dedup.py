"""Near copies among embeddings: a small-world graph per shard, searched by every shard of the same label.

1. Equal vectors of a label form one class, which takes part once and counts as often as it has rows.
2. The classes of a label are dealt to shards, and each shard gets its graph (``small_world``).
3. Every pair of shards is searched both ways.  A query whose whole beam is linked gets a
   wider one, and so does the shard if an audit against exact scores of some queries misses
   links; a beam as wide as the shard is a plain scan.
4. Links are verified in double precision.  A pair of shards passes on each class's number of
   links and one edge to the root of its component, not the links themselves.
5. The edges are joined to connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from relayspark.llm import small_world
from relayspark.llm.common import join_facts, partitions, stored
from relayspark.llm.components import connected_components
from relayspark.llm.vectors import usable

THRESHOLD = 0.93
# Classes in a shard, on average; a pair of shards needs a byte for each pair of classes.
SHARD_ROWS = 4096
# First beam, factor by which it widens, and how many times the beam fits a shard before a scan is cheaper.
BEAM, WIDEN, SCAN_FROM = 32, 4, 16
# Queries of a shard that are audited, and the share of their links that must be found.
AUDITED, RECALL = 512, 0.99
CHUNK = 512

_SHARD = "label int, width int, shard bigint, ids binary, copies binary, vectors binary, levels array<binary>"


@F.pandas_udf(BinaryType())
def _digest(vector: pd.Series) -> pd.Series:
    return vector.map(lambda v: hashlib.blake2b((v + 0.0).tobytes(), digest_size=16).digest())


def _index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One shard: its classes in random order, their unit vectors and the graph over them."""
    rows = rows.sort_values("class_id").sample(frac=1.0, random_state=1)
    vectors = np.stack(rows["vector"].to_numpy())
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # no overflow below
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    levels = small_world.build_levels(vectors.astype(np.float32))
    return pd.DataFrame([{
        "label": key[0], "width": key[1], "shard": key[2], "ids": rows["class_id"].to_numpy("i8").tobytes(),
        "copies": rows["copies"].to_numpy("i8").tobytes(), "vectors": vectors.tobytes(),
        "levels": [links.astype("<i4").tobytes() for links in levels]}])


def _found(vectors, levels, queries, own: bool, threshold: float) -> np.ndarray:
    """Which vectors of a shard each query is linked with, as a matrix of booleans."""
    size, low = len(vectors), np.float32(threshold - 1e-5)
    sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    exact = queries[sample] @ vectors.T >= low
    links, beam = np.zeros((len(queries), size), bool), BEAM
    start = np.arange(size) if own else np.concatenate(
        [small_world.descend(vectors, levels[:-1], queries[a : a + CHUNK]) for a in range(0, len(queries), CHUNK)])
    waiting = np.arange(len(queries))
    while len(waiting):
        scan, still = beam * SCAN_FROM > size, []
        for a in range(0, len(waiting), CHUNK):
            rows = waiting[a : a + CHUNK]
            if scan:
                links[rows] = queries[rows] @ vectors.T >= low
                continue
            ids, near = small_world.beam_search(vectors, levels[-1], queries[rows], start[rows], beam)
            row, place = np.nonzero(near >= low)
            links[rows[row], ids[row, place]] = True
            still.append(rows[near[:, -1] >= low])
        if scan:
            break
        missed = np.count_nonzero(exact & ~links[sample]) > (1 - RECALL) * np.count_nonzero(exact)
        waiting = np.arange(len(queries)) if missed else np.concatenate(still)
        beam *= WIDEN
    return links


def _roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix the row at the root of its component, -1 without links."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for root in np.flatnonzero(links.any(1)):
        edge = np.array([root]) if rows[root] < 0 else np.zeros(0, int)
        while len(edge):
            rows[edge] = root
            met = np.flatnonzero(links[edge].any(0) & (columns < 0))
            columns[met] = root
            edge = np.flatnonzero(links[:, met].any(1) & (rows < 0))
    return rows, columns


def _search(threshold: float):
    """Links between the two shards of each row: per class with links their number and one edge."""

    def load(row, side):
        vectors = np.frombuffer(getattr(row, f"vectors_{side}")).reshape(-1, row.width)
        levels = [np.frombuffer(level, "<i4").reshape(-1, small_world.LINKS) for level in getattr(row, f"levels_{side}")]
        return (np.frombuffer(getattr(row, f"ids_{side}"), "i8"), np.frombuffer(getattr(row, f"copies_{side}"), "i8"),
                vectors, vectors.astype(np.float32), levels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            own = row.shard_a == row.shard_b
            ids_a, copies_a, exact_a, short_a, levels_a = load(row, "a")
            ids_b, copies_b, exact_b, short_b, levels_b = load(row, "b")
            links = _found(short_b, levels_b, short_a, own, threshold)
            links |= (links if own else _found(short_a, levels_a, short_b, False, threshold)).T
            if own:
                np.fill_diagonal(links, False)
            of_a, of_b = np.zeros(len(ids_a), "i8"), np.zeros(len(ids_b), "i8")
            for a in range(0, len(ids_a), CHUNK):
                i, j = np.nonzero(links[a : a + CHUNK])
                for b in range(0, len(i), 1 << 16):
                    x, y = i[b : b + (1 << 16)] + a, j[b : b + (1 << 16)]
                    true = np.einsum("pd,pd->p", exact_a[x], exact_b[y]) >= threshold
                    links[x[~true], y[~true]] = False
                    np.add.at(of_a, x[true], copies_b[y[true]])
                    np.add.at(of_b, y[true], copies_a[x[true]])
            if own:
                np.fill_diagonal(links, of_a > 0)  # row and column are the same class
            root_a, root_b = _roots(links)
            for ids, found, root in [(ids_a, of_a, root_a)] + ([] if own else [(ids_b, of_b, root_b)]):
                has = root >= 0
                yield pd.DataFrame({"class_id": ids[has], "links": found[has], "root": ids_a[root[has]]})

    return run


def _shard_pairs(shards: DataFrame) -> DataFrame:
    """Both shards of every pair with one label, each pair once.  Only numbers of shards meet in the first join."""
    key = ["label", "width"]
    names = shards.select(*key, "shard")
    pairs = names.withColumnRenamed("shard", "shard_a").join(names.withColumnRenamed("shard", "shard_b"), key)
    pairs = pairs.filter("shard_a <= shard_b")
    for side in "ab":
        whole = shards.withColumnsRenamed({c: f"{c}_{side}" for c in ("shard", "ids", "copies", "vectors", "levels")})
        pairs = pairs.join(whole, [*key, f"shard_{side}"])
    return pairs.repartition(partitions(shards.sparkSession), *key, "shard_a", "shard_b")


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For every row of ``vectors`` the component of near copies it belongs to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Rows are linked when
    their labels are equal and their cosine is at least ``threshold``.  Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    vec_id reachable by links, itself included) and ``kept`` (it is that vec_id).

    A null label, or a vector that is null, empty, all zero or holds a null or
    non-finite component, is linked with nothing, as are vectors of other lengths and
    rows without a vec_id.  Rows that repeat an id are rows of their own and share
    its component.  An empty table gives no rows; other columns are not looked at.
    """
    good = usable(vectors).filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull()
                                  & F.exists("vector", lambda x: x != 0))
    key = ["label", "code"]
    rows = stored(good.select("vec_id", "label", F.size("vector").alias("width"), _digest("vector").alias("code"), "vector"),
                  "vector-codes")
    classes = stored(rows.groupBy(*key, "width").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")),
                     "vector-classes")
    # One row of each class brings the vector; a repeated id may bring it twice.
    first = join_facts(rows, classes.drop("width"), key, "vec_id").filter("vec_id = class_id").dropDuplicates(key)
    sizes = classes.groupBy("label", "width").agg(F.count("*").alias("held"))
    dealt = join_facts(first, sizes, ["label", "width"], "vec_id").withColumn(
        "shard", F.pmod(F.xxhash64("class_id"), F.ceil(F.col("held") / shard_rows)))
    shards = stored(dealt.select("label", "width", "shard", "class_id", "copies", "vector")
                    .groupBy("label", "width", "shard").applyInPandas(_index, _SHARD), "vector-shards")
    found = stored(_shard_pairs(shards).mapInPandas(_search(threshold), "class_id bigint, links bigint, root bigint"),
                   "vector-links")
    joined = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    facts = (classes.join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
             .join(joined.withColumnRenamed("id", "class_id"), "class_id", "left")
             .select(*key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "class_id").alias("component_id")))
    linked = join_facts(rows.select("vec_id", *key), facts, key, "vec_id").select("vec_id", "n_links", "component_id")
    usable_row = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                            & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
                            & F.exists("embedding", lambda v: v != 0), F.lit(False))
    alone = vectors.filter(~usable_row).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                               F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
