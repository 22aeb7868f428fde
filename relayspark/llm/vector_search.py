"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are cut into blocks of neighbouring ids.  A block keeps the largest and
smallest value of every dimension; for a query the sum over dimensions of the
larger product bounds every score in the block.  Each query visits its blocks in
falling order of that bound, scores whole blocks, and stops when the next bound
is below its k-th best score.  Queries travel in packs to the parts of the
table, so a part is scored by several tasks when there are many queries, and only
k rows per query leave a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayspark.llm.common import stored

K = 10
QUERY_EVERY = 100
# Vectors in a block, blocks in a part that one task scores, and queries in a pack.
BLOCK_ROWS = 256
PART_BLOCKS = 64
PACK_ROWS = 1024


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal length and neighbouring ids as rows of packed arrays."""
    schema = "pack bigint, width int, ids binary, vectors binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = 0
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for width in np.unique(sizes):
                same = batch[sizes == width]
                for a in range(0, len(same), rows):
                    cut = same.iloc[a : a + rows]
                    yield pd.DataFrame([{"pack": (int(cut["part"].iloc[0]) << 32) + made, "width": int(width),
                                         "ids": cut["vec_id"].to_numpy("i8").tobytes(),
                                         "vectors": np.stack(cut["vector"]).astype("f8").tobytes()}])
                    made += 1

    return vectors.withColumn("part", F.spark_partition_id()).mapInPandas(run, schema)


def _search(k: int, block_rows: int):
    """Best rows of one part for one pack of queries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                queries = np.frombuffer(row.query_vectors).reshape(-1, row.width)
                values, ids = np.frombuffer(row.vectors).reshape(-1, row.width), np.frombuffer(row.ids, "i8")
                starts = np.arange(0, len(ids), block_rows)
                top, bottom = np.maximum.reduceat(values, starts), np.minimum.reduceat(values, starts)
                bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ bottom.T
                for query, query_id, bound in zip(queries, np.frombuffer(row.query_ids, "i8"), bounds):
                    scores, found = np.zeros(0), np.zeros(0, "i8")
                    for block in np.argsort(-bound):
                        if len(scores) == k and bound[block] < scores[-1]:
                            break  # no later block can hold a better or equal score
                        rows = slice(starts[block], starts[block] + block_rows)
                        other = ids[rows] != query_id
                        scores = np.concatenate([scores, (values[rows] @ query)[other]])
                        found = np.concatenate([found, ids[rows][other]])
                        best = np.lexsort((found, -scores))[:k]
                        scores, found = scores[best], found[best]
                    yield pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores.astype("i8")})

    return run


def top_k(vectors: DataFrame, k: int = K, query_every: int = QUERY_EVERY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best rows by integer inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(1024 * x).  Queries are the rows whose vec_id is divisible by
    ``query_every``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``;
    equal scores go to the smaller vec_id.

    Rows with a null id, a null or empty vector, or a null or non-finite
    component take no part; vectors of other lengths than the query's are no
    candidates for it.  A query with fewer candidates has fewer rows.  Rows that
    repeat an id stand for themselves as candidates, and as queries count once.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * 1024).cast("double"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad).select(
        "vec_id", x.alias("vector"))
    spread = max(1, usable.rdd.getNumPartitions())
    parts = stored(_packed(usable.repartitionByRange(spread, "vec_id").sortWithinPartitions("vec_id"),
                           block_rows * PART_BLOCKS), "vector-parts")
    packs = stored(_packed(usable.filter(F.col("vec_id") % query_every == 0).dropDuplicates(["vec_id"]), PACK_ROWS),
                   "query-packs").select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    # Every pack meets every part; the copies are dealt by part, so no task gets them all.
    visits = packs.join(parts.select("pack", "width"), "width").drop("width")
    found = parts.join(visits, "pack").mapInPandas(
        _search(k, block_rows), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
