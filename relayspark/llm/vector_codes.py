"""Compress vectors to one code per part, with codebooks learnt by a dual-tree Lloyd iteration.

Vectors are cut into equal parts; each part position has a codebook.  Rows are
packed into blocks, and a block keeps a tree over its points for every part
position: the points in tree order, and per node a bounding box and the sum of
its points.  A round walks that tree and a tree over the codebook's entries together.
Distances between boxes rule out entries for whole nodes; a node with one entry
left is assigned by its stored sum, and only the points of leaves that stay uncertain are
compared one by one.  All values are integers, so the result is that of comparing every
point with every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.llm.common import join_facts, stored
from relayspark.llm.vectors import blocks, stacked, usable

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# A component x counts as floor(STEPS * x).
STEPS = 4096
BLOCK_ROWS = 4096
LEAF_ROWS = 16

_BLOCK = "ids array<bigint>, labels array<int>, width int, vectors binary, places binary, boxes binary, sums binary"


class Tree:
    """A balanced tree over points in heap order: node k has the children 2k + 1 and 2k + 2.

    Level l cuts the ordered points into 2**l ranges of nearly equal size.
    """

    def __init__(self, count: int, leaf_rows: int):
        depth = max(0, int(np.log2(count / leaf_rows)))  # a leaf holds between one and two times leaf_rows
        level = np.repeat(np.arange(depth + 1), 2 ** np.arange(depth + 1))
        place = np.arange(len(level)) + 1 - 2**level
        self.first, self.last = place * count >> level, (place + 1) * count >> level
        self.leaves = 2**depth - 1  # the first node without children

    def order(self, points: np.ndarray) -> np.ndarray:
        """An order of ``points`` that halves every node at the median of its widest dimension."""
        order = np.arange(len(points))
        for node in range(self.leaves):
            a, b, middle = self.first[node], self.last[node], self.last[2 * node + 1]
            own = points[order[a:b]]
            widest = np.argmax(own.max(0) - own.min(0))
            order[a:b] = order[a:b][np.argpartition(own[:, widest], middle - a)]
        return order

    def boxes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest values (2 x nodes x dimensions) and sums of the nodes of ordered ``points``."""
        box = np.stack([[points[a:b].min(0), points[a:b].max(0)] for a, b in zip(self.first, self.last)], 1)
        before = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)])
        return box, before[self.last] - before[self.first]


def assign(tree: Tree, points, box, entries) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The nearest of ``entries`` for every one of the ordered ``points``, ties to the lower index.

    Also returns the nodes that went to one entry as a whole, as pairs (node, entry).
    """
    book = Tree(len(entries), 1)
    by_place = book.order(entries)
    book_box = book.boxes(entries[by_place])[0]
    codes, whole = np.full(len(points), -1), []
    node, group = np.zeros(1, int), np.zeros(1, int)
    while len(node):
        # Between any two points of the boxes lies at least `least` and at most `most`.
        gap = np.maximum(0, np.maximum(box[0, node] - book_box[1, group], book_box[0, group] - box[1, node]))
        span = np.maximum(box[1, node] - book_box[0, group], book_box[1, group] - box[0, node])
        least, most = (gap**2).sum(1), (span**2).sum(1)
        bound = np.full(len(tree.first), np.iinfo(np.int64).max)
        np.minimum.at(bound, node, most)
        stays = least <= bound[node]
        node, group = node[stays], group[stays]
        size = book.last[group] - book.first[group]
        left = np.bincount(node, size, len(tree.first))
        single = left[node] == 1
        for n, g in zip(node[single], group[single]):
            entry = by_place[book.first[g]]
            codes[tree.first[n] : tree.last[n]] = entry
            whole.append((n, entry))
        node, group = node[~single], group[~single]
        # A leaf whose entries are all told apart is compared point by point.
        coarse = np.bincount(node, group < book.leaves, len(tree.first)) > 0
        ready = (node >= tree.leaves) & ~coarse[node]
        for n in np.unique(node[ready]):
            near = np.sort(np.concatenate([by_place[book.first[g] : book.last[g]] for g in group[node == n]]))
            own = points[tree.first[n] : tree.last[n]]
            distance = ((own[:, None] - entries[near]) ** 2).sum(2)
            codes[tree.first[n] : tree.last[n]] = near[distance.argmin(1)]
        node, group = node[~ready], group[~ready]
        # Both sides open: every child of the node meets every child of the group.
        below = lambda at, leaves: np.where(at[:, None] < leaves, 2 * at[:, None] + [1, 2], np.stack([at, -np.ones_like(at)], 1))
        nodes, groups = below(node, tree.leaves), below(group, book.leaves)
        node, group = np.repeat(nodes, 2, 1).ravel(), np.tile(groups, 2).ravel()
        node, group = node[(node >= 0) & (group >= 0)], group[(node >= 0) & (group >= 0)]
    return codes, whole


def _packed(block_rows: int, parts: int):
    """Blocks of vectors with the trees of all part positions."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches, block_rows):
            vectors = stacked(block["vector"]).astype(np.int64)
            if vectors.shape[1] % parts:
                raise ValueError(f"{vectors.shape[1]} components do not make {parts} equal parts")
            tree = Tree(len(block), LEAF_ROWS)
            places, boxes, sums = [], [], []
            for points in np.split(vectors, parts, 1):
                places.append(tree.order(points))
                box, total = tree.boxes(points[places[-1]])
                boxes.append(box)
                sums.append(total)
            nullable = lambda column: [None if pd.isna(x) else int(x) for x in column]
            yield pd.DataFrame([{
                "ids": nullable(block["vec_id"]), "labels": nullable(block["label"]), "width": vectors.shape[1],
                "vectors": vectors.tobytes(), "places": np.stack(places).tobytes(), "boxes": np.stack(boxes).tobytes(),
                "sums": np.stack(sums).tobytes()}])

    return run


def _parts_of(row, parts: int):
    """For every part position of a block: the tree, its order, the ordered points, boxes and sums."""
    count, size = len(row.ids), row.width // parts
    tree = Tree(count, LEAF_ROWS)
    nodes = len(tree.first)
    vectors = np.frombuffer(row.vectors, np.int64).reshape(count, row.width)
    stored_parts = zip(np.frombuffer(row.places, np.int64).reshape(parts, count),
                       np.frombuffer(row.boxes, np.int64).reshape(parts, 2, nodes, size),
                       np.frombuffer(row.sums, np.int64).reshape(parts, nodes, size))
    for part, (order, box, sums) in enumerate(stored_parts):
        yield tree, order, vectors[order, part * size : (part + 1) * size], box, sums


def _entry_sums(books: np.ndarray):
    """Sum and number of the points nearest to each entry, one set of rows per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            for part, (tree, _, points, box, sums) in enumerate(_parts_of(row, len(books))):
                codes, whole = assign(tree, points, box, books[part])
                rest = np.ones(len(points), bool)
                for node, entry in whole:
                    rest[tree.first[node] : tree.last[node]] = False
                    totals[part, entry] += sums[node]
                np.add.at(totals[part], codes[rest], points[rest])
                counts[part] += np.bincount(codes, minlength=books.shape[1])
        part, entry, at = np.indices(books.shape).reshape(3, -1)
        yield pd.DataFrame({"part": part, "entry": entry, "at": at, "total": totals.ravel(),
                            "points": counts[part, entry]})

    return run


def learn_codebooks(packed: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x components) after ``rounds`` from ``first``; entries that no point is nearest to stay."""
    books = first.copy()
    for _ in range(rounds):
        sums = (packed.mapInPandas(_entry_sums(books), "part int, entry int, at int, total bigint, points bigint")
                .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("points").alias("points"))
                .filter("points > 0").toPandas())  # as many rows as the codebooks have numbers
        books[sums["part"], sums["entry"], sums["at"]] = sums["total"] // sums["points"]
    return books


def _encoded(books: np.ndarray):
    """Code and squared error of every vector."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            codes, error = np.zeros((len(row.ids), len(books)), np.int64), np.zeros(len(row.ids), np.int64)
            for part, (tree, order, points, box, _) in enumerate(_parts_of(row, len(books))):
                codes[order, part] = near = assign(tree, points, box, books[part])[0]
                error[order] += ((points - books[part, near]) ** 2).sum(1)
            yield pd.DataFrame({"vec_id": pd.array(row.ids, "Int64"), "label": pd.array(row.labels, "Int32"),
                                "code": ["".join(f"{c:02x}" for c in code) for code in codes], "error": error})

    return run


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    The codebooks start from the parts of the rows with the smallest vec_ids.  The codes
    have ``vec_id``, ``code`` (the entry of each part, two hex digits each), ``error`` (squared
    distance to the entries) and ``label_error`` (its sum over all rows of the label, nulls together).

    Rows whose vector is null, empty or holds a null or non-finite component are left out.  Rows
    that repeat an id are rows of their own; a null id counts as the largest.  With fewer
    rows than ``entries`` the codebooks are shorter, and an empty table has none.  Vectors of different
    lengths, or that can't be cut into ``parts``, are an error.
    """
    if entries > 256:
        raise ValueError("two hex digits tell no more than 256 entries apart")
    whole = F.transform("vector", lambda x: F.floor(x * STEPS).cast("long"))
    rows = usable(vectors).select("vec_id", "label", whole.alias("vector"))
    packed = stored(rows.mapInPandas(_packed(block_rows, parts), _BLOCK), "vector-blocks")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1) if first else (
        np.zeros((parts, 0, 0), np.int64))
    books = learn_codebooks(packed, books, rounds if first else 0)
    codes = stored(packed.mapInPandas(_encoded(books), "vec_id bigint, label int, code string, error bigint")
                   .withColumn("group", F.coalesce(F.col("label").cast("string"), F.lit("none"))), "vector-codes")
    totals = codes.groupBy("group").agg(F.sum("error").alias("label_error"))
    return join_facts(codes, totals, ["group"], "vec_id").select("vec_id", "code", "error", "label_error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
