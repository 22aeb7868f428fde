"""Near copies of vectors against all pairs."""

import math
import random

import numpy as np

from relayspark.llm import vector_dedup

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, width int, shard int"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, None, 1, 1) for i, v, label in rows], SCHEMA)


def _all_pairs(rows, threshold):
    """n_links and component of each row, by comparing every pair."""
    fine = lambda v, label: label is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    units = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if fine(v, label) else None
             for _, v, label in rows]
    near = {a: [b for b in range(len(rows)) if b != a and units[a] is not None and units[b] is not None
                and rows[a][2] == rows[b][2] and units[a] @ units[b] >= threshold] for a in range(len(rows))}
    want = []
    for a, row in enumerate(rows):
        seen, edge = {a}, [a]
        while edge:
            edge = [b for x in edge for b in near[x] if b not in seen and not seen.add(b)]
        smallest = min(rows[b][0] for b in seen)
        want.append((row[0], len(near[a]), smallest, row[0] == smallest))
    return sorted(want)


def _rows(seed):
    r = random.Random(seed)
    rows = []
    for label in (1, 2):
        for _ in range(40):
            centre = [r.gauss(0, 1) for _ in range(12)]
            for _ in range(r.choice([1, 1, 2, 5, 70 if len(rows) < 20 else 1])):
                noise = r.choice([0, 0.05, 0.1, 0.2])
                rows.append((len(rows) * 3, [x + noise * r.gauss(0, 1) for x in centre], label))
    rows += [(10_000 + i, list(rows[0][1]), 1) for i in range(30)]
    r.shuffle(rows)
    return rows


def test_matches_all_pairs(spark):
    rows = _rows(4) + [(20_000, None, 1), (20_001, [0.0] * 12, 1), (20_002, [float("nan")] * 12, 1),
                       (20_003, [None] * 12, 1), (20_004, [1.0] * 12, None), (20_005, [], 1)]
    want = _all_pairs(rows, vector_dedup.THRESHOLD)
    assert sum(n for _, n, _, _ in want) > 1000
    for shard_rows in (30, 4096):
        found = vector_dedup.near_vectors(_table(spark, rows), shard_rows=shard_rows)
        assert sorted(map(tuple, found.collect())) == want


def test_empty_table(spark):
    assert vector_dedup.near_vectors(_table(spark, []).limit(0)).count() == 0
