"""Top-k search against a sort of all scores."""

import math
import random

from relayspark.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>, label int, pack int"


def test_matches_a_full_sort(spark):
    r = random.Random(5)
    rows = [(i, [r.uniform(-0.5, 0.5) for _ in range(8)]) for i in range(700)]
    rows += [(i, list(rows[0][1])) for i in range(700, 720)]  # ties
    rows += [(800, None), (801, []), (900, [float("nan")] * 8), (803, [None] * 8), (804, [float("inf")] * 8), (None, [0.1] * 8)]
    table = spark.createDataFrame([(i, v, None, 1) for i, v in rows], SCHEMA)
    good = {r_["vec_id"]: [math.floor(1024 * float(x)) for x in r_["embedding"]] for r_ in table.collect()
            if r_["vec_id"] is not None and r_["vec_id"] < 800}
    want = set()
    for q in range(0, 800, 100):
        if q in good:
            scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:10]
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    for block_rows in (16, 256):
        assert {tuple(x) for x in vector_search.top_k(table, block_rows=block_rows).collect()} == want


def test_few_candidates_and_empty_table(spark):
    two = spark.createDataFrame([(0, [0.5], 1, 1), (1, [-0.25], 1, 1)], SCHEMA)
    assert [tuple(r) for r in vector_search.top_k(two).collect()] == [(0, 1, 1, -131072)]
    assert vector_search.top_k(two.limit(0)).count() == 0
