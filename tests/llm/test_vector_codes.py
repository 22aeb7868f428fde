"""Codes and codebooks against a plain Lloyd iteration that compares every point with every entry."""

import math
import random
from collections import defaultdict

from relayspark.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, piece int"


def _plain(rows, parts=8, entries=16, rounds=6):
    size = len(rows[0][1]) // parts
    cut = [[tuple(math.floor(4096 * x) for x in v[p * size : (p + 1) * size]) for p in range(parts)] for _, v, _ in rows]
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda point, book: min(range(len(book)), key=lambda e: (far(point, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for vector in cut:
                members[nearest(vector[p], book)].append(vector[p])
            for e, points in members.items():
                book[e] = tuple(sum(c) // len(points) for c in zip(*points))
    codes = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(far(v[p], books[p][c]) for p, c in enumerate(code)) for v, code in zip(cut, codes)]
    by_label = defaultdict(int)
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    return books, sorted((i, "".join(f"{c:02x}" for c in code), error, by_label[label])
                         for (i, _, label), code, error in zip(rows, codes, errors))


def _rows(count, seed):
    """Few distinct values, so that ties and equal entries occur, and some tight clusters."""
    r = random.Random(seed)
    centres = [[r.choice([-0.5, 0.25, 0.5]) for _ in range(16)] for _ in range(6)]
    return [(i * 7 % 1000, [c + r.choice([0, 0, 2**-12, 2**-6]) for c in r.choice(centres)], r.choice([1, 2, None]))
            for i in range(count)]


def test_matches_a_plain_iteration(spark):
    odd = [(2000, None, 1), (2001, [], 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 2)]
    for count, block_rows in ((400, 4096), (400, 90), (5, 4096)):
        rows = _rows(count, count)
        table = spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows + odd], SCHEMA)
        codes, books = vector_codes.compress(table, block_rows=block_rows)
        want_books, want = _plain(rows)
        assert [[tuple(e) for e in book] for book in books.tolist()] == want_books
        assert sorted(map(tuple, codes.collect())) == want


def test_empty_table(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0
