"""Set-based replay equals a sequential replay, whatever the order or partitioning.

Random histories (several changes per key, a hot key holding a third of all
changes, equal timestamps, NULL assignments, bad values, unsupported forms,
redelivered copies) are replayed by the Spark operators and by the plain
model in ``replay_model``; outcomes and final member rows must agree.
"""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.operators.replay import apply_changes, classify_parsed, parse_changes

from replay_model import VALUE_COLUMNS, replay

NAMES = ["Kim", "Lee", "it''s", "한글", " lead", "a, b WHERE id = 1"]


def _literal(rng, column):
    if rng.random() < 0.12:
        return "NULL"
    if column == "balance":
        return rng.choice(["10.5", "-3", "12345.67", "'bad'", "99999999999.00"])
    if column == "points":
        return rng.choice(["7", "-2", "1.5", "'x'", "99999999999999999999"])
    return "'" + rng.choice(NAMES) + "'"


def _statement(rng, op, key):
    if rng.random() < 0.05:
        return rng.choice([f"UPDATE {{0}}.member SET points = points + 1 WHERE id = {key}",
                           f"DELETE FROM {{0}}.member WHERE id IN ({key})", "EXEC x", "{1}"])
    cols = rng.sample(VALUE_COLUMNS, rng.randint(1, 3))
    if rng.random() < 0.03:
        cols[0] = "unknown_col"
    if op == "I":
        names = ", ".join(["id", *cols])
        values = ", ".join([key, *[_literal(rng, c) for c in cols]])
        return f"INSERT INTO {{0}}.member ({names}) VALUES ({values})"
    if op == "U":
        sets = ", ".join(f"{c} = {_literal(rng, c)}" for c in cols)
        return f"UPDATE {{0}}.member SET {sets} WHERE id = {key}"
    return f"DELETE FROM {{0}}.member WHERE id = {key}"


def _history(seed=7, n=1500):
    rng = random.Random(seed)
    members, changes = {}, []
    keys = [(d, str(100 + k)) for d in ("01", "02") for k in range(60)]
    for d, k in keys:
        if rng.random() < 0.5:
            members[(d, "shop", k)] = {"name": rng.choice(NAMES), "grade": "A", "balance": Decimal("1.00"),
                                       "points": 1, "phone": None, "email": "e", "note": None}
    hot = keys[0]
    for seq in range(1, n + 1):
        d, k = hot if rng.random() < 0.33 else rng.choice(keys)
        op = rng.choice("IUUD")
        changes.append({
            "seq": seq, "origin": rng.choice(["00", "01"]), "source": "00",
            "tran_date": "2024-01-0" + str(rng.randint(1, 3)), "tran_time": f"10:00:0{rng.randint(0, 2)}",
            "destination": d, "db_name": "shop", "row_key": k, "op": op, "statement": _statement(rng, op, k),
            "target_range": "1", "created_at": "2024-01-01 10:00:00", "trigger_name": "t", "error": None,
        })
    return members, changes


def _frames(spark, members, changes, copies=()):
    member_rows = [{"destination": d, "db_name": db, "row_key": k, **v, "updated_at": None}
                   for (d, db, k), v in members.items()]
    member = spark.createDataFrame(member_rows, schemas.MEMBER_ROWS)
    rows = [tuple(c[f] for f in schemas.QUEUE_COLUMNS) for c in changes + list(copies)]
    return member, spark.createDataFrame(rows, schemas.CHANGE_QUEUE)


def _run(spark, member, queue, num_ranges, rewrite=None):
    parsed = parse_changes(queue, rewrite=rewrite)
    classified = classify_parsed(parsed, member, num_ranges=num_ranges)
    outcomes = {r["seq"]: (r["row_key"], r["outcome"]) for r in classified.select("seq", "row_key", "outcome").collect()}
    after = apply_changes(member, classified).collect()
    rows = {(r["destination"], r["db_name"], r["row_key"]): {c: r[c] for c in VALUE_COLUMNS} for r in after}
    return outcomes, rows


def _expected_rows(rows):
    out = {}
    for key, v in rows.items():
        out[key] = {c: (v.get(c).quantize(Decimal("0.01")) if c == "balance" and v.get(c) is not None else v.get(c))
                    for c in VALUE_COLUMNS}
    return out


def test_matches_sequential_model(spark):
    members, changes = _history()
    want_outcomes, want_rows = replay(changes, members)
    rng = random.Random(1)
    copies = rng.sample(changes, 40)
    shuffled = changes[:]
    rng.shuffle(shuffled)
    member, queue = _frames(spark, members, shuffled, copies)
    for num_ranges in (1, 5, 16):
        got_outcomes, got_rows = _run(spark, member, queue.repartition(num_ranges), num_ranges)
        assert got_outcomes == want_outcomes
        assert got_rows == _expected_rows(want_rows)
    assert {o for _, o in want_outcomes.values()} == {"applied", "not_found", "error"}


def test_quote_collapse_matches_model(spark):
    members, changes = _history(seed=11, n=400)

    def collapse(change, text):
        return text.replace("''", "'")

    want_outcomes, want_rows = replay(changes, members, rewrite=collapse)
    member, queue = _frames(spark, members, changes)
    got_outcomes, got_rows = _run(spark, member, queue, 4,
                                  rewrite=lambda t: F.replace(t, F.lit("''"), F.lit("'")))
    assert got_outcomes == want_outcomes
    assert got_rows == _expected_rows(want_rows)
