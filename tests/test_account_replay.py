"""Payments and running balances: random histories against a replay that goes change by change."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.functions.account_statements import parse_account_changes
from relayspark.jobs import payments as jobs
from relayspark.jobs.common import load
from relayspark.operators import accounts
from relayspark.operators.accounts import account_rows, accounts_after, member_balances, replay_accounts, stored_accounts, table_rows
from relayspark.operators.scan import hot_keys
from relayspark.plans.payments import replay_payments

COLUMNS = {"member": ["name", "grade", "balance", "points", "phone", "email", "note"],
           "payment": ["member_id", "amount", "method", "memo"]}
NUMBERS = {"balance", "points", "amount"}


def literal(value):
    if value is None:
        return "NULL"
    return str(value) if isinstance(value, (int, Decimal)) else "'" + value.replace("'", "''") + "'"


def random_change(rng, seq):
    """A change as ``(row, effect)``; the effect is what the text says, in plain Python."""
    table = rng.choice(["member", "payment", "payment"])
    # The first member and slip hold a third of all changes.
    owner = "1" if rng.random() < 0.35 else str(rng.randint(2, 5))
    line = str(rng.randint(1, 3))
    op = rng.choice("IUUUUD") if table == "member" else rng.choice("IIUUUUD")
    whole = table == "payment" and op != "I" and rng.random() < 0.4
    sets, adds = {}, {}
    if op != "D":
        for c in rng.sample(COLUMNS[table], rng.randint(1, 3)):
            number = rng.randint(-9, 9) if c == "points" else Decimal(rng.randint(-900, 900)) / 100
            if c in NUMBERS and op == "U" and rng.random() < 0.7:
                adds[c] = number
            else:
                sets[c] = None if rng.random() < 0.15 else number if c in NUMBERS else rng.choice(["a", "it's", "x = 1, WHERE id = 2"])
    if op == "I":
        keys = {"id": owner} if table == "member" else {"slip_no": owner, "line": line}
        text = f"insert into {{0}}.{table} ({', '.join([*sets, *keys])}) values ({', '.join([*map(literal, sets.values()), *keys.values()])})"
    else:
        where = f"id = {owner}" if table == "member" else f"slip_no = {owner}" if whole else rng.choice(
            [f"slip_no = {owner} AND line = '{line}'", f"line={line}\nand slip_no={owner}"])
        steps = [f"{c} = {c.upper()} {'-' if n < 0 else '+'} {abs(n)}" for c, n in adds.items()]
        text = (f"DELETE FROM {{0}}.{table} WHERE {where}" if op == "D"
                else f"UPDATE {{0}}.{table} SET {', '.join([*steps, *[f'{c} = {literal(v)}' for c, v in sets.items()]])} WHERE {where}")
    bad = rng.random() < 0.06
    if bad:
        text = rng.choice([
            f"UPDATE {{0}}.member SET balance = points + 1 WHERE id = {owner}", f"UPDATE {{0}}.payment SET line = 9 WHERE slip_no = {owner}",
            f"DELETE FROM {{0}}.payment WHERE line = {line}", f"INSERT INTO {{0}}.payment (slip_no, line) VALUES ({owner}, NULL)",
            f"UPDATE {{0}}.payment SET amount = amount + 99999999999 WHERE slip_no = {owner}",
            f"UPDATE {{0}}.member SET points = points - 0.5 WHERE id = {owner}", f"DELETE FROM {{0}}.orders WHERE id = {owner}"])
    row = dict(seq=seq, origin="05", tran_date="2024-01-01", tran_time=f"00:00:{rng.randint(0, 40):02d}", source="05", destination="05",
               db_name="shop", row_key="", op=op, statement=text, target_range="1", created_at="", trigger_name="t", error=None)
    return row, (table, owner, None if whole else "" if table == "member" else line, op, sets, adds, bad)


def in_turn(changes, rows):
    """Apply the changes one after another to ``rows``: (table, owner, line) -> values."""
    outcomes = {}
    for row, (table, owner, line, op, sets, adds, bad) in sorted(changes, key=lambda c: (c[0]["tran_time"], c[0]["seq"])):
        hit = [k for k in rows if k[:2] == (table, owner) and line in (None, k[2])]
        if bad or (op == "I" and hit):
            outcomes[row["seq"]] = "error"
            continue
        outcomes[row["seq"]] = "applied" if hit or op == "I" else "not_found"
        if op == "I":
            rows[table, owner, line] = {c: sets.get(c) for c in COLUMNS[table]}
        for key in hit:
            if op == "D":
                del rows[key]
                continue
            for c, n in adds.items():
                rows[key][c] = None if rows[key][c] is None else rows[key][c] + n
            rows[key].update(sets)
    return outcomes


@pytest.mark.parametrize("seed, ranges", [(1, 1), (2, 4), (3, 9), (4, None)])
def test_set_based_replay_equals_one_change_after_another(spark, monkeypatch, seed, ranges):
    # Without a number of ranges, only the busiest member and slip are spread over ranges.
    monkeypatch.setattr(accounts, "hot_keys", lambda df, keys: hot_keys(df, keys, 60))
    rng = random.Random(seed)
    changes = [random_change(rng, seq) for seq in range(500)]
    members = [("05", "shop", str(i), "n", None, Decimal("5.00") if i < 3 else None, 7, None, None, None, None) for i in (1, 2, 3)]
    payments = [("05", "shop", str(s), str(n), "1", Decimal("10.00"), "cash", None) for s in (1, 2) for n in (1, 2)]
    held = {("member", m[2], ""): dict(zip(COLUMNS["member"], m[3:])) for m in members}
    held |= {("payment", p[2], p[3]): dict(zip(COLUMNS["payment"], p[4:])) for p in payments}
    want = in_turn(changes, held)

    shuffled = [c[0] for c in changes] + [c[0] for c in changes[:20]]  # twenty are delivered twice
    rng.shuffle(shuffled)
    queue = spark.createDataFrame([tuple(r[c] for c in schemas.QUEUE_COLUMNS) for r in shuffled], schemas.CHANGE_QUEUE)
    stored = stored_accounts(spark.createDataFrame(members, schemas.MEMBER_ROWS), spark.createDataFrame(payments, schemas.PAYMENT_ROWS))
    parsed = parse_account_changes(queue, rewrite=lambda t: t).dropDuplicates(["seq"]).checkpoint()
    replayed = replay_accounts(parsed, stored, ranges).checkpoint()
    rows = replayed.select("seq", "outcome").collect()
    assert len(rows) == len(want) and {r.seq: r.outcome for r in rows} == want
    assert set(want.values()) == {"applied", "not_found", "error"}
    after = {(r.table, r.owner, r.line): {c: r[c] for c in COLUMNS[r.table]} for r in accounts_after(replayed, stored).collect()}
    assert after == held


def test_payments_pass_settles_the_queue(spark, odd):
    """Every pending change has one outcome; an empty queue leaves balances and payments as stored."""
    queue, member, payments, nodes = load(spark, odd, *jobs.TABLES)
    outcomes = jobs.sync_in_payments(spark, odd)
    inbound = nodes.filter("active = '1' and role in ('S', 'C')").select(F.col("code").alias("destination"))
    pending = queue.filter("target_range = '1' and error is null").join(inbound, "destination", "left_semi").select("seq").distinct()
    assert outcomes.count() == outcomes.select("seq").distinct().count() == pending.count() > 0
    assert outcomes.join(pending, "seq", "left_anti").isEmpty()

    stored = stored_accounts(member, payments)
    idle = accounts_after(replay_payments(queue.limit(0), stored, nodes), stored)
    balances = member_balances(table_rows(idle, "member"), table_rows(idle, "payment"))
    got = {(r.destination, r.db_name, r.row_key): (r.balance, r.points) for r in balances.collect()}
    assert got == {(r.destination, r.db_name, r.row_key): (r.balance, r.points) for r in member.collect()}
    assert balances.agg(F.sum("payments")).first()[0] <= payments.count()


def test_ordinary_keys_are_moved_once(spark, monkeypatch):
    """Changes to members, changes to payments and idle changes are each shuffled once and never stored in between."""
    rng = random.Random(5)
    queue = spark.createDataFrame([tuple(random_change(rng, n)[0][c] for c in schemas.QUEUE_COLUMNS) for n in range(20)], schemas.CHANGE_QUEUE)
    stored = account_rows(spark.createDataFrame([], schemas.MEMBER_ROWS), spark.createDataFrame([], schemas.PAYMENT_ROWS))
    parsed = parse_account_changes(queue, rewrite=lambda t: t).checkpoint()
    written = []
    monkeypatch.setattr(accounts, "store_once", lambda df: written.append(df) or df)
    plan = replay_accounts(parsed, stored, 1)._jdf.queryExecution().executedPlan().toString()
    assert not written and plan.count("Exchange hashpartitioning") == 3
