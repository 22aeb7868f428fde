"""Services over many days against models that go through time step by step; all input here is made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.operators import compare, outages
from relayspark.operators import history
from relayspark.operators.history import member_history
from relayspark.operators.replay import apply_changes, classify_parsed, parse_changes
from relayspark.plans import services
from relayspark.plans.flows import new_deliveries, resume_relay
from relayspark.plans.inbound import classify_network, sync_in
from relayspark.sources.queue import with_origin
from relayspark.sources.sinks import AppendTable
from relayspark.sources.storage import run_folder
from relayspark.streaming.passes import stream_days_in

KEY = schemas.MEMBER_KEY
NODES = [("00", "S", "1"), ("01", "C", "1"), ("02", "C", "1"), ("24", "R", "1"), ("07", "C", "0")]


def _nodes(spark):
    rows = [(code, code, "HQ" if role != "C" else "B" + code, role, active) + (None,) * 5 + (True,) for code, role, active in NODES]
    return spark.createDataFrame(rows, schemas.SYNC_NODES)


def _claims(spark):
    return spark.createDataFrame([(i, "controller", role, None, code, "HQ" if role == "C" else None, None)
                                  for i, (code, role, _) in enumerate(NODES) if role != "R"], schemas.NODE_CLAIMS)


def _queue(spark, seed, count=220, days=4):
    """Inserts, updates and deletes on few keys, a third of them on one; some are malformed, parked or late."""
    r = random.Random(seed)
    rows = []
    for seq in range(1, count + 1):
        made = dt.datetime(2024, 1, 1 + r.randrange(days), r.randrange(24), r.randrange(60))
        at = made - dt.timedelta(hours=r.choice([0, 0, 0, 30]))
        key = "1" if r.random() < 0.33 else str(r.randint(2, 5))
        op = r.choice("IUUD")
        text = {"I": f"INSERT INTO {{0}}.member (id, name, points) VALUES ({key}, 'n{seq}', {seq})",
                "U": f"UPDATE {{0}}.member SET {r.choice(['points', 'grade'])} = {r.choice([seq, 'NULL'])} WHERE id = {key}",
                "D": f"DELETE FROM {{0}}.member WHERE id = {key}"}[op]
        text = "EXEC x" if r.random() < 0.05 else text
        rows.append((seq, None, f"{at:%Y-%m-%d}", f"{at:%H:%M:%S}", r.choice(["00", "01", "02"]), r.choice(["00", "01", "24", "24", "07", "99"]),
                     "shop", key, op, text, r.choice(["1"] * 9 + ["0"]), f"{made:%Y-%m-%d %H:%M:%S}", "t", r.choice([None] * 9 + ["old"])))
    return spark.createDataFrame(rows + rows[:9], schemas.CHANGE_QUEUE)


def _members(spark, seed=1):
    r = random.Random(seed)
    rows = [(d, "shop", str(k), f"m{k}", None, None, k, None, None, None, dt.datetime(2023, 1, 1))
            for d in ("00", "01", "24") for k in range(1, 6) if r.random() < 0.5]
    return spark.createDataFrame(rows, schemas.MEMBER_ROWS)


def _facts(queue, nodes):
    """Per distinct change at any node: what its statement does, by the row checks of the replay."""
    active = nodes.select(F.col("code").alias("destination"), "role")
    parsed = parse_changes(with_origin(queue).dropDuplicates(["seq"]).join(active, "destination", "left"))
    return [r.asDict() for r in parsed.collect()]


def _replay(changes, present):
    """Outcomes of one pass over ``changes``, which moves the set of keys ``present`` on."""
    found = {}
    for c in sorted(changes, key=lambda c: (c["tran_date"], c["tran_time"], c["origin"], c["seq"])):
        key = tuple(c[k] for k in KEY)
        if not c["row_ok"]:
            found[c["seq"]] = "error"
        elif c["stmt_op"] == "I":
            found[c["seq"]] = "error" if key in present else "applied"
            present.add(key)
        else:
            found[c["seq"]] = "applied" if key in present else "not_found"
            if c["stmt_op"] == "D":
                present.discard(key)
    return found


def _keys(member):
    return {tuple(r) for r in member.select(KEY).collect()}


def test_publisher_retries_until_nothing_settles_and_survives_stops(spark, monkeypatch):
    queue, nodes, member = _queue(spark, 3), _nodes(spark), _members(spark)
    waiting, present, tries, settled = [], _keys(member), defaultdict(int), {}
    facts = [c for c in _facts(queue, nodes) if c["destination"] == "24" and c["target_range"] == "1" and c["error"] is None]
    days, run, outcome = sorted({r[0][:10] for r in queue.select("created_at").collect()}), 0, {}
    while True:
        run += 1
        new = [c for c in facts if run <= len(days) and c["created_at"][:10] == days[run - 1]]
        found = _replay(waiting + new, present)
        for seq, result in found.items():
            tries[seq] += 1
            outcome[seq] = result
            if result != "error":
                settled[seq] = run
        waiting = [c for c in waiting + new if found[c["seq"]] == "error"]
        if run > len(days) and not set(found) & {s for s, r in settled.items() if r == run}:
            break
    want = sorted((seq, outcome[seq], tries[seq], settled.get(seq)) for seq in outcome)
    assert any(n > 1 and seq in settled for seq, n in tries.items())

    root, commit, stops = run_folder(spark, "publisher"), AppendTable._commit, iter([True, False] * 50)

    def stopping(self, *args):
        """Every second commit is a crash after the data were written."""
        if next(stops):
            raise InterruptedError
        commit(self, *args)

    monkeypatch.setattr(AppendTable, "_commit", stopping)
    for _ in range(50):
        try:
            service = services.publish_service(spark, root, queue, member, nodes)
            break
        except InterruptedError:
            pass
    got = service.outcomes().select("seq", "outcome", "attempts", "settled_in").collect()
    assert sorted(map(tuple, got)) == want
    assert service.ledger().count() == sum(n - (seq in settled) for seq, n in tries.items())
    assert _keys(service.member_copies(member)) == present


def test_day_stream_equals_days_in_a_row(spark):
    queue, nodes, member = _queue(spark, 8), _nodes(spark), _members(spark)
    present, want = _keys(member), {}
    facts = [c for c in _facts(queue, nodes) if c["destination"] in ("00", "01") and c["target_range"] == "1" and c["error"] is None]
    for day in sorted({c["created_at"][:10] for c in facts}):
        want |= _replay([c for c in facts if c["created_at"][:10] == day], present)
    root, days = run_folder(spark, "days"), services.days_of(queue)
    for known in (dict(list(days.items())[:2]), days, days):  # stopped after two days, gone on, and started again
        service = services.inbound_service(spark, root, queue, member, nodes)
        stream_days_in(spark, known, service, root)
    assert {r["seq"]: r["outcome"] for r in service.outcomes().collect()} == want
    assert service.outcomes().filter("attempts > 1").count() == 0
    assert _keys(service.member_copies(member)) == present


def test_network_day_by_day(spark):
    queue, nodes, claims, member = _queue(spark, 5, 300), _nodes(spark), _claims(spark), _members(spark)
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    down = [("01", day(1), day(3)), ("24", day(2), day(2, 12)), ("24", day(2), day(2, 12)), ("00", day(4), None)]
    away = lambda code, date: any(c == code and a <= dt.datetime.fromisoformat(date + " 07:00:00") and (b is None or b > dt.datetime.fromisoformat(date + " 07:00:00"))
                                  for c, a, b in down)
    peers = {("00", "01"), ("00", "02"), ("01", "00"), ("01", "24"), ("02", "00"), ("02", "24")}
    facts = {c["seq"]: c for c in _facts(queue, nodes)}
    present, place, last, outcome, done = _keys(member), {}, {}, {}, set()
    for date in sorted({c["created_at"][:10] for c in facts.values()}):
        for seq, c in facts.items():
            if c["created_at"][:10] > date or place.get(seq) in ("there", "unrouted"):
                continue
            local = c["source"] == c["destination"] or (c["source"], c["destination"]) == ("00", "24")
            route = (c["source"], c["destination"]) in peers
            place[seq] = "there" if local or route and not away(c["destination"], date) else "held" if route else "unrouted"
            if place[seq] == "there" and not local:
                c["error"] = None
        ready = [c for seq, c in facts.items() if place.get(seq) == "there" and seq not in done and c["target_range"] == "1"
                 and c["error"] is None and c["destination"] != "07" and not (c["destination"] == "24" and away("24", date))]
        for seq, result in _replay(ready, present).items():
            outcome[seq], last[seq] = result, date
            if result != "error" or facts[seq]["destination"] != "24":
                done.add(seq)
    want = {seq: (outcome.get(seq, place[seq] if place[seq] != "there" else None), last.get(seq)) for seq in facts}
    assert {"held", "unrouted", None, "applied", "error"} <= {o for o, _ in want.values()}
    service, places = services.network_service(spark, run_folder(spark, "net"), queue, member, nodes, claims,
                                               spark.createDataFrame(down, schemas.NODE_OUTAGES))
    days = list(services.days_of(queue))
    tried = {r["seq"]: (r["outcome"], days[r["last_run"] - 1]) for r in service.outcomes().collect()}
    got = {r["seq"]: tried.get(r["seq"], (r["place"] if r["place"] in ("held", "unrouted") else None, None)) for r in places.collect()}
    assert got == want


def test_outages_against_a_minute_by_minute_search(spark):
    r = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    moment = lambda hours: start + dt.timedelta(seconds=r.randrange(hours * 3600))
    down = [(code, a, r.choice([a + dt.timedelta(seconds=r.choice([5, 60, 4000, 90000])), None if code == "b" and a > start + dt.timedelta(hours=60) else a]))
            for code in "ab" for a in (moment(90) for _ in range(12))]
    changes = [(i, r.choice("abc"), f"{moment(96):%Y-%m-%d %H:%M:%S}", "forwarded") for i in range(300)]
    changes += [(900, "a", "2024-01-02 19:00:00", "forwarded"), (901, "a", "2024-01-02 19:00:01", "forwarded"), (902, "a", "2024-01-02 06:00:00", "local")]
    want = {}
    for i, code, made, outcome in changes:
        t, missed = dt.datetime.fromisoformat(made), 0
        t += dt.timedelta(seconds=-t.second % 60)
        while outcome == "forwarded":
            if dt.time(7) <= t.time() <= dt.time(19):
                if not any(c == code and a <= t and (b is None or b > t) for c, a, b in down):
                    break
                missed += 1
            t += dt.timedelta(minutes=1)
            if t > start + dt.timedelta(days=9):
                outcome = "held"
        want[i] = (outcome, t, missed) if outcome == "forwarded" else (outcome, None, None)
    found = outages.reach_peers(spark.createDataFrame(changes, "seq int, destination string, created_at string, outcome string"),
                                spark.createDataFrame(down, schemas.NODE_OUTAGES))
    assert {x["seq"]: (x["outcome"], x["forwarded_at"], x["missed"]) for x in found.collect()} == want
    assert "held" in {o for o, _, _ in want.values()}


@pytest.mark.parametrize("ranges", [None, 1, 6])
def test_history_against_a_dictionary(spark, ranges):
    queue, member = _queue(spark, 11, 400), _members(spark)
    classified = classify_parsed(parse_changes(with_origin(queue)), member).checkpoint()
    rows = {tuple(r[k] for k in KEY): {c: r[c] for c in schemas.MEMBER_VALUE_COLUMNS} for r in member.collect()}
    want, number = [], defaultdict(int)
    for key, row in rows.items():
        number[key] = 1
        want.append([*key, 1, None, None, None, *row.values()])
    current = {key: version for key, version in zip(rows, want)}
    applied = classified.filter("outcome = 'applied'").collect()
    for c in sorted(applied, key=lambda c: (c["tran_date"], c["tran_time"], c["origin"], c["seq"])):
        key, at = tuple(c[k] for k in KEY), f"{c['tran_date']} {c['tran_time']}"
        if key in current:
            current.pop(key)[5] = at
        if c["stmt_op"] == "D":
            rows.pop(key)
            continue
        row = dict.fromkeys(schemas.MEMBER_VALUE_COLUMNS) if c["stmt_op"] == "I" else dict(rows[key])
        for name, text in zip(c["columns"], c["literals"]):
            row[name] = None if text == "NULL" else int(text) if name == "points" else text.strip("'")
        rows[key] = row
        number[key] += 1
        current[key] = [*key, number[key], at, None, c["seq"], *row.values()]
        want.append(current[key])
    found = member_history(classified, member, num_ranges=ranges)
    assert sorted(map(str, (list(r) for r in found.drop("origin").collect()))) == sorted(map(str, want))
    after = apply_changes(member, classified)
    columns = [*KEY, *schemas.MEMBER_VALUE_COLUMNS]
    assert sorted(map(str, found.filter("valid_to is null").select(columns).collect())) == sorted(map(str, after.select(columns).collect()))


def test_history_splits_only_large_keys(spark, monkeypatch):
    queue, member = _queue(spark, 12, 300), _members(spark)
    classified = classify_parsed(parse_changes(with_origin(queue)), member).checkpoint()
    rows = lambda: sorted(map(str, member_history(classified, member).collect()))
    want, split, cut = sorted(map(str, member_history(classified, member, num_ranges=4).collect())), history.split_hot, []
    segment = history.segment_rows
    monkeypatch.setattr(history, "segment_rows", lambda df, *more: cut.append(df) or segment(df, *more))
    assert rows() == want and not cut
    monkeypatch.setattr(history, "split_hot", lambda df, keys: split(df, keys, hot_rows=5))
    assert rows() == want and cut


def _odd_members(spark, seed):
    r = random.Random(seed)
    text = lambda: None if r.random() < 0.2 else "".join(r.choice("a'{}\\, =;0é") for _ in range(r.randint(0, 7)))
    rows = [(d, "shop", str(k), text(), text(), None, r.choice([k, 1]), text(), None, text(), dt.datetime(2024, 1, 1 + r.randrange(3)))
            for d in ("00", "01", "02", "24") for k in range(40) if r.random() < 0.8]
    return spark.createDataFrame(rows, schemas.MEMBER_ROWS)


def test_written_statements_read_back(spark):
    """Updates, inserts and deletes queued from differences bring the copies to the wanted state."""
    before, after, nodes = _odd_members(spark, 1), _odd_members(spark, 2), _nodes(spark)
    changes = compare.differences(before, after).withColumns({"source": F.lit("00"), "updated_at": F.lit("2024-02-01").cast("timestamp_ntz")})
    queue = compare.as_queued(changes, nodes, "test").checkpoint()
    outcomes = classify_network(queue, before, nodes).checkpoint()
    assert outcomes.count() == changes.count() == outcomes.filter("outcome = 'applied'").count()
    plain = lambda df: sorted(str([v if not isinstance(v, str) or r["destination"] != "24" else v.replace("\\", "") for v in r])
                              for r in df.select(*KEY, *schemas.MEMBER_VALUE_COLUMNS).collect())
    assert plain(apply_changes(before, outcomes)) == plain(after)  # the web copy loses backslashes


def test_copies_agree_after_reconciling(spark):
    member, nodes = _odd_members(spark, 3).filter("destination <> '24'"), _nodes(spark)
    updates = compare.drifted_copies(member).withColumn("op", F.lit("U"))
    after = sync_in(compare.as_queued(updates, nodes, "test"), member, nodes, persist=True).member
    assert updates.count() and after.count() == member.count()
    people = after.groupBy("db_name", "row_key").agg(F.count_distinct(F.struct(*schemas.MEMBER_VALUE_COLUMNS)).alias("n"))
    assert people.filter("n > 1").count() == 0


def test_finished_relay_delivers_nothing_again(spark):
    queue, nodes, claims, member = _queue(spark, 6), _nodes(spark), _claims(spark), _members(spark)
    crossed = spark.createDataFrame([("01", "00", "01", s, None) for s in range(1, 60)] * 2
                                    + [("00", "24", o, s, None) for s in range(30, 90) for o in ("00", "01")], schemas.HOP_DELIVERIES)
    first = resume_relay(queue, member, nodes, claims, crossed, "00")
    outcomes = first.outcomes.checkpoint()
    hops = {r["hop"] for r in outcomes.collect()}
    assert {"delivered", "forwarded", "local"} <= hops and outcomes.count() == queue.filter("destination = '24'").select("seq").distinct().count()
    assert first.ledger.count() == outcomes.filter("outcome = 'error'").count()
    again = resume_relay(queue, first.member, nodes, claims, crossed.unionByName(new_deliveries(outcomes, "00")), "00").outcomes.collect()
    assert "forwarded" not in {r["hop"] for r in again}
    failed = {r["seq"] for r in outcomes.collect() if r["outcome"] == "error"}
    assert {r["seq"] for r in again if r["outcome"] not in (None, "delivered")} == failed
