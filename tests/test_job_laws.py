"""Jobs whose results are random or open-ended, checked by their laws.

Each compares the job with a brute-force statement of its law over the same
tables: round trips for encryption, per-change bookkeeping for parking and
the error ledger, pass counts for retries.
"""

import duckdb
from pyspark.sql import functions as F

from relayspark.functions.protect import decrypt_text, key_from_hex
from relayspark.jobs import logs, network, replay
from relayspark.jobs.common import PROTECTION_KEY_HEX
from relayspark.jobs.reference_sql import PUBLISH_PASS, SYNC_IN_PASS

from helpers import duck


def test_encrypt_columns_round_trip(spark, small):
    enc = logs.encrypt_columns(spark, small)
    key = key_from_hex(PROTECTION_KEY_HEX)
    back = enc.select("destination", "row_key", decrypt_text(F.col("phone"), key).alias("phone"),
                      decrypt_text(F.col("email"), key).alias("email"))
    member = spark.read.parquet(f"{small}/member_rows.parquet").select("destination", "row_key", "phone", "email")
    assert sorted(back.collect()) == sorted(member.collect())


def test_decrypt_registry_reads_what_encrypt_wrote(spark, small):
    nodes = spark.read.parquet(f"{small}/sync_nodes.parquet")
    out = network.decrypt_registry(spark, small).collect()
    assert len(out) == nodes.count()
    assert {r["code"] for r in out} == {r["code"] for r in nodes.collect()}


def test_peer_connections_never_return_passwords(spark, small):
    peers = network.peer_connections(spark, small)
    assert "db_password" not in peers.columns
    routes = network.build_routes(spark, small)
    assert sorted((r.sender, r.peer) for r in peers.collect()) == sorted((r.sender, r.peer) for r in routes.collect())


def test_fingerprint_column(spark, small):
    got = {(r.destination, r.row_key): r.fingerprint for r in logs.fingerprint_column(spark, small).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT destination, row_key, name FROM read_parquet('{small}/member_rows.parquet')").fetchall()
    import hashlib
    for d, k, name in rows:
        want = None if name is None else hashlib.md5(name.encode("utf-16-le")).hexdigest().upper()
        assert got[(d, k)] == want


def test_park_failed(spark, odd):
    parked = {(r.origin, r.seq): r for r in replay.park_failed(spark, odd).collect()}
    con = duck(odd)
    outcomes = {(o, s): out for o, s, _, _, out in con.execute(SYNC_IN_PASS).fetchall()}
    queue = {(o, s): e for s, o, e in con.execute(
        "SELECT DISTINCT seq, coalesce(origin, source), error FROM change_queue").fetchall()}
    assert set(parked) == set(queue)
    for cid, row in parked.items():
        if outcomes.get(cid) == "error":
            assert row.parked and row.error
        else:
            assert row.error == queue[cid]
            assert row.parked == (queue[cid] is not None)


def test_record_publish_errors(spark, small):
    ledger = replay.record_publish_errors(spark, small).collect()
    errors = {(o, s) for o, s, _, _, out in duck(small).execute(PUBLISH_PASS).fetchall() if out == "error"}
    assert sorted((r.origin, r.ref) for r in ledger) == sorted(errors)
    assert all(r.message and r.pass_id == 1 for r in ledger)


def test_publish_retry_passes_laws(spark, small):
    rows = replay.publish_retry_passes(spark, small).collect()
    first = {(o, s): out for o, s, _, _, out in duck(small).execute(PUBLISH_PASS).fetchall()}
    assert {(r.origin, r.seq) for r in rows} == set(first)
    for r in rows:
        assert 1 <= r.passes <= 3
        if r.outcome == "error":
            assert r.ledger_rows == r.passes and r.passes == 3
        else:
            assert r.ledger_rows == r.passes - 1
        if first[(r.origin, r.seq)] != "error":
            assert r.passes == 1 and r.outcome == first[(r.origin, r.seq)]


def test_relay_and_cycle_account_for_changes(spark, small):
    relay = network.relay_to_web(spark, small).collect()
    assert len({(r.origin, r.seq) for r in relay}) == len(relay)
    assert all(r.publish_outcome is None or r.route_outcome in ("forwarded", "local") for r in relay)
    cycle = network.sync_cycle(spark, small).collect()
    distinct = duck(small).execute("SELECT count(DISTINCT seq) FROM change_queue").fetchone()[0]
    assert len(cycle) == distinct == len({(r.origin, r.seq) for r in cycle})
