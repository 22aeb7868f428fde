"""Reports without reference SQL, checked against brute-force Python over the same rows."""

import datetime
import re

from relayspark.jobs import statements

from helpers import duck


def test_replay_lag(spark, odd):
    got = {r.destination: r for r in statements.replay_lag(spark, odd).collect()}
    rows = duck(odd).execute("""
        SELECT destination, tran_date, tran_time, created_at
        FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS n FROM change_queue) WHERE n = 1""").fetchall()
    lags = {}
    counts = {}
    for dest, d, t, c in rows:
        counts[dest] = counts.get(dest, 0) + 1
        # Times must be written exactly yyyy-MM-dd HH:mm:ss; unpadded fields are malformed.
        if not all(re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", x or "") for x in (f"{d} {t}", c)):
            continue
        try:
            tran = datetime.datetime.strptime(f"{d} {t}", "%Y-%m-%d %H:%M:%S")
            made = datetime.datetime.strptime(c, "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            continue
        lags.setdefault(dest, []).append(int((made - tran).total_seconds()))
    assert set(got) == set(counts)
    for dest, r in got.items():
        lag = sorted(lags.get(dest, []))
        assert r.changes == counts[dest]
        assert r.timed == len(lag)
        assert r.late == sum(1 for x in lag if x >= 3600)
        if lag:
            assert r.max_lag_seconds == lag[-1]
            assert lag[0] <= r.p50_lag_seconds <= r.p95_lag_seconds <= lag[-1]


def test_hot_keys_with_a_made_up_hot_key(spark):
    # Made-up pending changes: one key holds a third of destination 01.
    from relayspark.operators.reports import hot_keys
    rows = [("01", "shop", "hot")] * 300 + [("01", "shop", f"k{i % 200}") for i in range(600)] + \
           [("02", None, "n")] * 3 + [("02", "shop", "a")] * 3
    df = spark.createDataFrame(rows, "destination string, db_name string, row_key string")
    got = [tuple(r) for r in hot_keys(df, top=3).orderBy("destination", "rank").collect()]
    assert got[0] == ("01", 1, "shop", "hot", 300, 300 / 900)
    assert [g[3] for g in got[1:3]] == ["k0", "k1"]
    assert got[3:] == [("02", 1, None, "n", 3, 0.5), ("02", 2, "shop", "a", 3, 0.5)]
