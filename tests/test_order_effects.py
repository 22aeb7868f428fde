"""Arrival-order effects against two brute-force replays in DuckDB."""

from relayspark.jobs import replay
from relayspark.jobs.reference_sql import SYNC_IN_MEMBER_COPIES

from helpers import duck, norm

VALUES = ["name", "grade", "balance", "points", "phone", "email", "note"]
TIME_ORDER = "ORDER BY tran_date, tran_time, origin, seq"


def test_arrival_order_effects(spark, data_root):
    # The smallest tables have no late change that collides with a newer one.
    tables = f"{data_root}/sf0.01"
    con = duck(tables)
    by_arrival_sql = SYNC_IN_MEMBER_COPIES.replace(TIME_ORDER, "ORDER BY substr(created_at, 1, 10), tran_date, "
                                                               "tran_time, origin, seq")
    cols = ["destination", "db_name", "row_key", *VALUES]

    def rows(sql):
        res = con.execute(sql)
        names = [d[0] for d in res.description]
        return {tuple(r[names.index(k)] for k in cols[:3]): {c: norm(r[names.index(c)]) for c in VALUES}
                for r in res.fetchall()}

    t, a = rows(SYNC_IN_MEMBER_COPIES), rows(by_arrival_sql)
    want = {}
    for key in set(t) | set(a):
        diff = sorted(c for c in VALUES if key in t and key in a and t[key][c] != a[key][c])
        if (key in t) != (key in a) or diff:
            want[key] = (key in t, key in a, diff)
    got = {(r.destination, r.db_name, r.row_key): (r.by_time_present, r.by_arrival_present, sorted(r.differing))
           for r in replay.arrival_order_effects(spark, tables).collect()}
    assert want and got == want
