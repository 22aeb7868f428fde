"""Service jobs on the small tables, against what the single passes return."""

from collections import Counter

from pyspark.sql import functions as F

from relayspark import schemas
from relayspark.jobs import services
from relayspark.jobs.common import load
from relayspark.jobs.reference_sql import PUBLISH_PASS, SYNC_IN_MEMBER_COPIES, SYNC_IN_PASS, SYNC_OUT_PASS
from relayspark.operators import compare
from relayspark.plans.inbound import sync_in

from helpers import bag, duck


def test_pass_log_names_every_failure_once(spark, odd):
    con = duck(odd)
    want = {("sync_out", "00", d) for _, _, d, outcome in con.execute(SYNC_OUT_PASS).fetchall() if outcome == "held"}
    for processor, sql in (("sync_in", SYNC_IN_PASS), ("web_publish", PUBLISH_PASS)):
        want |= {(processor, d, str(seq)) for _, seq, d, _, outcome in con.execute(sql).fetchall() if outcome == "error"}
    lines = services.pass_log(spark, odd).collect()
    assert Counter((r.processor, r.node, r.subject) for r in lines) == Counter(want) and {"sync_in", "sync_out"} <= {p for p, _, _ in want}
    assert all(r.message for r in lines)


def test_compacted_backlog_has_the_same_effect(spark, small):
    """One pass over the net changes leaves the copies that the whole backlog leaves."""
    member, nodes = load(spark, small, "member_rows", "sync_nodes")
    net = services.compact_backlog(spark, small)
    queue = compare.as_queued(net.withColumns({"source": F.lit("00"), "updated_at": F.lit("2024-04-01").cast("timestamp_ntz")}), nodes, "test")
    result = sync_in(queue, member, nodes, persist=True)
    assert result.outcomes.count() == result.outcomes.filter("outcome = 'applied'").count() == net.count() > 0
    columns = [*schemas.MEMBER_KEY, *schemas.MEMBER_VALUE_COLUMNS]
    want = duck(small).execute(f"SELECT {', '.join(columns)} FROM ({SYNC_IN_MEMBER_COPIES})").fetchall()
    assert bag(result.member.select(columns).collect(), columns) == bag(want, columns)
