"""Settling a pass: what each output holds, and how often the queue's texts are moved."""

import pytest

from relayspark import schemas
from relayspark.operators import settle

OUTCOMES = "origin string, seq long, outcome string, valid boolean, table string, db_name string, row_ok boolean, stmt_op string"


@pytest.fixture
def settled(spark):
    """Made-up changes 1 to 5, of which the first stands twice and the last was not tried."""
    change = lambda seq: (seq, None, "2024-01-01", "08:00:00", "01", "00", "db", "k", "U", f"text {seq}", "1", "2024-01-01 08:00:00", "t", None)
    queue = spark.createDataFrame([change(seq) for seq in (1, 1, 2, 3, 3, 4, 5)], schemas.CHANGE_QUEUE)
    outcomes = spark.createDataFrame([("01", seq, outcome, True, "member", "db", True, "I") for seq, outcome in
                                      ((1, "applied"), (2, "not_found"), (3, "error"), (4, "applied"))], OUTCOMES)
    return queue, outcomes


def test_every_change_that_was_not_applied_is_in_one_output(settled):
    rest = settle.unapplied(*settled)
    assert [tuple(r) for r in settle.not_found(rest).select("origin", "seq", "error").collect()] == [("01", 2, None)]
    assert sorted((r.seq, r.statement, r.error) for r in settle.left_queued(rest).collect()) == [
        (3, "text 3", "duplicate key on insert"), (5, "text 5", None)]


def test_statements_are_shuffled_once(spark, settled):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = settle.acknowledge(*settled)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # the queue and the outcomes
