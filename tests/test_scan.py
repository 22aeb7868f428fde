"""Ordered scans give the same answer whether a key is split or not, and stored rows are computed once."""

import random

from relayspark.operators.scan import last_state_before, running_totals, split_hot
from relayspark.sources.storage import store_once


def _rows(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "a", "b", None]), n, rng.choice([True, False, None]), rng.randint(-5, 5)) for n in range(400)]
    return spark.createDataFrame(rows, "k string, n int, state boolean, amount int").repartition(5)


def test_large_keys_are_split_with_the_same_result(spark):
    rows = _rows(spark)
    first = spark.createDataFrame([("hot", True), ("a", False), ("unused", True)], "k string, state boolean")
    whole = last_state_before(rows, ["k"], ["n"], "state", first, num_ranges=1)
    split = last_state_before(rows, ["k"], ["n"], "state", first, hot_rows=100)
    rest, hot = split_hot(rows, ["k"], 100)
    assert {r.k for r in hot.collect()} == {"hot"} and {r.k for r in rest.collect()} == {"a", "b", None}
    got = lambda df: sorted((r.n, r.state_before) for r in df.collect())
    assert len(got(whole)) == 400 and got(split) == got(whole)


def test_totals_by_window_equal_totals_by_range(spark):
    rows = _rows(spark).filter("k is not null")
    first = spark.createDataFrame([("hot", 7), ("unused", 1)], "k string, amount int")
    got = [sorted((r.n, r.before_amount, r.total_amount) for r in running_totals(rows, ["k"], ["n"], ["amount"], first, ranges).collect())
           for ranges in (None, 1, 4)]
    assert got[0] == got[1] == got[2]


def test_stored_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    kept = store_once(spark.range(100).mapInPandas(count, "id long"))
    assert kept.count() == 100 and kept.count() == 100
    assert seen.value == 100
