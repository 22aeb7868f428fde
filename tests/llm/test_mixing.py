"""Source mixing against targets computed one source at a time."""

import re
from collections import defaultdict

import pytest

from relayspark.llm import mixing
from rows import frame, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes, weights=mixing.WEIGHTS, share=1.5, most=2):
    """Pour the words out by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full, out = share * sum(sizes.values()), set(), {}
    while True:
        open_ = [s for s in order if s not in full]
        rest = left - sum(most * sizes[s] for s in full)
        out = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[o] for o in open_) for s in order}
        above = {s for s in open_ if out[s] > most * sizes[s] + 1e-9}
        if not above:
            return out
        full |= above


def test_targets_and_words_taken(spark):
    texts = ["w " * (1 + i * 7 % 50) for i in range(900)] + odd_texts()
    sources = [None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 7}" for i in range(len(texts))]
    docs = frame(spark, texts, sources=sources)
    rows = mixing.mix_sources(docs, node_rows=50).collect()
    assert len(rows) == len(texts)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["words"] == len(WORD.findall(texts[r["doc_id"]] or ""))
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["words"]
        taken[r["source"]] += r["words"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["words"])
    want = targets(sizes)
    for r in rows:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]]
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source]
    again = mixing.mix_sources(docs.repartition(5), node_rows=50).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in rows}


def test_equal_sources_share_all_words(spark):
    for count in (2, 4, 6, 7):
        sizes = {f"s{i}": 900 for i in range(count)}
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r["source"]: r["target"] for r in rows} == pytest.approx(targets(sizes))
        assert sum(r["target"] for r in rows) == pytest.approx(1.5 * 900 * count)


def test_expected_copies_follow_the_target(spark):
    docs = frame(spark, ["w " * (5 + i % 4) for i in range(40)], sources=["a"] * 20 + ["b"] * 20)
    total = sum(sum(r["copies"] for r in mixing.mix_sources(docs, share=0.5, seed=s).filter("source = 'a'").collect())
                for s in range(5))
    assert total / 5 == pytest.approx(20 * 0.5 * 2 * 0.75, abs=1.5)


def test_take_mix_repeats_rows(spark):
    docs = frame(spark, ["a b", "a b", "c", "", None, "d e f"], ids=[1, 1, 2, 3, None, None], sources=["x", "x", None, "y", "y", "x"])
    mix = mixing.take_mix(docs)
    assert mix.columns == docs.columns
    planned = sum(r["copies"] * r["repeats"] for r in mixing.mix_sources(docs).collect())
    assert mix.count() == planned


def test_empty_table(spark):
    assert mixing.mix_sources(frame(spark, [])).count() == 0
