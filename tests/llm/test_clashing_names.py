"""Columns of the input that carry the operators' own names come out unchanged."""

import pytest
from pyspark.sql import functions as F

from relayspark.llm import exact_dedup, mixing, near_duplicates, toxicity
from rows import frame, near_copies

NAMES = ["mix_id", "mix_copies", "by_id", "by_source", "by_hash", "copies", "text_hash", "turn", "copy_id", "copy_hash",
         "row_hash", "row_hash__", "rows", "stays", "toxicity", "component_id", "piece", "words"]


@pytest.mark.parametrize("drop", [mixing.take_mix, exact_dedup.drop_copies, near_duplicates.drop_near_duplicates])
def test_rows_come_out_whole(spark, drop):
    docs = frame(spark, near_copies(groups=3) + ["a b c", "a b c", None, ""])
    clashing = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in NAMES})
    found = drop(clashing)
    assert found.columns == clashing.columns
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in drop(docs).collect())
    assert all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in NAMES)


def test_score_under_another_name(spark):
    docs = frame(spark, ["a b", "c"]).withColumn("toxicity", F.lit("own"))
    model = toxicity.train(["a b", "c"], [True, True])
    found = toxicity.score_toxicity(docs, model, "score").collect()
    assert [r["toxicity"] for r in found] == ["own"] * 2 and all(0 <= r["score"] <= 1 for r in found)
