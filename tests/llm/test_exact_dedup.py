"""Exact duplicates against a dictionary of whole texts."""

import hashlib
from collections import defaultdict

from relayspark.llm import exact_dedup
from rows import frame, odd_texts


def test_groups_match_whole_text_comparison(spark):
    same_start = ["p" * 300 + c for c in "abca"]
    texts = odd_texts() + same_start
    found = {r["doc_id"]: r for r in exact_dedup.copy_groups(frame(spark, texts), digests=True).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert r["full_hash"] == hashlib.sha256(text.encode()).hexdigest()


def test_only_open_groups_are_hashed(spark):
    found = {r["doc_id"]: r["full_hash"] for r in exact_dedup.copy_groups(frame(spark, ["aa", "ab", "ccc", "aa"])).collect()}
    assert found[1] is None and found[2] is None and found[0] == found[3] is not None


def test_drop_copies_keeps_columns_and_one_row(spark):
    docs = frame(spark, ["a", "a", "a", "b", "b", None, "", "c"], ids=[1, 3, 3, 4, None, None, None, 5])
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in kept.collect()) == [(-1, ""), (3, "a"), (4, "b"), (5, "c")]


def test_empty_table(spark):
    assert exact_dedup.copy_groups(frame(spark, [])).count() == 0
    assert exact_dedup.drop_copies(frame(spark, [])).count() == 0
