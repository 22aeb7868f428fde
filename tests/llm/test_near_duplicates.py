"""Near duplicates against all pairs of shingle sets."""

import re

import pytest

from relayspark.llm import near_duplicates
from relayspark.llm.components import connected_components
from relayspark.llm.common import flag_ids
from rows import frame, near_copies, odd_texts


def brute(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                    a, b = sorted((top(i), top(j)))
                    root[b] = a
    return {i: (len(sets[i]), top(i)) for i in range(len(texts))}


@pytest.mark.parametrize("seed,group_rows", [(3, 256), (4, 4)])
def test_components_match_all_pairs(spark, seed, group_rows):
    texts = odd_texts() + near_copies(seed)
    found = near_duplicates.near_duplicates(frame(spark, texts).repartition(6), group_rows=group_rows)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == brute(texts)


def test_shared_passage_with_own_words_links_only_similar_texts(spark):
    passage = " ".join(f"p{i}" for i in range(24))
    texts = [f"{passage} " + " ".join(f"d{d}w{i}" for i in range(d % 9)) for d in range(60)]
    found = near_duplicates.near_duplicates(frame(spark, texts).repartition(5), group_rows=3)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == brute(texts)


def test_repeated_id_keeps_the_links_of_each_text(spark):
    short = " ".join(f"s{i}" for i in range(30))
    texts = [short, " ".join(f"l{i}" for i in range(300)), short + " x", "nothing else"]
    found = near_duplicates.near_duplicates(frame(spark, texts, ids=[4, 4, 2, 9]), group_rows=1)
    assert sorted((r[0], r[2]) for r in found.collect()) == [(2, 2), (4, 2), (4, 2), (9, 9)]


def test_repeated_id_may_have_a_blank_text(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = frame(spark, [text, text + " x", None, " \n", "other words", ""], ids=[2, 4, 4, 4, 9, 2])
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in found) == [(2, 0, 2), (2, 96, 2), (4, 0, 4), (4, 0, 4), (4, 97, 2), (9, 1, 9)]
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == [(2, ""), (2, text), (4, ""), (4, " \n"), (9, "other words")]


def test_one_document_of_each_component_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = frame(spark, [text, text + " x", "other words", None, ""], ids=[7, 5, 9, None, 2])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 2, 5, 9]


def test_id_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(-20000, 20000).union(spark.createDataFrame([(None,)], "id bigint"))
    found = {r["id"] for r in flag_ids(rows, "id", rows.filter("id % 7 = 0"), "maybe").filter("maybe").collect()}
    wanted = {i for i in range(-20000, 20000) if i % 7 == 0}
    assert wanted <= found and len(found) < len(wanted) + 100


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(10, 210)] + [(5, 5), (900, 901), (901, 900)], "a bigint, b bigint")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 10 for i in range(10, 211)}, 900: 900, 901: 900}
