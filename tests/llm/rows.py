"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, bucket string"


def frame(spark, texts, ids=None, sources=None):
    """A documents table with extra columns whose names the operators use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    sources = [f"s{i % 3}" for i in range(len(texts))] if sources is None else sources
    rows = [(i, t, None, s, None if t is None else len(t), "x", None) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, very short and long texts, repeats, and characters of every UTF-8 length."""
    long = " ".join(f"word{i % 977}é" for i in range(30000))
    return [None, "", " \n\t", "a", "a", "A", "one two three", "One two  three", "naïve café 日本語 \U0001f600 x",
            "x" * 40000, long, long, long + " end", "tab\tvtab\x0bunit\x1fnel\x85nbsp\xa0end", "line\r\n\r\n  line",
            "1234 it's they'll 'tis ́a", None, "end\n"]


def near_copies(seed: int = 3, groups: int = 12) -> list[str]:
    """Texts with copies around the similarity threshold, one shared passage, and one large group."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefg") for _ in range(r.randint(2, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = []
    for g in range(groups):
        words = [word() for _ in range(r.randint(8, 150))]
        for _ in range(60 if g == 0 else r.randint(1, 6)):
            copy = list(words)
            for _ in range(r.randint(0, 1 + len(words) // 30)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper() if r.random() < 0.1 else " ".join(copy))
        texts.append(" ".join(words[:40]) + " " + passage)
    return texts
