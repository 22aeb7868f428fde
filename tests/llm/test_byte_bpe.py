"""Tree encoding against encoding each text in one go, and exact round trips."""

import hashlib
import random

import pytest

from relayspark.llm import byte_bpe
from rows import frame, odd_texts


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.mark.parametrize("leaf", [3, 40, 500])
def test_joined_halves_equal_one_pass(ranks, leaf):
    tree, whole = byte_bpe.ByteBpe(ranks, leaf=leaf), byte_bpe.ByteBpe(ranks, leaf=1 << 40)
    r = random.Random(leaf)
    pieces = ["the", " ", "  ", "\n", "\n\n ", "'s", "'", "don't", "日本語", "é", "́", "123", "!!", "\t", "　", "\x1f",
              "\x85", "\U0001f600", "word", "Wörter", " x"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randint(0, 400))) for _ in range(150)]
    for text in texts + [t for t in odd_texts() if t and len(t) < 50000]:
        ids = tree.encode(text)
        assert ids == whole.encode(text)
        assert tree.decode(ids) == text.encode()


def test_digests_and_decoding(spark, ranks):
    texts = odd_texts()
    docs = frame(spark, texts)
    whole = byte_bpe.ByteBpe(ranks, leaf=1 << 40)
    for r in byte_bpe.round_trip_digests(docs, ranks).collect():
        text = texts[r["doc_id"]] or ""
        ids = whole.encode(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    back = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_empty_table(spark, ranks):
    assert byte_bpe.round_trip_digests(frame(spark, []), ranks).count() == 0
