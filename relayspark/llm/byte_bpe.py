"""Byte-level BPE encoding and decoding of whole texts as a tree of joins.

A text is encoded in halves, recursively, and neighbours are joined.  Tokens
near the seam may differ from those of the whole text, so a window around it is
encoded again.  The window grows until it starts and ends where a space or line
feed follows another character: the split pattern never matches across such a
place, so every token outside the window is proven to be final.  The result
equals encoding the text in one go, while no step holds more than a leaf or a
window in the encoder.  Decoding concatenates the bytes of the parts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

from relayspark.llm.common import slices

# Split pattern that goes with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Most characters that are encoded without splitting, and the first window on each side of a seam.
LEAF = 1 << 14
WINDOW = 64
# Characters of the texts whose ids leave a task together.
SLICE_CHARS = 1 << 21

_CUT = re.compile(r"(?<=\S)[ \n]")


class ByteBpe:
    """A tokenizer from the text of a rank file: ``encode`` to ids, ``decode`` to bytes."""

    def __init__(self, ranks: bytes, split: str = SPLIT, leaf: int = LEAF):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={})
        self._lengths = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self._lengths[rank] = len(token)
        self._leaf = leaf
        self.names = [str(i) for i in range(len(self._lengths))]

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._encoding.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        reach, start, end = WINDOW, None, None
        while start is None or end is None:
            low, high = max(0, seam - reach), min(len(text), seam + reach)
            if start is None:
                cuts = [m.start() for m in _CUT.finditer(text, low, seam)]
                start = cuts[-1] if cuts else 0 if low == 0 else None
            if end is None:
                cut = _CUT.search(text, seam + 1, high)
                end = cut.start() if cut else len(text) if high == len(text) else None
            reach *= 4
        inside = self._encoding.encode_ordinary(text[start:end])
        keep = len(left) - self._count(left[::-1], len(text[start:seam].encode()))
        return left[:keep] + inside + right[self._count(right, len(text[seam:end].encode())):]

    def _count(self, ids: list[int], size: int) -> int:
        """How many tokens from the start of ``ids`` make ``size`` bytes."""
        taken, at = 0, 0
        while taken < size:
            taken += self._lengths[ids[at]]
            at += 1
        return at

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf:
            return self._encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file of ``folder`` (by default the one TOKENIZER_DIR names), read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and ``token_ids`` of every row's whole text.

    A null or empty text has no ids.  Rows are encoded one by one, so repeated
    ids and texts need no care; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(shared.value)
        for batch in slices(batches, SLICE_CHARS):
            yield batch.assign(token_ids=[np.array(bpe.encode(t or ""), np.int32) for t in batch.pop("text")])

    return docs.select("doc_id", "lang", "source", "text").mapInPandas(
        run, "doc_id bigint, lang string, source string, token_ids array<int>")


def decode_documents(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from rows with ``doc_id`` and ``token_ids``; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [
                bpe.decode([] if ids is None else list(ids)).decode("utf-8", "replace") for ids in batch["token_ids"]]})

    return tokens.select("doc_id", "token_ids").mapInPandas(run, "doc_id bigint, text string")


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every whole text and keep only digests, so ids never leave their task.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes).  Nulls, repeats and
    empty tables as in :func:`encode_documents`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = bpe.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(bpe.names.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(
                doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]]

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


