"""Write a corpus as entropy-coded token ids in doc_id order, and read it back.

Texts are range-partitioned by doc_id and encoded partition by partition.  A
file holds sections; a section holds whole documents of up to a few million ids,
one frequency table, and independent blocks coded with it (``range_coder``), so
memory is bounded and sections can be decoded anywhere in any order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relayspark.llm import range_coder
from relayspark.llm.common import partitions, slices

MODEL_FILE = "word_bpe_49k.json"
# Id appended to each document.
END_ID = 1
SECTION_IDS = 1 << 22
BLOCK_IDS = 1 << 20
# The tokenizer's split pattern, and how the last token of each piece ends.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# Words of long-settled scripts without white space, on which all versions of Unicode agree.
SPLITS_ALIKE = re.compile("[!-~\xa1-\u0377\u0400-\u052f]+")
# Characters of the texts that are encoded together.
SLICE_CHARS = 1 << 21
# Words whose ids a worker remembers before it starts over.
REMEMBERED = 1 << 20

_SECTION = ("part int, first_id bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
            "frequencies binary, blocks array<binary>")


class WordEncoder:
    """Ids of whole texts, with the ids of each word remembered.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words between spaces and line feeds.  Nor does it join
    the pieces that its split pattern makes of normalised text.  There are far fewer pieces
    than words, and each ends with an id of its own kind, so new ones are encoded in one text.
    """

    def __init__(self, model: str):
        self._tokenizer = Tokenizer.from_str(model)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._words: dict[str, bytes] = {"": b""}
        self._pieces: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new ``words``."""
        if len(self._words) + len(self._pieces) > REMEMBERED:
            self._pieces.clear()
        plain = [w for w in words if SPLITS_ALIKE.fullmatch(w)]
        normal = self._tokenizer.normalizer.normalize_str(" ".join(plain)).split(" ")
        split = [PIECE.findall(w) for w in normal]
        new = [p for p in dict.fromkeys(chain.from_iterable(split)) if p not in self._pieces]
        joined = [" ".join(new[a : a + 64]) for a in range(0, len(new), 64)]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), "<u4")
        cuts = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
        data = ids.tobytes()
        self._pieces.update(zip(new, (data[a:b] for a, b in zip([0, *cuts], cuts)), strict=True))
        self._words.update((w, b"".join(map(self._pieces.__getitem__, p))) for w, p in zip(plain, split))
        others = [w for w in words if w not in self._words]
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._words[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._words) > REMEMBERED:
            self._words = {"": b""}
        new = set().union(*split).difference(self._words)
        if new:
            self._learn(list(new))
        return [b"".join(map(self._words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    return WordEncoder(model)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> str:
    """The tokenizer file of ``folder`` (by default the one TOKENIZER_DIR names), read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _section(part: int, first: int, doc_ids: list, texts: list[bytes]) -> pd.DataFrame:
    ids = np.frombuffer(b"".join(texts), "<u4")
    table = range_coder.frequency_table(ids)
    model = range_coder.Model.load(table)
    places = model.places()
    blocks = [range_coder.encode_block(ids[a : a + BLOCK_IDS], model, places) for a in range(0, len(ids), BLOCK_IDS)]
    return pd.DataFrame([{"part": part, "first_id": first, "n_ids": len(ids), "doc_ids": doc_ids,
                          "lengths": [len(t) // 4 for t in texts], "frequencies": table, "blocks": blocks}])


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` and write the ids in ascending doc_id order to ``path``.

    A null text counts as empty and has the end id alone.  Null doc_ids come
    first; rows that repeat a doc_id follow each other.  An empty table writes no sections.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(shared.value)
        doc_ids, texts, size, first, part = [], [], 0, 0, 0
        for batch in slices(batches, SLICE_CHARS):
            found = encoder.encode([text or "" for text in batch["text"]])
            for doc_id, ids, part in zip(batch["doc_id"], found, batch["part"]):
                texts.append(ids + end)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(texts[-1]) // 4
                if size >= SECTION_IDS:
                    yield _section(part, first, doc_ids, texts)
                    doc_ids, texts, size, first = [], [], 0, first + size
        if texts:
            yield _section(part, first, doc_ids, texts)

    ordered = docs.select("doc_id", "text").repartitionByRange(partitions(spark), "doc_id", F.xxhash64("text"))
    (ordered.sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
     .mapInPandas(run, _SECTION).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and, if asked for, ``token_ids``, all with the end id.

    Checksums are verified; a damaged block fails the read.
    """
    files = spark.read.parquet(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                model = range_coder.Model.load(row.frequencies)
                slots = model.slots()
                found = np.concatenate([range_coder.decode_block(b, model, slots) for b in row.blocks])
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                parts = [found[a:b] for a, b in zip(ends - lengths, ends)]
                out = {"doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64"),
                       "part": row.part, "place": row.first_id + ends - lengths, "n_tokens": lengths,
                       "ids_crc32": [zlib.crc32(p.tobytes()) for p in parts]}
                yield pd.DataFrame(out | ({"token_ids": [p.astype("i4") for p in parts]} if ids else {}))

    schema = "doc_id bigint, part int, place bigint, n_tokens bigint, ids_crc32 bigint"
    rows = files.mapInPandas(run, schema + (", token_ids array<int>" if ids else ""))
    # One row per written partition, not per document.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (files.groupBy("part").agg(F.sum("n_ids").alias("held"))
             .select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base")))
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["token_ids"] * ids)
