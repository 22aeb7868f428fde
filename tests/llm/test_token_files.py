"""Token files: exact round trips of the coder and of whole tables."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from relayspark.llm import range_coder, token_files
from rows import frame, odd_texts


@pytest.mark.parametrize("size,symbols", [(1, 1), (63, 5), (1000, 1), (70001, 40000), (3_000_000, 300)])
def test_blocks_round_trip(size, symbols):
    ids = (np.random.default_rng(size).zipf(1.3, size) % symbols).astype(np.uint32)
    table = range_coder.frequency_table(ids)
    model = range_coder.Model.load(table)
    block = range_coder.encode_block(ids, model, model.places())
    slots = model.slots()
    assert (range_coder.decode_block(block, model, slots) == ids).all()
    lanes = np.frombuffer(block, "<u4", 4)[1]
    stretch = int(lanes) * range_coder.SEGMENT_STEPS
    last = -(-size // stretch) - 1
    assert (range_coder.decode_block(block, model, slots, range(last, last + 1)) == ids[last * stretch:]).all()


def test_damage_is_noticed():
    ids = np.arange(5000, dtype=np.uint32) % 700
    model = range_coder.Model.load(range_coder.frequency_table(ids))
    block = bytearray(range_coder.encode_block(ids, model, model.places()))
    block[-3] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_block(bytes(block), model, model.slots())


def test_file_holds_ids_in_order(spark, tmp_path, monkeypatch):
    texts = odd_texts() + [f"Document number {i}, it's <|endoftext|> here" for i in range(60)]
    ids = list(range(0, 2 * len(texts), 2))[::-1]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.MODEL_FILE))
    tokenizer.encode_special_tokens = True
    path = str(tmp_path / "files")
    token_files.write_token_files(frame(spark, texts, ids=ids), path, token_files.read_model())
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in found] == sorted(ids)
    start = 0
    for r, text in zip(found, texts[::-1]):
        want = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert list(r["token_ids"]) == list(want)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_empty_table_and_null_ids(spark, tmp_path):
    model = token_files.read_model()
    token_files.write_token_files(frame(spark, []), str(tmp_path / "none"), model)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    token_files.write_token_files(frame(spark, ["a", "b", "c"], ids=[None, 1, 1]), str(tmp_path / "odd"), model)
    assert [r["doc_id"] for r in token_files.read_token_files(spark, str(tmp_path / "odd")).orderBy("start").collect()] == [None, 1, 1]
