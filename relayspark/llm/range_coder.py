"""A static range asymmetric numeral system over numpy arrays.

Symbols are dealt to interleaved lanes, so each step codes one symbol of every
lane with a few array operations.  A frequency table is shared by all blocks of
a section; blocks are independent of each other.  Within a block, checkpoints
hold the state of all lanes at regular steps, so parts of a block can be decoded
in parallel too, and each part carries a checksum.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

# Frequencies sum to 2**SCALE; states stay in [2**31, 2**63) and move 32 bits at a time.
SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 2048
# Steps between two checkpoints of a block.
SEGMENT_STEPS = 512

_U = np.uint64


def frequency_table(ids: np.ndarray) -> bytes:
    """Symbols that occur and their frequencies, scaled to 2**SCALE with none below 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    if not len(symbols):
        return b""
    if len(symbols) > 1 << SCALE:
        raise ValueError("more distinct symbols than the scale has room for")
    scaled = np.maximum(1, counts * ((1 << SCALE) - len(symbols)) // counts.sum())
    scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
    return np.concatenate([symbols, scaled]).astype("<u4").tobytes()


@dataclass
class Model:
    """A frequency table with the lookups that coding needs."""

    symbols: np.ndarray
    counts: np.ndarray
    starts: np.ndarray

    @classmethod
    def load(cls, table: bytes) -> "Model":
        both = np.frombuffer(table, "<u4").reshape(2, -1).astype(_U)
        return cls(both[0], both[1], np.concatenate([[0], np.cumsum(both[1])[:-1]]).astype(_U))

    def places(self) -> np.ndarray:
        """For each id up to the largest its symbol's place in the table."""
        found = np.zeros(int(self.symbols[-1]) + 1 if len(self.symbols) else 0, np.uint32)
        found[self.symbols.astype(np.int64)] = np.arange(len(self.symbols))
        return found

    def slots(self) -> np.ndarray:
        """For each of the 2**SCALE slots the place of its symbol in the table."""
        return np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.counts.astype(np.int64))


def encode_block(ids: np.ndarray, model: Model, places: np.ndarray, lanes: int = LANES) -> bytes:
    """One block: header, checkpoints (words before it, checksum, states of all lanes), words."""
    lanes = max(1, min(lanes, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    place = places[ids]
    place = np.concatenate([place, np.zeros(steps * lanes - len(ids), place.dtype)]).reshape(steps, lanes)
    state, words, marks, written = np.full(lanes, LOW, _U), [], [], 0
    for step in range(steps - 1, -1, -1):
        count, start = model.counts[place[step]], model.starts[place[step]]
        full = state >= (count << _U(63 - SCALE))
        if full.any():
            words.append(state[full].astype("<u4"))
            written += len(words[-1])
            state[full] >>= WORD
        state = (state // count << _U(SCALE)) + state % count + start
        if step % SEGMENT_STEPS == 0:
            part = ids[step * lanes : (step + SEGMENT_STEPS) * lanes]
            marks.append((written, zlib.crc32(part.astype("<u4").tobytes()), state.copy()))
    head = struct.pack("<4I", len(ids), lanes, len(marks), written)
    body = b"".join(struct.pack("<2I", written - at, check) + states.astype("<u8").tobytes()
                    for at, check, states in reversed(marks))
    return head + body + b"".join(w.tobytes() for w in reversed(words))


def decode_block(block: bytes, model: Model, slots: np.ndarray, parts: range | None = None) -> np.ndarray:
    """The ids of a block, or of some of its ``parts`` (stretches between checkpoints)."""
    size, lanes, marks, written = struct.unpack_from("<4I", block)
    record = 8 + 8 * lanes
    words = np.frombuffer(block, "<u4", written, 16 + record * marks)
    found = []
    for k in range(marks) if parts is None else parts:
        at, check = struct.unpack_from("<2I", block, 16 + record * k)
        state = np.frombuffer(block, "<u8", lanes, 24 + record * k).astype(_U)
        count = min(size - k * SEGMENT_STEPS * lanes, SEGMENT_STEPS * lanes)
        out = np.empty((-(-count // lanes), lanes), np.uint32)
        for step in range(len(out)):
            slot = state & _U((1 << SCALE) - 1)
            place = slots[slot]
            out[step] = place
            state = model.counts[place] * (state >> _U(SCALE)) + slot - model.starts[place]
            empty = state < LOW
            need = int(np.count_nonzero(empty))
            if need:
                state[empty] = state[empty] << WORD | words[at : at + need]
                at += need
        ids = model.symbols[out.reshape(-1)[:count]].astype("<u4")
        if zlib.crc32(ids.tobytes()) != check:
            raise ValueError("a block of token ids is damaged")
        found.append(ids)
    return np.concatenate(found) if found else np.zeros(0, np.uint32)
