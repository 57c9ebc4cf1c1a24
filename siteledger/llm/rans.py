"""Range asymmetric numeral coding of token ids with a fixed frequency table, many states side by side.

A block deals its ids to ``lanes`` states in turn; all states take a step at
once as one array operation. Each state is coded by itself, renormalised by 32
bits at a time into one common stream. Every ``EVERY`` steps the block keeps a
checkpoint: the states and the place in the stream, so that decoding can begin
there instead of at the block's start.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies of all ids add up to 2 ** SCALE.
SCALE = 18
LANES = 2048
EVERY = 256
LOW = np.uint64(1 << 31)
HALF, K = np.uint64(32), np.uint64(SCALE)
MASK, WORD = np.uint64(2**SCALE - 1), np.uint64(2**32 - 1)
HEAD = struct.Struct("<4sIIIII")  # mark, crc32 of all that follows, ids, lanes, checkpoints, stream words
MARK = b"RNS1"


@dataclass(frozen=True)
class Table:
    """Frequency and first slot of every id, and the id of every slot."""

    frequency: np.ndarray
    start: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, frequency: np.ndarray) -> Table:
        f = frequency.astype(np.uint64)
        return cls(f, np.cumsum(f) - f, np.repeat(np.arange(len(f), dtype=np.uint32), f.astype(np.int64)))


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to the sum 2 ** SCALE; every id that occurs keeps a share."""
    room, used = 2**SCALE, counts > 0
    if not used.any():
        counts, used = np.ones_like(counts), np.ones(len(counts), bool)
    if used.sum() > room:
        raise ValueError(f"more than {room} different ids")
    f = np.where(used, 1 + np.floor(counts / counts.sum() * (room - used.sum())), 0).astype(np.int64)
    f[np.argmax(f)] += room - f.sum()
    return f


def encode(ids: np.ndarray, table: Table) -> bytes:
    """One block with its header."""
    lanes = int(min(LANES, max(1, 1 << (len(ids) // 64).bit_length())))
    steps = -(-len(ids) // lanes)
    padded = np.full(steps * lanes, ids[0] if len(ids) else 0, np.int64)
    padded[: len(ids)] = ids
    frequency, start = (x[padded].reshape(steps, lanes) for x in (table.frequency, table.start))
    x, stream, size, checkpoints = np.full(lanes, LOW), [], 0, []
    for t in range(steps - 1, -1, -1):
        f = frequency[t]
        full = x >= f << np.uint64(63 - SCALE)
        if full.any():
            stream.append((x[full] & WORD).astype("<u4")[::-1])
            size += len(stream[-1])
            x = np.where(full, x >> HALF, x)
        q = x // f
        x = (q << K) + (x - q * f) + start[t]
        if t % EVERY == 0:
            checkpoints.append(struct.pack("<I", size) + x.astype("<u8").tobytes())
    words = np.concatenate(stream)[::-1] if stream else np.zeros(0, "<u4")
    body = b"".join(checkpoints[::-1]) + words.tobytes()
    rest = HEAD.pack(MARK, 0, len(ids), lanes, len(checkpoints), size)[8:] + body
    return MARK + struct.pack("<I", zlib.crc32(rest)) + rest


def decode(block: bytes, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids [first, last) of a block, from the checkpoint before them."""
    mark, crc, n, lanes, marks, size = HEAD.unpack_from(block)
    if mark != MARK or zlib.crc32(memoryview(block)[8:]) != crc:
        raise ValueError("the block is damaged")
    last = n if last is None else last
    if first >= last:
        return np.zeros(0, np.uint32)
    each, nth = 4 + 8 * lanes, first // lanes // EVERY
    words = np.frombuffer(block, "<u4", size, HEAD.size + marks * each).astype(np.uint64)
    (left,) = struct.unpack_from("<I", block, HEAD.size + nth * each)
    x, at = np.frombuffer(block, "<u8", lanes, HEAD.size + nth * each + 4).copy(), size - left
    steps = range(nth * EVERY, -(-last // lanes))
    out = np.empty((len(steps), lanes), np.uint32)
    for row in out:
        slot = x & MASK
        ids = table.slots[slot]
        row[:] = ids
        x = table.frequency[ids] * (x >> K) + slot - table.start[ids]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << HALF) | words[at : at + len(low)]
        at += len(low)
    skip = nth * EVERY * lanes
    return out.ravel()[first - skip : last - skip]
