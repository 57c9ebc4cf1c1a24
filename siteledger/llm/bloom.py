"""A Bloom filter that holds items at levels, filled by Spark or in one place.

The filter is a row of blocks of 128 KB, as many as its items need. An item's
hash chooses its block, so a block is filled in one place. An item that was put
in is always found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.words import mix

BLOCK_BITS = 20
BLOCK_BYTES = 2**BLOCK_BITS // 8
#: Entries of levels that one block takes.
ENTRIES_PER_BLOCK = 110_000
PROBES = 3
STEP = np.uint64(0x9E3779B97F4A7C15)


def block_of(hashes: np.ndarray, n_blocks: int | np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.asarray(n_blocks, np.uint64)).astype(np.int64)


def _places(hashes: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """The bits inside an item's block (a row for each probe) that stand for its level."""
    h = mix(hashes + np.asarray(level, np.uint64) * STEP)
    return np.stack([(h >> np.uint64(i * BLOCK_BITS)) & np.uint64(2**BLOCK_BITS - 1) for i in range(PROBES)]).astype(np.int64)


def blocks_for(items: DataFrame) -> int:
    """The blocks that a filter over ``items`` (levels) needs."""
    return 1 + (items.agg(F.sum("levels")).first()[0] or 0) // ENTRIES_PER_BLOCK


def blocks(items: DataFrame, n_blocks: int) -> DataFrame:
    """The filter over ``items`` (hash long, levels int), each entered at the levels 1 to ``levels``: block, bits."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("block", pa.array(block_of(b["hash"].to_numpy().view(np.uint64), n_blocks)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict[int, np.ndarray] = {}
        for b in batches:
            block = b["block"].to_numpy()
            order = np.argsort(block, kind="stable")
            h, levels = b["hash"].to_numpy().view(np.uint64)[order], b["levels"].to_numpy()[order]
            bounds = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
            for i, j in zip(bounds[:-1], bounds[1:]):
                m = maps.setdefault(int(block[order[i]]), np.zeros(BLOCK_BYTES, np.uint8))
                _enter(m, h[i:j], levels[i:j])
        for k, m in maps.items():
            yield pa.record_batch([pa.array([k], pa.int64()), pa.array([m.tobytes()], pa.binary())], ["block", "bits"])

    dealt = items.select("hash", "levels").mapInArrow(deal, "hash long, levels int, block long").repartition("block")
    return dealt.mapInArrow(fill, "block long, bits binary")


def build(items: DataFrame, n_blocks: int) -> np.ndarray:
    """The whole filter over ``items`` as one array, a row for each block."""
    out = np.zeros((n_blocks, BLOCK_BYTES), np.uint8)
    for r in blocks(items, n_blocks).toLocalIterator():
        out[r["block"]] |= np.frombuffer(r["bits"], np.uint8)
    return out


def filled(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A filter over items that are at hand, as large as they need."""
    n = 1 + int(levels.sum()) // ENTRIES_PER_BLOCK
    out = np.zeros((n, BLOCK_BYTES), np.uint8)
    _enter(out.reshape(-1), hashes, levels, block_of(hashes, n))
    return out


def _enter(bits: np.ndarray, hashes: np.ndarray, levels: np.ndarray, block: np.ndarray | None = None) -> None:
    """Set the bits of each item at the levels 1 to its own."""
    each = np.repeat(np.arange(len(hashes)), levels)
    nth = np.arange(len(each)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    for at in _places(hashes[each], nth):
        at = at if block is None else at + (block[each] << BLOCK_BITS)
        np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def contains(bits: np.ndarray, hashes: np.ndarray, level: np.ndarray | int = 1, block: np.ndarray | None = None) -> np.ndarray:
    """Which of ``hashes`` the filter holds at ``level``; ``block`` says where each one's block is, if the hash alone doesn't."""
    flat, start = bits.reshape(-1), (block_of(hashes, len(bits)) if block is None else block) << (BLOCK_BITS - 3)
    found = np.ones(len(hashes), bool)
    for at in _places(hashes, level):
        found &= (flat[start + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found
