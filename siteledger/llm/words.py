"""Words of whole text columns as arrays: boundaries and 64-bit hashes, without a Python loop over words.

The kernels work on the UTF-8 bytes of an Arrow string column. A word is a
run of bytes that a ``Kind`` accepts; every byte of a non-ASCII character is
accepted or refused alike, so words never split a character. A word's hash is
a polynomial over its bytes modulo 2**64, taken from running sums and mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is a portion of its own.
PORTION = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 3
M1, M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
S33, S29 = np.uint64(33), np.uint64(29)


@dataclass(frozen=True)
class Kind:
    """Which bytes make words, and the value that each byte has in a hash."""

    accepts: np.ndarray
    values: np.ndarray


def kind(separators: bytes, fold: bool) -> Kind:
    """``separators`` part words. With ``fold``, A-Z count as a-z in hashes."""
    accepts = np.ones(256, bool)
    accepts[list(separators)] = False
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return Kind(accepts, values)


SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Runs without white space, as written.
EXACT = kind(SPACES, fold=False)
#: Runs without white space, A-Z read as a-z.
FOLDED = kind(SPACES, fold=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, A-Z read as a-z.
LETTERS = kind(bytes(b for b in range(128) if not chr(b).isalnum()), fold=True)
#: Everything but line feeds, as written.
LINES = kind(b"\n", fold=False)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> S33)) * M1
    h = (h ^ (h >> S29)) * M2
    return h ^ (h >> S33)


class _Powers:
    """Powers of the hash's base and of its inverse, as far as any text has needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, PORTION * 2)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                p = np.full(size, base, np.uint64)
                p[0] = 1
                setattr(self, name, np.cumprod(p))
        return self.up, self.down


_powers = _Powers()


@dataclass
class Portion:
    """Consecutive texts: the rows [row, row + n), their bytes, and where each one starts (n + 1 offsets)."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a portion: first byte, byte after the last, hash; text i has the words [first[i], first[i + 1])."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def portions(column: pa.Array, size: int = PORTION) -> Iterator[Portion]:
    """Cut a string column, NULL read as empty, into runs of whole texts of about ``size`` bytes."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Portion(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def words(p: Portion, kind: Kind) -> Words:
    """The words of every text of a portion, in order."""
    inside = kind.accepts[p.data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = p.offsets[:-1][np.diff(p.offsets) > 0]
    before[edges] = False
    after[edges - 1] = False  # the last byte of the text before; of the last text for the first edge
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, hashed(p.data, kind, starts, ends), np.searchsorted(starts, p.offsets))


def hashed(data: np.ndarray, kind: Kind, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``data`` between ``starts`` and ``ends``."""
    up, down = _powers.to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(kind.values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the number of each run's first word."""
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = w.hashes[:n].copy()
    for i in range(1, size):
        h = h * np.uint64(BASE) + w.hashes[i : i + n]
    text = w.text
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(h[at]), at


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes standing in the texts ``text``: is it one found earlier in its text; is it found twice or more there."""
    key = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    later, any_ = np.empty(len(key), bool), np.empty(len(key), bool)
    later[order], any_[order] = same[:-1], same[:-1] | same[1:]
    return later, any_
