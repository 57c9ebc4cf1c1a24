"""Token ids of whole texts by a given tokenizer, each distinct piece of text encoded once per worker.

A byte-level tokenizer never joins what stands on two sides of a space that
starts a word, so texts are cut there, and around single line feeds and
strings of special tokens. The pieces repeat a lot; their ids are kept in a hash table of arrays, and a text's
ids are gathered from there.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from siteledger.llm import words

#: Slots of an encoder's table, unless told otherwise; when half of them are taken, it starts anew.
SLOTS = 1 << 22
#: Bytes that are sure to begin or continue a word: ASCII signs, and first bytes of characters from U+00C0 to U+07FF.
SOLID = np.zeros(256, bool)
SOLID[0x21:0x7F] = SOLID[0xC3:0xE0] = True
END = 0


class Encoder:
    """Encodes portions of text with the tokenizer file at ``path``.

    With ``special``, the string of a special token in a text stands for that token, as the tokenizer has it; else it is ordinary text.
    """

    def __init__(self, path: str, special: bool = True, slots: int = SLOTS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        names = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values() if t.special and special]
        self.special = re.compile(b"|".join(sorted(names, key=len, reverse=True))) if names else None
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.width[list(vocabulary.values())] = [len(t) for t in vocabulary]  # a sign for each byte
        self.bytes = 2 if len(self.width) <= 2**16 else 4  # that hold any id
        self.slots = slots
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)  # 0: free
        self.begin, self.n = np.zeros(self.slots, np.int32), np.zeros(self.slots, np.int32)
        self.ids, self.used, self.taken = np.zeros(1 << 16, np.uint32), 1, 0  # the first id is the end id

    def encode(self, p: words.Portion) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a portion, the end id after each text, and where each text's ids begin."""
        starts, ends = self._cut(p)
        slot = self._find(words.hashed(p.data, words.EXACT, starts, ends) | np.uint64(1), p.data, starts, ends)
        text_first = np.searchsorted(starts, p.offsets)
        counts = np.insert(self.n[slot].astype(np.int64), text_first[1:], 1)
        begins = np.insert(self.begin[slot].astype(np.int64), text_first[1:], 0)
        total = np.cumsum(counts)
        ids = self.ids[np.arange(total[-1] if len(total) else 0) + np.repeat(begins - total + counts, counts)]
        return ids, np.concatenate([[0], total])[text_first + np.arange(p.n + 1)]

    def _cut(self, p: words.Portion) -> tuple[np.ndarray, np.ndarray]:
        d, n = p.data, len(p.data)
        cut = np.zeros(n + 1, bool)
        # Text before a special token is encoded as if it ended there.
        marks = np.array([m.span() for m in self.special.finditer(d)] if self.special else [], np.int64).reshape(-1, 2)
        marks = marks[np.searchsorted(p.offsets, marks[:, 0], "right") == np.searchsorted(p.offsets, marks[:, 1])]
        if n > 2:
            solid = SOLID[d]
            solid[marks[:, 0]] = False
            cut[1 : n - 1] = (d[1:-1] == 0x20) & solid[2:]
            feed = np.flatnonzero((d[1:-1] == 0x0A) & solid[2:] & solid[:-2]) + 1
            cut[feed] = cut[feed + 1] = True
        cut[p.offsets] = cut[marks] = True
        at = np.flatnonzero(cut)
        return at[:-1], at[1:]

    def _find(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of each piece; pieces not met before are encoded first."""
        slot = self._look_up(keys)
        missing = np.flatnonzero(self.keys[slot] == 0)
        if not len(missing):
            return slot
        new, first = np.unique(keys[missing], return_index=True)
        if self.taken + len(new) > self.slots // 2 and self.taken:
            self.forget()
            return self._find(keys, data, starts, ends)
        first = missing[first]
        ids, n = self._tokenize(data, starts[first], ends[first])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        own, live = self._look_up(new), np.arange(len(new))
        while len(live):  # of pieces that want the same slot one gets it, the others look on
            self.keys[own[live]] = new[live]
            live = live[self.keys[own[live]] != new[live]]
            own[live] = self._look_up(new[live])
        self.begin[own], self.n[own] = self.used + np.cumsum(n) - n, n
        self.used, self.taken = self.used + len(ids), self.taken + len(new)
        return self._look_up(keys)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """The slot that holds each key, or the free one where it belongs."""
        slot = (keys >> np.uint64(1)).astype(np.int64) & (self.slots - 1)
        live = np.arange(len(keys))
        while len(live):
            held = self.keys[slot[live]]
            live = live[(held != keys[live]) & (held != 0)]
            slot[live] = (slot[live] + 1) & (self.slots - 1)
        return slot

    def _tokenize(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces one after the other, and how many each has. Pieces that begin with a space are encoded as one text."""
        raw, n = data.tobytes(), np.zeros(len(starts), np.int64)
        spaced = (ends - starts > 1) & (data[starts] == 0x20) & SOLID[data[np.minimum(starts + 1, len(data) - 1)]]
        order = np.concatenate([np.flatnonzero(~spaced), np.flatnonzero(spaced)])
        alone = [raw[starts[i] : ends[i]].decode() for i in order[: len(order) - spaced.sum()]]
        joined = b"".join(raw[starts[i] : ends[i]] for i in order[len(alone) :]).decode()
        parts = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast([*alone, joined], add_special_tokens=False)]
        n[order[: len(alone)]] = [len(x) for x in parts[:-1]]
        stops = np.searchsorted(np.cumsum(self.width[parts[-1]]), np.cumsum((ends - starts)[order[len(alone) :]])) + 1
        n[order[len(alone) :]] = np.diff(stops, prepend=0)
        ids, begin = np.concatenate(parts), np.zeros(len(n), np.int64)
        begin[order] = np.cumsum(n[order]) - n[order]
        total = np.cumsum(n)
        return ids[np.arange(len(ids)) + np.repeat(begin - total + n, n)], n


@lru_cache(maxsize=2)
def encoder(path: str, special: bool = True, slots: int = SLOTS) -> Encoder:
    """The encoder of this worker process."""
    return Encoder(path, special, slots)
