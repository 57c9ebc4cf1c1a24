"""Token ids by a sentencepiece model, each distinct piece of text encoded once per worker.

No entry of such a model has a space after another sign, nor a line feed
beside one, so texts are cut there and each piece is encoded by itself.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

from siteledger.llm import words
from siteledger.llm.tokens import SLOTS, Encoder

SPACE = "▁"


class PieceEncoder(Encoder):
    """Encodes portions of texts that begin with a space; the model at ``path`` would add that space by itself."""

    def __init__(self, path: str, slots: int = SLOTS):
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces):
            raise ValueError(f"{path} has entries with a space after another sign, or with a line feed")
        self.space = self.model.piece_to_id(SPACE)
        self.slots = slots
        self.forget()

    def bytes_of(self, i: int) -> bytes:
        """The text that an id stands for; empty for control entries."""
        if self.model.is_byte(i):
            return bytes([int(self.pieces[i][3:5], 16)])
        return b"" if self.model.is_control(i) or self.model.is_unknown(i) else self.pieces[i].replace(SPACE, " ").encode()

    def _cut(self, p: words.Portion) -> tuple[np.ndarray, np.ndarray]:
        cut = np.zeros(len(p.data) + 1, bool)
        space, feed = p.data == 0x20, np.flatnonzero(p.data == 0x0A)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[feed] = cut[feed + 1] = cut[p.offsets] = True
        at = np.flatnonzero(cut)
        return at[:-1], at[1:]

    def _tokenize(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        spaced = data[starts] == 0x20
        # The model puts a space before every text. Where a piece has none, a line feed parts it from that space.
        texts = [raw[i + 1 : j].decode() if s else "\n" + raw[i:j].decode() for i, j, s in zip(starts, ends, spaced)]
        ids = [x if s else x[2:] for x, s in zip(self.model.encode(texts, num_threads=1), spaced)]
        ids = [x or [self.space] for x in ids]  # a single space
        n = np.array([len(x) for x in ids], np.int64)
        return np.fromiter((i for x in ids for i in x), np.uint32, int(n.sum())), n


@lru_cache(maxsize=2)
def piece_encoder(path: str, slots: int = SLOTS) -> PieceEncoder:
    """The encoder of this worker process."""
    return PieceEncoder(path, slots)
