"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are taken from the longest to the shortest. Each goes where the
least room is left over. Where none has room, a new sequence is opened, of the
length that costs least for each token it is likely to hold; cost grows faster
than length, as attention does. In the end every sequence shrinks to the
shortest permitted length that holds its contents.

A document longer than the longest sequence is cut into pieces of that length
and a rest; nothing is dropped. Packing works on batches of pieces, so memory
is bounded and no shuffle is needed. NULL and empty texts take up their end
token only; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from siteledger.llm import words
from siteledger.llm.tokens import encoder

LENGTHS = (1024, 2048, 4096, 8192)
#: At this length attention costs as much as everything else.
ATTENTION = 16_384
#: Pieces packed together.
BATCH = 1 << 16
SCHEMA = "piece long, first_token long, n_tokens long, sequence long, place long, sequence_length long"


def cost(length: int) -> float:
    return length * (1 + length / ATTENTION)


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and place in it for every piece, and the length of every sequence."""
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    left = np.concatenate([np.cumsum(sizes[order][::-1])[::-1], [0]])  # tokens from here on
    sequence, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    held: list[int] = []
    limit: list[int] = []
    rooms: list[tuple[int, int]] = []  # (room left, sequence), in order
    for k, i in enumerate(order.tolist()):
        size = int(sizes[i])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, s = rooms.pop(at)
        else:
            # What follows is no longer than this piece, so it fills whole multiples of it at least.
            filled = lambda c: min(size + left[k + 1], c // size * size if size else c)
            room = min((c for c in lengths if c >= size), key=lambda c: (cost(c) / max(filled(c), 1), c))
            s = len(held)
            held.append(0)
            limit.append(room)
        sequence[i], place[i] = s, held[s]
        held[s] += size
        if room > size:
            insort(rooms, (room - size, s))
    return sequence, place, np.array([lengths[bisect_left(lengths, h)] for h in held], np.int64)


def packed(docs: DataFrame, tokenizer: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """A row per piece of a document (doc_id, text): its tokens, its sequence and the place there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e, longest, number = encoder(tokenizer), max(lengths), TaskContext.get().partitionId() << 40
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal number
            ids = pa.concat_arrays([h[0] for h in held])
            piece, first, size = (np.concatenate([h[i] for h in held]) for i in (1, 2, 3))
            sequence, place, long = pack(size, lengths)
            out = pa.record_batch([ids, *map(pa.array, (piece, first, size, number + sequence, place, long[sequence]))], ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))])
            number += len(long)
            return out

        for b in batches:
            for p in words.portions(b["text"]):
                total = np.diff(e.encode(p)[1])
                pieces = -(-total // longest)
                row = np.repeat(np.arange(p.n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                held.append((b["doc_id"].slice(p.row, p.n).take(pa.array(row)), piece, piece * longest, np.minimum(total[row] - piece * longest, longest)))
                n += len(row)
                if n >= BATCH:
                    yield flush()
                    held, n = [], 0
        if held:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCHEMA}")
