"""How the tokens of two tokenizers correspond, counted over a corpus.

Each text, with a space before it, is encoded by a byte-level tokenizer (A) and
by a sentencepiece model (B). Where tokens of both end at the same byte the text
is cut; the tokens between two cuts are a group, and each A token of a group is
linked with each of its B tokens. How often two ids belong together is the number
of documents in which they are linked.

Most groups are one token each, of the same bytes. An array gives for every A
id the B id of the same bytes, so these links are counted in one vector per task,
as long as the vocabulary of A. Only links between other ids are shuffled as
pairs. The most frequent pairs, a bounded number, are broadcast with their
counts; a document's rarer links are joined with theirs.

NULL and empty texts have no tokens, nor have texts that one of the tokenizers
doesn't give back byte for byte. Every row gets a row, repeated ones count as
documents of their own. Strings of special tokens are ordinary text. Memory
grows with the largest text and the links in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import words
from siteledger.llm.frequent import look_up, most_frequent
from siteledger.llm.pieces import piece_encoder
from siteledger.llm.storage import stored
from siteledger.llm.tokens import encoder

#: Pairs whose counts are broadcast, at most.
FREQUENT = 1 << 20
#: Slots of each encoder's table: a worker holds two of them.
SLOTS = 1 << 20
#: Rows worked on at once.
ROWS = 500
#: A pair of ids as one number: that of A above these bits, that of B below.
LOW = 32
SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>"


class Side:
    """One tokenizer: ids of texts, and the bytes that every id stands for."""

    def __init__(self, encode, texts: list[bytes]):
        self.encode, self.width = encode, np.array([len(t) for t in texts], np.int64)
        self.texts = pa.array(texts, pa.large_binary())

    def tokens(self, p: words.Portion) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a portion, and where each text's begin."""
        ids, first = self.encode(p)
        return np.delete(ids, first[1:] - 1).astype(np.int64), first - np.arange(p.n + 1)  # without end tokens

    def gives_back(self, p: words.Portion, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which texts equal the joined bytes of their tokens."""
        right = words.totals(self.width[ids], first) == np.diff(p.offsets)
        _, _, data = self.texts.take(pa.array(ids[np.repeat(right, np.diff(first))])).buffers()
        own = p.data[np.repeat(right, np.diff(p.offsets))]
        wrong = np.flatnonzero(np.frombuffer(data, np.uint8)[: len(own)] != own) if len(own) else own
        ends = np.cumsum(np.diff(p.offsets)[right])
        right[np.flatnonzero(right)[np.unique(np.searchsorted(ends, wrong, "right"))]] = False
        return right


@dataclass(frozen=True)
class Sides:
    a: Side
    b: Side
    same: np.ndarray  # for every id of A the id of B with the same bytes, or -1
    labels: pa.Array  # decimal ids, each before a sign inside its run and before the sign that ends it; A's first


def _signs() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: printable ones of Latin-1 themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def sides(byte_level: str, piece_model: str) -> Sides:
    """Both tokenizers of this worker process, from their files."""
    e, m, signs = encoder(byte_level, False, SLOTS), piece_encoder(piece_model, SLOTS), _signs()
    texts = [b""] * len(e.width)
    for token, i in e.tokenizer.get_vocab().items():
        texts[i] = bytes(signs[c] for c in token)
    others = [m.bytes_of(i) for i in range(len(m.pieces))]
    ids = {t: i for i, t in reversed(list(enumerate(others))) if t and not m.model.is_byte(i)}
    ids = {t: i for i, t in enumerate(others) if m.model.is_byte(i)} | ids
    labels = [f"{i}{end}" for n, ends in ((len(texts), ",|"), (len(others), ",;")) for i in range(n) for end in ends]
    return Sides(Side(e.encode, texts), Side(m.encode, others), np.array([ids.get(t, -1) for t in texts]), pa.array(labels, pa.large_string()))


def _groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side are the last of their group; both end at the same byte."""
    at = np.searchsorted(ends_b, ends_a)
    last_a = ends_b[np.minimum(at, len(ends_b) - 1)] == ends_a if len(ends_b) else np.zeros(0, bool)
    last_b = np.zeros(len(ends_b), bool)
    last_b[at[last_a]] = True
    return last_a, last_b


def _number(last: np.ndarray) -> np.ndarray:
    """The group of each token."""
    return np.cumsum(last) - last


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id of a group once: group, id, times."""
    key, n = np.unique(group << LOW | ids, return_counts=True)
    return key >> LOW, key & (1 << LOW) - 1, n


def _listed(text: np.ndarray, key: np.ndarray, times: np.ndarray, n: int, kind: pa.DataType) -> tuple[pa.Array, pa.Array]:
    """Per text the different keys, in order, and how often each is linked."""
    order = np.lexsort((key, text))
    text, key, times = text[order], key[order], times[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(key) != 0)])) if len(key) else np.zeros(0, np.int64)
    offsets = pa.array(np.searchsorted(text[starts], np.arange(n + 1)), pa.int32())
    total = np.add.reduceat(times, starts) if len(starts) else times
    return pa.ListArray.from_arrays(offsets, pa.array(key[starts]).cast(kind)), pa.ListArray.from_arrays(offsets, pa.array(total, pa.int64()).cast(pa.int32()))


def aligned(p: words.Portion, s: Sides) -> list[pa.Array]:
    """The columns of SCHEMA for texts that begin with a space; the others have no tokens."""
    a, first_a = s.a.tokens(p)
    b, first_b = s.b.tokens(p)
    right = s.a.gives_back(p, a, first_a) & s.b.gives_back(p, b, first_b) & (np.diff(p.offsets) > 0)
    n_a, n_b = np.diff(first_a) * right, np.diff(first_b) * right
    a, b = a[np.repeat(right, np.diff(first_a))], b[np.repeat(right, np.diff(first_b))]
    last_a, last_b = _groups(np.cumsum(s.a.width[a]), np.cumsum(s.b.width[b]))
    group_a, group_b = _number(last_a), _number(last_b)
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    text = np.repeat(np.arange(p.n), n_a)[last_a]  # of each group

    own = a[last_a]
    plain = (size_a == 1) & (size_b == 1) & (s.same[own] == b[last_b])
    of_a, ids_a, times_a = _counted(group_a[~plain[group_a]], a[~plain[group_a]])
    of_b, ids_b, times_b = _counted(group_b[~plain[group_b]], b[~plain[group_b]])
    begin, end = np.searchsorted(of_b, of_a), np.searchsorted(of_b, of_a, "right")
    n = end - begin
    left = np.repeat(np.arange(len(of_a)), n)
    other = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + begin[left]
    pair_text, pair_a, pair_b, times = text[of_a[left]], ids_a[left], ids_b[other], times_a[left] * times_b[other]
    is_same = s.same[pair_a] == pair_b  # such a link may stand in a larger group too

    at_a = np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a] if len(a) else a
    at_b = np.arange(len(b)) + np.cumsum(size_a)[group_b] if len(b) else b
    order = np.empty(len(a) + len(b), np.int64)
    order[at_a], order[at_b] = 2 * a + last_a, 2 * (len(s.a.width) + b) + last_b
    _, offsets, data = s.labels.take(pa.array(order)).buffers()
    bounds = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
    data = memoryview(data) if data is not None else b""
    digests = [sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])]

    same = _listed(np.concatenate([text[plain], pair_text[is_same]]), np.concatenate([own[plain], pair_a[is_same]]), np.concatenate([np.ones(plain.sum(), np.int64), times[is_same]]), p.n, pa.int32())
    pairs = _listed(pair_text[~is_same], (pair_a << LOW | pair_b)[~is_same], times[~is_same], p.n, pa.int64())
    links = np.bincount(text, size_a * size_b, p.n).astype(np.int64)
    return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text, minlength=p.n)), pa.array(links), pa.array(digests, pa.string()), *same, *pairs]


def links(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """Per document (doc_id, text): its tokens, groups and links; ``same`` are A ids linked with the B id of the same bytes."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = sides(byte_level, piece_model)
        for b in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            text = b["text"].cast(pa.large_string())
            spaced = pc.if_else(pc.equal(pc.fill_null(text, ""), ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text, pa.scalar("", pa.large_string())))
            for p in words.portions(spaced):
                yield pa.record_batch([b["doc_id"].slice(p.row, p.n), *aligned(p, s)], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCHEMA}")


def _in_documents(found: DataFrame) -> DataFrame:
    """How many documents link each A id with the B id of the same bytes: a, count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in batches:
            own = np.bincount(b["same"].flatten().to_numpy(), minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["a", "count"])

    return found.select("same").mapInArrow(run, "a long, count long").groupBy("a").agg(F.sum("count").alias("count"))


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """Rows (a, count) as a vector over A's vocabulary."""
    found, out = rows.toArrow(), np.zeros(size, np.int64)
    out[found["a"].to_numpy()] = found["count"].to_numpy()
    return out


def alignment(docs: DataFrame, byte_level: str, piece_model: str) -> tuple[DataFrame, DataFrame]:
    """Per document how well its links agree with the corpus, and the table of all links between ids (a, b, count).

    The first has ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups_sha256`` (the digest of all groups, written as
    ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose count is the highest of their A id) and ``count_sum`` (over all links).
    """
    spark, s = docs.sparkSession, sides(byte_level, piece_model)
    found = stored(links(docs, byte_level, piece_model).withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = stored(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")), "link-counts")
    of_same = _vector(_in_documents(found), len(s.same))
    a_of_pair = F.shiftright("pair", LOW)
    best = np.maximum(of_same, _vector(counts.groupBy(a_of_pair.alias("a")).agg(F.max("count").alias("count")), len(s.same)))
    frequent, least = most_frequent(counts, "pair", FREQUENT)
    vectors = spark.sparkContext.broadcast((of_same, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_same, best = vectors.value
        for b in batches:
            same, first = b["same"].flatten().to_numpy(), _bounds(b["same"])
            times = b["same_times"].flatten().to_numpy().astype(np.int64)
            is_best = of_same[same] == best[same]
            pairs, begin = b["pairs"].flatten().to_numpy(), _bounds(b["pairs"])
            pair_times = b["pair_times"].flatten().to_numpy().astype(np.int64)
            count, held = look_up(frequent.value, pairs)
            n_best = words.totals(times * is_best, first) + words.totals(pair_times * (held & (count == best[pairs >> LOW])), begin)
            total = words.totals(times * of_same[same], first) + words.totals(pair_times * count, begin)
            rare = np.flatnonzero(~held)
            of_rare = pa.StructArray.from_arrays([pa.array(pairs[rare]), pa.array(pair_times[rare]), pa.array(best[pairs[rare] >> LOW])], ["pair", "times", "best"])
            yield pa.record_batch([b["row"], pa.array(n_best), pa.array(total), pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, begin), pa.int32()), of_rare)], ["row", "n_best", "count_sum", "rare"])

    known = stored(found.select("row", "same", "same_times", "pairs", "pair_times").mapInArrow(run, "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long, best: long>>"), "link-scores")
    rare = known.select("row", F.inline("rare")).join(counts.where(F.col("count") < least), "pair")
    rare = rare.select("row", F.when(F.col("count") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    scores = known.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    each = found.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(scores, "row").drop("row")

    same = [(a, int(s.same[a]), int(of_same[a])) for a in np.flatnonzero(of_same).tolist()]
    table = spark.createDataFrame(same, "a long, b long, count long").unionByName(counts.select(a_of_pair.alias("a"), F.col("pair").bitwiseAND((1 << LOW) - 1).alias("b"), "count"))
    return each, table


def _bounds(column: pa.ListArray) -> np.ndarray:
    """Where each row's values begin among all values of a list column."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]
