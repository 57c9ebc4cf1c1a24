"""Two-word language model in Bloom filters that hold log-quantised counts.

Counts are kept on a logarithmic scale: an item of level n is entered at the
levels 1 to n, and probing level after level until the first miss gives it back.
One filter holds the counts of all words, others those of all word pairs; they
grow with what they hold.

    P(w | v) = (count(v w) + PRIOR * P(w)) / (count(v) + PRIOR),   P(w) = (count(w) + 1) / (N + V + 1)

Pairs are dealt to buckets by their hash. A bucket's pairs are counted in one
place, and those of each tier of levels get a filter of their own there. As
many filters as a bounded broadcast takes, those of frequent pairs first, go to
all workers. A text's pairs that aren't found in them go to the buckets, where
the other filters answer for them. So every text is read once, however large
the filters are.

Words are runs without white space, A-Z read as a-z; every text ends with an
end token. In the filters words are known by 32 bits of their hash. The base
score beside the model uses exact counts of all words: the most frequent ones
are broadcast, a bounded number, and the rest is joined.

NULL and empty texts consist of the end token. Every input row gets a row. Other
columns are kept, but for those named like a result, which it replaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm import bloom, words
from siteledger.llm.frequent import look_up, most_frequent
from siteledger.llm.storage import stored

#: Counts of one level differ by less than this factor.
FACTOR = 1.5
#: How many occurrences of the first word the second one's own probability weighs as much as.
PRIOR = 300.0
#: Blocks of 128 KB of the pairs' filters that are broadcast, at most.
SHARED = 512
#: The lowest level of each tier but the first.
TIERS = np.array([2, 3, 5, 8])
#: Words whose exact counts are broadcast, at most.
FREQUENT = 1 << 20
#: Tokens that a task counts at once, and tokens for each bucket.
TOGETHER, BUCKET = 1 << 21, 1 << 22
END, START = np.uint64(0x0123456789ABCDEF), np.uint64(0x0FEDCBA987654321)
TOP, LOW = np.uint64(32), np.uint64(2**32 - 1)
SALT = np.uint64(0x5DEECE66D)
RESULTS = ["n_tokens", "n_known", "base_score", "score"]


@dataclass(frozen=True)
class Shared:
    """Filters of pairs: ``bits`` by block, of each tier and bucket the first block and how many there are, and the buckets that lack some."""

    bits: np.ndarray
    first: np.ndarray
    blocks: np.ndarray
    partial: np.ndarray

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """The level of each pair; 0 where no filter here holds it."""
        found, bucket = np.zeros(len(pairs), np.int64), bucket_of(pairs, self.first.shape[1])
        for first, n in zip(self.first, self.blocks):
            asked = np.flatnonzero((found == 0) & (n[bucket] > 0))
            own = bucket[asked]
            found[asked] = probe(self.bits, pairs[asked], first[own] + bloom.block_of(pairs[asked], n[own]))
        return found


@dataclass(frozen=True)
class Model:
    """``n`` training tokens, ``v`` different ones, the filters of words and frequent pairs, and the table of the other pairs' filters."""

    n: int
    v: int
    words: Broadcast
    shared: Broadcast
    rest: DataFrame
    buckets: int


def tokens(p: words.Portion) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and end tokens of a portion, and where each text's begin."""
    w = words.words(p, words.FOLDED)
    return np.insert(w.hashes, w.first[1:], END), w.first + np.arange(p.n + 1)


def pairs(t: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before it: 32 bits of both."""
    before = np.empty_like(t)
    before[1:] = t[:-1]
    before[first[:-1]] = START
    return (before >> TOP << TOP) | (t >> TOP)


def bucket_of(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return (words.mix(pairs ^ SALT) % np.uint64(buckets)).astype(np.int64)


def level(count: Column) -> Column:
    return (F.floor(F.log(count.cast("double")) / np.log(FACTOR) + 1e-9) + 1).cast("int")


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log(counts) / np.log(FACTOR) + 1e-9).astype(np.int64) + 1


def counts_of(levels: np.ndarray) -> np.ndarray:
    """The count that stands for each level: the middle of its whole numbers, on a logarithmic scale."""
    low, high = np.ceil(FACTOR ** (levels - 1.0) - 1e-9), np.ceil(FACTOR**levels.astype(float) - 1e-9) - 1
    return np.where(levels > 0, np.sqrt(low * np.maximum(high, low)), 0.0)


def probe(bits: np.ndarray, hashes: np.ndarray, block: np.ndarray | None = None) -> np.ndarray:
    """The level at which each item is held: probes go on until the first miss."""
    found, live = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
    block = bloom.block_of(hashes, len(bits)) if block is None else block
    while len(live):
        live = live[bloom.contains(bits, hashes[live], found[live] + 1, block[live])]
        found[live] += 1
    return found


def _word_counts(docs: DataFrame) -> DataFrame:
    """Exact counts of all tokens: hash, count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h in _gathered(batches, lambda p: tokens(p)[0]):
            found, n = np.unique(h, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "count"])

    return docs.select("text").mapInArrow(run, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def _gathered(batches: Iterator[pa.RecordBatch], of) -> Iterator[np.ndarray]:
    """``of(portion)`` for all texts, about TOGETHER values at a time."""
    held, size = [], 0
    for b in batches:
        for p in words.portions(b["text"]):
            held.append(of(p))
            size += len(held[-1])
            if size >= TOGETHER:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _lists(bucket: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """A row per bucket with the list of each kind of values there."""
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    return [pa.array(bucket[order][bounds[:-1]]), *(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(v[order])) for v in values)]


def pair_filters(docs: DataFrame, buckets: int) -> DataFrame:
    """Filters of all pairs in ``docs`` (text): bucket, tier, blocks, bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h in _gathered(batches, lambda p: pairs(*tokens(p))):
            found, n = np.unique(h, return_counts=True)
            yield pa.record_batch(_lists(bucket_of(found, buckets), found.view(np.int64), n.astype(np.int32)), ["bucket", "pairs", "counts"])

    def fill(bucket: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        h, n = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(h)
        h, n = h[order], n[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
        h, levels = h[first], levels_of(np.add.reduceat(n, first))
        tier = np.searchsorted(TIERS, levels, "right")
        made = [(t, bloom.filled(h[tier == t], levels[tier == t])) for t in np.unique(tier).tolist()]
        return pa.record_batch([pa.array(x) for x in ([bucket] * len(made), [t for t, _ in made], [len(m) for _, m in made], [m.tobytes() for _, m in made])], ["bucket", "tier", "blocks", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for b in batches:
            for i, bucket in enumerate(b["bucket"].to_pylist()):
                if held and bucket != now:
                    yield fill(now, held)
                    held = []
                now = bucket
                held.append((b["pairs"][i].values.to_numpy().view(np.uint64), b["counts"][i].values.to_numpy()))
        if held:
            yield fill(now, held)

    each = docs.select("text").mapInArrow(count, "bucket long, pairs array<long>, counts array<int>")
    return each.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, "bucket long, tier long, blocks long, bits binary")


def _shared(filters: DataFrame, buckets: int) -> tuple[Shared, DataFrame]:
    """As many filters as SHARED blocks take, those of frequent tiers first and in a tier by bucket; and the filters left."""
    sizes = dict(filters.groupBy("tier").agg(F.sum("blocks")).collect())
    room, tier = SHARED, len(TIERS)
    while tier >= 0 and sizes.get(tier, 0) <= room:
        room -= sizes.get(tier, 0)
        tier -= 1
    # Of the first tier that doesn't fit as a whole, the filters of some buckets still do.
    blocks = np.zeros(buckets, np.int64)
    for r in filters.where(F.col("tier") == tier).select("bucket", "blocks").toLocalIterator():
        blocks[r["bucket"]] = r["blocks"]
    end = int(np.searchsorted(np.cumsum(blocks), room, "right")) if tier >= 0 else 0
    is_shared = (F.col("tier") > tier) | ((F.col("tier") == tier) & (F.col("bucket") < end))
    n = SHARED - room + int(blocks[:end].sum())
    bits, at = np.zeros((n, bloom.BLOCK_BYTES), np.uint8), 0
    first, held = np.zeros((len(TIERS) + 1, buckets), np.int64), np.zeros((len(TIERS) + 1, buckets), np.int64)
    for r in filters.where(is_shared).toLocalIterator():
        place = len(TIERS) - r["tier"], r["bucket"]  # frequent tiers are asked first
        first[place], held[place] = at, r["blocks"]
        bits[at : at + r["blocks"]] = np.frombuffer(r["bits"], np.uint8).reshape(-1, bloom.BLOCK_BYTES)
        at += r["blocks"]
    return Shared(bits, first, held, np.arange(buckets) >= (end if tier <= 0 else 0) if tier >= 0 else np.zeros(buckets, bool)), filters.where(~is_shared)


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of ``docs`` (text), and the exact count of every token (hash, count)."""
    sc = docs.sparkSession.sparkContext
    exact = stored(_word_counts(docs), "word-counts")
    n, v = exact.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    of_words = exact.select(F.shiftrightunsigned("hash", 32).alias("hash"), level(F.col("count")).alias("levels"))
    by_word = sc.broadcast(bloom.build(of_words, bloom.blocks_for(of_words)))
    buckets = 1 + n // BUCKET
    filters = stored(pair_filters(docs, buckets), "pair-filters")
    shared, rest = _shared(filters, buckets)
    return Model(n, v, by_word, sc.broadcast(shared), rest, buckets), exact


def scores(docs: DataFrame, model: Model, exact: DataFrame) -> DataFrame:
    """Per document (text) and any columns beside it: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``exact`` has the training tokens' counts. Both scores are log10 probabilities of the whole text.
    """
    n, v, by_word, shared, seek = model.n, model.v, model.words, model.shared, bool(model.shared.value.partial.any())
    total, model_buckets = n + v + 1, model.buckets
    frequent, least = most_frequent(exact, "hash", FREQUENT)
    own = [c for c in docs.columns if c != "text" and c not in RESULTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = counts_of(probe(by_word.value, np.array([END >> TOP])))[0]  # a text's start has come as often as its end
        for b in batches:
            for p in words.portions(b["text"]):
                t, first = tokens(p)
                text = np.repeat(np.arange(p.n), np.diff(first))
                distinct, at = np.unique(t, return_inverse=True)
                count, held = look_up(frequent.value, distinct.view(np.int64))
                base = np.where(held, np.log10((count + 1.0) / total), 0.0)[at]
                rare = np.flatnonzero(~held[at])

                one = counts_of(probe(by_word.value, distinct >> TOP))[at]
                before = np.empty_like(one)
                before[1:] = one[:-1]
                before[first[:-1]] = start
                both = pairs(t, first)
                asked, nth = np.unique(both, return_inverse=True)
                seen = counts_of(shared.value.levels(asked))[nth]
                weight = PRIOR * (one + 1) / total
                score = np.log10((seen + weight) / (np.maximum(before, seen) + PRIOR))
                unseen = np.flatnonzero((seen == 0) & shared.value.partial[bucket_of(asked, model_buckets)][nth])
                yield pa.record_batch(
                    [*b.slice(p.row, p.n).select(own).columns, pa.array(np.diff(first)), pa.array(words.totals(held[at], first)), pa.array(np.bincount(text, base, p.n)),
                     pa.array(np.bincount(text, score, p.n)), _parts(t, rare, first), _parts(both, unseen, first)],
                    [*own, *RESULTS, "rare", "unseen"],
                )

    kinds = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in own] + ["n_tokens long, n_known long, base_score double, score double, rare array<long>, unseen array<long>"])
    found = docs.select(*own, "text").mapInArrow(run, kinds)
    found = stored(found.withColumn("__row", F.monotonically_increasing_id()), "scored")
    # What the broadcasts could not answer: exact counts of rare words, and rare pairs.
    count = F.coalesce("count", F.lit(0))
    rare = found.select("__row", F.explode("rare").alias("hash")).groupBy("__row", "hash").agg(F.count("*").alias("times"))
    rare = rare.join(exact.where(F.col("count") < least), "hash", "left")
    more = rare.select(
        "__row", F.when(count > 0, F.col("times")).otherwise(0).alias("n_known"), (F.col("times") * (F.log10(count + 1.0) - float(np.log10(total)))).alias("base_score"), F.lit(0.0).alias("score")
    )
    if seek:
        more = more.unionByName(_rare_pairs(found, model).select("__row", F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score"), "score"))
    sums = more.groupBy("__row").agg(*(F.sum(c).alias(f"__{c}") for c in RESULTS[1:]))
    both = found.join(sums, "__row", "left")
    return both.select(*own, "n_tokens", *((F.col(c) + F.coalesce(f"__{c}", F.lit(0))).alias(c) for c in RESULTS[1:]))


def _parts(values: np.ndarray, chosen: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """The chosen ones of each text's values."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(chosen, first), pa.int32()), pa.array(values[chosen].view(np.int64)))


def _rare_pairs(found: DataFrame, model: Model) -> DataFrame:
    """What the pairs of ``found`` (__row, unseen) that the other tiers hold add to a score: __row, score."""
    n, v, by_word, buckets = model.n, model.v, model.words, model.buckets

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b["unseen"]
            h = lists.flatten().to_numpy().view(np.uint64)
            row = np.repeat(b["__row"].to_numpy(), np.diff(lists.offsets.to_numpy()))
            yield pa.record_batch(_lists(bucket_of(h, buckets), row, h.view(np.int64)), ["bucket", "rows", "pairs"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, filters = None, []  # of one bucket at a time; its filters come before what is asked there
        for b in batches:
            for i, (bucket, bits) in enumerate(zip(b["bucket"].to_pylist(), b["bits"])):
                if bucket != now:
                    now, filters = bucket, []
                if bits.is_valid:
                    filters.append(np.frombuffer(bits.as_buffer(), np.uint8).reshape(-1, bloom.BLOCK_BYTES))
                    continue
                row, h = b["rows"][i].values.to_numpy(), b["pairs"][i].values.to_numpy().view(np.uint64)
                level = np.zeros(len(h), np.int64)
                for f in filters:
                    level = np.where(level > 0, level, probe(f, h))
                held = np.flatnonzero(level)
                weight = PRIOR * (counts_of(probe(by_word.value, h[held] & LOW)) + 1) / (n + v + 1)
                rows, nth = np.unique(row[held], return_inverse=True)
                yield pa.record_batch([pa.array(rows), pa.array(np.bincount(nth, np.log10(1 + counts_of(level[held]) / weight), len(rows)))], ["__row", "score"])

    asked = found.select("__row", "unseen").mapInArrow(deal, "bucket long, rows array<long>, pairs array<long>").withColumns({"tier": F.lit(-1).cast("long"), "bits": F.lit(None).cast("binary")})
    none = F.lit(None).cast("array<long>")
    filters = model.rest.select("bucket", none.alias("rows"), none.alias("pairs"), "tier", "bits")
    met = asked.unionByName(filters).repartition(buckets, "bucket").sortWithinPartitions("bucket", F.desc("tier"))
    return met.mapInArrow(answer, "__row long, score double")
