"""Benchmark passages inside training documents, found by winnowed fingerprints.

Words are runs of letters and digits, A-Z read as a-z. Of every ten
consecutive words of a benchmark item, the smallest hash of five consecutive
ones is the fingerprint. Documents are winnowed alike, so any ten words that
both share have the same fingerprint on both sides. A fixed-size Bloom filter
of the benchmark's fingerprints drops nearly everything else inside the scan;
what is left is joined on the fingerprint and extended: the ten words around
it must agree too. An item of fewer than ten words is looked for as a whole.

Every document gets a row, repeated ones too. NULL and empty texts have no
words and no hits; empty items are never found. Items without an id mark hits
but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import bloom, words
from siteledger.llm.storage import stored

SPAN = 10
GRAM = 5
#: 8 MB: a few million fingerprints before false candidates cost time.
FILTER_BLOCKS = 64
#: Parts that a passage's documents are dealt to, however common it is.
SALTS = 16
HITS = "array<struct<start: int, size: int, fingerprint: long, span: long>>"


def runs(w: words.Words, size: int) -> np.ndarray:
    """First words of all runs of ``size`` words inside one text."""
    text = w.text
    return np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else np.zeros(0, np.int64)


def winnow(w: words.Words, size: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``size`` words and the fingerprint of each: its smallest gram, or its own hash if it is a short item's."""
    starts = runs(w, size)
    if size < SPAN:
        return starts, spans(w, starts, size)
    h, at = words.windows(w, GRAM)
    grams = np.zeros(len(w.hashes), np.uint64)
    grams[at] = h
    least = grams[starts]
    for i in range(1, size - GRAM + 1):
        np.minimum(least, grams[starts + i], out=least)
    return starts, least


def spans(w: words.Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at ``starts``."""
    h = np.full(len(starts), size, np.uint64)
    for i in range(size):
        h = h * words.M1 + w.hashes[starts + i]
    return words.mix(h)


def _hits(w: words.Words, size: int, starts: np.ndarray, prints: np.ndarray) -> list[np.ndarray]:
    text = w.text[starts]
    return [text, starts - w.first[text], np.full(len(starts), size), prints.view(np.int64), spans(w, starts, size).view(np.int64)]


def _rows(found: list[list[np.ndarray]], n: int) -> pa.Array:
    """Hits as one list for each of ``n`` texts."""
    text, start, size, prints, span = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(text, kind="stable")
    structs = pa.StructArray.from_arrays(
        [pa.array(start[order], pa.int32()), pa.array(size[order], pa.int32()), pa.array(prints[order]), pa.array(span[order])], ["start", "size", "fingerprint", "span"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(n + 1)), pa.int32()), structs)


def passages(benchmark: DataFrame) -> DataFrame:
    """The windows of all items (item_id, text): fingerprint, span, size and the items that hold it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in words.portions(b["text"]):
                w = words.words(p, words.LETTERS)
                n = np.diff(w.first)
                found = [_hits(w, SPAN, *winnow(w))]
                for size in np.unique(n[(n > 0) & (n < SPAN)]):
                    at = w.first[:-1][n == size]
                    found.append(_hits(w, int(size), at, spans(w, at, int(size))))
                yield pa.record_batch([b["item_id"].slice(p.row, p.n), _rows(found, p.n)], ["item_id", "hits"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    cut_up = benchmark.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, hits {HITS}")
    return cut_up.select("item_id", F.inline("hits")).groupBy("fingerprint", "span", "size").agg(F.collect_set("item_id").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document (doc_id, text): ``n_words``, ``hits`` (first word and length of each found run) and ``items``.

    ``text_hash`` tells apart documents that share an id.
    """
    known = stored(passages(benchmark), "benchmark-passages")
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())
    prints = docs.sparkSession.sparkContext.broadcast(bloom.build(known.select(F.col("fingerprint").alias("hash"), F.lit(1).alias("levels")), FILTER_BLOCKS))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = prints.value
        for b in batches:
            for p in words.portions(b["text"]):
                w = words.words(p, words.LETTERS)
                found = [_hits(w, SPAN, *(np.zeros(0, t) for t in (np.int64, np.uint64)))]
                for size in sizes:
                    starts, least = winnow(w, size)
                    new = np.flatnonzero(np.diff(least, prepend=~least[:1]))  # a fingerprint serves a run of windows
                    likely = np.repeat(bloom.contains(held, least[new]), np.diff(new, append=len(least)))
                    found.append(_hits(w, size, starts[likely], least[likely]))
                yield pa.record_batch(
                    [b["doc_id"].slice(p.row, p.n), b["text_hash"].slice(p.row, p.n), pa.array(np.diff(w.first)), _rows(found, p.n)], ["doc_id", "text_hash", "n_words", "hits"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    seen = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(look, f"doc_id {kind}, text_hash long, n_words long, hits {HITS}")
    seen = stored(seen.withColumn("row", F.monotonically_increasing_id()), "winnowed-documents")
    salted = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    hits = (
        seen.where(F.size("hits") > 0)
        .select("row", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int").alias("salt"), F.inline("hits"))
        .join(salted, ["fingerprint", "span", "size", "salt"])
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "size")).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )
    return seen.drop("hits").join(hits, "row", "left").drop("row")


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    dirty = contamination(docs, benchmark).where("hits IS NOT NULL").select(F.col("doc_id").alias("dirty_id"), F.col("text_hash").alias("dirty_hash")).distinct()
    return docs.join(dirty, docs["doc_id"].eqNullSafe(dirty["dirty_id"]) & (F.xxhash64(docs["text"]) == dirty["dirty_hash"]), "left_anti")
