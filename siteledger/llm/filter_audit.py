"""How document filters overlap: what each of five filters removes, repeats and loses, in every order they can be applied.

A document fails a filter when

    A  it has under 100 words
    B  under 80 % of its words are different ones
    C  over 10 % of its characters are capital letters A-Z
    D  it holds one of the signs # $ % & * |
    E  a document with a smaller id has the same text

Which filters it fails, and how it is labelled, make one of 128 marks. Each mark
stands for one wide integer whose 64-bit fields hold what such a document adds
to every figure of all 600 steps (120 orders of five filters). A task adds up
the integers of its documents per part of the corpus, the sums are added across
tasks, and the fields of a part's total are its figures. No field can run over
into the next one before a part has 2**64 documents.

Words are runs without white space, as written. A NULL text counts as empty, a
NULL part as ''. A missing id counts as larger than any other. Labels given
twice count as set when one of them says so. Rows that repeat an id and a text
are no copies of each other. Without documents there are no parts and no rows.
Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import words
from siteledger.llm.storage import stored

FILTERS = "ABCDE"
COPY, GOOD, TOXIC = 4, 5, 6  # bits of a mark; the filters A to D are the bits 0 to 3
ORDERS = ["".join(p) for p in permutations(FILTERS)]
STEPS = len(ORDERS) * len(FILTERS)
#: Figures of every step; those of a filter as a whole follow them in an integer.
FIGURES = ["kept", "removed", "redundant", "good_lost", "toxic_lost"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
#: Parts whose sums a task holds at once, and groups of tasks whose sums are added first.
PARTS, GROUPS = 1_000, 64


def outcomes() -> np.ndarray:
    """What a document of each mark adds to every figure of every step, then to the sole failures of every filter."""
    marks = np.arange(128)
    fails = marks[:, None] >> np.arange(len(FILTERS)) & 1
    out = np.zeros((len(marks), len(FIGURES), len(ORDERS), len(FILTERS)), np.uint64)
    for i, order in enumerate(ORDERS):
        gone = np.zeros(len(marks), bool)
        for step, f in enumerate(order):
            failed = fails[:, FILTERS.index(f)] == 1
            removed = failed & ~gone
            good, toxic = removed & (marks >> GOOD & 1 == 1), removed & (marks >> TOXIC & 1 == 1)
            redundant, gone = failed & gone, gone | failed
            out[:, :, i, step] = np.stack([~gone, removed, redundant, good, toxic], 1)
    alone = fails * (fails.sum(1) == 1)[:, None]
    return np.hstack([out.reshape(len(marks), -1), alone.astype(np.uint64)])


def packed() -> list[int]:
    """The wide integer of every mark."""
    return [int.from_bytes(row.tobytes(), "little") for row in outcomes().astype("<u8")]


def unpacked(total: bytes) -> np.ndarray:
    """The fields of a sum, as written by :func:`_bytes`."""
    return np.frombuffer(total, "<u8").astype(np.int64)


def _bytes(total: int) -> bytes:
    return total.to_bytes(8 * (len(FIGURES) * STEPS + len(FILTERS)), "little")


def marks(p: words.Portion) -> np.ndarray:
    """The filters A to D that each text of a portion fails, as bits."""
    w = words.words(p, words.EXACT)
    n = np.diff(w.first)
    distinct = n - words.totals(words.repeated(w.hashes, w.text)[0], w.first)
    characters = words.totals(p.data & 0xC0 != 0x80, p.offsets)
    failed = [n < 100, 100 * distinct < 80 * n, 100 * words.totals(CAPITALS[p.data], p.offsets) > 10 * characters, words.totals(SIGNS[p.data], p.offsets) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def marked(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per document of ``docs`` (doc_id, text and ``part``): ``part`` and ``mark``. ``labels`` has doc_id, quality and toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [marks(p) for p in words.portions(b["text"])]
            rest = b.select(["doc_id", "part", "digest"])
            yield rest.append_column("mark", pa.array(np.concatenate(found) if found else np.zeros(0, np.int32)))

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    read = stored(rows.mapInArrow(run, f"doc_id {kind}, part string, digest binary, mark int"), "filter-marks")
    # Matched by text and id, so that a text which many documents have doesn't meet in one task.
    first = read.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "of")
    is_first = (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first"))
    bit = lambda set_, i: F.when(set_, F.lit(1 << i)).otherwise(0)
    of_label = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(bit(F.col("quality") == 1, GOOD)).alias("good"), F.max(bit(F.col("toxic") == 1, TOXIC)).alias("toxic")
    )
    all_ = read.join(first, is_first, "left").join(of_label, F.col("doc_id") == F.col("labelled"), "left")
    mark = F.col("mark") + bit(F.col("of").isNull(), COPY) + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))
    return all_.select("part", mark.cast("int").alias("mark"))


def summed(rows: DataFrame) -> DataFrame:
    """The sum of the wide integers of ``rows`` (part, mark) per part: part, total."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide, totals = packed(), {}
        for b in batches:
            part = b["part"].dictionary_encode()
            found, n = np.unique(part.indices.to_numpy() * 128 + b["mark"].to_numpy(), return_counts=True)
            for key, times in zip(found.tolist(), n.tolist()):
                name = part.dictionary[key // 128].as_py()
                totals[name] = totals.get(name, 0) + times * wide[key % 128]
                if len(totals) > PARTS:
                    yield batch(totals)
                    totals = {}
        yield batch(totals)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, 0
        for b in batches:
            for name, more in zip(b["part"].to_pylist(), b["total"]):
                if part not in (None, name):
                    yield batch({part: total})
                    total = 0
                part, total = name, total + int.from_bytes(more.as_buffer(), "little")
        if part is not None:
            yield batch({part: total})

    def batch(totals: dict[str, int]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(totals), pa.string()), pa.array(map(_bytes, totals.values()), pa.binary())], ["part", "total"])

    kinds = "part string, total binary"
    sums = rows.mapInArrow(of_task, kinds).withColumn("group", F.spark_partition_id() % GROUPS)
    sums = sums.repartition("part", "group").sortWithinPartitions("part").mapInArrow(added, kinds)
    return sums.repartition("part").sortWithinPartitions("part").mapInArrow(added, kinds)


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step in it.

    ``filter`` is applied at this ``step`` (1 to 5) of ``filter_order``; after it ``kept`` documents are left. Of those that fail it,
    ``removed`` go here and ``redundant`` were gone already. ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost``
    count the removed ones with these labels. ``shapley`` is what the filter removes, summed over all orders.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = np.array([[FILTERS.index(f) for f in order] for order in ORDERS]).ravel()
        for b in batches:
            for name, total in zip(b["part"].to_pylist(), b["total"].to_pylist()):
                fields = unpacked(total)
                figures = dict(zip(FIGURES, fields[: len(FIGURES) * STEPS].reshape(len(FIGURES), STEPS)))
                shapley = np.zeros(len(FILTERS), np.int64)
                np.add.at(shapley, at, figures["removed"])
                figures |= {"unique_fails": fields[len(FIGURES) * STEPS :][at], "shapley": shapley[at]}
                yield pa.record_batch({
                    "part": pa.array([name] * STEPS, pa.string()), "filter_order": np.repeat(ORDERS, len(FILTERS)).tolist(),
                    "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))), "filter": [f for order in ORDERS for f in order],
                    **{c: pa.array(figures[c]) for c in COUNTS},
                })

    kinds = ", ".join(f"{c} long" for c in COUNTS)
    return summed(marked(docs, labels, part)).mapInArrow(run, f"part string, filter_order string, step int, filter string, {kinds}")

