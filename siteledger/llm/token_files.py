"""Token files: the ids of all documents in order of their id, entropy-coded in blocks that are read in parallel.

A file holds blocks of whole documents; each begins with the documents' ids
and lengths and goes on with the coded token ids (see ``rans``). All files
share one frequency table, counted over the whole corpus. A table beside the
files lists each block's place and the number of token ids before it.

Documents without an id come first. NULL and empty texts consist of the end
id. Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.llm import rans, words
from siteledger.llm.storage import file_system, new_folder, stored
from siteledger.llm.tokens import encoder

#: Token ids from which on a block is closed.
BLOCK = 1 << 20
#: Stands for a missing document id.
NO_ID = -(2**63)
BLOCKS = "path string, part long, nth long, offset long, bytes long, n_ids long"


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Documents (doc_id, text) in order: part, nth (the place in a part), doc_id, ids (little-endian 32-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth, e = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        for b in batches:
            for p in words.portions(b["text"]):
                ids, first = e.encode(p)
                raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : e.bytes].tobytes()
                column = pa.Array.from_buffers(pa.large_binary(), p.n, [None, pa.py_buffer(first * e.bytes), pa.py_buffer(raw)]).cast(pa.binary())
                yield pa.record_batch([pa.array(np.full(p.n, part)), pa.array(np.arange(nth, nth + p.n)), b["doc_id"].slice(p.row, p.n), column], ["part", "nth", "doc_id", "ids"])
                nth += p.n

    in_order = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return in_order.mapInArrow(run, "part long, nth long, doc_id long, ids binary")


def _ids(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, and where each row's begin."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].reshape(-1, size)
    out = np.zeros((len(raw), 4), np.uint8)
    out[:, :size] = raw
    return out.view("<u4").ravel(), (offsets - offsets[0]) // size


def write(docs: DataFrame, tokenizer: str, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Write the token files of ``docs`` into ``folder``; returns the table of blocks and the frequency table."""
    spark, size = docs.sparkSession, encoder(tokenizer).bytes
    coded = stored(tokenized(docs, tokenizer), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in batches:
            own = np.bincount(_ids(b["ids"], size)[0], minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = coded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(encoder(tokenizer).width), np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    frequency = rans.frequencies(counts)
    shared = spark.sparkContext.broadcast(frequency)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        table, path, rows = rans.Table.of(shared.value), f"{root}/{uuid.uuid4().hex}.rans", []
        with system.open_output_stream(path) as out:
            for part, nth, doc_ids, lengths, ids in _blocks(batches, size):
                head = struct.pack("<I", len(doc_ids)) + doc_ids.astype("<i8").tobytes() + lengths.astype("<i8").tobytes()
                block = struct.pack("<I", zlib.crc32(head)) + head + rans.encode(ids, table)
                rows.append((path, part, nth, out.tell(), len(block), len(ids)))
                out.write(block)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (pa.string(), *[pa.int64()] * 5))], ["path", "part", "nth", "offset", "bytes", "n_ids"])

    blocks = stored(coded.mapInArrow(save, BLOCKS), "token-blocks")
    # Ids before a part: parts are few. Ids before a block: inside its part.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("nth")) - F.col("n_ids")
    return blocks.withColumn("inside", inside).join(parts.drop("n"), "part").withColumn("start", F.col("before") + F.col("inside")).drop("inside", "before"), frequency


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of whole documents that follow one another in a part, of about BLOCK ids: part, nth, doc_ids, lengths, ids."""
    held: list[tuple] = []
    n = 0

    def block():
        return held[0][0], held[0][1], *(np.concatenate(c) for c in list(zip(*held))[2:])

    for b in batches:
        ids, first = _ids(b["ids"], size)
        part, nth, doc_ids = b["part"].to_numpy(), b["nth"].to_numpy(), b["doc_id"].fill_null(NO_ID).to_numpy()
        i = 0
        while i < len(part):
            if held and (held[-1][0] != part[i] or held[-1][1] + len(held[-1][2]) != nth[i]):
                yield block()
                held, n = [], 0
            breaks = np.flatnonzero((np.diff(part[i:]) != 0) | (np.diff(nth[i:]) != 1))
            j = i + int(breaks[0]) + 1 if len(breaks) else len(part)
            j = min(j, max(i + 1, int(np.searchsorted(first, first[i] + BLOCK - n))))
            held.append((int(part[i]), int(nth[i]), doc_ids[i:j], np.diff(first[i : j + 1]), ids[first[i] : first[j]]))
            n += int(first[j] - first[i])
            if n >= BLOCK:
                yield block()
                held, n = [], 0
            i = j
    if held:
        yield block()


def read(blocks: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Read files back: doc_id, start (ids before the document), n_tokens, ids (little-endian 32-bit)."""
    return _read(blocks, frequency, "ids binary", lambda raw: pa.array(raw, pa.binary()))


def checksums(blocks: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Like ``read``, with ``ids_crc32``, the checksum of a document's ids, in place of the ids."""
    return _read(blocks, frequency, "ids_crc32 long", lambda raw: pa.array([zlib.crc32(r) for r in raw], pa.int64()))


def _read(blocks: DataFrame, frequency: np.ndarray, kind: str, made) -> DataFrame:
    spark: SparkSession = blocks.sparkSession
    shared = spark.sparkContext.broadcast(frequency)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Table.of(shared.value)
        for b in batches:
            for row in b.to_pylist():
                system, path = file_system(row["path"])
                with system.open_input_file(path) as f:
                    f.seek(row["offset"])
                    raw = f.read(row["bytes"])
                (n,) = struct.unpack_from("<I", raw, 4)
                if zlib.crc32(raw[4 : 8 + 16 * n]) != struct.unpack_from("<I", raw)[0]:
                    raise ValueError(f"{path}: the block at {row['offset']} is damaged")
                doc_ids, lengths = np.frombuffer(raw, "<i8", 2 * n, 8).reshape(2, n)
                ids = memoryview(rans.decode(raw[8 + 16 * n :], table).astype("<u4")).cast("B")
                ends = np.cumsum(lengths)
                own = made([ids[4 * i : 4 * j] for i, j in zip(ends - lengths, ends)])
                yield pa.record_batch([pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(row["start"] + ends - lengths), pa.array(lengths), own], ["doc_id", "start", "n_tokens", kind.split()[0]])

    spread = blocks.select("path", "offset", "bytes", "start").repartition(spark.sparkContext.defaultParallelism * 4, "path", "offset")
    return spread.mapInArrow(load, f"doc_id long, start long, n_tokens long, {kind}")


def archive(docs: DataFrame, tokenizer: str) -> tuple[DataFrame, np.ndarray]:
    """Write token files into a new folder of the shared storage."""
    return write(docs, tokenizer, new_folder(docs.sparkSession, "token-files"))
