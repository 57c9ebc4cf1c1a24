"""Web archives: pages written as one gzip stream a file, then normalised to a gzip member a record with an index.

A crawler's stream can only be read from its start. The normaliser inflates
each stream once and writes every record anew as a gzip member of its own,
with a table of their places beside the files, so that any record can be read
alone. Pages whose payload an earlier page already has become revisit records
without the payload; the page with the smallest id keeps it.

NULL html is an empty payload. Repeated rows are pages of their own, all but
one of them revisits. A page without an id comes after all others, and
``refers_to`` stays NULL where it is the one that keeps a payload. Files carry
random names; those of attempts that failed are listed nowhere.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.storage import file_system, new_folder, stored

#: Payloads of fewer bytes are never replaced by a reference.
LEAST_SHARED = 0
#: Bytes of a stream, before compression, from which on the next record begins a new file.
FILE_BYTES = 1 << 28
#: Tasks that files or records are dealt to, at most, and records that a task reads.
MOST_TASKS, TOGETHER = 10_000, 4_096
#: Pages bear no time of their own.
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGES = "path string, nth long, page_id long, digest string, bytes long, record_id string"
INDEX = "path string, offset long, size long, record_id string, record_type string"
GZIP = 31


def digest(payload: bytes) -> str:
    """Bare base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def response(record_id: str, url: str | None, payload: bytes) -> bytes:
    """A response record of an html page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "") or record_id
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": DATE, "WARC-Target-URI": target}
    return record(headers | {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}, http + payload)


def parsed(head: bytes) -> dict[str, str]:
    """The header fields of a record or of a http message."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records of a gzip stream, of one member or of many, inflated once and piece by piece."""
    unzip, held = zlib.decompressobj(GZIP), bytearray()

    def more() -> bool:
        nonlocal unzip
        raw = unzip.unused_data or stream.read(1 << 20)
        if unzip.eof:
            if not raw:
                return False
            unzip = zlib.decompressobj(GZIP)
        if not raw:
            raise ValueError("the archive ends inside a record")
        held.extend(unzip.decompress(raw))
        return True

    while held or more():
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                raise ValueError("the archive ends inside a record")
        head = parsed(bytes(held[:end]))
        stop = end + 4 + int(head["Content-Length"])
        while len(held) < stop + 4:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield head, bytes(held[end + 4 : stop])
        del held[: stop + 4]


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as whole-file gzip streams; returns what each holds."""

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        out, rows = None, []
        for b in batches:
            for page_id, url, html in zip(*(b[c].to_pylist() for c in ("page_id", "url", "html"))):
                if out is None:
                    path, nth, size, zipped = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0, zlib.compressobj(1, wbits=GZIP)
                    out = system.open_output_stream(path, compression=None)
                payload = (html or "").encode()
                record_id = f"urn:page:{page_id}:{uuid.uuid4().hex}"
                raw = response(record_id, url, payload)
                out.write(zipped.compress(raw))
                rows.append((path, nth, page_id, digest(payload), len(payload), record_id))
                nth, size = nth + 1, size + len(raw)
                if size >= FILE_BYTES:
                    out.write(zipped.flush())
                    out.close()
                    out = None
            yield _batch(rows, PAGES)
            rows = []
        if out is not None:
            out.write(zipped.flush())
            out.close()

    return stored(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(save, PAGES), "archived-pages")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[k] for k in kinds]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)], list(names))


def revisits(held: DataFrame, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """The records of ``held`` whose payload another page keeps: path, nth, and the record that keeps it."""
    place = F.struct(F.isnull("page_id"), F.col("page_id"), F.col("path"), F.col("nth"), F.col("record_id"))
    large = held.where(F.col("bytes") >= least_bytes)
    shared = large.groupBy("digest", "bytes").agg(F.min(place).alias("keeper"), F.count("*").alias("n")).where("n > 1")
    return large.join(shared, ["digest", "bytes"]).where(place != F.col("keeper")).select("path", "nth", F.col("keeper.record_id").alias("refers_to"))


def normalise(held: DataFrame, again: DataFrame, folder: str) -> DataFrame:
    """Rewrite the streams that ``held`` lists with a member for each record, those in ``again`` as revisits; returns the index."""
    files = held.select("path").distinct().join(again.groupBy("path").agg(F.collect_list(F.struct("nth", "refers_to")).alias("again")), "path", "left")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        for b in batches:
            for source in b.to_pylist():
                known = {r["nth"]: r["refers_to"] for r in source["again"] or ()}
                path, rows = f"{root}/{uuid.uuid4().hex}.warc.gz", []
                with system.open_input_stream(source["path"], compression=None) as stream, system.open_output_stream(path, compression=None) as out:
                    for nth, (head, block) in enumerate(records(stream)):
                        head.pop("Content-Length")
                        if nth in known:
                            head |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<{known[nth]}>"}
                            block = block[: block.index(b"\r\n\r\n") + 4]
                        zipped = zlib.compressobj(6, wbits=GZIP)
                        member = zipped.compress(record(head, block)) + zipped.flush()
                        rows.append((path, out.tell(), len(member), head["WARC-Record-ID"][1:-1], head["WARC-Type"]))
                        out.write(member)
                yield _batch(rows, INDEX)

    # A row stands for a whole file, so each gets a task; without a number, adaptive execution would merge the few rows into one.
    files = stored(files, "archive-files")
    return stored(files.repartition(max(1, min(files.count(), MOST_TASKS))).mapInArrow(rewrite, INDEX), "archive-index")


def read(index: DataFrame) -> DataFrame:
    """Read records by their place: page_id, payload (NULL for revisits), payload_bytes, payload_digest, record_type, refers_to."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(n) if (n := urn.strip("<>").split(":")[2]) != "None" else None
        for b in batches:
            rows, path, f = [], None, None
            for r in b.to_pylist():
                if r["path"] != path:
                    path = r["path"]
                    system, inside = file_system(path)
                    f = system.open_input_file(inside)
                f.seek(r["offset"])
                ((head, block),) = records(pa.BufferReader(f.read(r["size"])))
                http, _, payload = block.partition(b"\r\n\r\n")
                full, is_revisit = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "revisit"
                if not is_revisit and digest(payload) != full:
                    raise ValueError(f"{path}: the record at {r['offset']} is damaged")
                size = int(parsed(http)["Content-Length"])
                rows.append((number(head["WARC-Record-ID"]), None if is_revisit else payload, size, full, head["WARC-Type"], number(head["WARC-Refers-To"]) if is_revisit else None))
            yield _batch(rows, RECORDS)

    tasks = max(1, min(index.count() // TOGETHER, MOST_TASKS))
    places = index.select("path", "offset", "size").repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
    return places.mapInArrow(load, RECORDS)


RECORDS = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def archive(pages: DataFrame) -> DataFrame:
    """Write, normalise and index ``pages`` in new folders of the shared storage; returns the index."""
    held = write_streams(pages, new_folder(pages.sparkSession, "page-streams"))
    return normalise(held, revisits(held), new_folder(pages.sparkSession, "page-archive"))
