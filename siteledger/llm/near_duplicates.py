"""Near-duplicate documents by SetSketch registers, banded, estimated by likelihood and verified.

A document's set holds its distinct runs of two words, A-Z read as a-z. The
sketch spreads every element over 256 registers at exponentially distributed
points, one from each of 256 equally likely intervals, smallest first; a
register keeps its smallest point on a logarithmic scale. Registers of a union
are the larger ones of both sides, and two sets agree in a register about as
often as their similarity says.

Documents with equal sets form a class. Classes that agree in a band of six
registers meet in a bucket. Each is first compared with one other, the smallest
that leads a bucket of its own; where that leaves it apart, with all leaders of
its buckets. Candidates whose likelihood estimate is far below the threshold are
dropped; the rest is confirmed on the full sets. What a bucket then still holds
in separate components is compared across them, in blocks of bounded size and
directly on the full sets, so no link between components is lost and only the
links become rows.

NULL, empty and wordless texts have empty sets and are linked with nothing.
Repeated rows are copies like any others. A class without any id has no
component id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import bloom, words
from siteledger.llm.components import components
from siteledger.llm.storage import stored

#: Similarity, in percent, from which documents are linked.
SIMILAR = 80
REGISTERS = 256
#: Registers that must agree for a meeting: at 80 % similarity three pairs in a million never meet.
BAND = 6
BASE, RATE = 1.001, 20.0
#: Estimates scatter by 0.025 at 0.8; candidates are dropped eight times that below.
LEAST_ESTIMATE = 0.6
FILTER_BLOCKS = 64
#: Set elements that one side of a block holds, about.
TOGETHER = 1 << 19


def shingles(w: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct two-word runs of every text, a lone word standing for itself: hashes and text numbers."""
    h, at = words.windows(w, 2)
    lone = np.flatnonzero(np.diff(w.first) == 1)
    h, text = np.concatenate([h, words.mix(w.hashes[w.first[lone]])]), np.concatenate([w.text[at], lone])
    new = ~words.repeated(h, text)[0]
    return h[new], text[new]


def sketch(h: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """SetSketch registers (n x 256) of ``n`` sets given by their elements' hashes."""
    least = np.full(n * REGISTERS, np.uint64(2**63))
    begin, stride = h % np.uint64(REGISTERS), (h >> np.uint64(8)) | np.uint64(1)
    live = np.arange(len(h))
    for low, high in ((0, 2), (2, 6), (6, 20), (20, 64), (64, REGISTERS)):  # rounds that are worked on together
        turn = np.arange(low, high, dtype=np.uint64)[:, None]
        point = (turn << np.uint64(32)) | (words.mix(h[live] + turn * bloom.STEP) >> np.uint64(32))
        register = (begin[live] + turn * stride[live]) % np.uint64(REGISTERS)
        np.minimum.at(least, (text[live] * REGISTERS + register.astype(np.int64)).ravel(), point.ravel())
        open_ = least.reshape(n, REGISTERS).max(1) >= np.uint64(high << 32)  # later points are larger than any before
        live = live[open_[text[live]]]
        if not len(live):
            break
    share = np.minimum(least.astype(float) / 2**32 / REGISTERS, 1 - 2.0**-40)
    with np.errstate(divide="ignore"):
        value = np.floor(1 - np.log(-np.log1p(-share) / RATE) / np.log(BASE))
    return np.clip(value, 0, 65535).astype(np.uint16).reshape(n, REGISTERS)


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity for pairs of sketches (rows of ``a`` and ``b``) of sets of known size."""
    above, below = (a > b).sum(1), (a < b).sum(1)
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    share = lambda x: -np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / np.log(BASE)

    def slope(j):  # of the log-likelihood, which is concave in j
        e = 1e-6
        value = lambda j: above * np.log(share(u - v * j)) + below * np.log(share(v - u * j)) + (REGISTERS - above - below) * np.log(np.maximum(1 - share(u - v * j) - share(v - u * j), 1e-12))
        return value(j + e) - value(j - e)

    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(20):
        middle = (low + high) / 2
        rises = slope(middle) > 0
        low, high = np.where(rises, middle, low), np.where(rises, high, middle)
    return (low + high) / 2


def sketches(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): row, doc_id, text_hash, size and two fingerprints of its set, registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in words.portions(b["text"]):
                h, text = shingles(words.words(p, words.FOLDED))
                order = np.argsort(text, kind="stable")
                h, text = h[order], text[order]
                bounds = np.searchsorted(text, np.arange(p.n + 1))
                sums = [words.totals(words.mix(h ^ np.uint64(s)).view(np.int64), bounds) for s in (1, 2)]
                registers = [r.tobytes() if k else None for r, k in zip(sketch(h, text, p.n), np.diff(bounds))]
                own = b.slice(p.row, p.n)
                yield pa.record_batch([own["doc_id"], own["text_hash"], pa.array(np.diff(bounds)), *map(pa.array, sums), pa.array(registers, pa.binary())], ["doc_id", "text_hash", "size", "f1", "f2", "registers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, f"doc_id {kind}, text_hash long, size long, f1 long, f2 long, registers binary")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "sketches")


def buckets(classes: DataFrame) -> DataFrame:
    """The buckets in which two or more classes meet: bucket, node, size, first (the bucket's smallest node)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            r = np.frombuffer(b"".join(b["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            bands = r[:, : REGISTERS // BAND * BAND].reshape(len(r), -1, BAND).astype(np.uint64)
            h = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
            for i in range(BAND):
                h = words.mix(h * words.M1 + bands[:, :, i] + np.uint64(1))
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(r) + 1) * h.shape[1], pa.int32()), pa.array(h.ravel().view(np.int64)))
            yield pa.record_batch([b["node"], b["size"], keys], ["node", "size", "keys"])

    keyed = stored(classes.select("node", "size", "registers").mapInArrow(run, "node long, size long, keys array<long>"), "bucket-keys")
    met = keyed.select("node", "size", F.explode("keys").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").drop("last")
    return stored(met.join(shared, "bucket"), "buckets")


def likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose sketches do not speak against them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ra, rb = (np.frombuffer(b"".join(b[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            good = similarity(ra, rb, b["na"].to_numpy().astype(float), b["nb"].to_numpy().astype(float)) >= LEAST_ESTIMATE
            yield b.select(["a", "b"]).filter(pa.array(good))

    side = lambda s: classes.select(F.col("node").alias(s), F.col("registers").alias(f"r{s}"), F.col("size").alias(f"n{s}"))
    close = (100 * F.least("na", "nb")) >= SIMILAR * F.greatest("na", "nb")
    return pairs.join(side("b"), "b").join(side("a"), "a").where(close).mapInArrow(run, "a long, b long")


def full_sets(nodes: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The whole sets of the classes in ``nodes``: node, elements."""
    wanted = stored(classes.join(nodes, "node").select("node", F.col("doc_id").alias("id"), "text_hash"), "wanted")
    held = docs.sparkSession.sparkContext.broadcast(bloom.build(wanted.select(F.col("text_hash").alias("hash"), F.lit(1).alias("levels")), FILTER_BLOCKS))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            b = b.filter(pa.array(bloom.contains(held.value, b["text_hash"].to_numpy().view(np.uint64))))
            for p in words.portions(b["text"]):
                h, text = shingles(words.words(p, words.FOLDED))
                h, bounds = h[np.lexsort((h, text))], np.searchsorted(np.sort(text), np.arange(p.n + 1))  # in order, near copies compress well
                own = b.slice(p.row, p.n)
                yield pa.record_batch([own["doc_id"], own["text_hash"], pa.array([h[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])], pa.binary())], ["doc_id", "text_hash", "elements"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    full = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sets, f"doc_id {kind}, text_hash long, elements binary")
    full = full.join(wanted, (full["text_hash"] == wanted["text_hash"]) & full["doc_id"].eqNullSafe(wanted["id"])).select("node", "elements")
    return stored(full.dropDuplicates(["node"]), "sets")


def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = [[np.frombuffer(x, np.uint64) for x in b[c].to_pylist()] for c in ("ea", "eb")]
            sizes = np.array([[len(x) for x in part] for part in parts]).reshape(2, -1)
            good = np.zeros(b.num_rows, bool)
            for i in range(0, b.num_rows, 64):
                own = [*parts[0][i : i + 64], *parts[1][i : i + 64]]
                n = len(own) // 2
                pair = np.repeat(np.tile(np.arange(n), 2), [len(x) for x in own])
                common = np.bincount(pair[words.repeated(np.concatenate(own), pair)[0]], minlength=n)
                good[i : i + n] = 100 * common >= SIMILAR * (sizes[:, i : i + n].sum(0) - common)
            yield b.select(["a", "b"]).filter(pa.array(good))

    side = lambda s: full.select(F.col("node").alias(s), F.col("elements").alias(f"e{s}"))
    return stored(pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(check, "a long, b long"), "confirmed")


def across(placed: DataFrame, full: DataFrame) -> DataFrame:
    """Links (a, b) between classes of one bucket that ``placed`` (bucket, node, size, root) has in different components.

    Everything outside a bucket's largest component, the main one, is compared
    with all that the bucket holds. Both sides are dealt into blocks, and every
    two blocks meet in one small group.
    """
    shares = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("size").alias("held"))
    most = F.struct("n", "root")
    split = shares.groupBy("bucket").agg(F.max_by("root", most).alias("main"), F.sum("held").alias("held"), F.max_by("held", most).alias("held_main"), F.count("*").alias("roots"), F.sum("n").alias("n"))
    parts = lambda held: F.ceil(held / TOGETHER).cast("int")
    split = split.where("roots > 1 AND n > 2").select("bucket", "main", parts(F.col("held") - F.col("held_main")).alias("rows"), parts(F.col("held")).alias("columns"))

    dealt = lambda parts: F.pmod(F.xxhash64("node"), parts).cast("int")
    found = placed.join(split, "bucket").withColumns({"outside": F.col("root") != F.col("main"), "own_row": dealt(F.col("rows")), "own_column": dealt(F.col("columns"))})
    place = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    as_other = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: place(r, F.col("own_column")))
    as_outside = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: place(F.col("own_row"), c))
    places = F.when(F.col("outside"), F.array_union(as_other, as_outside)).otherwise(as_other)
    sent = found.join(full, "node").select("bucket", F.explode(places).alias("place"), "node", "root", "outside", "own_row", "own_column", "elements")
    sent = sent.select("bucket", "place.*", "node", "root", F.expr("outside AND own_row = place.row").alias("asks"), F.expr("own_column = place.column").alias("answers"), "elements")

    def compare(block: pa.Table) -> pa.Table:
        node, root, asks, answers = (block[c].to_numpy().copy() for c in ("node", "root", "asks", "answers"))
        sets = [np.frombuffer(e, np.uint64) for e in block["elements"].to_pylist()]
        size = np.array([len(e) for e in sets])
        begin = np.cumsum(size) - size
        distinct, element = np.unique(np.concatenate(sets), return_inverse=True)
        links = []
        for x in np.flatnonzero(asks):
            own = np.zeros(len(distinct), bool)
            own[element[begin[x] : begin[x] + size[x]]] = True
            common = np.add.reduceat(own[element], begin, dtype=np.int64)
            near = np.flatnonzero(answers & (root != root[x]) & (100 * common >= SIMILAR * (size + size[x] - common)))
            if len(near):  # one link to each component joins it to this one
                joined, at = np.unique(root[near], return_index=True)
                links += [(node[x], node[y]) for y in near[at]]
                root[np.isin(root, joined)] = root[x]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return stored(sent.groupBy("bucket", "row", "column").applyInArrow(compare, "a long, b long"), "across")


def groups(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): doc_id, text_hash, ``size`` of its set, ``component_id`` and ``first``.

    ``component_id`` is the smallest id reachable over links; ``first`` marks
    one row of each component, and every row that is linked with nothing.
    """
    seen = sketches(docs)
    order = F.struct(F.isnull("doc_id"), F.col("doc_id"), F.col("row"))
    rest = ("doc_id", "text_hash", "size", "registers")
    classes = seen.where("size > 0").groupBy("f1", "f2").agg(F.min_by("row", order).alias("node"), *(F.min_by(c, order).alias(c) for c in rest))
    classes = stored(classes, "classes")
    met = buckets(classes)

    full = full_sets(met.select("node").distinct(), classes, docs)
    compared = lambda pairs: confirmed(likely(pairs, classes), full)

    # Each class with the smallest leader of its buckets.
    tested = stored(met.where("node <> first").groupBy("node").agg(F.min("first").alias("a")).select("a", F.col("node").alias("b")), "compared")
    links = compared(tested)

    # Those that are still apart from a leader, with all such leaders.
    roots = components(links)
    placed = _placed(met, roots)
    leader = roots.select(F.col("node").alias("first"), F.col("root").alias("root_first"))
    apart = placed.where("node <> first").join(leader, "first", "left").where(F.col("root") != F.coalesce("root_first", "first"))
    more = stored(apart.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct().join(tested, ["a", "b"], "left_anti"), "compared")
    links = links.unionByName(compared(more))

    # What a bucket still holds in several components.
    roots = components(links.unionByName(across(_placed(met, components(links)), full)))

    named = classes.select("f1", "f2", "node", F.col("doc_id").alias("class_id")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    key = F.struct(F.isnull("class_id"), F.col("class_id"), F.col("node"))
    heads = named.groupBy("root").agg(F.min_by(F.struct("class_id", "node"), key).alias("head"))
    member = named.join(heads, "root").select("f1", "f2", F.col("head.class_id").alias("component_id"), F.col("head.node").alias("head"))
    out = seen.drop("registers").join(member, ["f1", "f2"], "left")
    alone = F.col("size") == 0
    return out.select("doc_id", "text_hash", "size", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), (alone | (F.col("row") == F.col("head"))).alias("first"))


def _placed(met: DataFrame, roots: DataFrame) -> DataFrame:
    return met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """One document of each component, with all its columns; wordless documents all stay."""
    keep = groups(docs).where("first").select(F.col("doc_id").alias("__kept_id"), F.col("text_hash").alias("__kept_hash")).distinct()
    numbered = docs.withColumns({"__kept_id": F.col("doc_id"), "__kept_hash": F.xxhash64("text")})
    match = numbered["__kept_id"].eqNullSafe(keep["__kept_id"]) & (numbered["__kept_hash"] == keep["__kept_hash"])
    return numbered.join(keep, match, "left_semi").dropDuplicates(["__kept_id", "__kept_hash"]).select(*docs.columns)
