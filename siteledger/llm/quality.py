"""Quality rules: fixed limits on document statistics, then boosted trees over the same statistics.

The statistics come from whole texts. A text fails the fixed rules when it is
short or mostly repeats itself; the trees, fitted on labelled documents,
decide about the rest. More symbols, repeated lines or repeated wording can
only lower a document's score.

NULL and empty texts have no words, so they fail the fixed rules. Every input
row gets its own verdict, repeated rows and rows without an id included.
Without labels of both kinds only the fixed rules reject documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import boosting, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: Labelled documents that the trees are fitted on, at most.
MAX_LABELLED = 20_000
KEEP_FROM = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features and the direction in which each may move the score.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "digits": 0, "capitals": 0, "points": 0, "words_per_line": 0, "lone_symbols": -1, "distinct_words": 0,
}


def statistics(p: words.Portion) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of every text of a portion, and the matrix of its features."""
    w, lines = words.words(p, words.EXACT), words.words(p, words.LINES)
    text = w.text
    of_bytes = lambda flags: words.totals(flags, p.offsets)
    is_in = lambda chars: np.isin(np.arange(256), list(chars))[p.data]
    heads = np.zeros(len(p.data) + 1, np.int64)
    np.cumsum((p.data & 0xC0) != 0x80, out=heads[1:])
    spoken = np.searchsorted(w.starts, lines.starts) < np.searchsorted(w.starts, lines.ends)
    line_text = lines.text[spoken]
    again, _ = words.repeated(lines.hashes[spoken], line_text)
    h, at = words.windows(w, 3)
    at = at[words.repeated(h, text[at])[1]]
    covered = np.zeros(len(w.hashes), bool)
    for i in range(3):
        covered[at + i] = True
    counts = {
        "n_words": np.diff(w.first),
        "word_chars": words.totals(heads[w.ends] - heads[w.starts], w.first),
        "n_symbols": of_bytes(is_in(SYMBOLS)),
        "n_dup_lines": np.bincount(line_text[again], minlength=p.n),
        "n_repeat_words": words.totals(covered, w.first),
    }
    n, size = np.maximum(counts["n_words"], 1), np.maximum(np.diff(p.offsets), 1)
    n_lines = np.maximum(np.bincount(line_text, minlength=p.n), 1)
    features = [
        np.log1p(counts["n_words"]), counts["word_chars"] / n, counts["n_symbols"] / n, counts["n_dup_lines"] / n_lines, counts["n_repeat_words"] / n,
        of_bytes(is_in(b"0123456789")) / size, of_bytes(is_in(range(65, 91))) / n, of_bytes(is_in(b".,;:!?")) / n, n / n_lines,
        words.totals((w.ends - w.starts == 1) & is_in(SYMBOLS)[w.starts], w.first) / n, words.totals(~words.repeated(w.hashes, text)[0], w.first) / n,
    ]
    return counts, np.stack(features, 1).astype(float)


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or more than half of the words stand in repeated wording."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> boosting.Trees:
    """Fit the trees on ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) rates 1 or 0.

    At most ``max_labelled`` rows are used, chosen by a hash of their id.
    """
    chosen = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in words.portions(b["text"]):
                _, x = statistics(p)
                own = b.slice(p.row, p.n)
                yield pa.record_batch([own["doc_id"], own["label"], pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "label", "x"])

    got = rows.mapInArrow(features, "doc_id long, label int, x array<double>").limit(max_labelled).toArrow().sort_by("doc_id")
    x = got["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return boosting.fit(x, got["label"].to_numpy().astype(float), list(FEATURES.values()))


def verdicts(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """One row per document (doc_id, text): its counts, ``base_failed``, the trees' ``score`` and ``kept``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in words.portions(b["text"]):
                counts, x = statistics(p)
                failed, score = base_failed(counts), model.probability(x)
                columns = {"doc_id": b["doc_id"].slice(p.row, p.n)} | counts | {"base_failed": failed, "score": score, "kept": ~failed & (score >= KEEP_FROM)}
                yield pa.record_batch([pa.array(v) for v in columns.values()], list(columns))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, score double, kept boolean")


def kept(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """The documents that pass, with all their columns."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in words.portions(b["text"]):
                counts, x = statistics(p)
                yield b.slice(p.row, p.n).filter(pa.array(~base_failed(counts) & (model.probability(x) >= KEEP_FROM)))

    return docs.mapInArrow(choose, docs.schema)
