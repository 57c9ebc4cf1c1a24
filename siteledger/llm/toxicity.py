"""Toxic language by a string-kernel support vector machine that sees through gaps and inserted signs.

The kernel compares two words by the three-letter subsequences that they
share, gaps and the word's beginning included: each counts less the longer it stretches, so ``i-d.iot``
is still close to ``idiot``. Digits and signs that stand for letters count as
those letters; other signs only widen the gap. Landmark words span a small space in which a linear machine is
trained (Nyström's method); as that machine is linear in the subsequences, it
is folded into one weight for each of them, and scoring a word is a sum.

Only whole documents are labelled. Their sentences carry the label, each
different sentence once, and the words that set toxic sentences apart are the
positive examples, together with spellings that have one letter too many.
Harmless words that a first machine takes for toxic teach the next one. A
document is
as toxic as its most toxic word; a logistic curve fitted on the training
documents turns that into a probability.

NULL, empty and wordless texts get the score of the least toxic word. Without
labels of both kinds every document gets the share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import words
from siteledger.llm.storage import stored

#: Labelled documents that are learned from, and example words of either kind, at most.
MAX_LABELLED = 12_000
MAX_EXAMPLES = 4_000
LANDMARKS = 192
#: An example word stands in this share of toxic documents, and so many times as often there as in others.
LEAST_SHARE, LEAST_RATE = 0.01, 20
#: Machines trained in turn, each with the words that misled those before.
TURNS = 3
#: A subsequence of three letters counts DECAY for each letter that it stretches over, up to REACH letters further.
DECAY, REACH = 0.6, 7
#: Longer words are looked at in overlapping stretches of this many bytes.
STRETCH = 24
SIGNS = 40
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "$": "s", "@": "a", "!": "i"}


BEGINNING, OTHER = 0, 27


def _codes() -> np.ndarray:
    """A number from 1 for every byte: letters, lookalikes as their letters, other ASCII signs, bytes of further characters."""
    c = np.full(256, OTHER)
    for i in range(26):
        c[97 + i] = c[65 + i] = 1 + i
    for sign, letter in LOOKALIKES.items():
        c[ord(sign)] = c[ord(letter)]
    c[128:] = 28 + np.arange(128) % (SIGNS - 28)  # from 28 on
    return c


CODES = _codes()


def stretches(w: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, long ones in overlapping parts, and the number of the word."""
    size = w.ends - w.starts
    parts = np.maximum(1, -(-(size - STRETCH) // (STRETCH // 2)) + 1)
    word = np.repeat(np.arange(len(size)), parts)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = w.starts[word] + nth * (STRETCH // 2)
    return starts, np.minimum(starts + STRETCH, w.ends[word]), word


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """All gapped three-letter subsequences of the given stretches, by shape: stretch, subsequence, weight."""
    size = ends - starts + 1  # a sign for the word's beginning goes before it
    own = np.repeat(np.arange(len(size)), size)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)
    code, left = np.where(nth > 0, CODES[data[starts[own] + np.maximum(nth, 1) - 1]], BEGINNING), size[own] - nth
    letter = code != OTHER
    for b in range(2, REACH + 1):
        at = np.flatnonzero(left > b)
        at = at[letter[at] & letter[at + b]]
        outer = code[at] * SIGNS**2 + code[at + b]
        for a in range(1, b):
            middle = letter[at + a]
            yield own[at[middle]], outer[middle] + code[at[middle] + a] * SIGNS, DECAY ** (b + 1)


def weigh(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each stretch the sum of its subsequences' ``weights`` (a column for each machine), scaled to the stretch's size."""
    n = len(starts)
    total, norm = np.zeros((weights.shape[1], n)), np.full(n, 1e-12)
    for own, code, weight in subsequences(data, starts, ends):
        norm += np.bincount(own, minlength=n) * weight**2
        for row, column in zip(total, weights.T):
            row += np.bincount(own, column[code], n) * weight
    return (total / np.sqrt(norm)).T


@dataclass(frozen=True)
class Machine:
    """Weight of every subsequence, and the curve from a document's largest sum to a probability."""

    weights: np.ndarray
    slope: float
    middle: float

    def largest(self, p: words.Portion) -> np.ndarray:
        """The largest word score of each text."""
        w = words.words(p, words.FOLDED)
        _, first, at = np.unique(w.hashes, return_index=True, return_inverse=True)
        distinct = words.Words(w.starts[first], w.ends[first], w.hashes[first], np.zeros(0))
        starts, ends, word = stretches(distinct)
        score = np.full(len(first), LEAST)
        np.maximum.at(score, word, weigh(p.data, starts, ends, self.weights)[:, 0])
        most = np.full(p.n, LEAST)
        np.maximum.at(most, w.text, score[at])
        return most

    def probability(self, most: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (most - self.middle), -30, 30)))


LEAST = -3.0


def _bytes(examples: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [e.encode()[:STRETCH] for e in examples]
    ends = np.cumsum([len(r) for r in raw])
    return np.frombuffer(b"".join(raw), np.uint8), ends - [len(r) for r in raw], ends


def misspelt(examples: list[str]) -> list[str]:
    """Each word with one more letter somewhere inside, the letters taken in turn."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    places = [(w, 1 + i % max(1, len(w) - 1)) for i, w in enumerate(examples)]
    return [w[:k] + letters[(7 * i) % 26] + w[k:] for i, (w, k) in enumerate(places)]


def train_words(toxic: list[str], clean: list[str]) -> np.ndarray:
    """Weights of the subsequences from example words of both kinds."""
    seen, n_toxic = [*toxic, *clean], min(len(toxic), LANDMARKS // 2)
    picks = [*range(n_toxic), *(len(toxic) + np.unique(np.geomspace(1, len(clean), LANDMARKS - n_toxic).astype(int)) - 1)]
    toxic, clean = ([*own, *misspelt(own)] for own in (toxic, clean))
    examples = [*toxic, *clean]
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    data, starts, ends = _bytes([seen[i] for i in picks])
    landmarks, norm = np.zeros((SIGNS**3, len(picks))), np.full(len(picks), 1e-12)
    for own, code, weight in subsequences(data, starts, ends):
        np.add.at(landmarks, (code, own), weight)
        norm += np.bincount(own, minlength=len(picks)) * weight**2
    landmarks /= np.sqrt(norm)
    kernel = weigh(data, starts, ends, landmarks)
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.concatenate([weigh(*_bytes(examples), landmarks) @ root, np.ones((len(y), 1))], 1)
    each = np.where(y > 0, len(y) / (2 * len(toxic)), len(y) / (2 * len(clean)))
    w = np.zeros(x.shape[1])
    ridge = np.diag([*np.full(x.shape[1] - 1, 1.0), 1e-3])
    for _ in range(30):  # Newton's steps on the squared hinge loss
        near = y * (x @ w) < 1
        active, c = x[near], each[near, None]
        new = np.linalg.solve(active.T @ (c * active) + ridge, active.T @ (c[:, 0] * y[near]))
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return landmarks @ (root @ w[:-1])[:, None]


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Machine:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 1 or 0.

    At most ``max_labelled`` labels are used, chosen by a hash of the id.
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (n_toxic + 1) / (n + 2)
    constant = Machine(np.zeros((SIGNS**3, 1)), 1.0, -float(np.log(share / (1 - share))))
    if n_toxic in (0, n):
        return constant

    sentences = rows.select("toxic", F.explode(F.split(F.lower("text"), r"[\n.!?]+\s+|\n")).alias("sentence"))
    spoken = sentences.distinct().select("toxic", F.explode(F.array_distinct(F.split("sentence", r"[\x20\x09-\x0D]+"))).alias("word")).where("length(word) > 2")
    found = stored(spoken.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")), "labelled-words")
    rate = (F.col("t") / float(n_toxic)) / ((F.col("c") + 0.5) / float(n - n_toxic))
    examples = lambda df, *order: [r["word"] for r in df.orderBy(*order, "word").limit(MAX_EXAMPLES).select("word").collect()]
    toxic = examples(found.where((F.col("t") >= max(3, n_toxic * LEAST_SHARE)) & (rate >= LEAST_RATE)), F.desc("t"))
    harmless = found.where((F.col("c") > 0) & (rate < 2))
    clean = [*examples(harmless, F.desc("c")), *examples(harmless, F.xxhash64("word"))]
    if not toxic or not clean:
        return constant
    misleading: list[str] = []
    for turn in range(TURNS):
        raw = Machine(train_words(toxic, [*misleading, *clean]), 1.0, 0.0)
        if turn < TURNS - 1:
            worst = harmless.select("word", "c").mapInArrow(_word_scores(raw), "word string, c long, score double").orderBy(F.desc("score"), "word").limit(MAX_EXAMPLES // 4)
            misleading = list(dict.fromkeys([*(r["word"] for r in worst.collect()), *misleading]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in words.portions(b["text"]):
                yield pa.record_batch([b["toxic"].slice(p.row, p.n), pa.array(raw.largest(p))], ["toxic", "most"])

    got = rows.select("text", "toxic").mapInArrow(measure, "toxic int, most double").toArrow().sort_by([("most", "ascending"), ("toxic", "ascending")])
    slope, middle = _curve(got["most"].to_numpy(), got["toxic"].to_numpy().astype(float))
    return Machine(raw.weights, slope, middle)


def _word_scores(machine: Machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in words.portions(b["word"]):
                own = b.slice(p.row, p.n)
                yield pa.record_batch([*own.columns, pa.array(machine.largest(p))], ["word", "c", "score"])

    return run


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve through (x, y), by Newton's method with a little damping."""
    a, c = np.array([1.0, 0.0]), np.stack([x, np.ones(len(x))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(c @ a, -30, 30)))
        grad, hess = c.T @ (p - y) + 1e-2 * a, (c * (p * (1 - p))[:, None]).T @ c + 1e-2 * np.eye(2)
        step = np.linalg.solve(hess, grad)
        a = a - step * min(1.0, 5 / np.abs(step).max())
    slope = max(float(a[0]), 1e-3)
    return slope, -float(a[1]) / slope


def scores(docs: DataFrame, machine: Machine) -> DataFrame:
    """Per document: all columns of ``docs`` but ``text``, and ``score``, the probability that it is toxic."""
    columns = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in words.portions(b["text"]):
                own = b.slice(p.row, p.n).select(columns)
                yield pa.record_batch([*own.columns, pa.array(machine.probability(machine.largest(p)))], [*columns, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{kinds}, score double")
