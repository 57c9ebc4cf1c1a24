"""Removal of passages that documents share, line by line.

A passage is a run of whole lines, ``LEAST`` characters long or more, that
stands in an earlier document too, or earlier in the same one. It is found by
the shortest such runs: one that begins at each line, and one that ends there.
Where a run begins and ends depends on its own lines only, so a shared passage
holds the same runs wherever it stands, and together they cover all its lines.
Runs whose hash occurs more than once are compared byte by byte; of equal ones the
first stays, in the order of document ids, and the lines of the others are removed.

All work is done by Spark's own functions. Occurrences are counted before they
are shuffled, and only runs with a repeated hash are moved with their text. The
lists of repeats grow with the corpus, so they are merged, never broadcast.

NULL and empty texts stay as they are. Rows that repeat an id and a text are
treated alike. A document may lose all its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.storage import stored

#: Shorter passages are never removed.
LEAST = 60
#: From each line on: so many characters, and what is left of the line where they end.
RUN = rf"(?s)(?=(.{{{LEAST}}}[^\n]*))[^\n]*\n?"


def runs(text: Column) -> Column:
    """The shortest runs of a text: ``start`` and ``end`` (line numbers) and ``run``; those that end at a line are spelt backwards."""
    more = lambda x: F.length(x) - F.length(F.replace(x, F.lit("\n"), F.lit("")))
    found = lambda x: F.regexp_extract_all(x, F.lit(RUN), F.lit(1))
    ahead = F.transform(found(text), lambda x, i: F.struct(i.alias("start"), (i + more(x)).alias("end"), x.alias("run")))
    back = _with(more(text), lambda last: F.transform(found(F.reverse(text)), lambda x, i: F.struct((last - i - more(x)).alias("start"), (last - i).alias("end"), x.alias("run"))))
    # A line that is long enough by itself is the same run either way.
    return F.concat(ahead, F.filter(back, lambda x: x["start"] < x["end"]))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _occurrences(docs: DataFrame) -> DataFrame:
    """All runs, each with its document's key and its lines there."""
    each = docs.where("text <> ''").select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.inline(runs(F.col("text"))))
    return each.withColumn("hash", F.xxhash64("run"))


def repeats(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) that has any: id, text_hash and ``gone`` (numbers of its repeated lines)."""
    place = F.struct(F.isnull("id").alias("no_id"), F.col("id"), F.col("text_hash"), F.col("start"), F.col("end"))
    suspects = stored(_occurrences(docs).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    moved = stored(_occurrences(docs).join(suspects.hint("merge"), "hash", "left_semi"), "repeated-runs")
    first = moved.groupBy("hash", "run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # A run that repeats itself line after line overlaps its first occurrence, which stays whole.
    overlaps = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash")) & (F.col("start") <= F.col("first.end"))
    later = moved.join(first, ["hash", "run"]).where(~overlaps).select("id", "text_hash", "start", "end").distinct()
    lines = F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "end"))))
    return later.groupBy("id", "text_hash").agg(lines.alias("gone"))


def deduplicated(docs: DataFrame, most: float = 1.0) -> DataFrame:
    """``docs`` without repeated passages, all columns kept.

    A document that would lose more than the share ``most`` of its characters
    is a copy as a whole; it stays untouched for a comparison of documents.
    """
    found = repeats(docs).select(*(F.col(c).alias(f"__{c}") for c in ("id", "text_hash", "gone"))).hint("merge")
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["__id"]) & (F.xxhash64(docs["text"]) == found["__text_hash"]), "left")

    def rest(all_: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), F.col("__gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(all_, i)), "\n")

    left = _with(F.split(docs["text"], "\n", -1), rest)
    enough = _with(left, lambda x: F.when(F.length(x) >= (1 - most) * F.length(docs["text"]), x).otherwise(docs["text"]))
    text = F.when(F.col("__gone").isNotNull(), enough).otherwise(docs["text"])
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))
