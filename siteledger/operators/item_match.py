"""Catalogue items suggested for BOQ lines without an item code, by the words of their titles.

A title and an item resemble each other by the words both have out of all the
words either has. Comparing every title with every item isn't needed: with words
taken in one order, rare ones first, two sets that are similar enough share one
of the first few words of each. How many these are follows from the size of the
set and the least similarity. Only such pairs are compared. Equal titles are
looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import blank
from siteledger.sources.tables import Tables, cut_lineage

WORD = r"([\p{L}\p{N}]+)"


def word_set(text: Column) -> Column:
    """The different words of a text (runs of letters and digits, lower-cased), sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(1))))


def _leading(sets: DataFrame, frequency: DataFrame, least: float) -> DataFrame:
    """Of every set (``words``) the rare words that a set at least ``least`` similar must share one of: words, word."""
    each = sets.select("words", F.explode("words").alias("word")).join(frequency, "word", "left")
    ranked = each.groupBy("words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked"))
    size = F.size("ranked")
    n = size - F.ceil(size * F.lit(least) - 1e-9) + 1
    return ranked.select("words", F.explode(F.slice("ranked.word", F.lit(1), n.cast("int"))).alias("word"))


def item_suggestions(lines: DataFrame, items: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Per BOQ line that is no Section and has no item code: the most similar enabled item, NULL when none reaches ``min_similarity``.

    Of equally similar items the smallest code is taken. ``min_similarity`` lies above 0 and is 1 at most.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and be 1 at most")
    asked = lines.filter(~F.col("row_type").eqNullSafe("Section") & blank("item_code")).select(F.col("name").alias("line"), "title", word_set(F.col("title")).alias("words"))
    titles = cut_lineage(asked.select("words").filter(F.size("words") > 0).distinct())
    # Items with equal words are as good as the one with the smallest code.
    sold = items.filter(~F.coalesce("disabled", F.lit(False))).select(word_set(F.col("item_name")).alias("words"), "name")
    sold = cut_lineage(sold.filter(F.size("words") > 0).groupBy("words").agg(F.min("name").alias("item_code")))
    frequency = sold.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    wanted = _leading(titles, frequency, min_similarity)
    offered = _leading(sold, frequency, min_similarity).withColumnRenamed("words", "of_item")
    pairs = wanted.join(offered, "word").select("words", "of_item").distinct()
    both = F.size(F.array_intersect("words", "of_item"))
    similar = pairs.withColumn("similarity", both / (F.size("words") + F.size("of_item") - both)).filter(F.col("similarity") >= min_similarity)
    named = similar.join(sold.withColumnRenamed("words", "of_item"), "of_item")
    best = named.groupBy("words").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "item_code")).alias("best"))
    # Stored, so that the lines of a very common title can be split over tasks.
    return asked.join(cut_lineage(best), "words", "left").select("line", "title", F.col("best.item_code").alias("item_code"), (-F.col("best.s")).alias("similarity"))


def run_boq_item_suggestions(spark: SparkSession, root: str, min_similarity: float = 0.5) -> DataFrame:
    t = Tables(spark, root)
    return item_suggestions(t.boq_line, t.item_master, min_similarity)


# ---- SQL stating the result for DuckDB, used by the tests: every title is compared with every item ----

BOQ_ITEM_SUGGESTIONS_SQL = r"""WITH l AS (
  SELECT name, title, LIST_SORT(LIST_DISTINCT(REGEXP_EXTRACT_ALL(LOWER(COALESCE(title, '')), '[\p{L}\p{N}]+'))) AS w FROM boq_line
  WHERE row_type IS DISTINCT FROM 'Section' AND COALESCE(item_code, '') = ''),
i AS (SELECT name, LIST_DISTINCT(REGEXP_EXTRACT_ALL(LOWER(item_name), '[\p{L}\p{N}]+')) AS v FROM item_master WHERE NOT disabled AND item_name IS NOT NULL),
p AS (
  SELECT w, i.name, LEN(LIST_INTERSECT(w, v)) / (LEN(w) + LEN(v) - LEN(LIST_INTERSECT(w, v))) AS s FROM (SELECT DISTINCT w FROM l), i
  WHERE LEN(w) > 0 AND LEN(v) > 0 QUALIFY ROW_NUMBER() OVER (PARTITION BY w ORDER BY s DESC, i.name) = 1)
SELECT l.name AS line, title, CASE WHEN s >= 0.5 THEN p.name END AS item_code, CASE WHEN s >= 0.5 THEN s END AS similarity
FROM l LEFT JOIN p ON p.w = l.w"""
