"""Jobs over the corpus tables of one folder; each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import siteledger
from siteledger.llm import alignment, decontamination, filter_audit, language_model, line_dedup, main_text, near_duplicates, packing, quality, token_files, toxicity, url_filter, warc

#: Rules on hosts and paths, and what they say about the pages there.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Python workers find this package where the session found it, also if it isn't installed.
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(siteledger.__file__)))
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = table(spark, root, "documents")
    found = quality.verdicts(docs, quality.fit(docs, table(spark, root, "labels")))
    return found.select("doc_id", *quality.COUNTS, "base_failed", "kept", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in a benchmark passage, and a digest of the items concerned."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))))
    n_hit = F.coalesce(F.size(covered), F.lit(0)).cast("long")
    items = F.coalesce(F.transform("items", lambda i: i.cast("string")), F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", F.when(F.col("hits").isNull(), F.lit(0)).otherwise(n_hit).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        F.col("hits").isNotNull().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which document of a group is kept."""
    found = near_duplicates.groups(table(spark, root, "documents"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under the two-word model and under exact word counts; one document in seven is held out."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    docs = table(spark, root, "documents").select("doc_id", (part == 2).alias("held_out"), "text")
    model, exact = language_model.train(docs.where("NOT held_out"))
    found = language_model.scores(docs, model, exact)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents and read them back: place, length and checksum of each document."""
    return token_files.checksums(*token_files.archive(table(spark, root, "documents"), tokenizer_path()))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return packing.packed(table(spark, root, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is; the labels of one document in five are held out."""
    held_out = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0).alias("held_out")
    docs, labels = (table(spark, root, t).withColumn("held_out", held_out) for t in ("documents", "labels"))
    machine = toxicity.fit(docs, labels.where("NOT held_out"))
    return toxicity.scores(docs.select("doc_id", "held_out", "text"), machine).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the records back: size, digest and kind of each page's record."""
    return warc.read(warc.archive(table(spark, root, "pages"))).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extracted(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has already."""
    return line_dedup.deduplicated(table(spark, root, "documents"))


def filter_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """What each of five document filters removes, repeats and loses per language, in all 120 orders."""
    return filter_audit.audit(table(spark, root, "documents"), table(spark, root, "labels"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page is allowed by its URL: by the rule that fits it, else by the character models."""
    found = url_filter.judged(table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "difference")


def tokenizer_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how well that agrees with the corpus."""
    return alignment.alignment(table(spark, root, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))[0]
