"""From raw documents to training sequences: quality rules, shared passages, near copies, benchmark passages, packing.

Each stage takes what the one before it kept, written as a table and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm import decontamination, line_dedup, near_duplicates, packing, quality
from siteledger.llm.queries import table, tokenizer_path
from siteledger.llm.storage import stored

#: A document that shares more of its text than this is a copy as a whole; the near-duplicate stage decides on it.
MOST_SHARED = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.kept(docs, quality.fit(docs, table(spark, root, "labels")))


def shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    left = line_dedup.deduplicated(docs, MOST_SHARED)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.deduplicated(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.clean(docs, table(spark, root, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences."""
    return packing.packed(docs, tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", shared_passages),
    ("near_duplicates", near_copies),
    ("decontamination", benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
