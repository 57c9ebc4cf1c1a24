"""Reading and writing the stored tables.

Every table is one Parquet dataset under a root folder. Reads use the
declared schema so Catalyst can prune columns and push filters into the
scan. Writes never overwrite a path that may be read in the same job:
each write goes to a fresh snapshot folder, and a snapshot becomes
current only once it is complete.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from siteledger.sources.schemas import schema


FORMATS = ("parquet", "json", "csv")


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{table}.{fmt}")


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of ``table`` under ``root`` with its declared schema.

    Parquet is the stored format. JSON exports (``<table>.json``) read with
    the same schema, nested lines included; CSV exports (``<table>.csv``,
    with a header) only for tables without nested columns.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    s = schema(table)
    r = spark.read.schema(s)
    path = table_path(root, table, fmt)
    if fmt == "parquet":
        return r.parquet(path)
    if fmt == "json":
        return r.json(path)
    if any(f.dataType.typeName() in ("array", "struct", "map") for f in s.fields):
        raise ValueError(f"{table} has nested columns; export it as parquet or json")
    return r.option("header", True).csv(path)


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).task``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_table(self.spark, self.root, table, self.fmt)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and snapshots.

    This is the cluster's ``spark.checkpoint.dir``; it must be set, since a
    machine-local folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not d and not current:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if not current:
        spark.sparkContext.setCheckpointDir(d)
    return d or current


def write_snapshot(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table`` under ``root`` and return its path.

    The snapshot folder has a unique name, so the current version, which
    the job may still be reading, is never overwritten.
    """
    path = os.path.join(root, table, f"snapshot-{uuid.uuid4().hex}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_outputs(outputs: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write every DataFrame of a job's change set as a new snapshot under ``root``.

    Returns the snapshot path of each output. Snapshots of several tables
    cannot commit together; the jobs derive names from source keys, so a
    rerun after a partial write produces the same rows.
    """
    return {name: write_snapshot(df, root, name) for name, df in outputs.items()}


def apply_changes(base: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Insert or update rows of ``base`` by ``key``: changed rows replace their old version."""
    kept = base.join(changes.select(*key), on=key, how="left_anti")
    return kept.unionByName(changes.select(*base.columns))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder, cutting its lineage.

    Reliable checkpoints survive lost executors, unlike local ones.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
