"""Ordered lists with a 1-based ``position``.

A capped list (``k`` given) is a top-k: Spark plans ``orderBy().limit(k)``
as ``TakeOrderedAndProject``, so every task keeps only its own best ``k``
rows and only ``k`` rows per task reach the final merge.

An uncapped list (``k=None``) is numbered without funnelling the relation
through one task: it is range-partitioned on the sort keys, numbered
within each partition, and offset by the row counts of the partitions
before it. The offsets table has one row per partition, so its size is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.sources.tables import cut_lineage


def ranked(df: DataFrame, order: Sequence[Column], k: int | None, position: str = "position") -> DataFrame:
    """Rows of ``df`` in ``order`` (which must end with a unique key), numbered from 1.

    With ``k`` only the first ``k`` rows are kept. ``position`` is the
    first column of the result.
    """
    cols = [F.col(c) for c in df.columns]
    if k is not None:
        top = df.orderBy(*order).limit(int(k))
        w = Window.orderBy(*order)
        return top.select(F.row_number().over(w).cast("bigint").alias(position), *cols)
    return number_all(df, order, position)


def number_all(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row of ``df`` in ``order`` without a single-task window.

    The rows are range-partitioned and sorted on ``order``; within a
    partition ``monotonically_increasing_id`` counts rows in that order
    (its upper bits are the partition index). The sorted rows are
    materialised once into the shared checkpoint folder, so the per-partition
    counts and the numbering read the same partitioning even when adaptive
    execution coalesces partitions.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    sorted_df = cut_lineage(sorted_df)
    pid = F.shiftrightunsigned(F.col("__mid"), 33)
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted_df.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    # One row per range partition: a bounded broadcast.
    out = sorted_df.withColumn("__pid", pid).join(F.broadcast(offsets), "__pid")
    return out.select(
        (F.col("__offset") + local + 1).cast("bigint").alias(position),
        *[F.col(c) for c in df.columns],
    )
