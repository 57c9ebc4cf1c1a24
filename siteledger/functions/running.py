"""Running totals, lowest values and neighbouring rows per key, without one task per key.

A window over a key sorts all rows of that key in one task. Here the rows are
range-partitioned and sorted on the key and the order within it, so a key with
a third of all rows spans many partitions. Window functions work inside each
partition; what a row needs from the partitions beside its own comes from a
summary with one row per partition and key. Keys must not be NULL, and the order
must end with a unique column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.sources.tables import cut_lineage

BLOCK, NTH = "__block", "__nth"


def in_order(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``key`` and ``order`` and materialised, with each row's partition and place in it."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(parts, F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    rows = cut_lineage(rows.withColumn(NTH, F.monotonically_increasing_id()))
    return rows.withColumn(BLOCK, F.shiftrightunsigned(NTH, 33))


def _with_summary(rows: DataFrame, key: str, summary: DataFrame) -> DataFrame:
    return rows.join(summary, [key, BLOCK])


def running_sum(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the key's rows up to and including this one. ``rows`` come from :func:`in_order`."""
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy(key, BLOCK).agg(F.sum(value).alias("__sum")).select(key, BLOCK, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    own = F.sum(value).over(Window.partitionBy(key, BLOCK).orderBy(NTH).rowsBetween(Window.unboundedPreceding, 0))
    return _with_summary(rows.withColumn(name, own), key, summary).withColumn(name, F.col(name) + F.col("__before")).drop("__before")


def lowest_before(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the least ``value`` that isn't NULL among the key's earlier rows, NULL without any. ``rows`` come from :func:`in_order`."""
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy(key, BLOCK).agg(F.min(value).alias("__min")).select(key, BLOCK, F.min("__min").over(before).alias("__before"))
    own = F.min(value).over(Window.partitionBy(key, BLOCK).orderBy(NTH).rowsBetween(Window.unboundedPreceding, -1))
    return _with_summary(rows.withColumn(name, own), key, summary).withColumn(name, F.least(name, "__before")).drop("__before")


def nearest(rows: DataFrame, key: str, values: dict[str, str], later: bool = False, itself: bool = False) -> DataFrame:
    """Adds a column for each of ``values`` (name: source column): the nearest source that isn't NULL among the key's earlier rows.

    With ``later`` it is looked for among later rows, with ``itself`` the row's own value comes first. ``rows`` come from :func:`in_order`.
    """
    order = (lambda c: F.col(c).desc()) if later else F.col
    pick = F.max_by if not later else F.min_by
    last = lambda c, w: F.last(c, ignorenulls=True).over(w)
    held = rows.groupBy(key, BLOCK).agg(*(pick(c, F.when(F.col(c).isNotNull(), F.col(NTH))).alias(f"__{n}") for n, c in values.items()))
    beyond = Window.partitionBy(key).orderBy(order(BLOCK)).rowsBetween(Window.unboundedPreceding, -1)
    summary = held.select(key, BLOCK, *(last(f"__{n}", beyond).alias(f"__{n}") for n in values))
    inside = Window.partitionBy(key, BLOCK).orderBy(order(NTH)).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    found = _with_summary(rows.withColumns({n: last(c, inside) for n, c in values.items()}), key, summary)
    return found.withColumns({n: F.coalesce(n, f"__{n}") for n in values}).drop(*(f"__{n}" for n in values))
