"""Combine one-row aggregates into one row without a join.

A dashboard's headline row gathers figures computed by separate one-row
aggregates, one per input table. They are stacked with a union (each row
fills only its own columns) and folded by a global aggregate that keeps
each column's single non-NULL value, so no join of any kind is planned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row(*rows: DataFrame) -> DataFrame:
    """The columns of several one-row DataFrames side by side in one row."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    cols = [c for r in rows for c in r.columns]
    types = {c: t for r in rows for c, t in r.dtypes}
    return stacked.agg(*[F.max(c).cast(types[c]).alias(c) for c in cols])


def with_total(df: DataFrame, col: str, total: str = "__total") -> DataFrame:
    """``df`` with the sum of ``col`` over all its rows; for small grouped results."""
    return df.withColumn(total, F.sum(col).over(Window.partitionBy()))
