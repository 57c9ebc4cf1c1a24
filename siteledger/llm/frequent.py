"""The most frequent items of a table of counts, as many as a bounded broadcast takes."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, item: str, room: int) -> tuple[Broadcast, int]:
    """``room`` items at most of ``counts`` (``item`` long, count): a broadcast of both in order of the item, and the least count there.

    Items of one count are taken all or not at all. What is left has no hot keys: each is rarer than ``room`` others.
    """
    rank, least = F.floor(F.log2(F.col("count").cast("double")) * 4).cast("int"), 0
    for r in counts.groupBy(rank.alias("rank")).agg(F.count("*").alias("n"), F.max("count").alias("most")).orderBy(F.desc("rank")).collect():
        room -= r["n"]
        if room < 0:
            least = r["most"] + 1
            break
    found = counts.where(F.col("count") >= least).select(item, "count").toArrow()
    items, n = found[item].to_numpy(), found["count"].to_numpy()
    order = np.argsort(items)
    return counts.sparkSession.sparkContext.broadcast((items[order], n[order])), least


def look_up(known: tuple[np.ndarray, np.ndarray], items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of each of ``items`` and whether it is among the ``known`` ones."""
    if not len(known[0]):
        return np.zeros(len(items), np.int64), np.zeros(len(items), bool)
    place = np.minimum(np.searchsorted(known[0], items), len(known[0]) - 1)
    held = known[0][place] == items
    return known[1][place] * held, held
