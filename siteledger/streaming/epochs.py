"""Epoch snapshots for micro-batch sinks that replace a whole result.

``foreachBatch`` may run a micro-batch again after a failure. Each batch
therefore writes its result into a folder of its own named by the epoch
and a unique attempt id, and readers take the newest epoch folder whose
write completed (it holds ``_SUCCESS``). A repeated batch writes the same
rows into a new attempt folder; nothing is ever overwritten or removed.
Folders are listed through the Hadoop file-system API, so the same code
works on a shared cluster file system or object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_EPOCH = re.compile(r"^epoch=(\d+)-[0-9a-f]+$")


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> str:
    path = f"{root.rstrip('/')}/epoch={epoch_id:012d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def completed_epochs(spark: SparkSession, root: str) -> list[str]:
    """One completed attempt folder per epoch under ``root``, in epoch order.

    A repeated batch leaves several complete attempts of one epoch with the
    same rows; any one of them stands for the epoch.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return []
    chosen: dict[int, str] = {}
    for status in fs.listStatus(base):
        p = status.getPath()
        m = _EPOCH.match(p.getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            chosen.setdefault(int(m.group(1)), p.toString())
    return [chosen[e] for e in sorted(chosen)]


def latest_epoch(spark: SparkSession, root: str) -> str | None:
    """Path of the newest completed epoch folder under ``root``, or None."""
    done = completed_epochs(spark, root)
    return done[-1] if done else None
