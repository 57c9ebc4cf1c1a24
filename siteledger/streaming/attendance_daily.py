"""Daily attendance counts maintained from the attendance feed read as a stream.

The feed arrives roughly in ``creation`` order; some rows arrive weeks
after their ``attendance_date`` and some arrive twice. Submitted rows are
de-duplicated by ``name`` in the streaming state store, then counted per
``(attendance_date, status)``. Late rows count toward their own day
however late they are, so de-duplication keeps every name it has seen:
that state grows with the feed, and on a cluster it belongs in the
RocksDB state store, which this job selects when none is configured.

The result is small (days times statuses), so each micro-batch emits the
complete table and writes it as an epoch snapshot. Progress and state live
in the checkpoint folder, so a stopped job restarts where it left off
without losing or double counting rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger.sources.schemas import schema
from siteledger.sources.tables import shared_dir
from siteledger.streaming.epochs import latest_epoch, write_epoch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def daily_counts(feed: DataFrame) -> DataFrame:
    """Submitted attendance per day and status, each record counted once."""
    return (
        feed.filter(F.col("docstatus") == 1)
        .select("name", "attendance_date", "status")
        .dropDuplicates(["name"])
        .groupBy("attendance_date", "status")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def read_feed(spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The attendance files under ``folder`` (optionally matching ``pattern``) as a stream."""
    r = spark.readStream.schema(schema("attendance"))
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def start(feed: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start maintaining the daily counts under ``out_dir``."""
    use_rocksdb_state(feed.sparkSession)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out_dir, epoch_id)

    return (
        daily_counts(feed)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .start()
    )


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete counts table written by the stream."""
    path = latest_epoch(spark, out_dir)
    if path is None:
        return spark.createDataFrame([], "attendance_date date, status string, cnt bigint")
    return spark.read.parquet(path).select("attendance_date", "status", F.col("cnt").cast("bigint"))


def run_attendance_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stream the attendance table under ``root`` to completion and return the counts."""
    work = os.path.join(shared_dir(spark), f"attendance-daily-{uuid.uuid4().hex}")
    q = start(read_feed(spark, root, "attendance.parquet"), f"{work}/counts", f"{work}/checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return current_counts(spark, f"{work}/counts")


ATTENDANCE_STREAM_DAILY_SQL = """
SELECT attendance_date, status, COUNT(DISTINCT name) AS cnt FROM attendance WHERE docstatus = 1 GROUP BY 1, 2"""
