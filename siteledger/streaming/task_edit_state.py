"""Current task values maintained from the task edit log read as a stream.

Edits arrive roughly in ``received_at`` order, some days late and some
twice. Each edit is validated against the task table (a stream-static
join). Rejected edits go to a quarantine table through the exactly-once
file sink. Accepted edits feed a streaming aggregation that keeps, per
(task, field), the edit with the latest ``edited_at`` (ties: higher
``edit_id``). Keeping a maximum is idempotent, so a re-delivered edit or a
re-run micro-batch cannot change the outcome; the arrival order does not
matter either. Each micro-batch upserts the changed winners into the
state table as a new epoch snapshot.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger.functions.exprs import MONEY, decimal_or_zero
from siteledger.operators.edits import EDITABLE, TASK_EDIT_APPLY_SQL, _reason, text_value
from siteledger.sources.schemas import schema
from siteledger.sources.tables import Tables, apply_changes, shared_dir
from siteledger.streaming.epochs import latest_epoch, write_epoch

STATE_SCHEMA = "task string, field string, value string, edited_at timestamp_ntz, edit_id bigint"


def read_edits(spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema("task_edit"))
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def classified(edits: DataFrame, tasks: DataFrame) -> DataFrame:
    # The task names are static: broadcast when their size allows, so a
    # micro-batch does not shuffle the task table on every trigger.
    names = tasks.select(F.col("name").alias("task"), F.lit(True).alias("__known")).dropDuplicates(["task"])
    j = edits.join(names, "task", "left")
    return j.withColumn("reason", _reason(F.coalesce("__known", F.lit(False)))).drop("__known")


def start(edits: DataFrame, tasks: DataFrame, out_dir: str, checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the quarantine and the state queries; returns both."""
    c = classified(edits, tasks)
    rejects = (
        c.filter(F.col("reason").isNotNull())
        .select("edit_id", "task", "field", "value", "reason")
        .dropDuplicates(["edit_id"])
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/rejects")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .outputMode("append")
        .start()
    )
    winners = (
        c.filter(F.col("reason").isNull())
        .groupBy("task", "field")
        .agg(F.max_by(F.struct("value", "edited_at", "edit_id"), F.struct("edited_at", "edit_id")).alias("w"))
        .select("task", "field", "w.value", "w.edited_at", "w.edit_id")
    )
    spark = edits.sparkSession
    state_dir = f"{out_dir}/state"

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        prev = latest_epoch(spark, state_dir)
        base = spark.read.parquet(prev) if prev else spark.createDataFrame([], STATE_SCHEMA)
        write_epoch(apply_changes(base, batch.select(*base.columns), ["task", "field"]), state_dir, epoch_id)

    state = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/state")
        .foreachBatch(upsert)
        .start()
    )
    return rejects, state


def current_tasks(spark: SparkSession, out_dir: str, tasks: DataFrame) -> DataFrame:
    """One row per task with an accepted edit: current status, subject and BOQ amount."""
    prev = latest_epoch(spark, f"{out_dir}/state")
    st = spark.read.parquet(prev) if prev else spark.createDataFrame([], STATE_SCHEMA)
    per = st.groupBy("task").agg(
        *[F.max(F.when(F.col("field") == f, F.lit(True))).alias(f"has_{f}") for f in EDITABLE],
        *[F.max_by("value", F.when(F.col("field") == f, F.lit(1))).alias(f"v_{f}") for f in EDITABLE],
    )
    t = tasks.select(F.col("name").alias("task"), "status", "subject", "boq_amount")
    j = per.join(t, "task")
    return j.select(
        "task",
        F.when(F.col("has_status"), text_value(F.col("v_status"))).otherwise(F.col("status")).alias("status"),
        F.when(F.col("has_subject"), text_value(F.col("v_subject"))).otherwise(F.col("subject")).alias("subject"),
        F.when(F.col("has_boq_amount"), decimal_or_zero(F.col("v_boq_amount")))
        .otherwise(F.col("boq_amount"))
        .cast(MONEY)
        .alias("boq_amount"),
    )


def run_task_edit_stream_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the edit log under ``root`` to completion and return the current task values."""
    work = os.path.join(shared_dir(spark), f"task-edit-state-{uuid.uuid4().hex}")
    tasks = Tables(spark, root).task
    queries = start(read_edits(spark, root, "task_edit.parquet"), tasks, f"{work}/out", f"{work}/checkpoint")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    return current_tasks(spark, f"{work}/out", tasks)


TASK_EDIT_STREAM_STATE_SQL = f"SELECT task, status, subject, boq_amount FROM ({TASK_EDIT_APPLY_SQL})"
