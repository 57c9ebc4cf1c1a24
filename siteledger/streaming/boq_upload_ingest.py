"""Ingest pasted BOQ uploads as they arrive.

Re-delivered uploads (same ``name``) are dropped by streaming
de-duplication, so each upload is parsed once. One query with one
de-duplication state writes three outputs per micro-batch: the parsed
lines keyed by upload and line number, the quarantined lines with their
reason, and per-upload counts of kept, dropped, Section and blank lines.
The counts are computed within each upload's row, so they need no state
beyond the de-duplication. Outputs are epoch folders, so a repeated batch
never doubles rows, and a restarted job resumes from its checkpoint and
reprocesses no finished upload.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger.sources.boq_paste import classify_lines, explode_lines, typed_lines, upload_counts
from siteledger.sources.schemas import schema
from siteledger.sources.tables import shared_dir
from siteledger.streaming.epochs import completed_epochs, write_epoch


def read_uploads(spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema("boq_upload"))
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def _outputs(once: DataFrame) -> dict[str, DataFrame]:
    """The three outputs of a set of de-duplicated uploads."""
    lines = classify_lines(explode_lines(once)).filter(~F.col("blank"))
    kept = typed_lines(lines.filter(F.col("reason").isNull()), ["upload", "line_no", "project"])
    dropped = lines.filter(F.col("reason").isNotNull()).select("upload", "line_no", "project", "reason", "text")
    return {"lines": kept, "dropped": dropped, "counts": upload_counts(once)}


def start(uploads: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start the ingest: one query, one de-duplication state, three outputs per micro-batch.

    Each micro-batch writes its lines, quarantined lines and counts as
    epoch folders; a repeated batch writes the same rows again under a new
    attempt, and readers take one completed attempt per epoch.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in _outputs(batch).items():
                write_epoch(df, f"{out_dir}/{name}", epoch_id)
        finally:
            batch.unpersist()

    return (
        uploads.dropDuplicates(["name"])
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .start()
    )


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All rows written so far to one output: ``lines``, ``dropped`` or ``counts``."""
    paths = completed_epochs(spark, f"{out_dir}/{name}")
    if paths:
        return spark.read.parquet(*paths)
    empty = spark.createDataFrame([], schema("boq_upload"))
    return _outputs(empty)[name]


def run_boq_upload_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the uploads under ``root`` to completion and return the per-upload counts."""
    work = os.path.join(shared_dir(spark), f"boq-upload-ingest-{uuid.uuid4().hex}")
    q = start(read_uploads(spark, root, "boq_upload.parquet"), f"{work}/out", f"{work}/checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_output(spark, f"{work}/out", "counts").select(
        "upload", "project", "kept", "dropped", "sections", "blank"
    )
