"""Apply pasted BOQ uploads to the stored BOQ lines.

Uploads are applied per project in ``uploaded_at`` then ``name`` order.
An upload in replace mode (any case, trimmed) clears the project's lines,
but only if it keeps at least one line; any other mode appends. New lines
continue after the project's highest ``idx``.

Applying the uploads one after another reduces to a set computation: the
last effective replace of a project cuts away the stored lines and every
earlier upload; the surviving uploads' lines are numbered after a base
(the stored maximum, or 0 after a cut). Upload offsets come from a window
over the small per-upload table, and a line's rank within its upload from
a window over that one upload, so no window spans a whole project.
New line names derive from the upload and line number, so a rerun over
the same uploads gives the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.exprs import MONEY
from siteledger.sources.boq_paste import parse_uploads, trim_ws
from siteledger.sources.tables import Tables, cut_lineage


def apply_uploads(uploads: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Parse every upload and apply it to the stored BOQ lines.

    Returns ``kept`` (parsed lines), ``dropped`` (quarantined lines with
    reason) and ``lines`` (the new boq_line table). Stored lines that came from
    these uploads are made anew, so a rerun over its own result changes nothing.
    """
    kept, dropped = parse_uploads(uploads)
    # The parsed lines feed both the per-upload counts and the new rows:
    # materialise them once instead of parsing twice.
    kept = cut_lineage(kept)
    once = uploads.dropDuplicates(["name"]).select(
        F.col("name").alias("upload"),
        "project",
        "uploaded_at",
        (F.lower(trim_ws(F.coalesce("mode", F.lit("")))) == "replace").alias("replace"),
    )
    # Lines of any other origin keep their own name as the key, which spreads them.
    source = F.regexp_extract(F.coalesce("name", F.lit("")), r"^BOQ-(.+)-\d+$", 1)
    lines = (
        lines.withColumn("upload", F.when(source != "", source).otherwise(F.col("name")))
        .join(once.select("upload"), "upload", "left_anti")
        .drop("upload")
    )
    counts = kept.groupBy("upload").agg(F.count(F.lit(1)).alias("n"))
    u = once.join(counts, "upload")
    cut = (
        u.filter("replace")
        .groupBy("project")
        .agg(F.max(F.struct("uploaded_at", "upload")).alias("cut"))
    )
    u = u.join(cut, "project", "left").filter(
        F.col("cut").isNull() | (F.struct("uploaded_at", "upload") >= F.col("cut"))
    )
    stored_max = lines.groupBy(F.col("parent").alias("project")).agg(F.max("idx").alias("__max"))
    order = Window.partitionBy("project").orderBy("uploaded_at", "upload").rowsBetween(Window.unboundedPreceding, -1)
    u = (
        u.join(stored_max, "project", "left")
        .withColumn("base", F.when(F.col("cut").isNull(), F.coalesce("__max", F.lit(0))).otherwise(F.lit(0)))
        .withColumn("offset", F.coalesce(F.sum("n").over(order), F.lit(0)))
        .select("upload", "base", "offset", "uploaded_at")
    )
    rank = F.row_number().over(Window.partitionBy("upload").orderBy("line_no"))
    new = kept.join(u, "upload").withColumn("idx", (F.col("base") + F.col("offset") + rank).cast("int"))
    new_rows = new.select(
        F.concat(F.lit("BOQ-"), F.col("upload"), F.lit("-"), F.col("line_no").cast("string")).alias("name"),
        F.col("project").alias("parent"),
        "idx",
        "row_type",
        "title",
        "item_type",
        "item_code",
        "uom",
        "qty",
        "rate",
        F.round("amount", 4).cast(MONEY).alias("amount"),
        "description",
        F.lit(None).cast("string").alias("task"),
        F.lit(None).cast("string").alias("remarks"),
        F.col("uploaded_at").alias("creation"),
        F.col("uploaded_at").alias("modified"),
    )
    cleared = cut.select(F.col("project").alias("parent"))
    kept_stored = lines.join(cleared, "parent", "left_anti")
    return {"kept": kept, "dropped": dropped, "lines": kept_stored.unionByName(new_rows.select(*lines.columns))}


def run_boq_paste_ingest(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = parse_uploads(Tables(spark, root).boq_upload)
    return kept


def run_boq_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    """The BOQ line table after applying every pasted upload in order."""
    t = Tables(spark, root)
    return apply_uploads(t.boq_upload, t.boq_line)["lines"]
