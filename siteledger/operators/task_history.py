"""Status history of tasks from the log of their edits: which status held from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TASK_STATUSES, blank, ns
from siteledger.functions.running import in_order, nearest
from siteledger.sources.tables import Tables


def task_status_history(edits: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per period in which a task kept its status; the last one is open (``valid_to`` NULL).

    Of edits made at one moment the one with the highest id counts. An edit to the status in force begins nothing. The order in which
    edits arrived, and repeated ones, make no difference. '' and NULL are one status.
    """
    valid = (F.col("field") == "status") & (blank("value") | F.col("value").isin(TASK_STATUSES))
    known = tasks.select(F.col("name").alias("task")).distinct()
    # Aggregated before the tasks are met: what is left of a task has one row per moment.
    moments = edits.filter(valid).groupBy("task", "edited_at").agg(F.max_by(ns("value"), "edit_id").alias("status")).join(known, "task", "left_semi")
    rows = in_order(moments.withColumn("now", F.struct("status")), "task", [F.col("edited_at").asc()])
    changed = nearest(rows, "task", {"before": "now"})
    begins = F.when(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")), F.col("edited_at"))
    periods = nearest(changed.withColumn("valid_from", begins), "task", {"valid_to": "valid_from"}, later=True)
    return periods.filter("valid_from IS NOT NULL").select("task", "valid_from", "valid_to", "status")


def run_task_status_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return task_status_history(t.task_edit, t.task)


# ---- SQL stating the result for DuckDB, used by the tests --------------------------

TASK_STATUS_HISTORY_SQL = """WITH e AS (
  SELECT task, edited_at, NULLIF(value, '') AS status FROM task_edit
  WHERE field = 'status' AND task IN (SELECT name FROM task)
    AND (value IS NULL OR value IN ('', 'Open', 'Working', 'Pending Review', 'Overdue', 'Completed', 'Cancelled'))
  QUALIFY ROW_NUMBER() OVER (PARTITION BY task, edited_at ORDER BY edit_id DESC) = 1),
c AS (SELECT * FROM e WINDOW w AS (PARTITION BY task ORDER BY edited_at) QUALIFY ROW_NUMBER() OVER w = 1 OR status IS DISTINCT FROM LAG(status) OVER w)
SELECT task, edited_at AS valid_from, LEAD(edited_at) OVER (PARTITION BY task ORDER BY edited_at) AS valid_to, status FROM c"""
