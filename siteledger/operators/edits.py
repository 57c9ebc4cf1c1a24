"""Inline task edits: validate the edit log and apply the latest edit per task and field.

Only ``status``, ``subject`` and ``boq_amount`` may change. Per (task,
field) the accepted edit with the latest ``edited_at`` wins, ties going to
the higher ``edit_id``, whatever order the edits arrived in. The winner is
a ``max_by`` aggregate, which combines partially on every executor, so a
task with many edits never funnels them into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import MONEY, TASK_STATUSES, decimal_or_zero, n0_money
from siteledger.sources.tables import Tables

# Task fields an inline edit may change.
EDITABLE = ["status", "subject", "boq_amount"]


def _reason(known: Column) -> Column:
    f, v = F.col("field"), F.col("value")
    bad_status = (f == "status") & v.isNotNull() & (v != "") & ~v.isin(TASK_STATUSES)
    return (
        F.when(~f.isin(EDITABLE), F.lit("field not editable"))
        .when(~known, F.lit("unknown task"))
        .when(bad_status, F.lit("invalid status"))
    )


def validate_edits(edits: DataFrame, tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the edit log (re-delivered rows once) into accepted edits and rejects ``(edit_id, reason)``."""
    once = edits.dropDuplicates(["edit_id"])
    names = tasks.select(F.col("name").alias("task"), F.lit(True).alias("__known")).dropDuplicates(["task"])
    j = once.join(names, "task", "left").withColumn("reason", _reason(F.coalesce("__known", F.lit(False))))
    accepted = j.filter(F.col("reason").isNull()).drop("__known", "reason")
    rejects = j.filter(F.col("reason").isNotNull()).select("edit_id", "task", "field", "reason")
    return accepted, rejects


def latest_values(accepted: DataFrame) -> DataFrame:
    """Per task: the winning value of each edited field, and whether it was edited."""
    won = accepted.groupBy("task", "field").agg(
        F.max_by(F.struct("value"), F.struct("edited_at", "edit_id")).alias("w")
    )
    return won.groupBy("task").agg(
        *[
            F.max(F.when(F.col("field") == f, F.lit(True))).alias(f"has_{f}")
            for f in EDITABLE
        ],
        *[F.max_by(F.col("w.value"), F.when(F.col("field") == f, F.lit(1))).alias(f"v_{f}") for f in EDITABLE],
    )


def text_value(v: Column) -> Column:
    """An edited text: '' means NULL."""
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def apply_task_edits(edits: DataFrame, tasks: DataFrame) -> dict[str, DataFrame]:
    """Current status, subject and BOQ amount of every edited task.

    Returns ``result`` (one row per task with an accepted edit, with
    ``changed``), ``rejects`` and ``tasks`` (changed tasks only, with the
    new values, to be written).
    """
    accepted, rejects = validate_edits(edits, tasks)
    latest = latest_values(accepted)
    t = tasks.select(F.col("name").alias("task"), F.col("status").alias("o_status"), F.col("subject").alias("o_subject"), F.col("boq_amount").alias("o_amount"))
    j = latest.join(t, "task")
    status = F.when(F.col("has_status"), text_value(F.col("v_status"))).otherwise(F.col("o_status"))
    subject = F.when(F.col("has_subject"), text_value(F.col("v_subject"))).otherwise(F.col("o_subject"))
    amount = F.when(F.col("has_boq_amount"), decimal_or_zero(F.col("v_boq_amount"))).otherwise(F.col("o_amount")).cast(MONEY)
    j = j.select("task", status.alias("status"), subject.alias("subject"), amount.alias("boq_amount"), "o_status", "o_subject", "o_amount")

    def same_text(a: str, b: str) -> Column:
        return F.coalesce(F.col(a), F.lit("")) == F.coalesce(F.col(b), F.lit(""))

    same_amount = n0_money("boq_amount") == n0_money("o_amount")  # no amount is an amount of 0
    changed = ~(same_text("status", "o_status") & same_text("subject", "o_subject") & same_amount)
    result = j.select("task", "status", "subject", "boq_amount", changed.alias("changed"))
    changed_tasks = (
        tasks.join(result.filter("changed").select(F.col("task").alias("name"), F.col("status").alias("__s"), F.col("subject").alias("__j"), F.col("boq_amount").alias("__a")), "name")
        .withColumn("status", F.col("__s"))
        .withColumn("subject", F.col("__j"))
        .withColumn("boq_amount", F.col("__a"))
        .select(*tasks.columns)
    )
    return {"result": result, "rejects": rejects, "tasks": changed_tasks}


def run_task_edit_apply(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return apply_task_edits(t.task_edit, t.task)["result"]


TASK_EDIT_APPLY_SQL = """
WITH e AS (SELECT DISTINCT * FROM task_edit),
ok AS (
  SELECT e.* FROM e JOIN (SELECT DISTINCT name FROM task) t ON t.name = e.task
  WHERE e.field IN ('status', 'subject', 'boq_amount')
    AND NOT (e.field = 'status' AND e.value IS NOT NULL AND e.value <> ''
             AND e.value NOT IN ('Open', 'Working', 'Pending Review', 'Overdue', 'Completed', 'Cancelled'))),
w AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY task, field ORDER BY edited_at DESC, edit_id DESC) = 1),
p AS (
  SELECT task,
    bool_or(field = 'status') AS hs, any_value(value) FILTER (WHERE field = 'status') AS vs,
    bool_or(field = 'subject') AS hj, any_value(value) FILTER (WHERE field = 'subject') AS vj,
    bool_or(field = 'boq_amount') AS ha, any_value(value) FILTER (WHERE field = 'boq_amount') AS va
  FROM w GROUP BY task),
r AS (
  SELECT p.task,
    CASE WHEN hs THEN NULLIF(vs, '') ELSE t.status END AS status,
    CASE WHEN hj THEN NULLIF(vj, '') ELSE t.subject END AS subject,
    CASE WHEN ha THEN COALESCE(TRY_CAST(trim(replace(COALESCE(va, ''), ',', '')) AS DECIMAL(18,4)), 0) ELSE t.boq_amount END AS boq_amount,
    t.status AS os, t.subject AS oj, t.boq_amount AS oa
  FROM p JOIN task t ON t.name = p.task)
SELECT task, status, subject, boq_amount,
  NOT (COALESCE(status, '') = COALESCE(os, '') AND COALESCE(subject, '') = COALESCE(oj, '')
       AND COALESCE(boq_amount, 0) = COALESCE(oa, 0)) AS changed
FROM r"""
