"""Earned value: what each project should have done by a day, has done, and has cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, lit_date, n0_money, sum0
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)


def earned_value(projects: DataFrame, tasks: DataFrame, cards: DataFrame, as_of=AS_OF) -> DataFrame:
    """Budget, planned, earned and actual cost of every project, with schedule and cost indices.

    Work is every task that is neither a group nor Cancelled. It is planned
    evenly over its days; without two dates in order it is planned whole on
    the latest one given. Costs are those of submitted job cards on any task.
    """
    t0, start, end = lit_date(as_of), F.col("exp_start_date"), F.col("exp_end_date")
    done_days = (F.datediff(t0, start) + 1) / (F.datediff(end, start) + 1)
    share = F.when(end >= start, F.least(F.greatest(done_days, F.lit(0.0)), F.lit(1.0))).when(F.greatest(start, end) <= t0, 1.0).otherwise(0.0)
    progress = F.when(F.col("status") == "Completed", 100.0).otherwise(
        F.least(F.greatest(F.coalesce("progress", F.lit(0.0)), F.lit(0.0)), F.lit(100.0))
    )
    amount = n0_money("boq_amount")
    work = ~F.coalesce(F.col("is_group"), F.lit(False)) & ~F.coalesce(F.col("status") == "Cancelled", F.lit(False))
    per = tasks.filter(work & F.col("project").isNotNull()).groupBy("project").agg(
        sum0(amount).alias("budget"),
        F.sum(amount.cast("double") * share).alias("planned"),
        F.sum(amount.cast("double") * progress / 100).alias("earned"),
    )
    by_task = cards.filter(F.col("docstatus") == 1).groupBy("task").agg(
        sum0(n0_money("total_material_cost") + n0_money("total_service_cost")).alias("cost")
    )
    cost = by_task.join(tasks.select(F.col("name").alias("task"), "project"), "task").groupBy("project").agg(sum0("cost").alias("actual"))
    j = projects.select(F.col("name").alias("project")).join(per, "project", "left").join(cost, "project", "left")
    j = j.select(
        "project",
        F.coalesce("budget", F.lit(0)).cast(TOTAL).alias("budget"),
        F.coalesce("planned", F.lit(0.0)).alias("planned"),
        F.coalesce("earned", F.lit(0.0)).alias("earned"),
        F.coalesce("actual", F.lit(0)).cast(TOTAL).alias("actual"),
    )
    return j.select(
        "*",
        (F.col("earned") / F.nullif("planned", F.lit(0.0))).alias("schedule_index"),
        (F.col("earned") / F.nullif(F.col("actual").cast("double"), F.lit(0.0))).alias("cost_index"),
    )


def run_project_earned_value(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return earned_value(t.project, t.task, t.job_card, as_of)


# SQL stating the result for DuckDB, used by the tests.
PROJECT_EARNED_VALUE_SQL = """
WITH w AS (SELECT project, COALESCE(boq_amount, 0) AS a, exp_start_date AS s, exp_end_date AS e, status, progress FROM task
  WHERE NOT COALESCE(is_group, false) AND COALESCE(status, '') <> 'Cancelled'),
x AS (SELECT project, SUM(a) AS budget,
    SUM(a::DOUBLE * CASE WHEN e >= s THEN least(greatest((DATE '2026-03-20' - s + 1)::DOUBLE / (e - s + 1), 0), 1)
      WHEN greatest(s, e) <= DATE '2026-03-20' THEN 1 ELSE 0 END) AS planned,
    SUM(a::DOUBLE * CASE WHEN status = 'Completed' THEN 100 ELSE least(greatest(COALESCE(progress, 0), 0), 100) END / 100) AS earned
  FROM w GROUP BY project),
c AS (SELECT t.project, SUM(COALESCE(j.total_material_cost, 0) + COALESCE(j.total_service_cost, 0)) AS actual
  FROM job_card j JOIN task t ON t.name = j.task WHERE j.docstatus = 1 GROUP BY t.project)
SELECT p.name AS project, COALESCE(budget, 0) AS budget, COALESCE(planned, 0) AS planned, COALESCE(earned, 0) AS earned,
  COALESCE(actual, 0) AS actual, COALESCE(earned, 0) / NULLIF(planned, 0) AS schedule_index,
  COALESCE(earned, 0) / NULLIF(actual::DOUBLE, 0) AS cost_index
FROM project p LEFT JOIN x ON x.project = p.name LEFT JOIN c ON c.project = p.name"""
