"""Construction dashboard: projects, tasks, job cards and completions.

Lists are top-k reports ending with a unique key, so ties never make the
output depend on file order. Counts and shares are over the full relation;
``capped=True`` on :func:`kpis` reproduces figures counted over the
truncated lists instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.combine import one_row, with_total
from siteledger.functions.exprs import (
    TOTAL,
    count_if,
    filled,
    lit_date,
    month_start,
    n0_money,
    pct,
    year_week,
)
from siteledger.functions.ranking import ranked
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)
# Task statuses that count as active on the dashboards.
OPEN_OR_WORKING = ["Open", "Working"]


def day_start(d) -> F.Column:
    """Midnight of day ``d`` as a timestamp without zone (pushes into scans)."""
    return lit_date(d).cast("timestamp_ntz")


def open_projects(projects: DataFrame, k: int | None = 10) -> DataFrame:
    """Open projects ending soonest (no end date first)."""
    p = projects.filter(F.col("status") == "Open").select(
        "name",
        "project_name",
        "customer",
        "percent_complete",
        "expected_end_date",
        "estimated_costing",
        "status",
        "priority",
    )
    return ranked(p, [F.col("expected_end_date").asc_nulls_first(), F.col("name").asc()], k)


def active_tasks(tasks: DataFrame, k: int | None = 30) -> DataFrame:
    """Open or Working tasks due soonest (no end date first)."""
    t = tasks.filter(F.col("status").isin(OPEN_OR_WORKING)).select(
        "name", "subject", "project", "exp_end_date", "priority", "status"
    )
    return ranked(t, [F.col("exp_end_date").asc_nulls_first(), F.col("name").asc()], k)


def overdue_tasks(tasks: DataFrame, as_of=AS_OF, k: int | None = 8) -> DataFrame:
    """Open or Working tasks whose end date has passed, oldest first.

    Status 'Overdue' itself is not counted: lateness here is the date test.
    """
    t = tasks.filter(
        F.col("status").isin(OPEN_OR_WORKING) & (F.col("exp_end_date") < lit_date(as_of))
    ).select("name", "subject", "project", "exp_end_date", "priority")
    return ranked(t, [F.col("exp_end_date").asc(), F.col("name").asc()], k)


def card_total_cost() -> F.Column:
    """Stored material plus service cost of a card, NULL as 0."""
    return (n0_money("total_material_cost") + n0_money("total_service_cost")).cast(TOTAL)


def month_cards(cards: DataFrame, as_of=AS_OF) -> DataFrame:
    """Job cards created on or after the first of T's month (any status)."""
    return cards.filter(F.col("creation") >= day_start(month_start(as_of)))


def month_job_cards(cards: DataFrame, as_of=AS_OF, k: int | None = 8) -> DataFrame:
    """This month's job cards, newest first, with their stored total cost."""
    c = month_cards(cards, as_of).select(
        "name",
        "task",
        "project",
        "status",
        "scheduled_date",
        "total_material_cost",
        "total_service_cost",
        card_total_cost().alias("total_cost"),
        "creation",
    )
    out = ranked(c, [F.col("creation").desc(), F.col("name").asc()], k)
    return out.drop("creation")


def draft_purchase_invoices(invoices: DataFrame, k: int | None = 5) -> DataFrame:
    """Latest draft purchase invoices."""
    p = invoices.filter(F.col("docstatus") == 0).select(
        "name", "supplier", "grand_total", "posting_date", "project"
    )
    return ranked(p, [F.col("posting_date").desc_nulls_last(), F.col("name").asc()], k)


def task_count_by_project_status(tasks: DataFrame) -> DataFrame:
    """Tasks per (project, status); NULL status is its own group, blank projects excluded."""
    return (
        tasks.filter(filled("project"))
        .groupBy("project", "status")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def completed_since(tasks: DataFrame, since) -> DataFrame:
    return tasks.filter((F.col("status") == "Completed") & (F.col("modified") >= day_start(since)))


def weekly_completions(tasks: DataFrame, as_of=AS_OF) -> DataFrame:
    """Completed tasks per ISO year-week since T minus 28 days; empty weeks omitted."""
    since = as_of - dt.timedelta(days=28)
    return (
        completed_since(tasks, since)
        .groupBy(year_week("modified").alias("wk"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def project_progress(projects: DataFrame, tasks: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per open project: task counts by state, percent complete, band, lateness.

    Tasks are aggregated per project (map-side partial aggregation absorbs
    hot projects) before the join, so the join sees one row per project.
    """
    per = tasks.groupBy("project").agg(
        count_if(F.col("status") == "Completed").alias("completed"),
        count_if(F.col("status") == "Working").alias("working"),
        F.count(F.lit(1)).alias("total"),
    )
    p = projects.filter(F.col("status") == "Open").select(
        F.col("name").alias("project"), "expected_end_date"
    )
    j = p.join(per, "project", "left")
    z = F.lit(0).cast("bigint")
    completed = F.coalesce("completed", z)
    working = F.coalesce("working", z)
    tot = F.coalesce("total", z)
    progress = pct(completed, tot)
    return j.select(
        "project",
        completed.alias("completed"),
        working.alias("working"),
        (tot - completed - working).alias("open"),
        tot.alias("total"),
        progress.alias("progress"),
        F.when(progress >= 75, "high").when(progress >= 40, "medium").otherwise("low").alias("band"),
        F.coalesce(F.col("expected_end_date") < lit_date(as_of), F.lit(False)).alias("late"),
    )


def status_mix(df: DataFrame, status: str = "status", count_name: str = "cnt") -> DataFrame:
    """Count per status with its whole-percent share of all rows.

    The total is a window sum over the grouped counts, one row per status.
    """
    counts = df.groupBy(status).agg(F.count(F.lit(1)).alias(count_name))
    return with_total(counts, count_name).select(
        status, count_name, pct(F.col(count_name), F.col("__total")).alias("pct")
    )


def task_status_mix(tasks: DataFrame) -> DataFrame:
    """Share of each status among all Open or Working tasks."""
    return status_mix(tasks.filter(F.col("status").isin(OPEN_OR_WORKING)))


def draft_requests(vouchers: DataFrame) -> DataFrame:
    """Material requests that aren't submitted yet."""
    return vouchers.filter((F.col("doctype") == "Material Request") & (F.col("docstatus") == 0))


def kpis(tables: Tables, as_of=AS_OF, capped: bool = False) -> DataFrame:
    """Headline counts: open projects, active and overdue tasks, tasks completed
    this month, this month's job cards and draft material requests.

    Counts are over the full relations; ``capped=True`` counts the capped
    lists instead, as a page showing only those lists would.
    """
    t = tables.task
    p = tables.project
    c = tables.job_card
    m = month_start(as_of)
    drafts = draft_requests(tables.voucher)
    if capped:
        drafts = drafts.limit(5)
        projects = open_projects(p).agg(F.count(F.lit(1)).alias("projects"))
        active = active_tasks(t).agg(F.count(F.lit(1)).alias("active_tasks"))
        overdue = overdue_tasks(t, as_of).agg(F.count(F.lit(1)).alias("overdue_tasks"))
        cards = month_job_cards(c, as_of).agg(F.count(F.lit(1)).alias("month_cards"))
        done = completed_since(t, m).agg(F.count(F.lit(1)).alias("completed_month"))
        return one_row(projects, active, overdue, done, cards, drafts.agg(F.count(F.lit(1)).alias("draft_requests")))
    task_row = t.agg(
        count_if(F.col("status").isin(OPEN_OR_WORKING)).alias("active_tasks"),
        count_if(F.col("status").isin(OPEN_OR_WORKING) & (F.col("exp_end_date") < lit_date(as_of))).alias(
            "overdue_tasks"
        ),
        count_if((F.col("status") == "Completed") & (F.col("modified") >= day_start(m))).alias(
            "completed_month"
        ),
    )
    projects = p.agg(count_if(F.col("status") == "Open").alias("projects"))
    cards = month_cards(c, as_of).agg(F.count(F.lit(1)).alias("month_cards"))
    return one_row(projects, task_row, cards, drafts.agg(F.count(F.lit(1)).alias("draft_requests")))


def construction(tables: Tables, as_of=AS_OF) -> dict[str, DataFrame]:
    """The whole construction dashboard as lazy DataFrames."""
    t, p = tables.task, tables.project
    return {
        "projects": open_projects(p),
        "tasks": active_tasks(t),
        "overdue": overdue_tasks(t, as_of),
        "fjc": month_job_cards(tables.job_card, as_of),
        "pi": draft_purchase_invoices(tables.purchase_invoice),
        "task_by_project": task_count_by_project_status(t),
        "weekly_completions": weekly_completions(t, as_of),
        "project_progress": project_progress(p, t, as_of),
        "task_status_mix": task_status_mix(t),
        "kpis": kpis(tables, as_of),
    }


# ---- jobs over a folder of tables -------------------------------------------------


def run_open_projects(spark: SparkSession, root: str, k: int | None = 10) -> DataFrame:
    return open_projects(Tables(spark, root).project, k)


def run_active_tasks(spark: SparkSession, root: str, k: int | None = 30) -> DataFrame:
    return active_tasks(Tables(spark, root).task, k)


def run_overdue_tasks(spark: SparkSession, root: str, as_of=AS_OF, k: int | None = 8) -> DataFrame:
    return overdue_tasks(Tables(spark, root).task, as_of, k)


def run_month_job_cards(spark: SparkSession, root: str, as_of=AS_OF, k: int | None = 8) -> DataFrame:
    return month_job_cards(Tables(spark, root).job_card, as_of, k)


def run_draft_purchase_invoices(spark: SparkSession, root: str, k: int | None = 5) -> DataFrame:
    return draft_purchase_invoices(Tables(spark, root).purchase_invoice, k)


def run_task_count_by_project_status(spark: SparkSession, root: str) -> DataFrame:
    return task_count_by_project_status(Tables(spark, root).task)


def run_weekly_completions(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return weekly_completions(Tables(spark, root).task, as_of)


def run_project_progress(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return project_progress(t.project, t.task, as_of)


def run_task_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return task_status_mix(Tables(spark, root).task)


def run_construction_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return kpis(Tables(spark, root), as_of)


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

OPEN_PROJECTS_SQL = """
SELECT row_number() OVER (ORDER BY expected_end_date ASC NULLS FIRST, name) AS position,
  name, project_name, customer, percent_complete, expected_end_date, estimated_costing, status, priority
FROM project WHERE status = 'Open' QUALIFY position <= 10
"""

ACTIVE_TASKS_SQL = """
SELECT row_number() OVER (ORDER BY exp_end_date ASC NULLS FIRST, name) AS position,
  name, subject, project, exp_end_date, priority, status
FROM task WHERE status IN ('Open', 'Working') QUALIFY position <= 30
"""

OVERDUE_TASKS_SQL = """
SELECT row_number() OVER (ORDER BY exp_end_date, name) AS position, name, subject, project, exp_end_date, priority
FROM task WHERE status IN ('Open', 'Working') AND exp_end_date < DATE '2026-03-20' QUALIFY position <= 8
"""

MONTH_JOB_CARDS_SQL = """
SELECT row_number() OVER (ORDER BY creation DESC, name) AS position, name, task, project, status, scheduled_date,
  total_material_cost, total_service_cost,
  COALESCE(total_material_cost, 0) + COALESCE(total_service_cost, 0) AS total_cost
FROM job_card WHERE CAST(creation AS DATE) >= DATE '2026-03-01' QUALIFY position <= 8
"""

DRAFT_PURCHASE_INVOICES_SQL = """
SELECT row_number() OVER (ORDER BY posting_date DESC NULLS LAST, name) AS position, name, supplier, grand_total,
  posting_date, project
FROM purchase_invoice WHERE docstatus = 0 QUALIFY position <= 5
"""

TASK_COUNT_BY_PROJECT_STATUS_SQL = """
SELECT project, status, COUNT(*) AS cnt FROM task WHERE project IS NOT NULL AND project <> '' GROUP BY project, status
"""

WEEKLY_COMPLETIONS_SQL = """
SELECT CAST(yearweek(modified) AS INTEGER) AS wk, COUNT(*) AS cnt FROM task
WHERE status = 'Completed' AND modified >= TIMESTAMP '2026-02-20 00:00:00' GROUP BY 1
"""

PROJECT_PROGRESS_SQL = """
WITH c AS (
  SELECT p.name AS project, p.expected_end_date,
    COUNT(t.name) FILTER (WHERE t.status = 'Completed') AS completed,
    COUNT(t.name) FILTER (WHERE t.status = 'Working') AS working,
    COUNT(t.name) AS total
  FROM project p LEFT JOIN task t ON t.project = p.name
  WHERE p.status = 'Open' GROUP BY p.name, p.expected_end_date
)
SELECT project, completed, working, total - completed - working AS open, total,
  CASE WHEN total = 0 THEN 0 ELSE CAST(floor(completed / total * 100 + 0.5) AS BIGINT) END AS progress,
  CASE WHEN total = 0 THEN 'low'
       WHEN floor(completed / total * 100 + 0.5) >= 75 THEN 'high'
       WHEN floor(completed / total * 100 + 0.5) >= 40 THEN 'medium' ELSE 'low' END AS band,
  COALESCE(expected_end_date < DATE '2026-03-20', false) AS late
FROM c
"""

TASK_STATUS_MIX_SQL = """
SELECT status, COUNT(*) AS cnt,
  CAST(floor(COUNT(*) / (SUM(COUNT(*)) OVER ()) * 100 + 0.5) AS BIGINT) AS pct
FROM task WHERE status IN ('Open', 'Working') GROUP BY status
"""

CONSTRUCTION_KPIS_SQL = """
SELECT
  (SELECT COUNT(*) FROM project WHERE status = 'Open') AS projects,
  (SELECT COUNT(*) FROM task WHERE status IN ('Open', 'Working')) AS active_tasks,
  (SELECT COUNT(*) FROM task WHERE status IN ('Open', 'Working') AND exp_end_date < DATE '2026-03-20') AS overdue_tasks,
  (SELECT COUNT(*) FROM task WHERE status = 'Completed' AND modified >= TIMESTAMP '2026-03-01 00:00:00') AS completed_month,
  (SELECT COUNT(*) FROM job_card WHERE CAST(creation AS DATE) >= DATE '2026-03-01') AS month_cards,
  (SELECT COUNT(*) FROM voucher WHERE doctype = 'Material Request' AND docstatus = 0) AS draft_requests
"""
