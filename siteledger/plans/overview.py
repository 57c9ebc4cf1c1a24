"""Company overview: projects, task health, attendance, assets and the month's profit.

The KPI row gathers one-row aggregates, one per input table, so each table
is scanned once; they are stacked and folded into one row, with no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.combine import one_row
from siteledger.functions.exprs import TOTAL, count_if, lit_date, month_start, pct, sum0
from siteledger.functions.ranking import ranked
from siteledger.plans.construction import card_total_cost, draft_requests, month_cards, open_projects
from siteledger.plans.equipment import OPERATIONAL, assets_by_status
from siteledger.plans.finance import draft_total, open_sales_orders
from siteledger.plans.labour import attendance_today_by_status, submitted_on
from siteledger.plans.procurement import open_purchase_orders
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)


def month_job_card_summary(cards: DataFrame, as_of=AS_OF) -> DataFrame:
    """This month's job cards by status, and their stored total cost (cancelled included)."""
    s = F.col("status")
    return month_cards(cards, as_of).agg(
        F.count(F.lit(1)).alias("total"),
        count_if(s == "Completed").alias("completed"),
        count_if(s == "In Progress").alias("in_progress"),
        count_if(s == "Draft").alias("draft"),
        sum0(card_total_cost()).alias("total_cost"),
    )


def overview_kpis(
    projects: DataFrame,
    tasks: DataFrame,
    employees: DataFrame,
    attendance: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    assets: DataFrame,
    as_of=AS_OF,
) -> DataFrame:
    """The overview headline row."""
    t = lit_date(as_of)
    m = lit_date(month_start(as_of))
    open_w = F.col("status").isin("Open", "Working")
    p = projects.agg(count_if(F.col("status") == "Open").alias("active_projects"))
    tk = tasks.agg(
        count_if(open_w).alias("open_tasks"),
        count_if(open_w & (F.col("exp_end_date") < t)).alias("overdue"),
    )
    e = employees.agg(count_if(F.col("status") == "Active").alias("employees"))
    a = submitted_on(attendance.select("name", "status", "docstatus", "attendance_date"), as_of).agg(
        count_if(F.col("status") == "Present").alias("present")
    )

    def month_sum(df: DataFrame, name: str) -> DataFrame:
        return df.filter((F.col("docstatus") == 1) & (F.col("posting_date") >= m)).agg(
            sum0("grand_total").alias(name)
        )

    s = F.col("status")
    ast = assets.filter(F.col("docstatus") == 1).agg(
        F.count(F.lit(1)).alias("assets"),
        count_if(s.isin(OPERATIONAL)).alias("operational"),
        count_if(s == "Out of Order").alias("out_of_order"),
    )
    row = one_row(p, tk, e, a, ast, month_sum(sales, "__sales"), month_sum(purchases, "__purchases"))
    profit = (F.col("__sales") - F.col("__purchases")).cast(TOTAL)
    att = pct(F.col("present"), F.col("employees"))
    return row.select(
        "active_projects",
        "open_tasks",
        "overdue",
        (F.col("open_tasks") - F.col("overdue")).alias("on_track"),
        pct(F.col("overdue"), F.col("open_tasks")).alias("overdue_pct"),
        "employees",
        "present",
        att.alias("attendance_pct"),
        (att >= 80).alias("attendance_ok"),
        "assets",
        "operational",
        "out_of_order",
        profit.alias("profit"),
        (profit >= 0).alias("surplus"),
    )


def overview(
    tables: Tables,
    assets: DataFrame,
    as_of=AS_OF,
    requests: DataFrame | None = None,
    purchase_orders: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The whole overview as lazy DataFrames.

    ``assets``, ``requests`` and ``purchase_orders`` come from the asset,
    material-request and purchase-order registers; the figures that need
    a register that is not given are left out.
    """
    t = tables
    m = lit_date(month_start(as_of))

    def month_sum(df: DataFrame) -> DataFrame:
        return df.filter((F.col("docstatus") == 1) & (F.col("posting_date") >= m)).agg(sum0("grand_total").alias("total"))

    out = {
        "kpis": overview_kpis(
            t.project, t.task, t.employee, t.attendance, t.sales_invoice, t.purchase_invoice, assets, as_of
        ),
        "projects": open_projects(t.project, 5),
        "fjc": month_cards_by_name(t.job_card, as_of),
        "job_card_month_summary": month_job_card_summary(t.job_card, as_of),
        "att_today": attendance_today_by_status(t.attendance, as_of),
        "assets": assets_by_status(assets),
        "invoices_due": draft_total(t.purchase_invoice),
        "pi_month": month_sum(t.purchase_invoice),
        "si_month": month_sum(t.sales_invoice),
        "sos": open_sales_orders(t.sales_order),
    }
    if requests is not None:
        out["mr_count"] = requests.agg(count_if(F.col("docstatus") == 0).alias("count"))
    if purchase_orders is not None:
        out["pos"] = open_purchase_orders(purchase_orders)
    return out


def month_cards_by_name(cards: DataFrame, as_of=AS_OF, k: int | None = 100) -> DataFrame:
    """This month's job cards in order of their names, with their total cost."""
    return ranked(month_cards(cards, as_of).select("name", "status", card_total_cost().alias("total_cost")), [F.col("name").asc()], k)


def draft_request_count(vouchers: DataFrame) -> DataFrame:
    """How many material requests aren't submitted yet, as one row."""
    return draft_requests(vouchers).agg(F.count(F.lit(1)).alias("count"))


def run_month_cards_by_name(spark: SparkSession, root: str, as_of=AS_OF, k: int | None = 100) -> DataFrame:
    return month_cards_by_name(Tables(spark, root).job_card, as_of, k)


def run_draft_request_count(spark: SparkSession, root: str) -> DataFrame:
    return draft_request_count(Tables(spark, root).voucher)


def run_month_job_card_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return month_job_card_summary(Tables(spark, root).job_card, as_of)


MONTH_JOB_CARD_SUMMARY_SQL = """
SELECT COUNT(*) AS total,
  COUNT(*) FILTER (WHERE status = 'Completed') AS completed,
  COUNT(*) FILTER (WHERE status = 'In Progress') AS in_progress,
  COUNT(*) FILTER (WHERE status = 'Draft') AS draft,
  COALESCE(SUM(COALESCE(total_material_cost, 0) + COALESCE(total_service_cost, 0)), 0) AS total_cost
FROM job_card WHERE CAST(creation AS DATE) >= DATE '2026-03-01'
"""

MONTH_CARDS_BY_NAME_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY name) AS position, name, status,
  COALESCE(total_material_cost, 0) + COALESCE(total_service_cost, 0) AS total_cost
FROM job_card WHERE CAST(creation AS DATE) >= DATE '2026-03-01' ORDER BY name LIMIT 100
"""

DRAFT_REQUEST_COUNT_SQL = "SELECT COUNT(*) AS count FROM voucher WHERE doctype = 'Material Request' AND docstatus = 0"
