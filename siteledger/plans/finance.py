"""Finance analytics: receivables, payables, aging, trend, top parties, margin.

Receivables and payables share one implementation. Every headline figure
over one invoice table is computed in a single aggregate, so each table is
scanned once per dashboard rather than once per figure; the one-row
aggregates are then stacked and folded into one row, with no join.

"Unpaid" means submitted (docstatus 1) with ``outstanding_amount > 0``, so
credit notes (negative outstanding) are excluded. Aging counts the days
from ``due_date`` to the as-of day ``T``: due today is in 0-30, day 90 in
61-90, a NULL due date in the total but in no bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.combine import one_row
from siteledger.functions.exprs import (
    TOTAL,
    add_months,
    count_if,
    lit_date,
    month_start,
    n0_money,
    pct,
    sum0,
    total,
)
from siteledger.functions.ranking import ranked
from siteledger.plans.procurement import payments_month
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)
# Aging buckets in output order.
BUCKETS = ["b0_30", "b31_60", "b61_90", "b90plus", "not_due"]


def unpaid(invoices: DataFrame) -> DataFrame:
    return invoices.filter((F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0))


def aging(invoices: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row: unpaid amount per days-past-due bucket, and the unpaid total."""
    t = lit_date(as_of)
    d = F.datediff(t, F.col("due_date"))
    amt = F.col("outstanding_amount")
    return unpaid(invoices).agg(
        sum0(F.when(d.between(0, 30), amt)).alias("b0_30"),
        sum0(F.when(d.between(31, 60), amt)).alias("b31_60"),
        sum0(F.when(d.between(61, 90), amt)).alias("b61_90"),
        sum0(F.when(d > 90, amt)).alias("b90plus"),
        sum0(F.when(F.col("due_date") > t, amt)).alias("not_due"),
        sum0(amt).alias("total"),
    )


def aging_shares(aging_row: DataFrame) -> DataFrame:
    """Five rows from an aging: bucket, amount, and its share of the five buckets' sum."""
    stacked = aging_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(b).alias("amount")) for b in BUCKETS])
        ).alias("s"),
        sum(F.col(b) for b in BUCKETS).alias("__s"),
    )
    return stacked.select(
        F.col("s.bucket").alias("bucket"),
        total(F.col("s.amount")).alias("amount"),
        pct(F.col("s.amount"), F.col("__s")).alias("pct"),
    )


def party_totals(invoices: DataFrame, party: str) -> DataFrame:
    """Unpaid amount and invoice count per party (NULL is one group)."""
    return (
        unpaid(invoices)
        .groupBy(F.col(party).alias("name"))
        .agg(sum0("outstanding_amount").alias("amount"), F.count(F.lit(1)).alias("invoices"))
    )


def top_parties(invoices: DataFrame, party: str, k: int | None = 8) -> DataFrame:
    """Parties owed or owing the most on unpaid invoices, largest first."""
    return ranked(
        party_totals(invoices, party),
        [F.col("amount").desc(), F.col("name").asc_nulls_first()],
        k,
    )


def month_totals(sales: DataFrame, purchases: DataFrame, as_of=AS_OF) -> DataFrame:
    """This month's submitted sales and purchase totals and counts (returns included)."""
    m = lit_date(month_start(as_of))

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.filter((F.col("docstatus") == 1) & (F.col("posting_date") >= m)).agg(
            sum0("grand_total").alias(f"{prefix}_total"),
            F.count(F.lit(1)).alias(f"{prefix}_count"),
        )

    return one_row(side(sales, "sales"), side(purchases, "purchase"))


def monthly_trend(sales: DataFrame, purchases: DataFrame, as_of=AS_OF) -> DataFrame:
    """Revenue and expense per 'yyyy-MM' since T minus six months (day clamped)."""
    start = lit_date(add_months(as_of, -6))

    def side(df: DataFrame, rev: bool) -> DataFrame:
        amt = F.col("grand_total").cast(TOTAL)
        zero = F.lit(0).cast(TOTAL)
        return df.filter((F.col("docstatus") == 1) & (F.col("posting_date") >= start)).select(
            F.date_format("posting_date", "yyyy-MM").alias("month"),
            (amt if rev else zero).alias("revenue"),
            (zero if rev else amt).alias("expense"),
        )

    return (
        side(sales, True)
        .unionByName(side(purchases, False))
        .groupBy("month")
        .agg(sum0("revenue").alias("revenue"), sum0("expense").alias("expense"))
    )


def draft_total(invoices: DataFrame) -> DataFrame:
    """Total and count of draft invoices; due dates play no part."""
    return invoices.filter(F.col("docstatus") == 0).agg(
        sum0("grand_total").alias("total"), F.count(F.lit(1)).alias("count")
    )


def open_sales_orders(orders: DataFrame) -> DataFrame:
    """Total and count of submitted sales orders still to deliver or bill."""
    return orders.filter(
        (F.col("docstatus") == 1) & F.col("status").isin("To Deliver and Bill", "To Bill")
    ).agg(sum0("grand_total").alias("total"), F.count(F.lit(1)).alias("count"))


def headline(sales: DataFrame, purchases: DataFrame, as_of=AS_OF) -> DataFrame:
    """The finance KPI row: unpaid receivables and payables, net position, month totals.

    One aggregate per invoice table computes all of its figures in one scan.
    """
    m = lit_date(month_start(as_of))

    def side(df: DataFrame, unpaid_p: str, month_p: str) -> DataFrame:
        is_unpaid = (F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0)
        in_month = (F.col("docstatus") == 1) & (F.col("posting_date") >= m)
        return df.agg(
            sum0(F.when(is_unpaid, F.col("outstanding_amount"))).alias(f"{unpaid_p}_total"),
            count_if(is_unpaid).alias(f"{unpaid_p}_count"),
            sum0(F.when(in_month, F.col("grand_total"))).alias(month_p),
            count_if(in_month).alias(f"{month_p}_count"),
        )

    both = one_row(side(sales, "ar", "sales_month"), side(purchases, "ap", "purchases_month"))
    net = (F.col("ar_total") - F.col("ap_total")).cast(TOTAL)
    return both.select(
        "ar_total",
        "ar_count",
        "ap_total",
        "ap_count",
        net.alias("net"),
        F.when(net >= 0, F.lit("Favourable")).otherwise(F.lit("Deficit")).alias("position"),
        "sales_month",
        "sales_month_count",
        "purchases_month",
        "purchases_month_count",
    )


def finance(tables: Tables, as_of=AS_OF, payments: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole finance dashboard as lazy DataFrames.

    ``payments`` is the payment-entry register ``(payment_type, docstatus,
    posting_date, paid_amount)``; money in and out this month is included
    when it is given.
    """
    si, pi = tables.sales_invoice, tables.purchase_invoice
    ar, ap = aging(si, as_of), aging(pi, as_of)
    extra = {}
    if payments is not None:
        extra["payments"] = payments_month(payments, as_of)
    return extra | {
        "kpis": headline(si, pi, as_of),
        "ar_aging": ar,
        "ap_aging": ap,
        "ar_shares": aging_shares(ar),
        "ap_shares": aging_shares(ap),
        "monthly_trend": monthly_trend(si, pi, as_of),
        "top_customers_ar": top_parties(si, "customer"),
        "top_suppliers_ap": top_parties(pi, "supplier"),
        "month_totals": month_totals(si, pi, as_of),
    }


def project_margin(projects: DataFrame, sales: DataFrame, purchases: DataFrame, cards: DataFrame) -> DataFrame:
    """Per project: submitted sales against submitted purchases and job-card costs.

    Each source is aggregated per project before joining, so a project with
    many invoices never multiplies rows of another source.
    """

    def by_project(df: DataFrame, amount, name: str) -> DataFrame:
        return (
            df.filter((F.col("docstatus") == 1) & F.col("project").isNotNull())
            .groupBy("project")
            .agg(sum0(amount).alias(name))
        )

    rev = by_project(sales, F.col("grand_total"), "revenue")
    pur = by_project(purchases, F.col("grand_total"), "purchases")
    cost = by_project(
        cards, n0_money("total_material_cost") + n0_money("total_service_cost"), "card_cost"
    )
    p = projects.select(F.col("name").alias("project"))
    out = p.join(rev, "project", "left").join(pur, "project", "left").join(cost, "project", "left")
    zero = F.lit(0).cast(TOTAL)
    r, u, c = (F.coalesce(F.col(x), zero) for x in ("revenue", "purchases", "card_cost"))
    return out.select(
        "project",
        r.alias("revenue"),
        u.alias("purchases"),
        c.alias("card_cost"),
        (r - u - c).cast(TOTAL).alias("margin"),
    )


# ---- jobs over a folder of tables -------------------------------------------------


def run_receivables_aging(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return aging(Tables(spark, root).sales_invoice, as_of)


def run_payables_aging(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return aging(Tables(spark, root).purchase_invoice, as_of)


def run_aging_shares(spark: SparkSession, root: str, as_of=AS_OF, side: str = "sales") -> DataFrame:
    t = Tables(spark, root)
    inv = t.sales_invoice if side == "sales" else t.purchase_invoice
    return aging_shares(aging(inv, as_of))


def run_finance_dashboard(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return headline(t.sales_invoice, t.purchase_invoice, as_of)


def run_monthly_revenue_expense(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return monthly_trend(t.sales_invoice, t.purchase_invoice, as_of)


def run_top_customers_receivable(spark: SparkSession, root: str, k: int | None = 8) -> DataFrame:
    return top_parties(Tables(spark, root).sales_invoice, "customer", k)


def run_top_suppliers_payable(spark: SparkSession, root: str, k: int | None = 8) -> DataFrame:
    return top_parties(Tables(spark, root).purchase_invoice, "supplier", k)


def run_month_invoice_totals(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return month_totals(t.sales_invoice, t.purchase_invoice, as_of)


def run_draft_payables(spark: SparkSession, root: str) -> DataFrame:
    return draft_total(Tables(spark, root).purchase_invoice)


def run_open_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    return open_sales_orders(Tables(spark, root).sales_order)


def run_project_margin(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return project_margin(t.project, t.sales_invoice, t.purchase_invoice, t.job_card)


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

_AGING_SQL = """
SELECT
  COALESCE(SUM(CASE WHEN date_diff('day', due_date, DATE '2026-03-20') BETWEEN 0 AND 30 THEN outstanding_amount END), 0) AS b0_30,
  COALESCE(SUM(CASE WHEN date_diff('day', due_date, DATE '2026-03-20') BETWEEN 31 AND 60 THEN outstanding_amount END), 0) AS b31_60,
  COALESCE(SUM(CASE WHEN date_diff('day', due_date, DATE '2026-03-20') BETWEEN 61 AND 90 THEN outstanding_amount END), 0) AS b61_90,
  COALESCE(SUM(CASE WHEN date_diff('day', due_date, DATE '2026-03-20') > 90 THEN outstanding_amount END), 0) AS b90plus,
  COALESCE(SUM(CASE WHEN due_date > DATE '2026-03-20' THEN outstanding_amount END), 0) AS not_due,
  COALESCE(SUM(outstanding_amount), 0) AS total
FROM {table} WHERE docstatus = 1 AND outstanding_amount > 0
"""
RECEIVABLES_AGING_SQL = _AGING_SQL.format(table="sales_invoice")
PAYABLES_AGING_SQL = _AGING_SQL.format(table="purchase_invoice")

AGING_SHARES_SQL = f"""
WITH a AS ({RECEIVABLES_AGING_SQL}),
s AS (
  SELECT 'b0_30' AS bucket, b0_30 AS amount FROM a UNION ALL
  SELECT 'b31_60', b31_60 FROM a UNION ALL
  SELECT 'b61_90', b61_90 FROM a UNION ALL
  SELECT 'b90plus', b90plus FROM a UNION ALL
  SELECT 'not_due', not_due FROM a
), t AS (SELECT SUM(amount) AS s FROM s)
SELECT bucket, amount,
  CASE WHEN t.s = 0 THEN 0 ELSE CAST(floor(CAST(amount AS DOUBLE) / CAST(t.s AS DOUBLE) * 100 + 0.5) AS BIGINT) END AS pct
FROM s, t
"""

FINANCE_KPIS_SQL = """
WITH s AS (
  SELECT
    COALESCE(SUM(CASE WHEN docstatus = 1 AND outstanding_amount > 0 THEN outstanding_amount END), 0) AS ar_total,
    COUNT(CASE WHEN docstatus = 1 AND outstanding_amount > 0 THEN 1 END) AS ar_count,
    COALESCE(SUM(CASE WHEN docstatus = 1 AND posting_date >= DATE '2026-03-01' THEN grand_total END), 0) AS sales_month,
    COUNT(CASE WHEN docstatus = 1 AND posting_date >= DATE '2026-03-01' THEN 1 END) AS sales_month_count
  FROM sales_invoice
), p AS (
  SELECT
    COALESCE(SUM(CASE WHEN docstatus = 1 AND outstanding_amount > 0 THEN outstanding_amount END), 0) AS ap_total,
    COUNT(CASE WHEN docstatus = 1 AND outstanding_amount > 0 THEN 1 END) AS ap_count,
    COALESCE(SUM(CASE WHEN docstatus = 1 AND posting_date >= DATE '2026-03-01' THEN grand_total END), 0) AS purchases_month,
    COUNT(CASE WHEN docstatus = 1 AND posting_date >= DATE '2026-03-01' THEN 1 END) AS purchases_month_count
  FROM purchase_invoice
)
SELECT ar_total, ar_count, ap_total, ap_count, ar_total - ap_total AS net,
  CASE WHEN ar_total - ap_total >= 0 THEN 'Favourable' ELSE 'Deficit' END AS position,
  sales_month, sales_month_count, purchases_month, purchases_month_count
FROM s, p
"""

MONTHLY_REVENUE_EXPENSE_SQL = """
WITH u AS (
  SELECT strftime(posting_date, '%Y-%m') AS month, grand_total AS revenue, 0 AS expense
  FROM sales_invoice WHERE docstatus = 1 AND posting_date >= DATE '2025-09-20'
  UNION ALL
  SELECT strftime(posting_date, '%Y-%m'), 0, grand_total
  FROM purchase_invoice WHERE docstatus = 1 AND posting_date >= DATE '2025-09-20'
)
SELECT month, SUM(revenue) AS revenue, SUM(expense) AS expense FROM u GROUP BY month
"""

_TOP_PARTY_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC, name ASC NULLS FIRST) AS position, name, amount, invoices
FROM (SELECT {party} AS name, SUM(outstanding_amount) AS amount, COUNT(*) AS invoices
      FROM {table} WHERE docstatus = 1 AND outstanding_amount > 0 GROUP BY {party})
QUALIFY position <= 8
"""
TOP_CUSTOMERS_RECEIVABLE_SQL = _TOP_PARTY_SQL.format(party="customer", table="sales_invoice")
TOP_SUPPLIERS_PAYABLE_SQL = _TOP_PARTY_SQL.format(party="supplier", table="purchase_invoice")

MONTH_INVOICE_TOTALS_SQL = """
SELECT
  (SELECT COALESCE(SUM(grand_total), 0) FROM sales_invoice WHERE docstatus = 1 AND posting_date >= DATE '2026-03-01') AS sales_total,
  (SELECT COUNT(*) FROM sales_invoice WHERE docstatus = 1 AND posting_date >= DATE '2026-03-01') AS sales_count,
  (SELECT COALESCE(SUM(grand_total), 0) FROM purchase_invoice WHERE docstatus = 1 AND posting_date >= DATE '2026-03-01') AS purchase_total,
  (SELECT COUNT(*) FROM purchase_invoice WHERE docstatus = 1 AND posting_date >= DATE '2026-03-01') AS purchase_count
"""

DRAFT_PAYABLES_SQL = """
SELECT COALESCE(SUM(grand_total), 0) AS total, COUNT(*) AS count FROM purchase_invoice WHERE docstatus = 0
"""

OPEN_SALES_ORDERS_SQL = """
SELECT COALESCE(SUM(grand_total), 0) AS total, COUNT(*) AS count FROM sales_order
WHERE docstatus = 1 AND status IN ('To Deliver and Bill', 'To Bill')
"""

PROJECT_MARGIN_SQL = """
WITH r AS (SELECT project, SUM(grand_total) AS v FROM sales_invoice WHERE docstatus = 1 GROUP BY project),
     p AS (SELECT project, SUM(grand_total) AS v FROM purchase_invoice WHERE docstatus = 1 GROUP BY project),
     c AS (SELECT project, SUM(COALESCE(total_material_cost, 0) + COALESCE(total_service_cost, 0)) AS v
           FROM job_card WHERE docstatus = 1 GROUP BY project)
SELECT pr.name AS project, COALESCE(r.v, 0) AS revenue, COALESCE(p.v, 0) AS purchases, COALESCE(c.v, 0) AS card_cost,
       COALESCE(r.v, 0) - COALESCE(p.v, 0) - COALESCE(c.v, 0) AS margin
FROM project pr LEFT JOIN r ON r.project = pr.name LEFT JOIN p ON p.project = pr.name LEFT JOIN c ON c.project = pr.name
"""
