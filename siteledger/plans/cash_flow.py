"""Weekly cash expected from unpaid invoices, with the running balance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, lit_date, sum0
from siteledger.plans.finance import AS_OF, unpaid
from siteledger.sources.tables import Tables

FLOWS = ["inflow", "outflow", "overdue_in", "overdue_out"]


def cash_flow_forecast(sales: DataFrame, purchases: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per week (Monday to Sunday) from that of ``as_of`` to the last expected payment, weeks without any included.

    An unpaid invoice is expected on its due date, or its posting date when it has none, but not before ``as_of``.
    """
    t = lit_date(as_of)

    def side(invoices: DataFrame, flow: str, overdue: str) -> DataFrame:
        due, amount = F.coalesce("due_date", "posting_date"), F.col("outstanding_amount").cast(TOTAL)
        zero = F.lit(0).cast(TOTAL)
        found = {flow: amount, overdue: F.when(due < t, amount).otherwise(zero)}
        return unpaid(invoices).select(F.trunc(F.greatest(due, t), "week").alias("week_start"), *(found.get(c, zero).alias(c) for c in FLOWS))

    weeks = side(sales, "inflow", "overdue_in").unionByName(side(purchases, "outflow", "overdue_out")).groupBy("week_start").agg(*(sum0(c).alias(c) for c in FLOWS))
    # One row per calendar week from here on, however many invoices there are.
    first = F.trunc(t, "week")
    gaps = weeks.agg(F.max("week_start").alias("last")).filter("last IS NOT NULL")
    gaps = gaps.select(F.explode(F.sequence(first, F.col("last"), F.expr("INTERVAL 7 DAYS"))).alias("week_start"), *(F.lit(0).cast(TOTAL).alias(c) for c in FLOWS))
    every = weeks.unionByName(gaps).groupBy("week_start").agg(*(sum0(c).alias(c) for c in FLOWS))
    balance = F.sum(F.col("inflow") - F.col("outflow")).over(Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0))
    return every.withColumn("balance", balance.cast(TOTAL))


def run_cash_flow_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return cash_flow_forecast(t.sales_invoice, t.purchase_invoice, as_of)


# ---- SQL stating the result for DuckDB, used by the tests --------------------------

CASH_FLOW_FORECAST_SQL = """WITH e AS (
  SELECT GREATEST(COALESCE(due_date, posting_date), DATE '2026-03-20') AS d, COALESCE(due_date, posting_date) < DATE '2026-03-20' AS late,
    outstanding_amount AS i, 0 AS o FROM sales_invoice WHERE docstatus = 1 AND outstanding_amount > 0
  UNION ALL
  SELECT GREATEST(COALESCE(due_date, posting_date), DATE '2026-03-20'), COALESCE(due_date, posting_date) < DATE '2026-03-20',
    0, outstanding_amount FROM purchase_invoice WHERE docstatus = 1 AND outstanding_amount > 0),
w AS (SELECT UNNEST(GENERATE_SERIES(DATE_TRUNC('week', DATE '2026-03-20'), (SELECT MAX(d) FROM e), INTERVAL 7 DAY))::DATE AS week_start)
SELECT week_start, COALESCE(SUM(i), 0) AS inflow, COALESCE(SUM(o), 0) AS outflow,
  COALESCE(SUM(i) FILTER (late), 0) AS overdue_in, COALESCE(SUM(o) FILTER (late), 0) AS overdue_out,
  SUM(COALESCE(SUM(i), 0) - COALESCE(SUM(o), 0)) OVER (ORDER BY week_start) AS balance
FROM w LEFT JOIN e ON DATE_TRUNC('week', d) = week_start GROUP BY week_start"""
