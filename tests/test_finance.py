from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from siteledger.plans import finance
from tests.oracle import assert_same, duck

CASES = [
    (finance.run_receivables_aging, finance.RECEIVABLES_AGING_SQL),
    (finance.run_payables_aging, finance.PAYABLES_AGING_SQL),
    (finance.run_aging_shares, finance.AGING_SHARES_SQL),
    (finance.run_finance_dashboard, finance.FINANCE_KPIS_SQL),
    (finance.run_monthly_revenue_expense, finance.MONTHLY_REVENUE_EXPENSE_SQL),
    (finance.run_top_customers_receivable, finance.TOP_CUSTOMERS_RECEIVABLE_SQL),
    (finance.run_top_suppliers_payable, finance.TOP_SUPPLIERS_PAYABLE_SQL),
    (finance.run_month_invoice_totals, finance.MONTH_INVOICE_TOTALS_SQL),
    (finance.run_draft_payables, finance.DRAFT_PAYABLES_SQL),
    (finance.run_open_sales_orders, finance.OPEN_SALES_ORDERS_SQL),
    (finance.run_project_margin, finance.PROJECT_MARGIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def _invoices(spark, rows):
    schema = (
        "name string, customer string, due_date date, outstanding_amount decimal(18,4), "
        "docstatus int, posting_date date, grand_total decimal(18,4)"
    )
    return spark.createDataFrame(rows, schema)


def test_aging_bucket_edges(spark):
    t = dt.date(2026, 3, 20)
    D = decimal.Decimal
    rows = [
        ("due-today", "a", t, D("1"), 1, t, D("1")),
        ("day-30", "a", t - dt.timedelta(days=30), D("2"), 1, t, D("2")),
        ("day-31", "a", t - dt.timedelta(days=31), D("4"), 1, t, D("4")),
        ("day-90", "a", t - dt.timedelta(days=90), D("8"), 1, t, D("8")),
        ("day-91", "a", t - dt.timedelta(days=91), D("16"), 1, t, D("16")),
        ("future", "a", t + dt.timedelta(days=1), D("32"), 1, t, D("32")),
        ("undated", "a", None, D("64"), 1, t, D("64")),
        ("credit", "a", t, D("-5"), 1, t, D("-5")),
        ("draft", "a", t, D("100"), 0, t, D("100")),
    ]
    r = finance.aging(_invoices(spark, rows), t).collect()[0].asDict()
    assert r == {
        "b0_30": D("3.0000"),
        "b31_60": D("4.0000"),
        "b61_90": D("8.0000"),
        "b90plus": D("16.0000"),
        "not_due": D("32.0000"),
        "total": D("127.0000"),
    }
    # Buckets plus undated amounts equal the total.
    assert sum(v for k, v in r.items() if k != "total") + D(64) == r["total"]


def test_aging_shares_empty_is_zero(spark):
    empty = _invoices(spark, [])
    shares = finance.aging_shares(finance.aging(empty)).collect()
    assert len(shares) == 5
    assert all(r.pct == 0 and r.amount == 0 for r in shares)


def test_pct_rounds_half_up_in_doubles(spark):
    from siteledger.functions.exprs import pct

    got = spark.range(1).select(pct(F.lit(29), F.lit(200)).alias("p"), pct(F.lit(1), F.lit(0)).alias("z"))
    assert got.collect()[0].asDict() == {"p": 14, "z": 0}
