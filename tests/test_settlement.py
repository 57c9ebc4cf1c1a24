from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from siteledger.operators import settlement
from tests.oracle import assert_same, duck

CASES = [
    (settlement.run_payment_allocation, settlement.PAYMENT_ALLOCATION_SQL),
    (settlement.run_open_invoices, settlement.OPEN_INVOICES_SQL),
    (settlement.run_unused_payments, settlement.UNUSED_PAYMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


@pytest.fixture(scope="module")
def books(spark):
    """Made-up amounts, many of them equal; one customer has most of the rows."""
    r, day = random.Random(3), dt.date(2026, 1, 1)
    who = lambda: r.choice(["hot"] * 6 + ["a", "b", "c", None, ""])
    paid = [(f"P{i:03}", who(), day + dt.timedelta(r.randrange(9)), Decimal(r.choice([5, 10, 25, 7]))) for i in range(150)]
    owed = [(f"I{i:03}", who(), r.choice([None, day + dt.timedelta(r.randrange(9))]), Decimal(r.choice([5, 10, 40]))) for i in range(120)]
    vouchers = spark.createDataFrame(paid, "name string, party string, posting_date date, paid_amount decimal(18,4)")
    vouchers = vouchers.withColumns({"doctype": F.lit("Payment Entry"), "payment_type": F.lit("Receive"), "docstatus": F.lit(1)})
    invoices = spark.createDataFrame(owed, "name string, customer string, due_date date, grand_total decimal(18,4)").withColumn("docstatus", F.lit(1))
    return paid, owed, vouchers, invoices


def test_matches_paying_one_after_the_other(books):
    paid, owed, vouchers, invoices = books
    left = {i[0]: i[3] for i in owed}
    rest, want = {}, set()
    for name, party, _, amount in sorted(paid, key=lambda p: (p[2], p[0])):
        for invoice, customer, *_ in sorted(owed, key=lambda i: (i[2] is None, i[2] or dt.date.min, i[0])):
            take = min(amount, left[invoice]) if party and customer == party else 0
            if take:
                amount, left[invoice] = amount - take, left[invoice] - take
                want.add((name, invoice, party, take, left[invoice]))
        rest[name] = amount
    assert {tuple(r) for r in settlement.payment_allocation(vouchers, invoices).collect()} == want
    assert {r.invoice: r.open_amount for r in settlement.open_invoices(vouchers, invoices).collect()} == left
    assert {r.payment: r.left_over for r in settlement.unused_payments(vouchers, invoices).collect()} == rest


def test_a_large_customer_is_spread_over_partitions(books):
    rows = settlement.in_order(settlement.billed(books[3]).filter("customer = 'hot'"), "customer", [F.col("due_date"), F.col("invoice")])
    sizes = [r["count"] for r in rows.groupBy(settlement.BLOCK).count().collect()]
    assert len(sizes) >= 6 and max(sizes) < sum(sizes) / 3
