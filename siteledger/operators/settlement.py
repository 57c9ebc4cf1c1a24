"""Settling customers' invoices with the money received, oldest due first.

Payments and invoices of a customer are laid along one line of money: each
payment covers the stretch from the running total before it to the one after,
and so does each invoice. Where a payment's stretch meets an invoice's, that much
of the payment goes to the invoice. Walking over the starts of all stretches in
order gives each such meeting once, so payments are never joined with invoices,
and a customer with a third of all invoices is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, filled, total
from siteledger.functions.running import BLOCK, NTH, in_order, nearest, running_sum
from siteledger.sources.tables import Tables, cut_lineage


def receipts(vouchers: DataFrame) -> DataFrame:
    """Money received from customers: ``payment``, ``customer``, ``posting_date``, ``amount``."""
    received = (F.col("doctype") == "Payment Entry") & (F.col("payment_type") == "Receive") & (F.col("docstatus") == 1) & (F.col("paid_amount") > 0)
    return vouchers.filter(received).select(F.col("name").alias("payment"), F.col("party").alias("customer"), "posting_date", total("paid_amount").alias("amount"))


def billed(invoices: DataFrame) -> DataFrame:
    """Submitted invoices over a positive amount: ``invoice``, ``customer``, ``due_date``, ``amount``."""
    return invoices.filter((F.col("docstatus") == 1) & (F.col("grand_total") > 0)).select(
        F.col("name").alias("invoice"), "customer", "due_date", total("grand_total").alias("amount")
    )


def _laid_out(rows: DataFrame, order: list) -> DataFrame:
    """Rows with a customer, each with the running totals before (``start``) and after it (``end``)."""
    placed = running_sum(in_order(rows.filter(filled("customer")), "customer", order), "customer", "amount", "end")
    return placed.withColumns({"end": total("end"), "start": total(F.col("end") - F.col("amount"))}).drop(BLOCK, NTH)


def payments_in_order(vouchers: DataFrame) -> DataFrame:
    return _laid_out(receipts(vouchers), [F.col("posting_date").asc(), F.col("payment").asc()])


def invoices_in_order(invoices: DataFrame) -> DataFrame:
    return _laid_out(billed(invoices), [F.col("due_date").asc_nulls_last(), F.col("invoice").asc()])


def payment_allocation(vouchers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Which payment paid how much of which invoice, and what stayed open of the invoice after it."""
    none = F.lit(None)
    payment = F.struct(F.col("payment").alias("name"), "end")
    invoice = F.struct(F.col("invoice").alias("name"), "end")
    p = payments_in_order(vouchers).select("customer", "start", F.lit(0).alias("side"), payment.alias("p"))
    i = invoices_in_order(invoices).select("customer", "start", F.lit(1).alias("side"), invoice.alias("i"))
    starts = p.withColumn("i", none.cast(i.schema["i"].dataType)).unionByName(i.withColumn("p", none.cast(p.schema["p"].dataType)))
    # At most one payment and one invoice of a customer start at the same amount.
    walked = nearest(in_order(starts, "customer", [F.col("start").asc(), F.col("side").asc()]), "customer", {"payment": "p", "invoice": "i"}, itself=True)
    stop = F.least("payment.end", "invoice.end")
    return walked.filter(F.col("payment").isNotNull() & F.col("invoice").isNotNull() & (stop > F.col("start"))).select(
        F.col("payment.name").alias("payment"), F.col("invoice.name").alias("invoice"), "customer",
        (stop - F.col("start")).cast(TOTAL).alias("allocated"), (F.col("invoice.end") - stop).cast(TOTAL).alias("open_after"),
    )


def _rest(rows: DataFrame, laid: DataFrame, other: DataFrame, name: str) -> DataFrame:
    """What is left of each row once the customer's whole other side is used up; rows without a customer stay whole."""
    sums = cut_lineage(other.groupBy("customer").agg(F.sum("amount").alias("given")))  # stored, so that a large customer's rows can be split
    used = F.least(F.greatest(F.coalesce("given", F.lit(0)) - F.col("start"), F.lit(0)), F.col("amount"))
    met = laid.join(sums, "customer", "left").select(name, "customer", "amount", (F.col("amount") - used).cast(TOTAL).alias("left"))
    alone = rows.filter(~filled("customer")).select(name, "customer", "amount", F.col("amount").alias("left"))
    return met.unionByName(alone)


def open_invoices(vouchers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every invoice with what the money received leaves open of it."""
    rest = _rest(billed(invoices), invoices_in_order(invoices), receipts(vouchers), "invoice")
    return rest.select("invoice", "customer", F.col("amount").alias("grand_total"), F.col("left").alias("open_amount"))


def unused_payments(vouchers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every payment with what the customer's invoices leave of it."""
    rest = _rest(receipts(vouchers), payments_in_order(vouchers), billed(invoices), "payment")
    return rest.select("payment", "customer", F.col("amount").alias("paid_amount"), F.col("left").alias("left_over"))


def run_payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_allocation(t.voucher, t.sales_invoice)


def run_open_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return open_invoices(t.voucher, t.sales_invoice)


def run_unused_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unused_payments(t.voucher, t.sales_invoice)


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

_SIDES = """p AS (
  SELECT name, party AS customer, paid_amount::DECIMAL(38,4) AS amount,
    SUM(paid_amount) OVER (PARTITION BY party ORDER BY posting_date, name ROWS UNBOUNDED PRECEDING)::DECIMAL(38,4) AS e
  FROM voucher WHERE doctype = 'Payment Entry' AND payment_type = 'Receive' AND docstatus = 1 AND paid_amount > 0),
i AS (
  SELECT name, customer, grand_total::DECIMAL(38,4) AS amount,
    SUM(grand_total) OVER (PARTITION BY customer ORDER BY due_date NULLS LAST, name ROWS UNBOUNDED PRECEDING)::DECIMAL(38,4) AS e
  FROM sales_invoice WHERE docstatus = 1 AND grand_total > 0)"""

PAYMENT_ALLOCATION_SQL = f"""WITH {_SIDES}
SELECT p.name AS payment, i.name AS invoice, p.customer,
  LEAST(p.e, i.e) - GREATEST(p.e - p.amount, i.e - i.amount) AS allocated, i.e - LEAST(p.e, i.e) AS open_after
FROM p JOIN i ON p.customer = i.customer AND p.customer <> ''
  AND LEAST(p.e, i.e) > GREATEST(p.e - p.amount, i.e - i.amount)"""

OPEN_INVOICES_SQL = f"""WITH {_SIDES}, s AS (SELECT customer, SUM(amount) AS given FROM p WHERE customer <> '' GROUP BY customer)
SELECT i.name AS invoice, i.customer, amount AS grand_total,
  amount - LEAST(GREATEST(COALESCE(given, 0) - (e - amount), 0), amount) AS open_amount
FROM i LEFT JOIN s ON s.customer = i.customer"""

UNUSED_PAYMENTS_SQL = f"""WITH {_SIDES}, s AS (SELECT customer, SUM(amount) AS given FROM i WHERE customer <> '' GROUP BY customer)
SELECT p.name AS payment, p.customer, amount AS paid_amount,
  amount - LEAST(GREATEST(COALESCE(given, 0) - (e - amount), 0), amount) AS left_over
FROM p LEFT JOIN s ON s.customer = p.customer"""
