"""Procurement: material requests, purchase orders, goods receipts, supplier spend.

Inputs:

* requests ``(name, material_request_type, status, docstatus, transaction_date, schedule_date)``
* request lines ``(parent, item_code, uom, qty)``
* purchase orders ``(name, supplier, status, docstatus, transaction_date, schedule_date, grand_total)``
* receipts ``(name, supplier, docstatus, posting_date, total)``
* payment entries ``(payment_type, docstatus, posting_date, paid_amount)``

"Live" means draft or submitted (docstatus 0 or 1).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.combine import one_row
from siteledger.functions.exprs import count_if, lit_date, month_start, sum0
from siteledger.functions.ranking import ranked
from siteledger.plans.construction import status_mix
from siteledger.sources.tables import Tables

AS_OF = dt.date(2001, 7, 20)
OWN_AS_OF = dt.date(2026, 3, 20)
# Purchase-order statuses still awaiting receipt.
TO_RECEIVE = ["To Receive", "To Receive and Bill"]


def live(df: DataFrame) -> DataFrame:
    return df.filter(F.col("docstatus").isin(0, 1))


def material_request_status_mix(requests: DataFrame) -> DataFrame:
    """Live requests per status with each status's share."""
    return status_mix(live(requests).select("status"))


def recent_material_requests(requests: DataFrame, k: int | None = 12) -> DataFrame:
    """Latest live requests."""
    r = live(requests).select(
        "name", "material_request_type", "status", "transaction_date", "schedule_date"
    )
    return ranked(r, [F.col("transaction_date").desc_nulls_last(), F.col("name").asc()], k)


def draft_material_requests(requests: DataFrame, k: int | None = 5) -> DataFrame:
    """Draft requests by name."""
    r = requests.filter(F.col("docstatus") == 0).select(
        "name", "material_request_type", "status", "transaction_date"
    )
    if k is None:
        return r
    return r.orderBy("name").limit(int(k))


def purchase_order_status(orders: DataFrame) -> DataFrame:
    """Live orders per status: count and total."""
    return (
        live(orders)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("cnt"), sum0("grand_total").alias("total"))
    )


def recent_purchase_orders(orders: DataFrame, k: int | None = 10) -> DataFrame:
    """Latest live purchase orders."""
    o = live(orders).select(
        "name", "supplier", "status", "transaction_date", "grand_total", "schedule_date"
    )
    return ranked(o, [F.col("transaction_date").desc_nulls_last(), F.col("name").asc()], k)


def pending_receipts(orders: DataFrame) -> DataFrame:
    """Submitted orders awaiting receipt, and the narrower to-receive-and-bill ones."""
    s = F.col("status")
    o = orders.filter(F.col("docstatus") == 1)
    return o.agg(
        sum0(F.when(s.isin(TO_RECEIVE), F.col("grand_total"))).alias("pending_total"),
        count_if(s.isin(TO_RECEIVE)).alias("pending_count"),
        sum0(F.when(s == "To Receive and Bill", F.col("grand_total"))).alias("bill_total"),
        count_if(s == "To Receive and Bill").alias("bill_count"),
    )


def open_purchase_orders(orders: DataFrame) -> DataFrame:
    """Total and count of submitted orders still to receive and bill."""
    o = orders.filter((F.col("docstatus") == 1) & (F.col("status") == "To Receive and Bill"))
    return o.agg(sum0("grand_total").alias("total"), F.count(F.lit(1)).alias("count"))


def recent_goods_receipts(receipts: DataFrame, as_of=AS_OF, k: int | None = 10) -> DataFrame:
    """This month's submitted receipts, latest first."""
    r = receipts.filter(
        (F.col("docstatus") == 1) & (F.col("posting_date") >= lit_date(month_start(as_of)))
    ).select("name", "supplier", "posting_date", "total")
    return ranked(r, [F.col("posting_date").desc_nulls_last(), F.col("name").asc()], k)


def top_requested_items(requests: DataFrame, lines: DataFrame, as_of=AS_OF, k: int | None = 8) -> DataFrame:
    """Items requested in the largest quantities on this month's live requests.

    The request filter runs before the join so only this month's request
    keys meet the line table; lines are aggregated per item with partial
    aggregation, and distinct requests per item are counted exactly.
    """
    r = live(requests).filter(F.col("transaction_date") >= lit_date(month_start(as_of))).select(
        F.col("name").alias("parent")
    )
    j = lines.join(r, "parent", "inner")
    g = j.groupBy("item_code", "uom").agg(
        sum0("qty").alias("total_qty"), F.countDistinct("parent").alias("requests")
    )
    return ranked(g, [F.col("total_qty").desc(), F.col("item_code").asc(), F.col("uom").asc()], k)


def supplier_spend_month(invoices: DataFrame, as_of=OWN_AS_OF, k: int | None = 8) -> DataFrame:
    """This month's submitted purchase spend per supplier, largest first."""
    g = (
        invoices.filter(
            (F.col("docstatus") == 1) & (F.col("posting_date") >= lit_date(month_start(as_of)))
        )
        .groupBy("supplier")
        .agg(sum0("grand_total").alias("total"), F.count(F.lit(1)).alias("invoices"))
    )
    return ranked(g, [F.col("total").desc(), F.col("supplier").asc_nulls_first()], k)


def payments_month(payments: DataFrame, as_of=AS_OF) -> DataFrame:
    """Money received and paid through submitted payment entries this month."""
    p = payments.filter(
        (F.col("docstatus") == 1) & (F.col("posting_date") >= lit_date(month_start(as_of)))
    )
    t = F.col("payment_type")
    return p.agg(
        sum0(F.when(t == "Receive", F.col("paid_amount"))).alias("received"),
        count_if(t == "Receive").alias("receipts"),
        sum0(F.when(t == "Pay", F.col("paid_amount"))).alias("paid"),
        count_if(t == "Pay").alias("payments"),
    )


def procurement_kpis(requests: DataFrame, orders: DataFrame, receipts: DataFrame, as_of=AS_OF) -> DataFrame:
    """The procurement headline row, one aggregate per input."""
    s = F.col("status")
    r = live(requests).agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(s == "Draft").alias("draft_requests"),
        count_if(s == "Pending").alias("__pending"),
        count_if(s == "Submitted").alias("__submitted"),
    )
    o = live(orders).agg(
        count_if(s == "Draft").alias("draft_orders"),
        count_if(s.isin(TO_RECEIVE)).alias("to_receive"),
        sum0(F.when((F.col("docstatus") == 1) & s.isin(TO_RECEIVE), F.col("grand_total"))).alias(
            "pending_value"
        ),
    )
    g = receipts.agg(
        count_if(
            (F.col("docstatus") == 1) & (F.col("posting_date") >= lit_date(month_start(as_of)))
        ).alias("receipts_month")
    )
    return one_row(r, o, g).select(
        "requests",
        "draft_requests",
        F.when(F.col("__pending") > 0, F.col("__pending"))
        .otherwise(F.col("__submitted"))
        .alias("open_requests"),
        "draft_orders",
        "to_receive",
        "pending_value",
        "receipts_month",
    )


def procurement(
    requests: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    purchase_invoices: DataFrame,
    as_of=AS_OF,
    invoices_as_of=OWN_AS_OF,
) -> dict[str, DataFrame]:
    """The whole procurement dashboard as lazy DataFrames."""
    return {
        "kpis": procurement_kpis(requests, orders, receipts, as_of),
        "mr_status": material_request_status_mix(requests),
        "mr_list": recent_material_requests(requests),
        "po_status": purchase_order_status(orders),
        "po_list": recent_purchase_orders(orders),
        "supplier_spend": supplier_spend_month(purchase_invoices, invoices_as_of),
        "grn": recent_goods_receipts(receipts, as_of),
        "top_items": top_requested_items(requests, lines, as_of),
        "pending_receipt": pending_receipts(orders),
    }


def run_supplier_spend_month(spark: SparkSession, root: str, as_of=OWN_AS_OF, k: int | None = 8) -> DataFrame:
    return supplier_spend_month(Tables(spark, root).purchase_invoice, as_of, k)


SUPPLIER_SPEND_MONTH_SQL = """
SELECT row_number() OVER (ORDER BY SUM(grand_total) DESC, supplier ASC NULLS FIRST) AS position,
  supplier, SUM(grand_total) AS total, COUNT(*) AS invoices
FROM purchase_invoice WHERE docstatus = 1 AND posting_date >= DATE '2026-03-01' GROUP BY supplier
QUALIFY position <= 8
"""
