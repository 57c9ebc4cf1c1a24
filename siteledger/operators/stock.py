"""Stock behind job cards: what cancelled issues return, and what draft cards still need.

Stock entries, purchase orders and material requests are kept in one table
of vouchers, told apart by ``doctype``; their lines are arrays on the row.
Lines are summed per item and warehouse with partial aggregation before
they meet the stock, so an item on a large share of all lines stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, filled, mul_money, n0_money, sum0
from siteledger.operators.jobcards import fill_warehouse, material_lines
from siteledger.sources.tables import Tables

# Vouchers whose goods are still to come.
OPEN_ORDERS = ["To Receive", "To Receive and Bill"]
OPEN_REQUESTS = ["Pending", "Partially Ordered"]


def linked_entries(cards: DataFrame, vouchers: DataFrame, docstatus: int) -> DataFrame:
    """Stock entries in state ``docstatus`` that some card links, each once."""
    links = cards.filter(filled("stock_entry")).select(F.col("stock_entry").alias("name"))
    return vouchers.filter((F.col("doctype") == "Stock Entry") & (F.col("docstatus") == docstatus)).join(links, "name", "left_semi")


def on_hand(items: DataFrame) -> DataFrame:
    """Quantity per ``(item_code, warehouse)`` over the items' bins."""
    bins = items.select(F.col("name").alias("item_code"), F.explode("bins").alias("b"))
    return bins.groupBy("item_code", F.col("b.warehouse").alias("warehouse")).agg(sum0(n0_money("b.actual_qty")).alias("on_hand"))


def reverse_stock_issues(cards: DataFrame, vouchers: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Cancel all submitted cards with the submitted stock entries they link.

    Returns ``returned`` (per warehouse and item what comes back, and the
    stock after it), ``vouchers`` and ``cards`` (the cancelled rows to
    write). Over the written rows nothing is left to reverse.
    """
    submitted = cards.filter(F.col("docstatus") == 1)
    entries = linked_entries(submitted, vouchers, 1)
    lines = entries.select("name", F.explode("items").alias("i")).select("name", "i.*")
    back = lines.groupBy("warehouse", "item_code").agg(
        F.countDistinct("name").alias("entries"),
        sum0(n0_money("qty")).alias("returned_qty"),
        sum0(F.round(mul_money(n0_money("qty"), n0_money("rate")), 4)).alias("returned_value"),
    )
    after = (F.coalesce("on_hand", F.lit(0)) + F.col("returned_qty")).cast(TOTAL)
    return {
        "returned": back.join(on_hand(items), ["warehouse", "item_code"], "left").select(
            "warehouse", "item_code", "entries", "returned_qty", "returned_value", after.alias("stock_after")
        ),
        "vouchers": entries.withColumn("docstatus", F.lit(2)).select(*vouchers.columns),
        "cards": submitted.withColumn("status", F.lit("Cancelled")).withColumn("docstatus", F.lit(2)),
    }


def _open_qty(vouchers: DataFrame, doctype: str, statuses: list[str], name: str) -> DataFrame:
    """Quantity still to come per ``(item_code, warehouse)``; a line done beyond its quantity counts 0."""
    live = vouchers.filter((F.col("doctype") == doctype) & (F.col("docstatus") == 1) & F.col("status").isin(statuses))
    lines = live.select(F.explode("items").alias("i")).select("i.*")
    left = F.greatest(n0_money("qty") - n0_money("done_qty"), F.lit(0))
    return lines.groupBy("item_code", "warehouse").agg(sum0(left).alias(name))


def plan_materials(cards: DataFrame, items: DataFrame, vouchers: DataFrame) -> dict[str, DataFrame]:
    """What draft cards without a stock entry need, against stock and what is on its way.

    Returns ``plan`` (per item and warehouse), ``rejects`` (material lines
    lacking an item or a warehouse), and one draft material request per
    warehouse with a shortage: ``requests`` and their ``request_lines``.
    """
    drafts = cards.filter((F.col("docstatus") == 0) & ~filled("stock_entry"))
    lines = material_lines(drafts).withColumn("warehouse", fill_warehouse(F.col("warehouse"), F.col("set_warehouse")))
    complete: Column = filled("item_code") & filled("warehouse")
    reason = F.when(~filled("item_code"), F.lit("item")).otherwise(F.lit("warehouse"))
    needed = lines.filter(complete).groupBy("item_code", "warehouse").agg(sum0(n0_money("qty")).alias("needed"))
    plan = needed
    for supply in (
        on_hand(items),
        _open_qty(vouchers, "Purchase Order", OPEN_ORDERS, "on_order"),
        _open_qty(vouchers, "Material Request", OPEN_REQUESTS, "requested"),
    ):
        plan = plan.join(supply, ["item_code", "warehouse"], "left")
    plan = plan.select(
        "item_code", "warehouse", "needed", *[F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("on_hand", "on_order", "requested")]
    )
    short = F.greatest(F.col("needed") - F.col("on_hand") - F.col("on_order") - F.col("requested"), F.lit(0))
    plan = plan.withColumn("shortage", short.cast(TOTAL))
    request = F.concat(F.lit("MREQ-"), F.col("warehouse"))
    wanted = plan.filter(F.col("shortage") > 0).select(request.alias("parent"), "warehouse", "item_code", F.col("shortage").alias("qty"))
    return {
        "plan": plan,
        "rejects": lines.filter(~complete).select("card", "idx", reason.alias("reason")),
        "requests": wanted.select(F.col("parent").alias("name"), "warehouse").distinct().withColumn("docstatus", F.lit(0)),
        "request_lines": wanted,
    }


# ---- jobs over a folder of tables -------------------------------------------------


def run_stock_issue_reversal(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reverse_stock_issues(t.job_card, t.voucher, t.item_master)["returned"]


def run_material_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plan_materials(t.job_card, t.item_master, t.voucher)["plan"]


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

_BINS = """bins AS (SELECT item_code, b.warehouse AS warehouse, SUM(COALESCE(b.actual_qty, 0)) AS qty
  FROM (SELECT name AS item_code, unnest(bins) AS b FROM item_master) GROUP BY ALL)"""

STOCK_ISSUE_REVERSAL_SQL = f"""WITH {_BINS},
l AS (SELECT name, unnest(items) AS i FROM voucher WHERE doctype = 'Stock Entry' AND docstatus = 1
  AND name IN (SELECT stock_entry FROM job_card WHERE docstatus = 1 AND stock_entry <> '')),
g AS (SELECT i.warehouse AS warehouse, i.item_code AS item_code, COUNT(DISTINCT name) AS entries, SUM(COALESCE(i.qty, 0)) AS q,
    SUM(round(CAST(COALESCE(i.qty, 0) AS DECIMAL(19,4)) * CAST(COALESCE(i.rate, 0) AS DECIMAL(19,4)), 4)) AS v
  FROM l GROUP BY 1, 2)
SELECT g.warehouse, g.item_code, entries, q AS returned_qty, v AS returned_value, q + COALESCE(b.qty, 0) AS stock_after
FROM g LEFT JOIN bins b ON b.item_code = g.item_code AND b.warehouse = g.warehouse"""

MATERIAL_PLAN_SQL = f"""WITH {_BINS},
m AS (SELECT m.item_code AS item_code, CASE WHEN m.warehouse <> '' THEN m.warehouse ELSE set_warehouse END AS warehouse, m.qty AS qty
  FROM (SELECT set_warehouse, unnest(materials) AS m FROM job_card WHERE docstatus = 0 AND COALESCE(stock_entry, '') = '')),
n AS (SELECT item_code, warehouse, SUM(COALESCE(qty, 0)) AS needed FROM m WHERE item_code <> '' AND warehouse <> '' GROUP BY 1, 2),
v AS (SELECT doctype, i.item_code AS item_code, i.warehouse AS warehouse, SUM(greatest(COALESCE(i.qty, 0) - COALESCE(i.done_qty, 0), 0)) AS qty
  FROM (SELECT doctype, unnest(items) AS i FROM voucher WHERE docstatus = 1
    AND (doctype = 'Purchase Order' AND status IN ('To Receive', 'To Receive and Bill')
      OR doctype = 'Material Request' AND status IN ('Pending', 'Partially Ordered'))) GROUP BY 1, 2, 3),
p AS (SELECT n.*, COALESCE(b.qty, 0) AS on_hand, COALESCE(o.qty, 0) AS on_order, COALESCE(r.qty, 0) AS requested
  FROM n LEFT JOIN bins b USING (item_code, warehouse)
  LEFT JOIN v o ON o.doctype = 'Purchase Order' AND o.item_code = n.item_code AND o.warehouse = n.warehouse
  LEFT JOIN v r ON r.doctype = 'Material Request' AND r.item_code = n.item_code AND r.warehouse = n.warehouse)
SELECT item_code, warehouse, needed, on_hand, on_order, requested, greatest(needed - on_hand - on_order - requested, 0) AS shortage FROM p"""
