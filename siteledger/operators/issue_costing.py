"""What material issues cost, by the goods received before them, oldest first.

All units of an item in a warehouse are numbered in the order of their receipt.
Issues take them in that order, so each takes one stretch of numbers. It ends
where the issues so far would end if all were covered, less what was ever
lacking: the greatest excess of issues over receipts up to then. What a stretch costs is the
value of all units up to its end less that of all up to its start, so receipts are never joined with
issues, and an item with a third of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, filled, n0_money, sum0, total
from siteledger.functions.running import in_order, lowest_before, nearest, running_sum
from siteledger.sources.tables import Tables, cut_lineage


def _value(qty: Column, rate: Column) -> Column:
    """Exact product, as decimal(38,8)."""
    return qty.cast("decimal(19,4)") * rate.cast("decimal(18,4)")


def _lines(vouchers: DataFrame, doctype: str, qty: str) -> DataFrame:
    """Lines of submitted vouchers that move a positive quantity of a known item at a known warehouse."""
    of = vouchers.where((F.col("doctype") == doctype) & (F.col("docstatus") == 1)).select("name", "posting_date", "schedule_date", F.inline("items"))
    return of.where(filled("item_code") & filled("warehouse") & (F.col(qty) > 0))


def movements(vouchers: DataFrame) -> DataFrame:
    """Receipts and issues with the units they bring or take: those numbered above ``start``, up to ``end``.

    A receipt (``issue`` false) is what one purchase order brings at one rate; ``worth`` is the value of all units up
    to its end. An issue is what one stock entry takes; it asks for ``qty``.
    """
    place = F.struct("item_code", "warehouse").alias("place")  # stock is kept apart by both
    day = F.coalesce("schedule_date", "posting_date").alias("day")
    received = _lines(vouchers, "Purchase Order", "done_qty").groupBy(place, day, "name", n0_money("rate").alias("rate")).agg(sum0("done_qty").alias("qty"))
    issued = _lines(vouchers, "Stock Entry", "qty").groupBy(place, F.col("posting_date").alias("day"), "name").agg(sum0("qty").alias("qty"))
    both = received.withColumn("issue", F.lit(False)).unionByName(issued.withColumn("issue", F.lit(True)), allowMissingColumns=True)
    none = F.lit(0).cast(TOTAL)
    both = both.withColumns({"in": F.when(~F.col("issue"), F.col("qty")).otherwise(none), "out": F.when(F.col("issue"), F.col("qty")).otherwise(none), "value": _value(F.col("qty"), n0_money("rate"))})
    # Goods received on the day of an issue are there for it.
    rows = in_order(both, "place", [F.col(c).asc() for c in ("day", "issue", "name", "rate")])
    for column, name in (("in", "received"), ("out", "asked"), ("value", "worth")):
        rows = running_sum(rows, "place", column, name)
    rows = rows.withColumn("spare", F.when(F.col("issue"), F.col("received") - F.col("asked")))
    rows = lowest_before(rows, "place", "spare", "least")
    before = F.least(F.col("least"), none)
    start = F.when(F.col("issue"), F.col("asked") - F.col("qty") + before).otherwise(F.col("received") - F.col("qty"))
    end = F.when(F.col("issue"), F.col("asked") + F.least(before, "spare")).otherwise(F.col("received"))
    return cut_lineage(rows.select("place", "issue", "name", "rate", "qty", "value", "worth", total(start).alias("start"), total(end).alias("end")))


def issue_costs(moved: DataFrame) -> DataFrame:
    """One row per issue of ``movements``: what it asks for, what stock covers of it, and what that costs."""
    issues = moved.where("issue")
    receipt = F.struct("start", "rate", (F.col("worth") - F.col("value")).alias("worth"))
    lots = moved.where("NOT issue").select("place", F.col("start").alias("at"), F.lit(0).alias("side"), receipt.alias("lot"))
    edges = F.array(F.struct(F.col("start").alias("at"), F.lit(-1).alias("side")), F.struct(F.col("end").alias("at"), F.lit(1).alias("side")))
    ends = issues.where(F.col("end") > F.col("start")).select("place", "name", F.inline(edges))
    order = [F.col("at").asc(), F.abs("side").asc(), F.col("name").asc(), F.col("side").asc()]
    met = nearest(in_order(lots.unionByName(ends, allowMissingColumns=True), "place", order), "place", {"last": "lot"}, itself=True).where("side <> 0")
    worth = F.col("last.worth") + _value(F.col("at") - F.col("last.start"), F.col("last.rate"))
    cost = met.groupBy("place", "name").agg(F.sum(worth * F.col("side").cast("decimal(1,0)")).alias("cost"))
    joined = issues.join(cost, ["place", "name"], "left")
    covered = (F.col("end") - F.col("start")).cast(TOTAL).alias("covered_qty")
    return joined.select(F.col("name").alias("entry"), "place.*", "qty", covered, F.coalesce("cost", F.lit(0)).cast(TOTAL).alias("cost"))


def stock_left(moved: DataFrame) -> DataFrame:
    """What is left of each purchase order's goods per item and warehouse, with its value."""
    taken = cut_lineage(moved.where("issue").groupBy("place").agg(F.max("end").alias("taken")))  # stored, so that a large item's rows can be split
    left = F.least("qty", F.greatest(F.col("end") - F.coalesce("taken", F.lit(0)), F.lit(0))).cast(TOTAL).alias("left")
    rest = moved.where("NOT issue").join(taken, "place", "left").select("name", "place.*", "rate", left).where("left > 0")
    return rest.groupBy(F.col("name").alias("purchase_order"), "item_code", "warehouse").agg(sum0("left").alias("qty"), sum0(_value(F.col("left"), F.col("rate"))).alias("value"))


def run_material_issue_costing(spark: SparkSession, root: str) -> DataFrame:
    return issue_costs(movements(Tables(spark, root).voucher))


def run_uncovered_issues(spark: SparkSession, root: str) -> DataFrame:
    """Issues that stock did not fully cover."""
    return run_material_issue_costing(spark, root).where("covered_qty < qty")


def run_stock_left(spark: SparkSession, root: str) -> DataFrame:
    return stock_left(movements(Tables(spark, root).voucher))
