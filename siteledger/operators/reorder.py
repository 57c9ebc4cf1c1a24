"""At which stock each material must be ordered again, from its weekly use and its suppliers' delivery times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, filled, lit_date, n0_money, sum0
from siteledger.operators.stock import on_hand
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)


def _spread(weekly: Column, weeks: int) -> Column:
    """Population standard deviation over all weeks; ``weekly`` lists those with use."""
    add = lambda values: F.aggregate(F.sort_array(values), F.lit(0.0), lambda a, x: a + x)
    mean = add(weekly) / weeks
    used = add(F.transform(weekly, lambda x: (x - mean) * (x - mean)))
    return F.sqrt((used + (weeks - F.size(weekly)) * mean * mean) / weeks)


def delivery_days(vouchers: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per purchase order and item on it, with the days from order to delivery."""
    orders = vouchers.where((F.col("doctype") == "Purchase Order") & (F.col("docstatus") == 1) & (F.col("posting_date") <= lit_date(as_of)) & F.col("schedule_date").isNotNull())
    days = F.greatest(F.datediff("schedule_date", "posting_date"), F.lit(0)).alias("days")
    return orders.select(F.explode(F.array_distinct("items.item_code")).alias("item_code"), days).where(filled("item_code"))


def reorder_levels(vouchers: DataFrame, items: DataFrame, as_of=AS_OF, weeks: int = 26, z: float = 1.65) -> DataFrame:
    """Use, delivery time, reorder level and stock of every material used in a warehouse in the last ``weeks``.

    The level covers the mean use until delivery and ``z`` standard deviations of it. A material that was never
    ordered takes the mean delivery time of all that were.
    """
    age = F.datediff(lit_date(as_of), "posting_date")
    issues = vouchers.where((F.col("doctype") == "Stock Entry") & (F.col("docstatus") == 1) & age.between(0, 7 * weeks - 1))
    lines = issues.select(F.floor(age / 7).alias("week"), F.explode("items").alias("line"))
    # Lines are summed per week first, so a material on a third of all lines stays small.
    used = lines.groupBy(F.col("line.item_code").alias("item_code"), F.col("line.warehouse").alias("warehouse"), "week").agg(sum0(n0_money("line.qty")).alias("qty"))
    used = used.where(filled("item_code") & filled("warehouse")).groupBy("item_code", "warehouse")
    used = used.agg(sum0("qty").alias("total"), F.collect_list(F.col("qty").cast("double")).alias("weekly")).where("total > 0")
    orders = delivery_days(vouchers, as_of)
    lead = F.coalesce("item_days", orders.select(F.avg("days")).scalar(), F.lit(0.0))
    stock = on_hand(items).where(filled("item_code") & filled("warehouse"))
    known = used.join(orders.groupBy("item_code").agg(F.avg("days").alias("item_days")), "item_code", "left").join(stock, ["item_code", "warehouse"], "left")
    known = known.select("item_code", "warehouse", (F.col("total").cast("double") / weeks).alias("weekly_use"), _spread(F.col("weekly"), weeks).alias("spread"), lead.alias("lead_days"), "on_hand")
    level = F.col("weekly_use") * F.col("lead_days") / 7 + z * F.col("spread") * F.sqrt(F.col("lead_days") / 7)
    return known.select("item_code", "warehouse", "weekly_use", "spread", "lead_days", level.alias("reorder_level"), F.coalesce("on_hand", F.lit(0)).cast(TOTAL).alias("on_hand"))


def to_reorder(levels: DataFrame) -> DataFrame:
    """The materials whose stock is below their reorder level."""
    return levels.where(F.col("on_hand").cast("double") < F.col("reorder_level"))


def run_material_reorder_levels(spark: SparkSession, root: str, as_of=AS_OF, weeks: int = 26, z: float = 1.65) -> DataFrame:
    t = Tables(spark, root)
    return reorder_levels(t.voucher, t.item_master, as_of, weeks, z)


def run_materials_to_reorder(spark: SparkSession, root: str, as_of=AS_OF, weeks: int = 26, z: float = 1.65) -> DataFrame:
    return to_reorder(run_material_reorder_levels(spark, root, as_of, weeks, z))


# ---- SQL stating the results for DuckDB, used by the tests --------------------------

MATERIAL_REORDER_LEVELS_SQL = """
WITH v AS (SELECT name, doctype, posting_date AS d, schedule_date, UNNEST(items) AS i FROM voucher WHERE docstatus = 1 AND posting_date <= DATE '2026-03-20'),
w AS (SELECT UNNEST(RANGE(26)) AS week),
u AS (SELECT i.item_code AS item_code, i.warehouse AS warehouse, (DATE '2026-03-20' - d) // 7 AS week, SUM(COALESCE(i.qty, 0)) AS qty FROM v
  WHERE doctype = 'Stock Entry' AND d > DATE '2026-03-20' - 182 AND i.item_code <> '' AND i.warehouse <> '' GROUP BY ALL),
k AS (SELECT item_code, warehouse FROM u GROUP BY ALL HAVING SUM(qty) > 0),
s AS (SELECT item_code, warehouse, AVG(COALESCE(qty, 0)::DOUBLE) AS weekly_use, STDDEV_POP(COALESCE(qty, 0)::DOUBLE) AS spread
  FROM k CROSS JOIN w LEFT JOIN u USING (item_code, warehouse, week) GROUP BY ALL),
o AS (SELECT DISTINCT name, i.item_code AS item_code, GREATEST(schedule_date - d, 0) AS days FROM v WHERE doctype = 'Purchase Order' AND schedule_date IS NOT NULL AND i.item_code <> ''),
l AS (SELECT item_code, AVG(days) AS days FROM o GROUP BY item_code),
b AS (SELECT name AS item_code, b.warehouse AS warehouse, SUM(COALESCE(b.actual_qty, 0)) AS on_hand FROM (SELECT name, UNNEST(bins) AS b FROM item_master) GROUP BY ALL),
r AS (SELECT s.*, COALESCE(l.days, (SELECT AVG(days) FROM o), 0) AS lead_days, COALESCE(on_hand, 0) AS on_hand
  FROM s LEFT JOIN l USING (item_code) LEFT JOIN b USING (item_code, warehouse))
SELECT item_code, warehouse, weekly_use, spread, lead_days, weekly_use * lead_days / 7 + 1.65 * spread * SQRT(lead_days / 7) AS reorder_level, on_hand FROM r"""
MATERIALS_TO_REORDER_SQL = f"SELECT * FROM ({MATERIAL_REORDER_LEVELS_SQL}) WHERE on_hand < reorder_level"
