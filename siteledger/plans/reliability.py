"""How often assets fail, how long they stand still, and what their repairs cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, lit_date
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)


def days_covered(spans: Column) -> Column:
    """Calendar days inside at least one of ``spans`` (structs of first and last day, both included).

    Taken in order of their first day, a span adds what lies after the last day covered so far.
    """
    start = F.struct(F.lit(0).cast("bigint").alias("days"), F.lit(None).cast("date").alias("until"))

    def add(acc: Column, span: Column) -> Column:
        first = F.greatest(span["first"], F.date_add(acc["until"], 1))  # the span's own first day where nothing is covered yet
        more = F.greatest(F.datediff(span["last"], first) + 1, F.lit(0))
        return F.struct((acc["days"] + more).alias("days"), F.greatest(acc["until"], span["last"]).alias("until"))

    return F.aggregate(F.array_sort(spans), start, add, lambda acc: acc["days"])


def asset_reliability(assets: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per submitted asset over its submitted repairs up to ``as_of``; all work stays inside the asset's row."""
    t = lit_date(as_of)
    counted = F.filter(F.coalesce("repairs", F.array()), lambda r: (r["docstatus"] == 1) & (r["failure_date"] <= t))
    a = assets.filter(F.col("docstatus") == 1).select("name", "purchase_amount", counted.alias("r"))
    failures = F.size("r").cast("bigint")
    spans = F.filter(
        F.transform("r", lambda r: F.struct(r["failure_date"].alias("first"), F.least(r["completion_date"], t).alias("last"))),
        lambda s: s["first"] <= s["last"],
    )
    between = F.datediff(F.array_max("r.failure_date"), F.array_min("r.failure_date")) / (failures - 1)
    cost = F.aggregate("r", F.lit(0).cast(TOTAL), lambda total, r: (total + F.coalesce(r["repair_cost"], F.lit(0))).cast(TOTAL))
    return a.select(
        F.col("name").alias("asset"), failures.alias("failures"), days_covered(spans).alias("downtime_days"),
        F.when(failures > 1, between).alias("days_between_failures"), cost.alias("repair_cost"), "purchase_amount",
    ).select(
        "asset", "failures", "downtime_days", "days_between_failures", "repair_cost",
        F.when(F.col("purchase_amount") != 0, F.col("repair_cost").cast("double") / F.col("purchase_amount").cast("double")).alias("cost_share"),
    )


def run_asset_reliability(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return asset_reliability(Tables(spark, root).asset, as_of)


# ---- SQL stating the result for DuckDB, used by the tests: downtime is counted day by day ----

ASSET_RELIABILITY_SQL = """WITH r AS (
  SELECT name, r.failure_date, r.completion_date, r.repair_cost FROM (SELECT name, UNNEST(repairs) AS r FROM asset WHERE docstatus = 1)
  WHERE r.docstatus = 1 AND r.failure_date <= DATE '2026-03-20'),
d AS (SELECT name, UNNEST(GENERATE_SERIES(failure_date, LEAST(COALESCE(completion_date, DATE '2026-03-20'), DATE '2026-03-20'), INTERVAL 1 DAY)) AS day FROM r),
g AS (SELECT name, COUNT(*) AS n, DATE_DIFF('day', MIN(failure_date), MAX(failure_date)) AS span, SUM(COALESCE(repair_cost, 0)) AS cost FROM r GROUP BY name)
SELECT a.name AS asset, COALESCE(n, 0) AS failures, COALESCE((SELECT COUNT(DISTINCT day) FROM d WHERE d.name = a.name), 0) AS downtime_days,
  CASE WHEN n > 1 THEN span / (n - 1) END AS days_between_failures, COALESCE(cost, 0) AS repair_cost,
  CASE WHEN purchase_amount <> 0 THEN COALESCE(cost, 0)::DOUBLE / purchase_amount::DOUBLE END AS cost_share
FROM asset a LEFT JOIN g ON g.name = a.name WHERE a.docstatus = 1"""
