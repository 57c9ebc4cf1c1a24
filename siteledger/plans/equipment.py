"""Equipment tracker: assets, maintenance, repairs and their value.

Inputs are three DataFrames:

* assets ``(name, asset_name, asset_category, status, docstatus, purchase_amount)``
* maintenance tasks ``(parent, maintenance_type, next_due_date)``
* repairs ``(name, asset_name, failure_date, repair_status, repair_cost, docstatus)``
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.combine import one_row
from siteledger.functions.exprs import count_if, lit_date, sum0
from siteledger.functions.ranking import ranked
from siteledger.plans.construction import status_mix

AS_OF = dt.date(2001, 7, 20)
# Asset statuses that count as operational.
OPERATIONAL = ["In Location", "Submit"]


def submitted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("docstatus") == 1)


def submitted_assets(assets: DataFrame, k: int | None = 50) -> DataFrame:
    """Submitted assets by asset name."""
    a = submitted(assets).select("name", "asset_name", "asset_category", "status", "purchase_amount")
    return ranked(a, [F.col("asset_name").asc_nulls_first(), F.col("name").asc()], k)


def maintenance_due(tasks: DataFrame, as_of=AS_OF, k: int | None = 20) -> DataFrame:
    """Maintenance due within 30 days of T, past ones included, earliest first."""
    t = lit_date(as_of)
    m = tasks.filter(F.col("next_due_date") <= F.date_add(t, 30)).select(
        "parent", "maintenance_type", "next_due_date", (F.col("next_due_date") < t).alias("overdue")
    )
    return ranked(m, [F.col("next_due_date").asc(), F.col("parent").asc()], k)


def recent_repairs(repairs: DataFrame, k: int | None = 10) -> DataFrame:
    """Submitted repairs, latest failure first."""
    r = submitted(repairs).select("name", "asset_name", "failure_date", "repair_status", "repair_cost")
    return ranked(r, [F.col("failure_date").desc_nulls_last(), F.col("name").asc()], k)


def asset_value_by_category(assets: DataFrame, k: int | None = 10) -> DataFrame:
    """Count and value of submitted assets per non-NULL category, most valuable first."""
    g = (
        submitted(assets)
        .filter(F.col("asset_category").isNotNull())
        .groupBy("asset_category")
        .agg(F.count(F.lit(1)).alias("cnt"), sum0("purchase_amount").alias("total_value"))
    )
    return ranked(g, [F.col("total_value").desc(), F.col("asset_category").asc()], k)


def repair_cost_ytd(repairs: DataFrame, as_of=AS_OF) -> DataFrame:
    """Submitted repair cost failing in T's whole calendar year (a date range, so it prunes)."""
    y = as_of.year
    return submitted(repairs).filter(
        F.col("failure_date").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31)))
    ).agg(sum0("repair_cost").alias("cost"))


def asset_status_mix(assets: DataFrame) -> DataFrame:
    """Share of each status among submitted assets."""
    return status_mix(submitted(assets).select("status"))


def assets_by_status(assets: DataFrame) -> DataFrame:
    """Submitted assets per status."""
    return submitted(assets).groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))


def equipment_kpis(assets: DataFrame, tasks: DataFrame, repairs: DataFrame, as_of=AS_OF) -> DataFrame:
    """The equipment headline row, one aggregate per input."""
    t = lit_date(as_of)
    y = as_of.year
    s = F.col("status")
    a = submitted(assets).agg(
        F.count(F.lit(1)).alias("assets"),
        count_if(s.isin(OPERATIONAL)).alias("operational"),
        count_if(s == "Under Maintenance").alias("under_maintenance"),
        count_if(s == "Out of Order").alias("out_of_order"),
        sum0("purchase_amount").alias("total_value"),
    )
    m = tasks.agg(
        count_if(F.col("next_due_date") <= F.date_add(t, 30)).alias("maintenance_due"),
        count_if(F.col("next_due_date") < t).alias("maintenance_overdue"),
    )
    in_year = F.col("failure_date").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31)))
    r = submitted(repairs).agg(
        F.count(F.lit(1)).alias("repairs"),
        sum0(F.when(in_year, F.col("repair_cost"))).alias("repair_cost_ytd"),
    )
    return one_row(a, m, r).select(
        "assets",
        "operational",
        "under_maintenance",
        "out_of_order",
        "maintenance_due",
        "maintenance_overdue",
        "repairs",
        "total_value",
        "repair_cost_ytd",
    )


def equipment(assets: DataFrame, tasks: DataFrame, repairs: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """The whole equipment tracker as lazy DataFrames."""
    return {
        "kpis": equipment_kpis(assets, tasks, repairs, as_of),
        "assets": submitted_assets(assets),
        "maintenance_tasks": maintenance_due(tasks, as_of),
        "repairs": recent_repairs(repairs),
        "by_category": asset_value_by_category(assets),
        "repair_cost_ytd": repair_cost_ytd(repairs, as_of),
        "asset_status_mix": asset_status_mix(assets),
    }
