"""Site labour: headcount, attendance, leave, payroll and overtime.

The attendance feed is re-delivered: identical rows repeat under one
``name``. Every attendance figure filters first (docstatus, day) and then
keeps one row per ``name``, so the de-duplicating shuffle only moves the
rows a figure needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.combine import one_row
from siteledger.functions.exprs import (
    add_months,
    count_if,
    lit_date,
    month_start,
    pct,
    sum0,
)
from siteledger.functions.ranking import ranked
from siteledger.plans.construction import status_mix
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)


def once(attendance: DataFrame) -> DataFrame:
    """One row per attendance ``name``: re-delivered copies are identical."""
    return attendance.dropDuplicates(["name"])


def submitted_on(attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """Submitted attendance rows of day ``as_of``, each record once."""
    return once(
        attendance.filter((F.col("docstatus") == 1) & (F.col("attendance_date") == lit_date(as_of)))
    )


def active(employees: DataFrame) -> DataFrame:
    return employees.filter(F.col("status") == "Active")


def active_employees(employees: DataFrame, k: int | None = 200) -> DataFrame:
    """Active employees by name."""
    e = active(employees).select("name", "employee_name", "department", "designation")
    if k is None:
        return e
    return e.orderBy("name").limit(int(k))


def attendance_today(attendance: DataFrame, as_of=AS_OF, k: int | None = 100) -> DataFrame:
    """The day's submitted attendance by employee name (no name first)."""
    a = submitted_on(attendance, as_of).select(
        "name", "employee", "employee_name", "status", "in_time", "out_time", "working_hours"
    )
    return ranked(a, [F.col("employee_name").asc_nulls_first(), F.col("name").asc()], k)


def attendance_month_mix(attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """This month's submitted attendance per status with its share."""
    a = once(
        attendance.filter(
            (F.col("docstatus") == 1) & (F.col("attendance_date") >= lit_date(month_start(as_of)))
        ).select("name", "status")
    )
    return status_mix(a, count_name="count")


def attendance_today_by_status(attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """The day's submitted attendance per status."""
    return (
        submitted_on(attendance.select("name", "status", "docstatus", "attendance_date"), as_of)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def headcount(employees: DataFrame) -> DataFrame:
    """One row: number of active employees."""
    return employees.agg(count_if(F.col("status") == "Active").alias("headcount"))


def attendance_share_of_headcount(attendance: DataFrame, employees: DataFrame, as_of=AS_OF) -> DataFrame:
    """The day's attendance per status as a share of active headcount (need not total 100)."""
    counts = attendance_today_by_status(attendance, as_of).withColumn("__status_row", F.lit(True))
    head = headcount(employees).withColumn("__status_row", F.lit(False))
    # One small relation: the day's status counts plus the headcount row.
    both = counts.unionByName(head, allowMissingColumns=True)
    both = both.withColumn("headcount", F.max("headcount").over(Window.partitionBy()))
    return both.filter("__status_row").select(
        "status", "cnt", pct(F.col("cnt"), F.col("headcount")).alias("pct")
    )


def headcount_by_department(employees: DataFrame, k: int | None = 10) -> DataFrame:
    """Active headcount per department, largest first; NULL shown as 'No Dept'."""
    d = (
        active(employees)
        .groupBy(F.coalesce(F.col("department"), F.lit("No Dept")).alias("department"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return ranked(d, [F.col("count").desc(), F.col("department").asc()], k)


def monthly_trend(attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """Present, absent, on-leave and half-day rows per 'yyyy-MM' since T minus six months."""
    a = once(
        attendance.filter(
            (F.col("docstatus") == 1)
            & (F.col("attendance_date") >= lit_date(add_months(as_of, -6)))
        ).select("name", "attendance_date", "status")
    )
    s = F.col("status")
    return a.groupBy(F.date_format("attendance_date", "yyyy-MM").alias("month")).agg(
        count_if(s == "Present").alias("present"),
        count_if(s == "Absent").alias("absent"),
        count_if(s == "On Leave").alias("on_leave"),
        count_if(s == "Half Day").alias("half_day"),
    )


def overtime_today(attendance: DataFrame, as_of=AS_OF, k: int | None = 10) -> DataFrame:
    """The day's longest submitted working hours above eight."""
    a = submitted_on(attendance.filter(F.col("working_hours") > 8), as_of).select(
        "name", "employee_name", "working_hours"
    )
    return ranked(a, [F.col("working_hours").desc(), F.col("name").asc()], k)


def open_leave_applications(leaves: DataFrame, k: int | None = 15) -> DataFrame:
    """Draft leave applications still Open, earliest start first."""
    lv = leaves.filter((F.col("docstatus") == 0) & (F.col("status") == "Open")).select(
        "name", "employee", "from_date", "to_date", "total_leave_days"
    )
    return ranked(lv, [F.col("from_date").asc_nulls_first(), F.col("name").asc()], k)


def draft_salary_slips(slips: DataFrame, k: int | None = 10) -> DataFrame:
    """Most recently changed draft salary slips."""
    s = slips.filter(F.col("docstatus") == 0).select(
        "name", "employee", "gross_pay", "net_pay", "modified"
    )
    return ranked(s, [F.col("modified").desc_nulls_last(), F.col("name").asc()], k)


def draft_payroll_totals(slips: DataFrame) -> DataFrame:
    """Gross and net pay of all draft salary slips, and their count."""
    return slips.filter(F.col("docstatus") == 0).agg(
        sum0("gross_pay").alias("gross"),
        sum0("net_pay").alias("net"),
        F.count(F.lit(1)).alias("slips"),
    )


def labour_kpis(
    employees: DataFrame,
    attendance: DataFrame,
    leaves: DataFrame,
    slips: DataFrame,
    as_of=AS_OF,
) -> DataFrame:
    """The labour headline row for day ``as_of``; no list caps."""
    today = submitted_on(
        attendance.select("name", "status", "working_hours", "docstatus", "attendance_date"), as_of
    )
    s = F.col("status")
    day = today.agg(
        count_if(s == "Present").alias("present"),
        count_if(s == "Absent").alias("absent"),
        count_if(s == "On Leave").alias("on_leave"),
        count_if(F.col("working_hours") > 8).alias("overtime"),
    )
    lv = leaves.agg(
        count_if((F.col("docstatus") == 0) & (F.col("status") == "Open")).alias("pending_leaves")
    )
    sl = slips.agg(count_if(F.col("docstatus") == 0).alias("draft_slips"))
    return (
        one_row(headcount(employees), day, lv, sl)
        .select(
            "headcount",
            "present",
            "absent",
            "on_leave",
            pct(F.col("present"), F.col("headcount")).alias("attendance_rate"),
            "overtime",
            "pending_leaves",
            "draft_slips",
        )
    )


def labour(
    employees: DataFrame,
    attendance: DataFrame,
    leaves: DataFrame,
    slips: DataFrame,
    as_of=AS_OF,
) -> dict[str, DataFrame]:
    """The whole labour dashboard as lazy DataFrames."""
    return {
        "kpis": labour_kpis(employees, attendance, leaves, slips, as_of),
        "all_emp": active_employees(employees),
        "att_today": attendance_today(attendance, as_of),
        "att_month": attendance_month_mix(attendance, as_of),
        "leaves": open_leave_applications(leaves),
        "slips": draft_salary_slips(slips),
        "dept": headcount_by_department(employees),
        "monthly_trend": monthly_trend(attendance, as_of),
        "overtime": overtime_today(attendance, as_of),
        "slip_totals": draft_payroll_totals(slips),
        "attendance_mix": attendance_share_of_headcount(attendance, employees, as_of),
    }


def working_hours_quantiles(attendance: DataFrame, employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of daily working hours per department.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation happens before the shuffle and a department holding most
    rows does not funnel its raw rows into one task. Each estimate is an
    observed value within ``1/accuracy`` of the exact rank.
    """
    a = once(
        attendance.filter((F.col("docstatus") == 1) & F.col("working_hours").isNotNull()).select(
            "name", "employee", "working_hours"
        )
    )
    e = employees.select(F.col("name").alias("employee"), "department")
    j = a.join(e, "employee", "left")
    dept = F.coalesce(F.col("department"), F.lit("No Dept"))
    return j.groupBy(dept.alias("department")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("working_hours", 0.5, accuracy).alias("p50"),
        F.percentile_approx("working_hours", 0.9, accuracy).alias("p90"),
    )


def late_attendance(attendance: DataFrame, days: int = 7) -> DataFrame:
    """Per attendance day: submitted records, and those created ``days`` or more days later.

    Shows how much of each day's attendance arrived late, which is what a
    daily count over the feed must absorb.
    """
    a = once(
        attendance.filter(F.col("docstatus") == 1).select("name", "attendance_date", "creation")
    )
    late = F.to_date("creation") >= F.date_add("attendance_date", days)
    return a.groupBy("attendance_date").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(late).alias("late_rows"),
    )


# ---- jobs over a folder of tables -------------------------------------------------


def run_active_employees(spark: SparkSession, root: str, k: int | None = 200) -> DataFrame:
    return active_employees(Tables(spark, root).employee, k)


def run_attendance_today(spark: SparkSession, root: str, as_of=AS_OF, k: int | None = 100) -> DataFrame:
    return attendance_today(Tables(spark, root).attendance, as_of, k)


def run_attendance_month_mix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return attendance_month_mix(Tables(spark, root).attendance, as_of)


def run_attendance_today_by_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return attendance_today_by_status(Tables(spark, root).attendance, as_of)


def run_attendance_share_of_headcount(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return attendance_share_of_headcount(t.attendance, t.employee, as_of)


def run_headcount_by_department(spark: SparkSession, root: str, k: int | None = 10) -> DataFrame:
    return headcount_by_department(Tables(spark, root).employee, k)


def run_monthly_attendance_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return monthly_trend(Tables(spark, root).attendance, as_of)


def run_overtime_today(spark: SparkSession, root: str, as_of=AS_OF, k: int | None = 10) -> DataFrame:
    return overtime_today(Tables(spark, root).attendance, as_of, k)


def run_attendance_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return late_attendance(Tables(spark, root).attendance)


def run_working_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return working_hours_quantiles(t.attendance, t.employee)


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

_ONCE = "(SELECT DISTINCT * FROM attendance)"

ACTIVE_EMPLOYEES_SQL = """
SELECT name, employee_name, department, designation FROM employee WHERE status = 'Active' ORDER BY name LIMIT 200
"""

ATTENDANCE_TODAY_SQL = f"""
SELECT row_number() OVER (ORDER BY employee_name ASC NULLS FIRST, name) AS position,
  name, employee, employee_name, status, in_time, out_time, working_hours
FROM {_ONCE} a WHERE docstatus = 1 AND attendance_date = DATE '2026-03-20' QUALIFY position <= 100
"""

ATTENDANCE_MONTH_MIX_SQL = f"""
SELECT status, COUNT(*) AS count, CAST(floor(COUNT(*) / (SUM(COUNT(*)) OVER ()) * 100 + 0.5) AS BIGINT) AS pct
FROM {_ONCE} a WHERE docstatus = 1 AND attendance_date >= DATE '2026-03-01' GROUP BY status
"""

ATTENDANCE_TODAY_BY_STATUS_SQL = f"""
SELECT status, COUNT(*) AS cnt FROM {_ONCE} a WHERE docstatus = 1 AND attendance_date = DATE '2026-03-20' GROUP BY status
"""

ATTENDANCE_SHARE_OF_HEADCOUNT_SQL = f"""
WITH h AS (SELECT COUNT(*) AS n FROM employee WHERE status = 'Active')
SELECT status, COUNT(*) AS cnt,
  CASE WHEN MAX(h.n) = 0 THEN 0 ELSE CAST(floor(COUNT(*) / MAX(h.n) * 100 + 0.5) AS BIGINT) END AS pct
FROM {_ONCE} a, h WHERE docstatus = 1 AND attendance_date = DATE '2026-03-20' GROUP BY status
"""

HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT row_number() OVER (ORDER BY COUNT(*) DESC, COALESCE(department, 'No Dept')) AS position,
  COALESCE(department, 'No Dept') AS department, COUNT(*) AS count
FROM employee WHERE status = 'Active' GROUP BY COALESCE(department, 'No Dept') QUALIFY position <= 10
"""

MONTHLY_ATTENDANCE_TREND_SQL = f"""
SELECT strftime(attendance_date, '%Y-%m') AS month,
  COUNT(*) FILTER (WHERE status = 'Present') AS present,
  COUNT(*) FILTER (WHERE status = 'Absent') AS absent,
  COUNT(*) FILTER (WHERE status = 'On Leave') AS on_leave,
  COUNT(*) FILTER (WHERE status = 'Half Day') AS half_day
FROM {_ONCE} a WHERE docstatus = 1 AND attendance_date >= DATE '2025-09-20' GROUP BY 1
"""

OVERTIME_TODAY_SQL = f"""
SELECT row_number() OVER (ORDER BY working_hours DESC, name) AS position, name, employee_name, working_hours
FROM {_ONCE} a WHERE docstatus = 1 AND attendance_date = DATE '2026-03-20' AND working_hours > 8
QUALIFY position <= 10
"""

ATTENDANCE_LATE_ROWS_SQL = f"""
SELECT attendance_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE CAST(creation AS DATE) >= attendance_date + 7) AS late_rows
FROM {_ONCE} a WHERE docstatus = 1 GROUP BY attendance_date
"""
