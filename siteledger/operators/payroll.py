"""Salary slips checked against attendance and approved leave.

Slips, leave and attendance meet on employee and day. Everything known about
such a day is aggregated into one row first, so repeated attendance rows and
overlapping leave change nothing, and no employee's days share a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.sources.tables import Tables

# What an attendance status is worth of a paid day; any other is worth nothing.
FULL_DAY = ["Present", "Work From Home", "Holiday"]
HALF_DAY = "Half Day"


def _days() -> Column:
    """The days of a record; none when it ends before it begins."""
    return F.when(F.col("from_date") <= F.col("to_date"), F.sequence("from_date", "to_date"))


def payroll_attendance_audit(staff: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per slip that isn't cancelled: days paid, worked and on paid leave, their difference, and whether another slip pays one of its days."""
    slips = staff.filter((F.col("doctype") == "Salary Slip") & F.col("docstatus").isin(0, 1))
    paid_leave = (F.col("status") == "Approved") & (F.coalesce("leave_type", F.lit("")) != "Leave Without Pay")
    leave = staff.filter((F.col("doctype") == "Leave Application") & (F.col("docstatus") == 1) & paid_leave)
    worth = F.when(F.col("status").isin(FULL_DAY), 1.0).when(F.col("status") == HALF_DAY, 0.5).otherwise(0.0)

    def facts(rows: DataFrame, worked: Column, on_leave: int, paid: int) -> DataFrame:
        return rows.select("employee", "day", worked.alias("worked"), F.lit(on_leave).alias("on_leave"), F.lit(paid).alias("slips"))

    slip_days = slips.select(F.col("name").alias("slip"), "employee", F.explode(_days()).alias("day"))
    day = (
        facts(attendance.filter(F.col("docstatus") == 1).withColumn("day", F.col("attendance_date")), worth, 0, 0)
        .unionByName(facts(leave.select("employee", F.explode(_days()).alias("day")), F.lit(0.0), 1, 0))
        .unionByName(facts(slip_days, F.lit(0.0), 0, 1))
        .groupBy("employee", "day")
        .agg(F.max("worked").alias("worked"), F.max("on_leave").alias("on_leave"), F.sum("slips").alias("slips"))
    )
    # A merge join: Spark estimates the days by the size of the slips, and would broadcast a month of rows for each.
    sums = slip_days.hint("merge").join(day, ["employee", "day"]).groupBy("slip").agg(
        F.sum("worked").alias("worked"), F.sum(F.col("on_leave") * (1 - F.col("worked"))).alias("leave"), F.max(F.col("slips") > 1).alias("twice")
    )
    n = lambda c: F.coalesce(c, F.lit(0.0))
    return slips.select(F.col("name").alias("slip"), "employee", "payment_days").join(sums, "slip", "left").select(
        "slip", "employee", "payment_days", n("worked").alias("worked_days"), n("leave").alias("leave_days"),
        (n("payment_days") - n("worked") - n("leave")).alias("difference"), F.coalesce("twice", F.lit(False)).alias("paid_twice"),
    )


def run_payroll_attendance_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payroll_attendance_audit(t.staff_record, t.attendance)


# ---- SQL stating the result for DuckDB, used by the tests --------------------------

PAYROLL_ATTENDANCE_AUDIT_SQL = """WITH s AS (SELECT * FROM staff_record WHERE doctype = 'Salary Slip' AND docstatus IN (0, 1)),
d AS (SELECT name, employee, UNNEST(GENERATE_SERIES(from_date, to_date, INTERVAL 1 DAY))::DATE AS day FROM s),
w AS (SELECT employee, attendance_date AS day, MAX(CASE WHEN status IN ('Present', 'Work From Home', 'Holiday') THEN 1 WHEN status = 'Half Day' THEN 0.5 ELSE 0 END)::DOUBLE AS v
      FROM attendance WHERE docstatus = 1 GROUP BY ALL),
l AS (SELECT DISTINCT employee, UNNEST(GENERATE_SERIES(from_date, to_date, INTERVAL 1 DAY))::DATE AS day FROM staff_record
      WHERE doctype = 'Leave Application' AND docstatus = 1 AND status = 'Approved' AND leave_type IS DISTINCT FROM 'Leave Without Pay'),
g AS (SELECT d.name, SUM(COALESCE(v, 0)) AS worked, SUM(CASE WHEN l.day IS NULL THEN 0 ELSE 1 - COALESCE(v, 0) END) AS leave
      FROM d LEFT JOIN w USING (employee, day) LEFT JOIN l USING (employee, day) GROUP BY d.name)
SELECT s.name AS slip, s.employee, s.payment_days, COALESCE(worked, 0) AS worked_days, COALESCE(leave, 0) AS leave_days,
  COALESCE(s.payment_days, 0) - COALESCE(worked, 0) - COALESCE(leave, 0) AS difference,
  EXISTS (SELECT 1 FROM s o WHERE o.employee = s.employee AND o.name <> s.name AND o.from_date <= s.to_date AND s.from_date <= o.to_date) AS paid_twice
FROM s LEFT JOIN g ON g.name = s.name"""
