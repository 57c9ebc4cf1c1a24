"""Jobs over staff, asset, edit and invoice registers, against SQL and against day-by-day or pair-by-pair counts."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from siteledger.operators import item_match, payroll, task_history
from siteledger.plans import cash_flow, reliability
from tests.oracle import assert_same, duck

CASES = [
    (cash_flow.run_cash_flow_forecast, cash_flow.CASH_FLOW_FORECAST_SQL),
    (reliability.run_asset_reliability, reliability.ASSET_RELIABILITY_SQL),
    (task_history.run_task_status_history, task_history.TASK_STATUS_HISTORY_SQL),
    (payroll.run_payroll_attendance_audit, payroll.PAYROLL_ATTENDANCE_AUDIT_SQL),
    (item_match.run_boq_item_suggestions, item_match.BOQ_ITEM_SUGGESTIONS_SQL),
]
D = dt.date


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_cash_flow_has_weeks_without_payments_and_adds_up(spark):
    kinds = "due_date date, posting_date date, outstanding_amount decimal(18,4), docstatus int"
    sales = spark.createDataFrame([(D(2026, 4, 20), D(2026, 1, 1), Decimal(7), 1), (D(2025, 1, 1), D(2025, 1, 1), Decimal(5), 1), (None, D(2026, 3, 23), Decimal(2), 1), (D(2026, 9, 1), None, Decimal(9), 0)], kinds)
    rows = cash_flow.cash_flow_forecast(sales, sales.limit(0), D(2026, 3, 20)).orderBy("week_start").collect()
    assert [(r.week_start, int(r.inflow), int(r.overdue_in), int(r.balance)) for r in rows] == [
        (D(2026, 3, 16), 5, 5, 5), (D(2026, 3, 23), 2, 0, 7), (D(2026, 3, 30), 0, 0, 7), (D(2026, 4, 6), 0, 0, 7), (D(2026, 4, 13), 0, 0, 7), (D(2026, 4, 20), 7, 0, 14),
    ]
    assert cash_flow.cash_flow_forecast(sales.limit(0), sales.limit(0)).count() == 0


def test_days_under_several_repairs_count_once(spark):
    spans = [(1, 5), (3, 4), (5, 5), (8, 9), (9, 12), (20, 20), (1, 2)]
    rows = spark.createDataFrame([([(D(2026, 1, a), D(2026, 1, b)) for a, b in spans],), ([],)], "s array<struct<first: date, last: date>>")
    days = len({d for a, b in spans for d in range(a, b + 1)})
    assert [r[0] for r in rows.select(reliability.days_covered(F.col("s"))).collect()] == [days, 0]


def test_status_history_ignores_arrival_order(spark, sf01):
    t = task_history.Tables(spark, sf01)
    edits = t.task_edit
    rows = lambda e: {tuple(r) for r in task_history.task_status_history(e, t.task).collect()}
    first = rows(edits)
    assert first and first == rows(edits.unionByName(edits.limit(50)).orderBy(F.rand(1)))
    periods = sorted(first, key=lambda r: (r[0], r[1]))
    for a, b in zip(periods, periods[1:]):
        assert (a[2] == b[1] and a[3] != b[3]) if a[0] == b[0] else a[2] is None


def test_payroll_days(spark):
    staff = [
        ("S1", "Salary Slip", "e", None, D(2026, 1, 1), D(2026, 1, 4), None, 0, 4.0), ("S2", "Salary Slip", "e", None, D(2026, 1, 4), D(2026, 1, 5), None, 1, None),
        ("S3", "Salary Slip", "e", None, D(2026, 1, 1), D(2026, 1, 9), None, 2, 9.0), ("S4", "Salary Slip", "f", None, D(2026, 1, 9), D(2026, 1, 1), None, 1, 1.0),
        ("L1", "Leave Application", "e", "Sick Leave", D(2026, 1, 2), D(2026, 1, 3), "Approved", 1, None),
        ("L2", "Leave Application", "e", None, D(2026, 1, 3), D(2026, 1, 3), "Approved", 1, None),
        ("L3", "Leave Application", "e", "Leave Without Pay", D(2026, 1, 4), D(2026, 1, 4), "Approved", 1, None),
    ]
    came = [("e", D(2026, 1, 1), "Present", 1), ("e", D(2026, 1, 1), "Absent", 1), ("e", D(2026, 1, 2), "Half Day", 1), ("e", D(2026, 1, 2), "Half Day", 1), ("e", D(2026, 1, 4), "Present", 0)]
    records = spark.createDataFrame(staff, "name string, doctype string, employee string, leave_type string, from_date date, to_date date, status string, docstatus int, payment_days double")
    attendance = spark.createDataFrame(came, "employee string, attendance_date date, status string, docstatus int")
    got = {r.slip: tuple(r)[3:] for r in payroll.payroll_attendance_audit(records, attendance).collect()}
    assert got == {"S1": (1.5, 1.5, 1.0, True), "S2": (0.0, 0.0, 0.0, True), "S4": (0.0, 0.0, 1.0, False)}


def test_days_of_few_long_slips_are_not_broadcast(spark):
    slips = spark.range(400).selectExpr(
        "concat('S', id) AS name",
        "'Salary Slip' AS doctype",
        "concat('e', id) AS employee",
        "string(null) AS leave_type",
        "date'2014-01-01' AS from_date",
        "date'2023-12-31' AS to_date",
        "string(null) AS status",
        "1 AS docstatus",
        "3652D AS payment_days",
    )
    came = spark.range(400).selectExpr("concat('e', id) AS employee", "date'2021-05-05' AS attendance_date", "'Present' AS status", "1 AS docstatus")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "64m")  # room for a row per slip, not for one per day
        rows = payroll.payroll_attendance_audit(slips, came).collect()
    finally:
        spark.conf.set(limit, before)
    assert len(rows) == 400 and {tuple(r)[3:] for r in rows} == {(1.0, 0.0, 3651.0, False)}


@pytest.mark.parametrize("least", [0.2, 0.5, 0.75, 1.0])
def test_suggestions_match_comparing_all_pairs(spark, least):
    titles = ["Wall brick red", "RED wall, brick!", "wall", "wall floor tile grey 12", "Über-Träger 5", "", None, "unknown words only", "floor floor"]
    names = [("a", "red brick wall"), ("b", "brick wall"), ("c", "wall"), ("d", "grey floor tile"), ("e", "über träger"), ("f", None), ("g", "..."), ("h", "Wall"), ("B", "wall brick")]
    lines = spark.createDataFrame([(str(i), t, None, "") for i, t in enumerate(titles)] + [("s", "wall", "Section", None), ("k", "wall", None, "a")], "name string, title string, row_type string, item_code string")
    items = spark.createDataFrame([(*n, False) for n in names] + [("A", "wall", True)], "name string, item_name string, disabled boolean")
    words = lambda t: set(re.findall(r"[^\W_]+", (t or "").lower()))
    want = {}
    for i, t in enumerate(titles):
        found = [(-len(words(t) & words(n)) / len(words(t) | words(n)), c) for c, n in names if words(t) and words(n)]
        s, code = min(found, default=(0, None))
        want[str(i)] = (code, -s) if -s >= least else (None, None)
    got = {r.line: (r.item_code, r.similarity) for r in item_match.item_suggestions(lines, items, least).collect()}
    assert got == want
