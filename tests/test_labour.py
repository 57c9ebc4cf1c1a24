from __future__ import annotations

import math

import pytest

from siteledger.plans import labour as lb
from tests.oracle import assert_same, duck

CASES = [
    (lb.run_active_employees, lb.ACTIVE_EMPLOYEES_SQL),
    (lb.run_attendance_today, lb.ATTENDANCE_TODAY_SQL),
    (lb.run_attendance_month_mix, lb.ATTENDANCE_MONTH_MIX_SQL),
    (lb.run_attendance_today_by_status, lb.ATTENDANCE_TODAY_BY_STATUS_SQL),
    (lb.run_attendance_share_of_headcount, lb.ATTENDANCE_SHARE_OF_HEADCOUNT_SQL),
    (lb.run_headcount_by_department, lb.HEADCOUNT_BY_DEPARTMENT_SQL),
    (lb.run_monthly_attendance_trend, lb.MONTHLY_ATTENDANCE_TREND_SQL),
    (lb.run_overtime_today, lb.OVERTIME_TODAY_SQL),
    (lb.run_attendance_late_rows, lb.ATTENDANCE_LATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_working_hours_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    exact = con.execute(
        """
        SELECT COALESCE(e.department, 'No Dept') AS department, a.working_hours
        FROM (SELECT DISTINCT * FROM attendance) a LEFT JOIN employee e ON e.name = a.employee
        WHERE a.docstatus = 1 AND a.working_hours IS NOT NULL
        """
    ).fetchall()
    groups: dict[str, list[float]] = {}
    for d, h in exact:
        groups.setdefault(d, []).append(h)
    got = {r.department: r for r in lb.run_working_hours_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for d, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[d].rows == n
        for q, est in ((0.5, got[d].p50), (0.9, got[d].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{est} is not an observed value"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
