from __future__ import annotations

import datetime as dt
import decimal

import pytest

from siteledger.operators import edits as ed
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(ed.run_task_edit_apply(spark, root), duck(root), ed.TASK_EDIT_APPLY_SQL)


EDIT_SCHEMA = "edit_id bigint, task string, field string, value string, edited_by string, edited_at timestamp_ntz, received_at timestamp_ntz"
TASK_SCHEMA = "name string, status string, subject string, boq_amount decimal(18,4)"


def test_latest_edit_wins_whatever_the_arrival_order(spark):
    t0 = dt.datetime(2026, 1, 1, 9)
    h = dt.timedelta(hours=1)
    edits = [
        (1, "T1", "status", "Working", "u", t0, t0 + 5 * h),
        (2, "T1", "status", "Completed", "u", t0 + h, t0),  # newer, arrived first
        (3, "T1", "boq_amount", "1,200.50", "u", t0, t0),
        (4, "T1", "Status", "Open", "u", t0 + 9 * h, t0),  # wrongly cased field
        (5, "T2", "subject", "", "u", t0, t0),  # '' means NULL
        (6, "T2", "status", "Bogus", "u", t0, t0),
        (7, "T9", "status", "Open", "u", t0, t0),  # unknown task
        (8, "T3", "boq_amount", "12abc", "u", t0, t0),
        (8, "T3", "boq_amount", "12abc", "u", t0, t0),  # re-delivered copy
        (9, "T3", "subject", "Same", "u", t0, t0),
    ]
    tasks = [
        ("T1", "Open", "A", decimal.Decimal("1")),
        ("T2", "Open", "B", None),
        ("T3", "Open", "Same", decimal.Decimal("0")),
    ]
    out = ed.apply_task_edits(spark.createDataFrame(edits, EDIT_SCHEMA), spark.createDataFrame(tasks, TASK_SCHEMA))
    got = {r.task: r for r in out["result"].collect()}
    assert got["T1"].status == "Completed" and got["T1"].boq_amount == decimal.Decimal("1200.5000") and got["T1"].changed
    assert got["T2"].subject is None and got["T2"].status == "Open" and got["T2"].changed
    assert got["T3"].boq_amount == 0 and not got["T3"].changed
    reasons = {r.edit_id: r.reason for r in out["rejects"].collect()}
    assert reasons == {4: "field not editable", 6: "invalid status", 7: "unknown task"}
