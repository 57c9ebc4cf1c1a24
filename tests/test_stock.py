from __future__ import annotations

import pytest

from siteledger.operators import billing, stock
from siteledger.plans import earned_value
from siteledger.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = [
    (stock.run_stock_issue_reversal, stock.STOCK_ISSUE_REVERSAL_SQL),
    (stock.run_material_plan, stock.MATERIAL_PLAN_SQL),
    (billing.run_job_card_manual_posting, billing.JOB_CARD_MANUAL_POSTING_SQL),
    (earned_value.run_project_earned_value, earned_value.PROJECT_EARNED_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_reversal_leaves_nothing_to_reverse(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    first = stock.reverse_stock_issues(t.job_card, t.voucher, t.item_master)
    assert first["returned"].count() > 0
    again = stock.reverse_stock_issues(first["cards"], first["vouchers"], t.item_master)
    assert again["returned"].count() == 0


def test_every_shortage_is_requested(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    out = stock.plan_materials(t.job_card, t.item_master, t.voucher)
    assert out["request_lines"].count() == out["plan"].filter("shortage > 0").count() > 0
