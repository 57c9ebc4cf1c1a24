from __future__ import annotations

import pytest

from siteledger.plans import construction as c
from siteledger.plans import overview
from tests.oracle import assert_same, duck

CASES = [
    (c.run_open_projects, c.OPEN_PROJECTS_SQL),
    (c.run_active_tasks, c.ACTIVE_TASKS_SQL),
    (c.run_overdue_tasks, c.OVERDUE_TASKS_SQL),
    (c.run_month_job_cards, c.MONTH_JOB_CARDS_SQL),
    (c.run_draft_purchase_invoices, c.DRAFT_PURCHASE_INVOICES_SQL),
    (c.run_task_count_by_project_status, c.TASK_COUNT_BY_PROJECT_STATUS_SQL),
    (c.run_weekly_completions, c.WEEKLY_COMPLETIONS_SQL),
    (c.run_project_progress, c.PROJECT_PROGRESS_SQL),
    (c.run_task_status_mix, c.TASK_STATUS_MIX_SQL),
    (c.run_construction_kpis, c.CONSTRUCTION_KPIS_SQL),
    (overview.run_month_cards_by_name, overview.MONTH_CARDS_BY_NAME_SQL),
    (overview.run_draft_request_count, overview.DRAFT_REQUEST_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_uncapped_list_numbers_every_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = c.run_active_tasks(spark, root, k=None)
    rows = got.collect()
    assert [r.position for r in sorted(rows, key=lambda r: r.position)] == list(range(1, len(rows) + 1))
    capped = {r.position: r.name for r in c.run_active_tasks(spark, root, k=30).collect()}
    full = {r.position: r.name for r in rows if r.position <= 30}
    assert capped == full


def test_yearweek_iso(spark):
    from pyspark.sql import functions as F

    from siteledger.functions.exprs import year_week

    r = spark.range(1).select(
        year_week(F.lit("2021-01-03").cast("date")).alias("a"),
        year_week(F.lit("2024-12-30").cast("date")).alias("b"),
    )
    assert r.collect()[0].asDict() == {"a": 202053, "b": 202501}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_month_card_summary_and_supplier_spend(spark, data_dir, folder):
    from siteledger.plans import overview, procurement

    root = f"{data_dir}/{folder}"
    con = duck(root)
    assert_same(overview.run_month_job_card_summary(spark, root), con, overview.MONTH_JOB_CARD_SUMMARY_SQL)
    assert_same(procurement.run_supplier_spend_month(spark, root), con, procurement.SUPPLIER_SPEND_MONTH_SQL)
