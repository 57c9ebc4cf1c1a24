from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siteledger.operators import billing as bl
from siteledger.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = [
    (bl.run_material_issues, bl.MATERIAL_ISSUES_SQL),
    (bl.run_service_billing, bl.SERVICE_BILLING_SQL),
    (bl.run_job_card_submission, bl.JOB_CARD_SUBMISSION_SQL),
    (bl.run_job_card_cancellation, bl.JOB_CARD_CANCELLATION_SQL),
    (bl.run_task_sales_invoicing, bl.TASK_SALES_INVOICING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_submission_rerun_posts_nothing(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    first = bl.submit_job_cards(t.job_card, t.purchase_invoice)
    changed = first["cards"].checkpoint()
    posted = first["purchase_invoices"].checkpoint()
    assert posted.count() > 0
    cards2 = t.job_card.join(changed.select("name"), "name", "left_anti").unionByName(changed)
    inv_cols = ["name", "supplier", "project", "job_card", "grand_total", "docstatus"]
    invoices2 = t.purchase_invoice.select(*inv_cols).unionByName(posted.select(*inv_cols))
    second = bl.submit_job_cards(cards2, invoices2)
    assert second["result"].filter(F.col("outcome") == "accepted").count() == 0 or (
        second["purchase_invoices"].count() == 0 and second["stock_entries"].count() == 0
    )


def test_invoice_lines_sum_to_service_totals(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    b = bl.service_billing(t.job_card, t.purchase_invoice)
    per_card = b["invoices"].groupBy("card").agg(F.sum("grand_total").alias("g"))
    svc = t.job_card.select(
        F.col("name").alias("card"),
        F.aggregate("services", F.lit(0).cast("decimal(28,4)"), lambda a, x: (a + F.coalesce(x["amount"], F.lit(0))).cast("decimal(28,4)")).alias("s"),
    )
    bad = per_card.join(svc, "card").filter(F.col("g") != F.col("s"))
    assert per_card.count() > 0 and bad.count() == 0


def test_linked_stock_entries_follow_their_cards(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    done = bl.submit_job_cards(t.job_card, t.purchase_invoice, t.voucher)["submitted_entries"]
    assert done.filter("docstatus <> 1").count() == 0
    gone = bl.cancel_job_cards(t.job_card, t.purchase_invoice, t.voucher)["stock_entries"]
    con = duck(f"{data_dir}/sf0.01")
    want = con.execute(
        "SELECT COUNT(*) FROM voucher WHERE doctype = 'Stock Entry' AND docstatus = 1 "
        "AND name IN (SELECT stock_entry FROM job_card WHERE docstatus = 1 AND stock_entry <> '')"
    ).fetchall()[0][0]
    assert gone.count() == want > 0
