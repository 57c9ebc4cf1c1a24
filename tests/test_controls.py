"""Price, posting and stock controls against SQL and against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from decimal import Decimal

import pytest

from siteledger.operators import posting_audit, rates, reorder
from siteledger.sources.schemas import schema
from tests.oracle import assert_same, duck

D = dt.date
CASES = [
    (rates.run_boq_rate_outliers, rates.BOQ_RATE_OUTLIERS_SQL),
    (posting_audit.run_job_card_posting_audit, posting_audit.JOB_CARD_POSTING_AUDIT_SQL),
    (reorder.run_material_reorder_levels, reorder.MATERIAL_REORDER_LEVELS_SQL),
    (reorder.run_materials_to_reorder, reorder.MATERIALS_TO_REORDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql, allow_empty=folder == "odd")


def table(spark, name, *rows):
    """Rows of a stored table, given by their filled columns."""
    fields = schema(name)
    return spark.createDataFrame([tuple(r.get(f) for f in fields.names) for r in rows], fields)


def test_usual_rate_weighs_projects_alike(spark):
    line = lambda name, project, rate, **more: {"name": name, "parent": project, "item_code": "I", "uom": "m", "rate": Decimal(rate), "qty": Decimal(2), **more}
    rows = [line(f"a{i}", "A", 100) for i in range(50)] + [line(p, p, r) for p, r in (("B", 10), ("C", 11), ("D", 12), ("E", 13))]
    rows += [line("section", "B", 900, row_type="Section"), line("no unit", "B", 900, uom=""), line("free", "B", 0)]
    found = rates.rate_outliers(table(spark, "boq_line", *rows)).collect()
    assert {(r.line, float(r.usual_rate), r.projects, int(r.excess)) for r in found} == {(f"a{i}", 12.0, 5, 176) for i in range(50)}
    assert rates.rate_outliers(table(spark, "boq_line", *rows), min_projects=6).count() == 0


def test_every_posting_finding(spark):
    service = lambda amount: {"amount": Decimal(amount)}
    card = lambda name, docstatus=1, materials=(), services=(), **more: {"name": name, "docstatus": docstatus, "materials": list(materials), "services": list(services), **more}
    cards = table(
        spark, "job_card",
        card("bare"), card("missing", materials=[{}], services=[service(5)]), card("good", materials=[{}], services=[service(5)], stock_entry="s1", purchase_invoice="p1"),
        card("twice", materials=[{}], services=[service(9)]), card("off", services=[service(5)]), card("cancelled", 2), card("draft", 0),
    )
    entry = lambda name, card, docstatus=1: {"name": name, "doctype": "Stock Entry", "docstatus": docstatus, "remarks": f"Field Job Card: {card}"}
    entries = table(spark, "voucher", entry("s1", "good"), entry("s2", "twice"), entry("s3", "twice"), entry("s4", "missing", 2), entry("s5", "cancelled"), entry("s6", "draft"))
    bill = lambda name, card, total, supplier=None, **more: {"name": name, "job_card": card, "grand_total": Decimal(total), "supplier": supplier, "docstatus": 1, **more}
    bills = table(spark, "purchase_invoice", bill("p1", "good", 5, remarks="Field Job Card: good"), bill("p2", "twice", 4), bill("p3", "twice", 5), bill("p4", "off", 6, "S"), bill("p5", "cancelled", 1))
    assert {tuple(r) for r in posting_audit.posting_audit(cards, entries, bills).collect()} == {
        ("missing", "not issued", 0), ("missing", "not billed", 0), ("twice", "issued twice", 2), ("twice", "billed twice", 2),
        ("off", "billed differently", 1), ("cancelled", "issue left over", 1), ("cancelled", "bill left over", 1),
    }


def test_reorder_level_counts_unused_weeks(spark):
    t = D(2026, 3, 20)
    move = lambda kind, days, qty, item="I", **more: {"doctype": kind, "docstatus": 1, "posting_date": t - dt.timedelta(days), "items": [{"item_code": item, "warehouse": "W", "qty": Decimal(qty)}], **more}
    vouchers = table(
        spark, "voucher", move("Stock Entry", 0, 4), move("Stock Entry", 6, 2), move("Stock Entry", 27, 3), move("Stock Entry", 28, 99), move("Stock Entry", 1, 8, "J"),
        move("Purchase Order", 20, 1, schedule_date=t), move("Purchase Order", 20, 1, schedule_date=t - dt.timedelta(10)), move("Purchase Order", 9, 1),
    )
    items = table(spark, "item_master", {"name": "I", "bins": [{"warehouse": "W", "actual_qty": Decimal(1)}]})
    rows = {r.item_code: r for r in reorder.reorder_levels(vouchers, items, t, weeks=4).collect()}
    weekly = [6, 0, 0, 3]
    level = statistics.mean(weekly) * 15 / 7 + 1.65 * statistics.pstdev(weekly) * math.sqrt(15 / 7)
    assert rows["I"].reorder_level == pytest.approx(level) and rows["I"].on_hand == 1
    assert rows["J"].lead_days == 15 and rows["J"].on_hand == 0
