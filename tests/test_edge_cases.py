"""Hand-worked edge cases on tiny tables built in the test (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from siteledger.operators import billing, boq, jobcards, tasks
from siteledger.plans import construction, schedule
from siteledger.sources.schemas import schema

T = dt.date(2026, 3, 20)


def table(spark, name, rows):
    """A DataFrame of ``name``'s declared schema; missing fields are NULL."""
    s = schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s)


def boq_lines(spark, spec, project="P"):
    rows = []
    for i, (rt, title, qty, rate) in enumerate(spec, start=1):
        rows.append(dict(name=f"L{i}", parent=project, idx=i, row_type=rt, title=title, qty=D(qty), rate=D(rate)))
    return table(spark, "boq_line", rows)


FIRST_BOQ = [
    ("Sub-Section", "loose", "2", "50"),
    ("Section", "A", "0", "0"),
    ("Sub-Section", "a1", "10", "20"),
    ("Sub-Section", "a2", "5", "30"),
    ("Section", "B", "1", "400"),
]


def test_sections_rollup_and_both_totals(spark):
    lines = boq_lines(spark, FIRST_BOQ)
    roll = {r.title: r.amount for r in boq.rollup_sections(lines).collect()}
    assert roll == {"A": D("350.0000"), "B": D("400.0000")}
    tot = boq.boq_totals(lines).collect()[0]
    assert (tot.rolled_up, tot.lines_total) == (D("850.0000"), D("450.0000"))
    loose = {r.name: r.section_idx for r in boq.assign_sections(lines).collect()}
    assert loose["L1"] is None and loose["L3"] == 2


def test_reconciliation_tolerance(spark):
    ok = list(FIRST_BOQ)
    ok[1] = ("Section", "A", "1", "350.005")
    assert boq.reconcile_sections(boq_lines(spark, ok)).count() == 0
    bad = list(FIRST_BOQ)
    bad[1] = ("Section", "A", "1", "351")
    r = boq.reconcile_sections(boq_lines(spark, bad)).collect()
    assert [(x.title, x.own_amount, x.children_total) for x in r] == [("A", D("351.0000"), D("350.0000"))]


def test_sync_creates_then_updates(spark):
    lines = boq_lines(spark, FIRST_BOQ)
    projects = table(spark, "project", [dict(name="P", project_name="P", status="Open", docstatus=0, task_rows=[])])
    no_tasks = table(spark, "task", [])
    first = boq.sync_tasks_from_boq(lines, no_tasks, projects)
    plan = first["plan"].collect()
    assert sum(r.created for r in plan) == 5
    groups = {r.subject for r in first["tasks"].filter("is_group AND is_milestone").collect()}
    assert groups == {"A", "B"}
    counts = boq.boq_sync_counts(first["lines"], first["tasks"]).collect()[0]
    assert (counts.created, counts.updated) == (0, 5)


def test_cost_type_first_match(spark):
    items = table(
        spark,
        "item_master",
        [dict(name=n, item_group=g, disabled=False, bins=[], prices=[]) for n, g in
         [("a", "Plant Labour"), ("b", "Transplant"), ("c", "Subcontractors"), ("d", None), ("e", "Sub-contract")]],
    )
    got = {r.name: r.cost_type for r in boq.item_cost_type(items).collect()}
    assert got == {"a": "Labour", "b": "Equipment", "c": "Subcontract", "d": "Material", "e": "Material"}


def test_order_import_append_and_replace(spark):
    projects = table(spark, "project", [dict(name="P", project_name="P", status="Open", docstatus=0, sales_order="SO1", task_rows=[])])
    items = [Row(idx=i, item_code=c, item_name=None, description=None, uom="Nos", qty=D(1), rate=D(2)) for i, c in enumerate("XYY", start=1)]
    orders = table(spark, "sales_order", [dict(name="SO1", customer="C", project="P", status="To Bill", docstatus=1, grand_total=D(0), items=items)])
    catalogue = table(spark, "item_master", [])
    lines = table(spark, "boq_line", [dict(name="L1", parent="P", idx=1, row_type="Sub-Section", title="x", item_code="X")])
    app = boq.import_boq_from_orders(projects, orders, catalogue, lines, "append")
    rep = boq.import_boq_from_orders(projects, orders, catalogue, lines, "replace")
    assert app["added"].count() == 1 and rep["added"].count() == 3
    assert [r.idx for r in app["lines"].orderBy("idx").collect()] == [1, 2]
    assert rep["lines"].count() == 3


def _card(name, materials=(), services=(), **kw):
    return dict(name=name, task="T1", status="Draft", docstatus=0, materials=list(materials), services=list(services), **kw)


def _mat(idx, item, wh=None, rate=None, amount=None):
    return Row(name=f"m{idx}", idx=idx, item_code=item, item_name=None, description=None, qty=D(1), uom="Nos", warehouse=wh, rate=rate, amount=amount)


def _svc(idx, item, supplier, amount=None, uom="Nos"):
    return Row(name=f"s{idx}", idx=idx, item_code=item, item_name=None, description=None, qty=D(1), uom=uom, rate=None, amount=amount, supplier=supplier)


def test_material_rate_order(spark):
    bins = [Row(warehouse="W1", actual_qty=D(1), valuation_rate=D(7))]
    items = table(spark, "item_master", [dict(name="I", stock_uom="Nos", last_purchase_rate=D(0), valuation_rate=D(8), standard_rate=D(9), disabled=False, bins=bins, prices=[])])
    cards = table(spark, "job_card", [_card("C1", [_mat(1, "I", "W1"), _mat(2, "I", "W2"), _mat(3, "NOPE", "W1")])])
    got = {r.idx: r.rate for r in jobcards.material_rates(cards, items).collect()}
    assert got == {1: D("7.0000"), 2: D("8.0000"), 3: D("0.0000")}


def test_zero_supplier_price_falls_to_last_purchase(spark):
    def price(name, supplier, rate):
        return Row(name=name, price_list="Standard Buying", uom=None, supplier=supplier, price_list_rate=D(rate), valid_from=None, valid_upto=None)

    items = table(spark, "item_master", [
        dict(name="I", stock_uom="Nos", last_purchase_rate=D(10), disabled=False, bins=[], prices=[price("p1", "S", "0"), price("p2", None, "12")]),
        dict(name="I2", stock_uom="Nos", last_purchase_rate=D(10), disabled=False, bins=[], prices=[price("p3", None, "12")]),
    ])
    cards = table(spark, "job_card", [_card("C1", services=[_svc(1, "I", "S"), _svc(2, "I2", "S")])])
    got = {r.idx: r.rate for r in jobcards.service_rates(cards, items).collect()}
    assert got == {1: D("10.0000"), 2: D("12.0000")}


def test_two_suppliers_two_invoices_and_no_link(spark):
    cards = table(spark, "job_card", [_card("C1", services=[_svc(1, "I", "U", D(1)), _svc(2, "I", "V", D(2)), _svc(3, "I", "U", D(4))])])
    invoices = table(spark, "purchase_invoice", [])
    out = billing.submit_job_cards(cards, invoices)
    inv = {r.supplier: r for r in out["purchase_invoices"].collect()}
    assert set(inv) == {"U", "V"} and inv["U"].grand_total == D("5.0000")
    card = out["cards"].collect()[0]
    assert card.purchase_invoice is None and card.status == "Completed" and card.docstatus == 1
    submitted = out["cards"]
    posted = out["purchase_invoices"].select("name", "job_card", F.lit(1).alias("docstatus"))
    pi = table(spark, "purchase_invoice", [dict(name=r.name, job_card=r.job_card, docstatus=1) for r in posted.collect()])
    cancel = billing.cancel_job_cards(submitted, pi)["result"].collect()[0]
    assert cancel.invoices_cancelled == 2


def test_task_invoice_rate_from_amount(spark):
    projects = table(spark, "project", [dict(name="P", project_name="P", status="Open", customer="C", docstatus=0, task_rows=[])])
    rows = [
        dict(name="T1", subject="s", project="P", item_code="I", qty=D(0), rate=D(0), boq_amount=D(900), is_group=False, is_milestone=False, docstatus=0),
        dict(name="T2", subject="s", project="P", item_code="I", qty=D(4), rate=D(0), boq_amount=D(900), is_group=False, is_milestone=False, docstatus=0),
    ]
    got = {r.task: (r.qty, r.rate) for r in billing.invoice_tasks(table(spark, "task", rows), projects, table(spark, "sales_order", []))["rows"].collect()}
    assert got == {"T1": (D("1.0000"), D("900.0000")), "T2": (D("4.0000"), D("225.0000"))}


def test_group_cost_includes_children(spark):
    tk = table(spark, "task", [
        dict(name="G", subject="g", project="P", is_group=True, is_milestone=False, docstatus=0),
        dict(name="C", subject="c", project="P", parent_task="G", is_group=False, is_milestone=False, docstatus=0),
    ])
    cards = table(spark, "job_card", [
        dict(_card("J1"), task="G", total_material_cost=D(10)),
        dict(_card("J2"), task="C", status="Cancelled", docstatus=2, total_service_cost=D(5)),
    ])
    got = {r.task: r.total_cost for r in tasks.task_cost_rollup(tk, cards).collect()}
    assert got == {"G": D("15.0000"), "C": D("5.0000")}


def test_overdue_status_and_group_only_projects(spark):
    y = T - dt.timedelta(days=1)
    tk = table(spark, "task", [dict(name="T1", subject="s", project="P", status="Overdue", exp_end_date=y, is_group=False, is_milestone=False, docstatus=0)])
    assert construction.overdue_tasks(tk, T).count() == 0
    p = table(spark, "project", [dict(name="P", project_name="P", status="Open", docstatus=0, task_rows=[]), dict(name="Q", project_name="Q", status="Open", docstatus=0, task_rows=[])])
    groups = table(spark, "task", [
        dict(name="T1", subject="s", project="P", status="Overdue", exp_end_date=y, is_group=False, is_milestone=False, docstatus=0),
        dict(name="G1", subject="g", project="Q", status="Open", is_group=True, is_milestone=False, docstatus=0),
        dict(name="G2", subject="g", project="Q", status="Open", is_group=True, is_milestone=False, docstatus=0),
    ])
    st = {r.project: r for r in schedule.schedule_stats(p, groups, table(spark, "job_card", []), T).collect()}
    assert (st["P"].delayed, st["P"].pending) == (1, 0)
    assert st["Q"].total == 2


def test_span_without_dates(spark):
    p = table(spark, "project", [dict(name="P", project_name="P", status="Open", docstatus=0, task_rows=[])])
    s = schedule.schedule_spans(p, table(spark, "task", []), table(spark, "job_card", []), T).collect()[0]
    assert (s.range_start, s.range_end, s.days) == (T - dt.timedelta(days=2), T + dt.timedelta(days=33), 36)


@pytest.mark.parametrize("capped,want", [(False, 9), (True, 8)])
def test_overdue_count_capped_or_not(spark, capped, want):
    from siteledger.sources.tables import Tables

    rows = [dict(name=f"T{i}", subject="s", project="P", status="Open", exp_end_date=T - dt.timedelta(days=i + 1), is_group=False, is_milestone=False, docstatus=0) for i in range(9)]

    class Fake(Tables):
        def __init__(self):
            pass

        def __getattr__(self, name):
            if name == "task":
                return table(spark, "task", rows)
            return table(spark, name, [])

    k = construction.kpis(Fake(), T, capped=capped).collect()[0]
    assert k.overdue_tasks == want


def test_second_append_import_adds_nothing(spark, data_dir):
    from siteledger.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.01")
    first = boq.import_boq_from_orders(t.project, t.sales_order, t.item_master, t.boq_line, "append")
    assert first["added"].filter(F.col("item_code").isNotNull()).count() > 0
    again = boq.import_boq_from_orders(t.project, t.sales_order, t.item_master, first["lines"].checkpoint(), "append")
    assert again["added"].count() == 0


def test_append_import_after_new_order_items(spark, data_dir):
    from siteledger.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.01")
    stored = boq.import_boq_from_orders(t.project, t.sales_order, t.item_master, t.boq_line, "append")["lines"].checkpoint()
    # An item made up for the test comes first in every order, with an idx of its own.
    new = F.transform(F.slice("items", 1, 1), lambda i: i.withField("item_code", F.lit("NEW-ITEM")).withField("idx", F.lit(0)))
    orders = t.sales_order.withColumn("items", F.concat(new, "items"))
    out = boq.import_boq_from_orders(t.project, orders, t.item_master, stored, "append")
    assert out["added"].filter("item_code = 'NEW-ITEM'").count() > 0
    assert out["added"].filter("NOT item_code <=> 'NEW-ITEM'").count() == 0
    assert out["lines"].groupBy("name").count().filter("count > 1").count() == 0


def test_sync_outputs_written_as_snapshots(spark, scratch_dir):
    from siteledger.sources.tables import write_outputs

    lines = boq_lines(spark, FIRST_BOQ)
    projects = table(spark, "project", [dict(name="P", project_name="P", status="Open", docstatus=0, task_rows=[])])
    out = boq.sync_tasks_from_boq(lines, table(spark, "task", []), projects)
    assert out["mirror"].count() == 5
    paths = write_outputs({k: out[k] for k in ("tasks", "lines", "projects", "mirror")}, scratch_dir)
    again = write_outputs({"mirror": out["mirror"]}, scratch_dir)
    assert paths["mirror"] != again["mirror"]
    assert spark.read.parquet(paths["projects"]).collect()[0].boq_total == D("850.0000")
