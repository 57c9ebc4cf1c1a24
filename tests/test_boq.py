from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from siteledger.operators import boq
from tests.oracle import assert_same, duck

CASES = [
    (boq.run_boq_section_assignment, boq.BOQ_SECTION_ASSIGNMENT_SQL),
    (boq.run_boq_reconciliation, boq.BOQ_RECONCILIATION_SQL),
    (boq.run_boq_section_rollup, boq.BOQ_SECTION_ROLLUP_SQL),
    (boq.run_boq_totals, boq.BOQ_TOTALS_SQL),
    (boq.run_project_sales_order, boq.PROJECT_SALES_ORDER_SQL),
    (boq.run_item_cost_type, boq.ITEM_COST_TYPE_SQL),
    (boq.run_boq_item_enrichment, boq.BOQ_ITEM_ENRICHMENT_SQL),
    (boq.run_boq_order_import, boq.BOQ_ORDER_IMPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


LINE_SCHEMA = (
    "name string, parent string, idx int, row_type string, title string, item_type string, "
    "item_code string, uom string, qty decimal(18,4), rate decimal(18,4), amount decimal(18,4), "
    "description string, task string, remarks string, creation timestamp_ntz, modified timestamp_ntz"
)


def _lines(spark, rows):
    full = [(n, p, i, rt, t, None, None, None, q, r, None, None, None, None, None, None) for n, p, i, rt, t, q, r in rows]
    return spark.createDataFrame(full, LINE_SCHEMA)


def test_sections_span_blocks_and_ignore_order(spark):
    D = decimal.Decimal
    rows = [
        ("l1", "P", 1, "Sub-Section", "loose", D(1), D(2)),
        ("s1", "P", 3, "Section", "A", D(0), D(0)),
        ("c1", "P", 9000, None, "far child", D(2), D(5)),
        ("s2", "P", 20000, "section", "lower-case is not a Section", D(1), D(1)),
        ("s3", "P", 30000, "Section", "B", D(1), D(7)),
        ("c2", "P", 30001, "", "child of B", None, D(3)),
        ("q1", "Q", 5, "Section", "other project", D(1), D(1)),
    ]
    df = _lines(spark, rows).repartition(3)
    got = {r.name: (r.is_section, r.section_idx, r.amount) for r in boq.assign_sections(df, block=16).collect()}
    assert got["l1"] == (False, None, D("2.0000"))
    assert got["c1"] == (False, 3, D("10.0000"))
    assert got["s2"] == (False, 3, D("1.0000"))
    assert got["c2"] == (False, 30000, D("0.0000"))
    assert got["q1"] == (True, 5, D("1.0000"))
    tot = {r.project: (r.rolled_up, r.lines_total) for r in boq.boq_totals(df).collect()}
    # Section A rolls up c1 and s2 (11); B rolls up c2 (0), not its own 7; loose line 2.
    assert tot["P"] == (D("13.0000"), D("13.0000"))
    # A childless priced Section is the only difference between the totals.
    assert tot["Q"] == (D("1.0000"), D("0.0000"))


def _reconciling(spark, root):
    """The stored BOQ with Sections unpriced, so every project reconciles.

    Unpriced Sections never disagree with their lines, so no project is rejected.
    """
    from siteledger.sources.tables import Tables

    t = Tables(spark, root)
    sec = F.col("row_type") == "Section"
    lines = t.boq_estimate.withColumn("rate", F.when(sec, F.lit(0).cast("decimal(18,4)")).otherwise(F.col("rate")))
    return t, lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_counts_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(boq.run_boq_sync_counts(spark, root), duck(root), boq.BOQ_SYNC_COUNTS_SQL)
    t, lines = _reconciling(spark, root)
    got = {r.project: (r.created, r.updated) for r in boq.boq_sync_counts(lines, t.task).collect()}
    con = duck(root)
    want = dict(
        (p, (c, u))
        for p, c, u in con.execute(
            "SELECT b.parent, COUNT(*) FILTER (WHERE t.name IS NULL), COUNT(*) FILTER (WHERE t.name IS NOT NULL) "
            "FROM boq_estimate b LEFT JOIN (SELECT DISTINCT name FROM task) t ON t.name = b.task GROUP BY b.parent"
        ).fetchall()
    )
    assert got == want and got


def test_sync_plan_links_children_to_section_tasks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t, lines = _reconciling(spark, root)
    plan, rejects = boq.sync_plan(lines, t.task)
    assert rejects.count() == 0
    rows = plan.collect()
    assert len(rows) == t.boq_estimate.count()
    by_line = {r.line: r for r in rows}
    sections = {(r.project, r.idx): r for r in rows if r.is_group}
    for r in rows:
        if r.is_group:
            assert r.parent_task is None and r.boq_section == r.subject
        elif r.parent_task is not None:
            sec = [s for s in sections.values() if s.task == r.parent_task and s.project == r.project]
            assert sec and sec[0].subject == r.boq_section
    assert len(by_line) == len(rows)


def test_order_import_replace_keeps_repeats_and_clears_lines(spark, data_dir):
    from siteledger.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.01")
    app = boq.import_boq_from_orders(t.project, t.sales_order, t.item_master, t.boq_line, "append")
    rep = boq.import_boq_from_orders(t.project, t.sales_order, t.item_master, t.boq_line, "replace")
    n_app, n_rep = app["added"].count(), rep["added"].count()
    assert n_rep >= n_app > 0
    touched = [r.project for r in rep["added"].select("project").distinct().collect()]
    new = rep["lines"].filter(F.col("parent").isin(touched))
    assert new.count() == n_rep
    assert new.filter(F.col("row_type") != "Sub-Section").count() == 0
    # Append numbers new lines after each project's highest stored idx.
    top = {r.parent: r.m for r in t.boq_line.groupBy("parent").agg(F.max("idx").alias("m")).collect()}
    for r in app["lines"].join(app["added"].select(F.col("project").alias("parent")).distinct(), "parent").groupBy("parent").agg(F.max("idx").alias("m")).collect():
        assert r.m > top.get(r.parent, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_task_sync_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(boq.run_boq_task_sync(spark, root), duck(root), boq.BOQ_TASK_SYNC_SQL)
    assert_same(boq.run_boq_task_sync_tasks(spark, root), duck(root), boq.BOQ_TASK_SYNC_TASKS_SQL)
