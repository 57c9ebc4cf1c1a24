from __future__ import annotations

import datetime as dt

import pytest

from siteledger.plans import schedule as sc
from tests.oracle import assert_same, duck

CASES = [
    (sc.run_schedule_projects, sc.SCHEDULE_PROJECTS_SQL),
    (sc.run_schedule_stats, sc.SCHEDULE_STATS_SQL),
    (sc.run_portfolio_summary, sc.PORTFOLIO_SUMMARY_SQL),
    (sc.run_schedule_spans, sc.SCHEDULE_SPANS_SQL),
    (sc.run_schedule_calendar, sc.SCHEDULE_CALENDAR_SQL),
    (sc.run_portfolio_schedule_stats, sc.PORTFOLIO_SCHEDULE_STATS_SQL),
    (sc.run_schedule_bars, sc.SCHEDULE_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def _depth_first(con, as_of=dt.date(2026, 3, 20)):
    """A plain recursive walk over the fetched tables, one project at a time."""
    projects = con.execute("SELECT name, project_name, status, percent_complete FROM project").fetchall()
    tasks = con.execute("SELECT name, project, parent_task, lft, subject, status, exp_end_date FROM task").fetchall()
    cards = con.execute("SELECT name, task, status, scheduled_date, creation FROM job_card").fetchall()
    by_parent: dict[tuple, list] = {}
    for t in tasks:
        if t[1] is None:
            continue
        parent = t[2] if t[2] else None
        by_parent.setdefault((t[1], parent), []).append(t)
    cards_of: dict[str, list] = {}
    for c in cards:
        cards_of.setdefault(c[1], []).append(c)
    out = {}
    for p in projects:
        rows = [("P::" + p[0], None, 0)]

        def visit(task, depth, project):
            rows.append(("T::" + task[0], depth, None))
            for c in sorted(cards_of.get(task[0], []), key=lambda c: (c[3] is not None, c[3] or dt.date.min, c[4], c[0])):
                rows.append(("J::" + c[0], depth + 1, None))
            kids = by_parent.get((project, task[0]), [])
            for k in sorted(kids, key=lambda k: (k[3] is None, k[3] or 0, k[0])):
                visit(k, depth + 1, project)

        for r in sorted(by_parent.get((p[0], None), []), key=lambda k: (k[3] is None, k[3] or 0, k[0])):
            visit(r, 1, p[0])
        for i, r in enumerate(rows, start=1):
            out[r[0]] = (p[0], i, r[1] if r[1] is not None else 0)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_project_schedule_is_depth_first(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = _depth_first(duck(root))
    got = {r.row_key: (r.project, r.position, r.depth) for r in sc.run_project_schedule(spark, root).collect()}
    assert got == want


def test_group_tasks_count_only_without_others(spark):
    """Made-up projects: A has a group and a task, B only a group."""
    projects = spark.createDataFrame([("A",), ("B",)], "name string")
    tasks = spark.createDataFrame(
        [("a", "A", True, "Open"), ("a1", "A", False, "Working"), ("b", "B", True, "Open")],
        "name string, project string, is_group boolean, status string",
    ).selectExpr("*", "CAST(NULL AS DATE) AS exp_end_date")
    cards = spark.createDataFrame([("b",), ("a1",), ("x",)], "task string")
    assert tuple(sc.portfolio_stats(projects, tasks, cards).first()) == (1, 0, 1, 0, 0, 2)
    assert tuple(sc.portfolio_stats(projects, tasks, cards, only="B").first()) == (1, 0, 0, 1, 0, 1)
    assert tuple(sc.portfolio_stats(projects, tasks, cards, only="C").first()) == (0, 0, 0, 0, 0, 0)


def test_deep_trees_with_broken_links(spark):
    """A made-up chain of 1,200 tasks in steps that don't grow with its depth, beside a cycle, an unknown parent and a parent of another project."""
    from siteledger.sources.schemas import schema

    def table(name, rows):
        fields = schema(name)
        return spark.createDataFrame([tuple(r.get(f) for f in fields.names) for r in rows], fields)

    links = [("t0", ""), *((f"t{i}", f"t{i - 1}") for i in range(1, 1200)), ("x", "y"), ("y", "x"), ("z", "x"), ("lost", "nobody"), ("lost2", "lost")]
    tasks = table("task", [{"name": n, "project": "P", "parent_task": up or None, "is_group": True} for n, up in links] + [{"name": "q", "project": "Q", "parent_task": "t0"}])
    projects, cards = table("project", [{"name": "P"}, {"name": "Q"}]), table("job_card", [{"name": "c", "task": "t600"}, {"name": "d", "task": "z"}])
    rows = {r.row_key: r for r in sc.schedule_rows(projects, tasks, cards).collect()}
    want = ["P::P", *(f"T::t{i}" for i in range(601)), "J::c", *(f"T::t{i}" for i in range(601, 1200))]
    assert [k for k, r in sorted(rows.items(), key=lambda x: x[1].position) if r.project == "P"] == want
    assert [rows[k].position for k in want] == list(range(1, 1203)) and rows["J::c"].depth == 602 and rows["T::t1199"].depth == 1200
    assert rows["P::P"].has_children and rows["T::t5"].has_children and not rows["T::t1199"].has_children and not rows["P::Q"].has_children
    assert {r.name for r in sc.shown_tasks(tasks).collect()} == {"q", *(f"t{i}" for i in range(1200))}
