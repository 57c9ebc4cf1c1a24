from __future__ import annotations

import pytest

from siteledger.operators import tasks as tk
from tests.oracle import assert_same, duck

CASES = [
    (tk.run_task_closure, tk.TASK_CLOSURE_SQL),
    (tk.run_task_job_cards, tk.TASK_JOB_CARDS_SQL),
    (tk.run_task_cost_rollup, tk.TASK_COST_ROLLUP_SQL),
    (tk.run_boq_vs_actual_cost, tk.BOQ_VS_ACTUAL_COST_SQL),
    (tk.run_card_eligible_tasks, tk.CARD_ELIGIBLE_TASKS_SQL),
    (tk.run_task_tree_integrity, tk.TASK_TREE_INTEGRITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


TASK_SCHEMA = "name string, parent_task string, is_group boolean, project string, lft bigint, rgt bigint"


def test_closure_on_deep_chain_and_cycle(spark):
    # A chain of 12 group tasks, a non-group leaf, a two-task cycle with a tail into it.
    rows = [(f"g{i}", f"g{i-1}" if i else None, True, "P", None, None) for i in range(12)]
    rows += [("leaf", "g11", False, "P", None, None)]
    rows += [("c1", "c2", True, "P", None, None), ("c2", "c1", True, "P", None, None)]
    rows += [("tail", "c1", False, "P", None, None), ("orphan", "missing", False, "P", None, None)]
    t = spark.createDataFrame(rows, TASK_SCHEMA)
    got = {(r.ancestor, r.task): r.depth for r in tk.task_closure(t).collect()}
    assert got[("g0", "leaf")] == 12
    assert got[("g11", "leaf")] == 1
    assert ("leaf", "leaf") in got and ("orphan", "orphan") in got
    assert not any(a in ("c1", "c2") or x in ("c1", "c2") for a, x in got)
    issues = {(r.task, r.issue) for r in tk.tree_integrity(t).collect()}
    assert ("c1", "cycle") in issues and ("c2", "cycle") in issues
    assert ("tail", "cycle") not in issues
    assert ("orphan", "dangling_parent") in issues


def test_closure_matches_nested_set_on_valid_tree(spark):
    rows = [
        ("r", None, True, "P", 1, 10),
        ("a", "r", True, "P", 2, 7),
        ("a1", "a", False, "P", 3, 4),
        ("a2", "a", False, "P", 5, 6),
        ("b", "r", False, "P", 8, 9),
    ]
    t = spark.createDataFrame(rows, TASK_SCHEMA)
    got = {(r.ancestor, r.task) for r in tk.task_closure(t).collect()}
    want = {
        (x[0], y[0])
        for x in rows
        for y in rows
        if x[0] == y[0] or (x[2] and x[4] < y[4] and y[5] < x[5])
    }
    assert got == want
    assert tk.tree_integrity(t).count() == 0


def test_subtree_sums_on_a_long_chain_and_cycles(spark):
    # 1,200 levels; a cycle of three with a tail of ten into it; a wide group.
    up = {f"g{i}": f"g{i - 1}" for i in range(1, 1200)} | {"c0": "c1", "c1": "c2", "c2": "c0", "t0": "c1"}
    up |= {f"t{i}": f"t{i - 1}" for i in range(1, 10)} | {f"w{i}": "g7" for i in range(50)}
    names = ["g0", *up]
    tasks = spark.createDataFrame([(n, up.get(n), n[0] != "w", "P", None, None) for n in names], TASK_SCHEMA)
    values = spark.createDataFrame([(n, i % 7) for i, n in enumerate(names) if i % 3], "task string, v long")
    own = {n: i % 7 if i % 3 else 0 for i, n in enumerate(names)}
    want = {n: v for n, v in own.items() if n[0] != "c"}
    for n in want.copy():
        above = up.get(n)
        while above in want:
            want[above] += own[n]
            above = up.get(above)
    sums, cyclic = tk.subtree_sums(tasks, values)
    assert {r.task for r in cyclic.collect()} == {"c0", "c1", "c2"}
    assert {r.task: r.v for r in sums.collect()} == want
