"""Plan checks: no Python UDFs and no nested-loop or cartesian joins in any batch job, and
results that do not depend on the partition count."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.oracle import rows_of_spark

MODULES = [
    "siteledger.plans.finance",
    "siteledger.plans.construction",
    "siteledger.plans.labour",
    "siteledger.plans.overview",
    "siteledger.plans.procurement",
    "siteledger.plans.schedule",
    "siteledger.operators.boq",
    "siteledger.operators.boq_upload",
    "siteledger.operators.tasks",
    "siteledger.operators.mirror",
    "siteledger.operators.edits",
    "siteledger.operators.jobcards",
    "siteledger.operators.billing",
    "siteledger.operators.attendance",
    "siteledger.sources.validation",
]
JOBS = [
    (m, name, fn)
    for m in MODULES
    for name, fn in inspect.getmembers(importlib.import_module(m), inspect.isfunction)
    if name.startswith("run_") and fn.__module__ == m
]


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m.rsplit('.', 1)[1]}.{n}" for m, n, _ in JOBS])
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf001, module, name, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize(
    "module,name",
    [
        ("siteledger.operators.boq", "run_boq_section_assignment"),
        ("siteledger.operators.tasks", "run_task_closure"),
        ("siteledger.plans.schedule", "run_project_schedule"),
        ("siteledger.operators.mirror", "run_project_task_mirror"),
        ("siteledger.plans.construction", "run_task_count_by_project_status"),
    ],
)
def test_result_does_not_depend_on_partition_count(spark, sf01, module, name):
    job = getattr(importlib.import_module(module), name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(rows_of_spark(job(spark, sf01)), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(rows_of_spark(job(spark, sf01)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and a
