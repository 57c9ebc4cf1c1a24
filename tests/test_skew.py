"""Hot keys: one project holding a third of all BOQ lines and tasks.

The test folds a third of the projects into one by renaming their lines'
parent (and shifting idx so it stays unique), writes the result, and checks
the section scan, totals and reconciliation against SQL over the same files,
with small idx blocks so the hot project spans many blocks.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from siteledger.operators import boq
from siteledger.sources.tables import Tables
from tests.oracle import assert_same, duck

HOT = "PRJ-HOT"


@pytest.fixture(scope="module")
def skewed(spark, data_dir, tmp_path_factory):
    src = Tables(spark, f"{data_dir}/sf0.01")
    out = str(tmp_path_factory.mktemp("skewed"))
    lines = src.boq_line
    projects = sorted(r.parent for r in lines.select("parent").distinct().collect())
    folded = projects[: len(projects) // 3 + 1]
    rank = {p: i for i, p in enumerate(folded)}
    offset = F.create_map(*[x for p, i in rank.items() for x in (F.lit(p), F.lit(i * 100000))])
    hot = F.col("parent").isin(folded)
    skewed_lines = lines.withColumn("idx", F.when(hot, F.col("idx") + offset[F.col("parent")]).otherwise(F.col("idx"))).withColumn(
        "parent", F.when(hot, F.lit(HOT)).otherwise(F.col("parent"))
    )
    skewed_lines.repartition(7).write.parquet(os.path.join(out, "boq_line.parquet"))
    return out


def test_hot_project_holds_a_third(spark, skewed):
    lines = spark.read.parquet(os.path.join(skewed, "boq_line.parquet"))
    hot = lines.filter(F.col("parent") == HOT).count()
    assert hot * 3 >= lines.count()


@pytest.mark.parametrize(
    "fn,sql",
    [
        (lambda l: boq.assign_sections(l, block=64).select(
            "name", "parent", "idx", "is_section", "section_idx", F.col("amount").cast("decimal(38,4)")),
         boq.BOQ_SECTION_ASSIGNMENT_SQL),
        (boq.boq_totals, boq.BOQ_TOTALS_SQL),
        (boq.reconcile_sections, boq.BOQ_RECONCILIATION_SQL),
        (boq.rollup_sections, boq.BOQ_SECTION_ROLLUP_SQL),
    ],
)
def test_section_jobs_on_hot_project(spark, skewed, fn, sql):
    lines = Tables(spark, skewed).boq_line
    assert_same(fn(lines), duck(skewed), sql)
