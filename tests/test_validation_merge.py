from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siteledger.operators import attendance as at
from siteledger.sources import validation as va
from siteledger.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(va.run_table_load_validation(spark, root), duck(root), va.TABLE_LOAD_VALIDATION_SQL)


def test_valid_rows_are_withheld_when_rejected(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    out = va.validate_tables(t.boq_line, t.task, t.job_card, t.project, t.item_master)
    bad = out["rejects"].filter(F.col("table") == "boq_line").select("name").distinct()
    valid = out["valid_boq_line"]
    assert valid.join(bad, "name").count() == 0
    assert valid.count() + bad.count() == t.boq_line.count()
    assert valid.filter(F.col("row_type").isNull() | F.col("qty").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attendance_merge(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(at.run_attendance_merge(spark, root), duck(root), at.ATTENDANCE_MERGE_SQL)
    feed = Tables(spark, root).attendance
    once = at.merge_attendance(feed)
    again = at.merge_attendance(feed.unionByName(feed.limit(50)), once)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_cards_with_a_bad_line_are_withheld(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    out = va.validate_tables(t.boq_line, t.task, t.job_card, t.project, t.item_master)
    valid = {r.name for r in out["valid_job_card"].select("name").collect()}
    bad_cards = set()
    for c in t.job_card.collect():
        lines = [("m", x) for x in c.materials] + [("s", x) for x in c.services]
        for kind, x in lines:
            if not x.item_code or x.qty is None or (kind == "s" and not x.supplier):
                bad_cards.add(c.name)
    assert bad_cards and not (bad_cards & valid)
    assert out["valid_job_card"].filter(F.col("status").isNull() | (F.col("status") == "")).count() == 0
