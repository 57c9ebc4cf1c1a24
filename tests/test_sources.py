from __future__ import annotations

import pytest

from siteledger.operators import boq
from siteledger.sources.tables import Tables, read_table


def test_json_and_csv_exports_read_with_declared_schema(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    t.job_card.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{scratch_dir}/job_card.json")
    t.boq_line.write.option("header", True).csv(f"{scratch_dir}/boq_line.csv")
    cards = read_table(spark, scratch_dir, "job_card", "json")
    assert cards.schema == t.job_card.schema
    assert sorted(map(str, cards.collect())) == sorted(map(str, t.job_card.collect()))
    lines = Tables(spark, scratch_dir, "csv").boq_line
    assert lines.schema == t.boq_line.schema
    got = sorted(map(tuple, boq.boq_totals(lines).collect()))
    assert got == sorted(map(tuple, boq.boq_totals(t.boq_line).collect()))


def test_nested_tables_have_no_csv_form(spark, scratch_dir):
    with pytest.raises(ValueError):
        read_table(spark, scratch_dir, "job_card", "csv")
