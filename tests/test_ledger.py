"""The stored ledger: against SQL, and what an update may touch. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from siteledger.plans import ledger
from tests.oracle import assert_same, duck

D = dt.date
CASES = [(ledger.run_project_ledger, ledger.PROJECT_LEDGER_SQL), (ledger.run_project_billing_position, ledger.PROJECT_BILLING_POSITION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_rows_do_not_depend_on_the_day_of_the_update(spark, sf001):
    rows = [sorted(map(str, ledger.run_project_ledger(spark, sf001, since).collect())) for since in (D(2000, 1, 1), D(2025, 12, 1), D(2100, 1, 1))]
    assert rows[0] and rows[0] == rows[1] == rows[2]


def test_updates_touch_only_their_months(spark, scratch_dir):
    table = ledger.ledger_table(spark, f"{scratch_dir}/ledger")
    made = lambda *rows: spark.createDataFrame([(k, d, "P", day, Decimal(a)) for k, d, day, a in rows], ledger.LEDGER)
    told = lambda report: {r["part"]: (r.added, r.replaced, r.removed) for r in report.collect()}
    stored = lambda version=None: {(r.document, r.ledger_date.month, int(r.amount)) for r in table.read(version).collect()}
    assert table.version() == 0 and table.read().count() == 0

    first = made(("sale", "a", D(2026, 1, 5), 1), ("sale", "b", D(2026, 2, 5), 2), ("sale", "c", D(2026, 3, 5), 3), ("sale", "d", D(2026, 4, 5), 4))
    assert told(table.upsert(first)) == {f"2026-0{m}": (1, 0, 0) for m in (1, 2, 3, 4)}
    before = table.parts()

    # b moves from February to March, e is new there, d goes, a comes again unchanged.
    change = made(("sale", "b", D(2026, 3, 9), 2), ("sale", "e", D(2026, 3, 1), 5), ("sale", "a", D(2026, 1, 5), 1))
    gone = made(("sale", "d", None, 0), ("sale", "unknown", None, 0))
    assert told(table.upsert(change, gone)) == {"2026-03": (1, 1, 0), "2026-04": (0, 0, 1)}
    assert stored() == {("a", 1, 1), ("b", 3, 2), ("c", 3, 3), ("e", 3, 5)}
    assert stored(1) == {("a", 1, 1), ("b", 2, 2), ("c", 3, 3), ("d", 4, 4)}
    after = table.parts()
    assert set(after) == {"2026-01", "2026-03"} and after["2026-01"] == before["2026-01"] and after["2026-03"] != before["2026-03"]

    assert told(table.upsert(change, gone)) == {} and table.version() == 2
    with pytest.raises(Py4JJavaError):
        table._publish(2, {})
    assert table.parts() == after
