"""Costs of material issues against a replay, one unit of stock after the other."""

from __future__ import annotations

import random
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from siteledger.operators import issue_costing
from siteledger.sources.schemas import schema
from siteledger.sources.tables import read_table


def replay(vouchers):
    """Costs per issue and goods left per order, taking every issue in turn."""
    lots, issues = defaultdict(list), defaultdict(Decimal)
    for v in vouchers:
        for i in v["items"] or () if v["docstatus"] == 1 else ():
            place = (i["item_code"], i["warehouse"])
            if v["doctype"] == "Purchase Order" and all(place) and (i["done_qty"] or 0) > 0:
                lots[place].append([v["schedule_date"] or v["posting_date"], v["name"], i["rate"] or Decimal(0), i["done_qty"]])
            if v["doctype"] == "Stock Entry" and all(place) and (i["qty"] or 0) > 0:
                issues[v["posting_date"], v["name"], *place] += i["qty"]
    costs = set()
    for (day, name, *place), qty in sorted(issues.items()):
        lacking, cost = qty, Decimal(0)
        for lot in sorted(lots[tuple(place)]):
            if lot[0] <= day and lot[3] and lacking:
                n = min(lot[3], lacking)
                lacking, cost = lacking - n, cost + n * lot[2]
                lots[tuple(place)].remove(lot)
                lots[tuple(place)].append([*lot[:3], lot[3] - n])
        costs.add((name, *place, qty, qty - lacking, cost.quantize(Decimal("0.0001"), ROUND_HALF_UP)))
    left = defaultdict(Decimal)
    for place, of in lots.items():
        for _, name, _, n in of:
            left[name, *place] += n
    return costs, {(*k, n) for k, n in left.items() if n}


def check(vouchers):
    costs, left = replay(r.asDict(recursive=True) for r in vouchers.collect())
    moved = issue_costing.movements(vouchers)
    got = issue_costing.issue_costs(moved).collect()
    assert len(got) == len(costs) and {tuple(r) for r in got} == costs
    assert {tuple(r)[:4] for r in issue_costing.stock_left(moved).collect()} == left
    return costs, left


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_vouchers(spark, data_dir, folder):
    costs, _ = check(read_table(spark, f"{data_dir}/{folder}", "voucher"))
    assert costs


def test_made_up_movements(spark):
    rng, fields = random.Random(3), schema("voucher")
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(60))
    money = lambda most: rng.choice([None, Decimal(0), *(Decimal(rng.randrange(1, most * 1000)) / 1000 for _ in range(8))])

    def voucher(n):
        kind = rng.choice(["Purchase Order", "Stock Entry"])
        items = [{"item_code": rng.choice(["I", "I", "J", None]), "warehouse": rng.choice(["W", "W", "X", ""]), "qty": money(20), "done_qty": money(20), "rate": money(9)} for _ in range(rng.randrange(4))]
        row = {"name": f"V{n:04d}", "doctype": kind, "docstatus": rng.choice([1, 1, 1, 2]), "posting_date": day(), "schedule_date": rng.choice([None, day()]), "items": items}
        return tuple(row.get(f) for f in fields.names)

    costs, left = check(spark.createDataFrame([voucher(n) for n in range(400)], fields))
    assert any(0 < c[4] < c[3] for c in costs) and left
    assert issue_costing.issue_costs(issue_costing.movements(spark.createDataFrame([], fields))).count() == 0
