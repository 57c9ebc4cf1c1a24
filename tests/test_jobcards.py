from __future__ import annotations

import pytest

from siteledger.operators import jobcards as jc
from tests.oracle import assert_same, duck

CASES = [
    (jc.run_job_card_totals, jc.JOB_CARD_TOTALS_SQL),
    (jc.run_job_card_enrichment, jc.JOB_CARD_ENRICHMENT_SQL),
    (jc.run_card_line_enrichment, jc.CARD_LINE_ENRICHMENT_SQL),
    (jc.run_material_rates, jc.MATERIAL_RATES_SQL),
    (jc.run_buying_prices, jc.BUYING_PRICES_SQL),
    (jc.run_service_rates, jc.SERVICE_RATES_SQL),
    (jc.run_job_card_pricing, jc.JOB_CARD_PRICING_SQL),
    (jc.run_item_spend_by_project, jc.ITEM_SPEND_BY_PROJECT_SQL),
    (jc.run_item_usage_distinct_approx, jc.ITEM_USAGE_DISTINCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_usage_estimates_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {
        r[0]: r[1:]
        for r in duck(root).execute(
            "SELECT m.item_code, COUNT(*), COUNT(DISTINCT j.name), COUNT(DISTINCT j.project) "
            "FROM job_card j CROSS JOIN UNNEST(j.materials) AS u(m) WHERE m.item_code IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    got = {r.item_code: r for r in jc.run_item_usage_distinct_approx(spark, root).collect()}
    assert set(got) == set(exact) and exact
    for code, (lines, cards, projects) in exact.items():
        r = got[code]
        assert r.lines == lines
        for est, want in ((r.cards_est, cards), (r.projects_est, projects)):
            assert (want == 0 and est == 0) or abs(est - want) <= 0.05 * want


def test_item_usage_sketch_option_within_bound(spark, data_dir):
    from siteledger.sources.tables import Tables

    cards = Tables(spark, f"{data_dir}/sf0.01").job_card
    exact = {r.item_code: r for r in jc.item_usage_distinct_approx(cards).collect()}
    est = {r.item_code: r for r in jc.item_usage_distinct_approx(cards, rsd=0.01).collect()}
    assert set(est) == set(exact)
    for code, r in exact.items():
        assert abs(est[code].cards_est - r.cards_est) <= 0.05 * r.cards_est


def test_repriced_cards_carry_priced_lines_and_totals(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cards = jc.run_job_card_repriced(spark, root)
    priced = {(r.card, r.kind, r.idx): r for r in jc.run_job_card_pricing(spark, root).collect()}
    rows = cards.collect()
    assert rows
    for c in rows:
        m = sum((x.amount for x in c.materials), start=0)
        s = sum((x.amount for x in c.services), start=0)
        assert c.total_material_cost == m and c.total_service_cost == s
        for x in c.materials:
            assert x.rate == priced[(c.name, "material", x.idx)].rate
        for x in c.services:
            assert x.rate == priced[(c.name, "service", x.idx)].rate
        assert [x.idx for x in c.materials] == sorted(x.idx for x in c.materials)
