"""Job cards: enrichment, line rates, buying prices, pricing, totals and spend.

A job card carries its material and service lines as arrays. Per-card
figures (totals, rejects) are computed with higher-order functions on
those arrays, so they need no shuffle. Per-line lookups explode the
lines once and join the item catalogue; adaptive
execution broadcasts the catalogue where its size in bytes allows and splits
a hot item's partition otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import (
    MONEY,
    TOTAL,
    blank,
    cost_type,
    filled,
    lit_date,
    mul_money,
    n0_money,
    nz,
)
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)
PRICE_LIST = "Standard Buying"


def material_lines(cards: DataFrame) -> DataFrame:
    """One row per material line: card columns used downstream plus the line's fields."""
    return cards.select(
        F.col("name").alias("card"),
        "set_warehouse",
        "project",
        "docstatus",
        F.explode("materials").alias("m"),
    ).select("card", "set_warehouse", "project", "docstatus", "m.*")


def service_lines(cards: DataFrame) -> DataFrame:
    """One row per service line."""
    return cards.select(
        F.col("name").alias("card"),
        "project",
        "docstatus",
        F.explode("services").alias("s"),
    ).select("card", "project", "docstatus", "s.*")


def fill_warehouse(line_wh: Column, card_wh: Column) -> Column:
    """The line's warehouse if non-empty, else the card's default (NULL when blank)."""
    return F.when(filled(line_wh), line_wh).when(filled(card_wh), card_wh)


def catalogue(items: DataFrame) -> DataFrame:
    """Item lookup columns, prefixed to avoid clashes with line columns."""
    return (
        items.select(
            F.col("name").alias("i_name"),
            F.col("item_name").alias("i_item_name"),
            F.col("item_group").alias("i_group"),
            F.col("stock_uom").alias("i_stock_uom"),
            F.col("last_purchase_rate").alias("i_last"),
            F.col("valuation_rate").alias("i_valuation"),
            F.col("standard_rate").alias("i_standard"),
        )
    )


def bins(items: DataFrame) -> DataFrame:
    """Per (item, warehouse): the first non-zero bin valuation rate."""
    b = items.select(F.col("name").alias("b_item"), F.posexplode("bins").alias("b_pos", "b")).select(
        "b_item", "b_pos", F.col("b.warehouse").alias("b_warehouse"), F.col("b.valuation_rate").alias("b_rate")
    )
    b = b.filter(F.col("b_warehouse").isNotNull() & F.col("b_rate").isNotNull() & (F.col("b_rate") != 0))
    return (
        b.groupBy("b_item", "b_warehouse").agg(F.min_by("b_rate", "b_pos").alias("b_rate"))
    )


def enrich_job_cards(cards: DataFrame, tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Each card's project from its task, and customer from that project."""
    t = tasks.select(F.col("name").alias("task"), F.col("project").alias("t_project")).dropDuplicates(["task"])
    p = projects.select(F.col("name").alias("p_name"), F.col("customer").alias("p_customer"))
    j = cards.select(F.col("name").alias("card"), "task").join(t, "task", "left")
    proj = F.when(filled("t_project"), F.col("t_project"))
    j = j.withColumn("project", proj).join(p, F.col("project") == F.col("p_name"), "left")
    return j.select("card", "task", "project", F.col("p_customer").alias("customer"))


def enrich_card_lines(cards: DataFrame, items: DataFrame) -> DataFrame:
    """Item name and stock unit on every line; blank material warehouses take the card's."""
    m = material_lines(cards).select(
        "card",
        F.lit("material").alias("kind"),
        "idx",
        "item_code",
        "item_name",
        "uom",
        fill_warehouse(F.col("warehouse"), F.col("set_warehouse")).alias("warehouse"),
        F.lit(None).cast("string").alias("supplier"),
    )
    s = service_lines(cards).select(
        "card",
        F.lit("service").alias("kind"),
        "idx",
        "item_code",
        "item_name",
        "uom",
        F.lit(None).cast("string").alias("warehouse"),
        "supplier",
    )
    j = m.unionByName(s).join(catalogue(items), F.col("item_code") == F.col("i_name"), "left")
    hit = F.col("i_name").isNotNull()
    return j.select(
        "card",
        "kind",
        "idx",
        "item_code",
        F.when(hit, F.col("i_item_name")).otherwise(F.col("item_name")).alias("item_name"),
        F.when(hit, F.col("i_stock_uom")).otherwise(F.col("uom")).alias("uom"),
        "warehouse",
        "supplier",
    )


def _item_fill(col: str, item_col: str) -> Column:
    """The catalogue's value for a known item, else the line's own."""
    return F.when(F.col("i_name").isNotNull(), F.col(item_col)).otherwise(F.col(col))


def priced_materials(cards: DataFrame, items: DataFrame) -> DataFrame:
    """Every material line with its filled warehouse ``wh``, catalogue fields and looked-up ``new_rate``.

    One pass: the lines are exploded once and meet the broadcast catalogue
    and bin tables; rates, names, units and warehouses all come from it.
    """
    lines = material_lines(cards).withColumn("wh", fill_warehouse(F.col("warehouse"), F.col("set_warehouse")))
    j = lines.join(catalogue(items), F.col("item_code") == F.col("i_name"), "left").join(
        bins(items),
        (F.col("item_code") == F.col("b_item")) & (F.col("wh") == F.col("b_warehouse")),
        "left",
    )
    found = F.coalesce(nz("i_last"), nz("b_rate"), nz("i_valuation"), nz("i_standard"), F.lit(0).cast(MONEY))
    rate = (
        F.when(blank("item_code"), F.col("rate"))
        .when(F.col("i_name").isNull(), F.lit(0).cast(MONEY))
        .otherwise(found)
    )
    return j.withColumn("new_rate", rate.cast(MONEY))


def material_rates(cards: DataFrame, items: DataFrame) -> DataFrame:
    """Cost rate of every material line from purchase history and stock valuation.

    First non-zero of: last purchase rate, the bin valuation in the line's
    warehouse (the card's default when blank), the item's valuation rate,
    the standard rate; else 0. Unknown items give 0; lines without an item
    code keep their stored rate.
    """
    return priced_materials(cards, items).select(
        "card", "idx", "item_code", F.col("wh").alias("warehouse"), F.col("new_rate").alias("rate")
    )


def price_rows(items: DataFrame, price_list: str, as_of) -> DataFrame:
    """Price rows of ``price_list`` valid on ``as_of`` (NULL bounds open)."""
    t = lit_date(as_of)
    p = items.select(F.col("name").alias("p_item"), F.explode("prices").alias("p")).select(
        "p_item",
        F.col("p.name").alias("p_name"),
        F.col("p.price_list").alias("p_list"),
        F.col("p.uom").alias("p_uom"),
        F.col("p.supplier").alias("p_supplier"),
        F.col("p.price_list_rate").alias("p_rate"),
        F.col("p.valid_from").alias("p_from"),
        F.col("p.valid_upto").alias("p_upto"),
    )
    p = p.filter(
        (F.col("p_list") == F.lit(price_list))
        & (F.col("p_from").isNull() | (F.col("p_from") <= t))
        & (F.col("p_upto").isNull() | (t <= F.col("p_upto")))
    )
    return p


def buying_prices(
    lines: DataFrame, items: DataFrame, price_list: str | None = PRICE_LIST, as_of=AS_OF
) -> DataFrame:
    """The valid buying price of each line ``(card, idx, item_code, uom, supplier)``.

    Candidates are the item's price rows in ``price_list`` valid on
    ``as_of`` whose unit is blank or the line's unit (the item's stock
    unit when the line has none). Rows of the line's own supplier win if
    any exist (tier 'supplier'); otherwise any candidate counts (tier
    'any'). Then the latest ``valid_from`` (NULL earliest), an exact unit
    before a blank one, and the smallest price name. The choice is one
    ``min_by`` per line over its few candidates.
    """
    keys = lines.select("card", "idx", "item_code", "uom", "supplier")
    if price_list is None:
        return keys.select(
            "card",
            "idx",
            "item_code",
            F.lit(None).cast(MONEY).alias("price"),
            F.lit(None).cast("string").alias("tier"),
            F.lit(None).cast("string").alias("price_name"),
        )
    stock = items.select(F.col("name").alias("s_item"), F.col("stock_uom").alias("s_uom"))
    l2 = keys.join(stock, F.col("item_code") == F.col("s_item"), "left").withColumn(
        "line_uom", F.when(filled("uom"), F.col("uom")).otherwise(F.col("s_uom"))
    )
    cand = l2.join(price_rows(items, price_list, as_of), F.col("item_code") == F.col("p_item")).filter(
        blank("p_uom") | (F.col("p_uom") == F.col("line_uom"))
    )
    own = F.coalesce(F.col("p_supplier") == F.col("supplier"), F.lit(False))
    exact = F.coalesce(F.col("p_uom") == F.col("line_uom"), F.lit(False))
    recency = F.coalesce(-F.datediff(F.col("p_from"), F.lit(dt.date(1970, 1, 1))), F.lit(2**31 - 1))
    order = F.struct((~own).alias("a"), recency.alias("b"), (~exact).alias("c"), F.col("p_name").alias("d"))
    won = cand.groupBy("card", "idx").agg(
        F.min_by(F.struct(F.col("p_rate").alias("price"), own.alias("own"), F.col("p_name").alias("price_name")), order).alias("w")
    )
    j = keys.join(won, ["card", "idx"], "left")
    return j.select(
        "card",
        "idx",
        "item_code",
        F.col("w.price").alias("price"),
        F.when(F.col("w").isNull(), F.lit(None)).when(F.col("w.own"), F.lit("supplier")).otherwise(F.lit("any")).alias("tier"),
        F.col("w.price_name").alias("price_name"),
    )


def priced_services(cards: DataFrame, items: DataFrame, price_list: str | None = PRICE_LIST, as_of=AS_OF) -> DataFrame:
    """Every service line with its catalogue fields and looked-up ``new_rate``."""
    lines = service_lines(cards)
    bp = buying_prices(lines, items, price_list, as_of).select("card", "idx", F.col("price").alias("bp"))
    j = lines.join(bp, ["card", "idx"], "left").join(catalogue(items), F.col("item_code") == F.col("i_name"), "left")
    found = F.coalesce(nz("bp"), nz("i_last"), nz("i_standard"), F.lit(0).cast(MONEY))
    rate = (
        F.when(blank("item_code"), F.col("rate"))
        .when(F.col("i_name").isNull(), F.lit(0).cast(MONEY))
        .otherwise(found)
    )
    return j.withColumn("new_rate", rate.cast(MONEY))


def service_rates(cards: DataFrame, items: DataFrame, price_list: str | None = PRICE_LIST, as_of=AS_OF) -> DataFrame:
    """Cost rate of every service line.

    First non-zero of: the buying price (skipped without a price list),
    last purchase rate, standard rate; else 0. So a supplier price of 0
    skips general prices and falls through to the last purchase rate.
    """
    return priced_services(cards, items, price_list, as_of).select(
        "card", "idx", "item_code", "supplier", F.col("new_rate").alias("rate")
    )


def _line_amount() -> Column:
    return mul_money(n0_money("qty"), n0_money("new_rate")).cast(TOTAL)


def priced_lines(cards: DataFrame, items: DataFrame, price_list: str | None = PRICE_LIST, as_of=AS_OF) -> DataFrame:
    """Every line with its looked-up rate and ``amount = qty * rate``."""
    cols = ["card", "kind", "idx", "item_code", "qty", F.col("new_rate").alias("rate"), _line_amount().alias("amount")]
    m = priced_materials(cards, items).withColumn("kind", F.lit("material")).select(*cols)
    s = priced_services(cards, items, price_list, as_of).withColumn("kind", F.lit("service")).select(*cols)
    return m.unionByName(s)


def sum_amounts(lines: Column) -> Column:
    """Sum of a line array's stored amounts, NULL as 0, exact; 0 for an empty array."""
    return F.aggregate(
        F.coalesce(lines, F.array()),
        F.lit(0).cast(MONEY).cast("decimal(28,4)"),
        lambda acc, x: (acc + F.coalesce(x["amount"], F.lit(0).cast(MONEY))).cast("decimal(28,4)"),
    )


def job_card_totals(cards: DataFrame) -> DataFrame:
    """Material and service totals from each card's stored line amounts; no shuffle."""
    m = sum_amounts(F.col("materials")).cast(TOTAL)
    s = sum_amounts(F.col("services")).cast(TOTAL)
    return cards.select(
        F.col("name").alias("card"),
        m.alias("total_material_cost"),
        s.alias("total_service_cost"),
        (m + s).cast(TOTAL).alias("total_cost"),
    )


def price_job_cards(
    cards: DataFrame, items: DataFrame, tasks: DataFrame, projects: DataFrame, price_list: str | None = PRICE_LIST, as_of=AS_OF
) -> DataFrame:
    """The card table with every line priced, lines enriched, totals recomputed and links filled.

    Each line comes out of one pricing pass with its rate, the item's name
    and unit and, for materials, the filled warehouse. Priced lines are put
    back onto their cards in ``idx`` order; a card's lines are one row's
    arrays, so collecting them per card is bounded by the card itself.
    """
    amount = F.round(_line_amount(), 4).cast(MONEY).alias("amount")
    item_name = _item_fill("item_name", "i_item_name").alias("item_name")
    uom = _item_fill("uom", "i_stock_uom").alias("uom")
    mat = F.struct(
        "name", "idx", "item_code", item_name, "description", "qty", uom,
        F.col("wh").alias("warehouse"), F.col("new_rate").alias("rate"), amount,
    )
    svc = F.struct(
        "name", "idx", "item_code", item_name, "description", "qty", uom,
        F.col("new_rate").alias("rate"), amount, "supplier",
    )

    def regroup(lines: DataFrame, line: Column, out: str) -> DataFrame:
        entry = F.struct(F.col("idx").alias("k"), line.alias("v"))
        return lines.groupBy("card").agg(F.array_sort(F.collect_list(entry)).alias(out))

    mats = regroup(priced_materials(cards, items), mat, "__m")
    svcs = regroup(priced_services(cards, items, price_list, as_of), svc, "__s")
    links = enrich_job_cards(cards, tasks, projects).select("card", F.col("project").alias("__p"), F.col("customer").alias("__c"))
    c = (
        cards.withColumnRenamed("name", "card")
        .join(mats, "card", "left")
        .join(svcs, "card", "left")
        .join(links, "card", "left")
    )
    empty_m = F.filter(F.col("materials"), lambda x: F.lit(False))
    empty_s = F.filter(F.col("services"), lambda x: F.lit(False))
    c = c.withColumn("materials", F.coalesce(F.transform("__m", lambda x: x["v"]), empty_m)).withColumn(
        "services", F.coalesce(F.transform("__s", lambda x: x["v"]), empty_s)
    )
    c = c.withColumn("project", F.col("__p")).withColumn("customer", F.col("__c"))
    c = c.withColumn("total_material_cost", F.round(sum_amounts(F.col("materials")), 4).cast(MONEY)).withColumn(
        "total_service_cost", F.round(sum_amounts(F.col("services")), 4).cast(MONEY)
    )
    return c.withColumnRenamed("card", "name").select(*cards.columns)


def item_spend_by_project(cards: DataFrame, tasks: DataFrame, items: DataFrame) -> DataFrame:
    """Spend of submitted cards per (project, cost type) from stored line amounts."""
    sub = cards.filter(F.col("docstatus") == 1)
    t = tasks.select(F.col("name").alias("task"), F.col("project").alias("t_project")).dropDuplicates(["task"])
    sub = sub.select("name", "task", "materials", "services").join(t, "task", "left").withColumn(
        "tp", F.when(filled("t_project"), F.col("t_project"))
    )
    lines = sub.select(
        "tp",
        F.explode(
            F.concat(
                F.transform(F.coalesce("materials", F.array()), lambda x: F.struct(x["item_code"].alias("ic"), x["amount"].alias("a"))),
                F.transform(F.coalesce("services", F.array()), lambda x: F.struct(x["item_code"].alias("ic"), x["amount"].alias("a"))),
            )
        ).alias("l"),
    ).select("tp", F.col("l.ic").alias("item_code"), F.col("l.a").alias("amount"))
    cat = items.select(F.col("name").alias("i_name"), F.col("item_group").alias("i_group"))
    j = lines.join(cat, F.col("item_code") == F.col("i_name"), "left")
    return j.groupBy(F.col("tp").alias("project"), cost_type("i_group").alias("cost_type")).agg(
        F.coalesce(F.sum(n0_money("amount")), F.lit(0)).cast(TOTAL).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def item_usage_distinct_approx(cards: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per material item: line count, and distinct cards and projects using it.

    With ``rsd=None`` (the default) the distinct counts are exact: Spark
    de-duplicates (item, card) pairs in a first aggregation and counts them
    per item in a second, both with map-side partial aggregation, so an item
    used on a third of all cards is spread over many tasks. With ``rsd`` set
    they are HyperLogLog++ estimates of that relative standard deviation,
    whose mergeable sketches shuffle less when items have very many users;
    a sketch holds about ``(1.04 / rsd) ** 2`` registers per item and task,
    so small ``rsd`` values cost memory.
    """
    m = cards.select(F.col("name").alias("card"), "project", F.explode("materials").alias("m")).select(
        "card", "project", F.col("m.item_code").alias("item_code")
    )
    if rsd is None:
        cards_n = F.countDistinct("card")
        projects_n = F.countDistinct("project")
    else:
        cards_n = F.approx_count_distinct("card", rsd)
        projects_n = F.approx_count_distinct("project", rsd)
    return (
        m.filter(F.col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            cards_n.cast("double").alias("cards_est"),
            projects_n.cast("double").alias("projects_est"),
        )
    )


# ---- jobs over a folder of tables -------------------------------------------------


def run_job_card_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich_job_cards(t.job_card, t.task, t.project)


def run_card_line_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich_card_lines(t.job_card, t.item_master)


def run_material_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return material_rates(t.job_card, t.item_master)


def run_buying_prices(spark: SparkSession, root: str, price_list: str | None = PRICE_LIST, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return buying_prices(service_lines(t.job_card), t.item_master, price_list, as_of)


def run_service_rates(spark: SparkSession, root: str, price_list: str | None = PRICE_LIST, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return service_rates(t.job_card, t.item_master, price_list, as_of)


def run_job_card_pricing(spark: SparkSession, root: str, price_list: str | None = PRICE_LIST, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return priced_lines(t.job_card, t.item_master, price_list, as_of)


def run_job_card_totals(spark: SparkSession, root: str) -> DataFrame:
    return job_card_totals(Tables(spark, root).job_card)


def run_item_spend_by_project(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return item_spend_by_project(t.job_card, t.task, t.item_master)


def run_item_usage_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    return item_usage_distinct_approx(Tables(spark, root).job_card)


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

_MAT_COLS = "mat AS (SELECT card, set_warehouse, project, docstatus, m.idx, m.item_code, m.item_name, m.qty, m.uom, m.warehouse, m.rate, m.amount FROM mat0)"
_SVC = """svc0 AS (SELECT j.name AS card, j.project, j.docstatus, s FROM job_card j CROSS JOIN UNNEST(j.services) AS u(s)),
svc AS (SELECT card, project, docstatus, s.idx, s.item_code, s.item_name, s.qty, s.uom, s.rate, s.amount, s.supplier FROM svc0)"""
_MAT0 = """mat0 AS (SELECT j.name AS card, j.set_warehouse, j.project, j.docstatus, m FROM job_card j CROSS JOIN UNNEST(j.materials) AS u(m)),
""" + _MAT_COLS
_WH = "CASE WHEN warehouse IS NOT NULL AND warehouse <> '' THEN warehouse WHEN set_warehouse IS NOT NULL AND set_warehouse <> '' THEN set_warehouse END"

JOB_CARD_TOTALS_SQL = f"""WITH {_MAT0}, {_SVC},
m AS (SELECT card, SUM(COALESCE(amount, 0)) AS v FROM mat GROUP BY card),
s AS (SELECT card, SUM(COALESCE(amount, 0)) AS v FROM svc GROUP BY card)
SELECT j.name AS card, COALESCE(m.v, 0) AS total_material_cost, COALESCE(s.v, 0) AS total_service_cost,
  COALESCE(m.v, 0) + COALESCE(s.v, 0) AS total_cost
FROM job_card j LEFT JOIN m ON m.card = j.name LEFT JOIN s ON s.card = j.name"""

JOB_CARD_ENRICHMENT_SQL = """
SELECT j.name AS card, j.task, CASE WHEN t.project <> '' THEN t.project END AS project, p.customer
FROM job_card j LEFT JOIN task t ON t.name = j.task
LEFT JOIN project p ON p.name = CASE WHEN t.project <> '' THEN t.project END"""

CARD_LINE_ENRICHMENT_SQL = f"""WITH {_MAT0}, {_SVC},
l AS (
  SELECT card, 'material' AS kind, idx, item_code, item_name, uom, {_WH} AS warehouse, NULL AS supplier FROM mat
  UNION ALL
  SELECT card, 'service', idx, item_code, item_name, uom, NULL, supplier FROM svc)
SELECT l.card, l.kind, l.idx, l.item_code,
  CASE WHEN i.name IS NOT NULL THEN i.item_name ELSE l.item_name END AS item_name,
  CASE WHEN i.name IS NOT NULL THEN i.stock_uom ELSE l.uom END AS uom,
  l.warehouse, l.supplier
FROM l LEFT JOIN item_master i ON i.name = l.item_code"""

_BINS = """bins AS (SELECT name AS item, b.warehouse, b.valuation_rate AS rate, pos
  FROM (SELECT name, unnest(bins) AS b, generate_subscripts(bins, 1) AS pos FROM item_master)
  WHERE b.valuation_rate IS NOT NULL AND b.valuation_rate <> 0 AND b.warehouse IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, b.warehouse ORDER BY pos) = 1)"""

MATERIAL_RATES_SQL = f"""WITH {_MAT0}, {_BINS}
SELECT m.card, m.idx, m.item_code, {_WH.replace('warehouse', 'm.warehouse').replace('set_m.warehouse', 'm.set_warehouse')} AS warehouse,
  CASE WHEN m.item_code IS NULL OR m.item_code = '' THEN m.rate
       WHEN i.name IS NULL THEN 0
       ELSE COALESCE(NULLIF(i.last_purchase_rate, 0), NULLIF(b.rate, 0), NULLIF(i.valuation_rate, 0), NULLIF(i.standard_rate, 0), 0) END AS rate
FROM mat m LEFT JOIN item_master i ON i.name = m.item_code
LEFT JOIN bins b ON b.item = m.item_code AND b.warehouse = {_WH.replace('warehouse', 'm.warehouse').replace('set_m.warehouse', 'm.set_warehouse')}"""

_PRICES = """prices AS (SELECT name AS item, p.name AS pname, p.uom AS puom, p.supplier AS psupplier, p.price_list_rate AS prate,
    p.valid_from AS pfrom
  FROM (SELECT name, unnest(prices) AS p FROM item_master)
  WHERE p.price_list = 'Standard Buying' AND (p.valid_from IS NULL OR p.valid_from <= DATE '2026-03-20')
    AND (p.valid_upto IS NULL OR DATE '2026-03-20' <= p.valid_upto)),
cand AS (
  SELECT s.card, s.idx, pr.*, COALESCE(pr.psupplier = s.supplier, false) AS own,
    COALESCE(pr.puom = CASE WHEN s.uom IS NOT NULL AND s.uom <> '' THEN s.uom ELSE i.stock_uom END, false) AS exact
  FROM svc s LEFT JOIN item_master i ON i.name = s.item_code
  JOIN prices pr ON pr.item = s.item_code
  WHERE pr.puom IS NULL OR pr.puom = '' OR pr.puom = CASE WHEN s.uom IS NOT NULL AND s.uom <> '' THEN s.uom ELSE i.stock_uom END),
best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY card, idx ORDER BY own DESC, pfrom DESC NULLS LAST, exact DESC, pname) = 1)"""

BUYING_PRICES_SQL = f"""WITH {_SVC}, {_PRICES}
SELECT s.card, s.idx, s.item_code, b.prate AS price,
  CASE WHEN b.card IS NULL THEN NULL WHEN b.own THEN 'supplier' ELSE 'any' END AS tier, b.pname AS price_name
FROM svc s LEFT JOIN best b ON b.card = s.card AND b.idx = s.idx"""

SERVICE_RATES_SQL = f"""WITH {_SVC}, {_PRICES}
SELECT s.card, s.idx, s.item_code, s.supplier,
  CASE WHEN s.item_code IS NULL OR s.item_code = '' THEN s.rate
       WHEN i.name IS NULL THEN 0
       ELSE COALESCE(NULLIF(b.prate, 0), NULLIF(i.last_purchase_rate, 0), NULLIF(i.standard_rate, 0), 0) END AS rate
FROM svc s LEFT JOIN best b ON b.card = s.card AND b.idx = s.idx LEFT JOIN item_master i ON i.name = s.item_code"""

JOB_CARD_PRICING_SQL = f"""WITH {_MAT0}, {_SVC}, {_BINS}, {_PRICES},
r AS (
  SELECT m.card, 'material' AS kind, m.idx, m.item_code, m.qty,
    CASE WHEN m.item_code IS NULL OR m.item_code = '' THEN m.rate WHEN i.name IS NULL THEN 0
         ELSE COALESCE(NULLIF(i.last_purchase_rate, 0), NULLIF(b.rate, 0), NULLIF(i.valuation_rate, 0), NULLIF(i.standard_rate, 0), 0) END AS rate
  FROM mat m LEFT JOIN item_master i ON i.name = m.item_code
  LEFT JOIN bins b ON b.item = m.item_code AND b.warehouse = CASE WHEN m.warehouse IS NOT NULL AND m.warehouse <> '' THEN m.warehouse
    WHEN m.set_warehouse IS NOT NULL AND m.set_warehouse <> '' THEN m.set_warehouse END
  UNION ALL
  SELECT s.card, 'service', s.idx, s.item_code, s.qty,
    CASE WHEN s.item_code IS NULL OR s.item_code = '' THEN s.rate WHEN i.name IS NULL THEN 0
         ELSE COALESCE(NULLIF(b.prate, 0), NULLIF(i.last_purchase_rate, 0), NULLIF(i.standard_rate, 0), 0) END
  FROM svc s LEFT JOIN best b ON b.card = s.card AND b.idx = s.idx LEFT JOIN item_master i ON i.name = s.item_code)
SELECT card, kind, idx, item_code, qty, rate,
  CAST(COALESCE(qty, 0) AS DECIMAL(19,4)) * CAST(COALESCE(rate, 0) AS DECIMAL(19,4)) AS amount FROM r"""

ITEM_SPEND_BY_PROJECT_SQL = f"""WITH {_MAT0}, {_SVC},
l AS (SELECT card, item_code, amount FROM mat WHERE docstatus = 1 UNION ALL SELECT card, item_code, amount FROM svc WHERE docstatus = 1)
SELECT CASE WHEN t.project <> '' THEN t.project END AS project,
  CASE WHEN lower(COALESCE(i.item_group, '')) LIKE '%labour%' OR lower(COALESCE(i.item_group, '')) LIKE '%labor%' THEN 'Labour'
       WHEN lower(COALESCE(i.item_group, '')) LIKE '%equipment%' OR lower(COALESCE(i.item_group, '')) LIKE '%plant%' THEN 'Equipment'
       WHEN lower(COALESCE(i.item_group, '')) LIKE '%subcontract%' THEN 'Subcontract' ELSE 'Material' END AS cost_type,
  SUM(COALESCE(l.amount, 0)) AS amount, COUNT(*) AS lines
FROM l JOIN job_card j ON j.name = l.card LEFT JOIN task t ON t.name = j.task LEFT JOIN item_master i ON i.name = l.item_code
GROUP BY 1, 2"""


def run_job_card_repriced(spark: SparkSession, root: str, price_list: str | None = PRICE_LIST, as_of=AS_OF) -> DataFrame:
    """The job-card table with every line priced and enriched and card totals recomputed."""
    t = Tables(spark, root)
    return price_job_cards(t.job_card, t.item_master, t.task, t.project, price_list, as_of)

ITEM_USAGE_DISTINCT_SQL = """
SELECT m.item_code, COUNT(*) AS lines, CAST(COUNT(DISTINCT j.name) AS DOUBLE) AS cards_est,
  CAST(COUNT(DISTINCT j.project) AS DOUBLE) AS projects_est
FROM job_card j CROSS JOIN UNNEST(j.materials) AS u(m) WHERE m.item_code IS NOT NULL GROUP BY m.item_code"""
