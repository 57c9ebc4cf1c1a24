"""Posting job cards and tasks: stock issues, purchase invoices, submission,
cancellation and task sales invoices.

Every posting job is a change set computed as DataFrames: the documents to
write, the rejected keys with a reason, and the updated source rows.
Generated documents are named from their source keys (the card, the card
and supplier, the task), so a rerun derives the same names and posts
nothing twice. Rejects are decided per document with higher-order
functions on the card's own line arrays, so no shuffle is needed for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import MONEY, TOTAL, blank, filled, mul_money, n0_money
from siteledger.operators.boq import resolve_sales_order
from siteledger.operators.jobcards import job_card_totals, sum_amounts
from siteledger.operators.stock import linked_entries
from siteledger.sources.tables import Tables


def _has_lines(c: str) -> Column:
    return F.coalesce(F.size(F.col(c)) > 0, F.lit(False))


def _state(drafts_only: bool) -> Column:
    return F.col("docstatus") == 0 if drafts_only else F.lit(True)


def missing_warehouse() -> Column:
    """Some material line has no warehouse once the card's default fills blank ones."""
    return F.exists(
        F.coalesce(F.col("materials"), F.array()),
        lambda x: blank(x["warehouse"]) & blank(F.col("set_warehouse")),
    )


def missing_supplier() -> Column:
    """Some service line has no supplier."""
    return F.exists(F.coalesce(F.col("services"), F.array()), lambda x: blank(x["supplier"]))


def billed_elsewhere(cards: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cards with ``__billed``: true when some purchase invoice names the card in ``job_card``."""
    named = invoices.filter(F.col("job_card").isNotNull()).select(
        F.col("job_card").alias("name"), F.lit(True).alias("__billed")
    ).dropDuplicates(["name"])
    return cards.join(named, "name", "left").withColumn("__billed", F.coalesce("__billed", F.lit(False)))


def stock_entry_name(card: Column) -> Column:
    return F.concat(F.lit("STE-"), card)


def purchase_invoice_name(card: Column, supplier: Column) -> Column:
    return F.concat(F.lit("PINV-"), card, F.lit("-"), F.sha2(supplier, 256))


def material_issues(cards: DataFrame, drafts_only: bool = True) -> dict[str, DataFrame]:
    """Stock-issue lines that submitting draft cards would post.

    Cards considered: draft (or any, without ``drafts_only``), with materials,
    and no linked stock entry. A
    card with a material lacking a warehouse (after the card's default) is
    rejected. Returns ``lines``, ``entries`` (one submitted Material Issue
    per card, remark naming it) and ``rejects``.
    """
    c = cards.filter(_state(drafts_only) & _has_lines("materials") & blank("stock_entry"))
    rejects = c.filter(missing_warehouse()).select(F.col("name").alias("card"), F.lit("warehouse").alias("reason"))
    ok = c.filter(~missing_warehouse())
    lines = ok.select(F.col("name").alias("card"), "project", "set_warehouse", F.explode("materials").alias("m")).select(
        "card",
        F.col("m.idx").alias("idx"),
        "project",
        F.col("m.item_code").alias("item_code"),
        F.col("m.qty").alias("qty"),
        F.col("m.uom").alias("uom"),
        F.when(filled(F.col("m.warehouse")), F.col("m.warehouse")).otherwise(F.col("set_warehouse")).alias("s_warehouse"),
        n0_money(F.col("m.rate")).alias("basic_rate"),
    )
    entries = ok.select(
        stock_entry_name(F.col("name")).alias("name"),
        F.lit("Material Issue").alias("stock_entry_type"),
        F.col("name").alias("job_card"),
        "project",
        F.col("set_warehouse").alias("from_warehouse"),
        F.concat(F.lit("Materials consumed for Job Card "), F.col("name")).alias("remarks"),
        F.lit(1).alias("docstatus"),
    )
    return {"lines": lines, "entries": entries, "rejects": rejects}


def service_billing(cards: DataFrame, invoices: DataFrame, drafts_only: bool = True) -> dict[str, DataFrame]:
    """Purchase invoices that submitting draft cards would raise: one per (card, supplier).

    Cards considered: draft (or any, without ``drafts_only``), with services,
    no linked invoice and no invoice naming the card. A card with a service lacking a supplier is rejected.
    Returns ``invoices`` (one row per card and supplier), ``lines`` (invoice
    lines) and ``rejects``.
    """
    c = billed_elsewhere(cards, invoices).filter(
        _state(drafts_only) & _has_lines("services") & blank("purchase_invoice") & ~F.col("__billed")
    )
    rejects = c.filter(missing_supplier()).select(F.col("name").alias("card"), F.lit("supplier").alias("reason"))
    ok = c.filter(~missing_supplier()).withColumn(
        "__suppliers", F.size(F.array_distinct(F.transform("services", lambda x: x["supplier"])))
    )
    lines = ok.select(
        F.col("name").alias("card"), "project", "__suppliers", F.explode("services").alias("s")
    ).select(
        "card",
        "project",
        "__suppliers",
        F.col("s.supplier").alias("supplier"),
        F.col("s.idx").alias("idx"),
        F.col("s.item_code").alias("item_code"),
        F.col("s.qty").alias("qty"),
        F.col("s.uom").alias("uom"),
        F.col("s.rate").alias("rate"),
        F.col("s.amount").alias("amount"),
    )
    heads = lines.groupBy("card", "supplier").agg(
        F.min("idx").alias("first_idx"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(n0_money("amount")), F.lit(0)).cast(TOTAL).alias("grand_total"),
        F.first("project").alias("project"),
        (F.first("__suppliers") == 1).alias("single_link"),
    )
    inv_lines = lines.select(
        purchase_invoice_name(F.col("card"), F.col("supplier")).alias("parent"),
        "card",
        "supplier",
        "idx",
        "item_code",
        "qty",
        "uom",
        "rate",
        "amount",
        "project",
    )
    return {"invoices": heads, "lines": inv_lines, "rejects": rejects}


def post_by_hand(cards: DataFrame, invoices: DataFrame) -> dict[str, DataFrame]:
    """Issue the materials and bill the services of every card, whatever its state.

    ``result`` has one row per card and action ('issue', 'bill') with the
    reason of a refusal: 'empty', 'linked', then 'warehouse' or 'supplier'.
    The other outputs are the documents to write and the cards with links.
    """
    d = billed_elsewhere(cards, invoices)
    no_issue = (
        F.when(~_has_lines("materials"), F.lit("empty")).when(filled("stock_entry"), F.lit("linked")).when(missing_warehouse(), F.lit("warehouse"))
    )
    no_bill = (
        F.when(~_has_lines("services"), F.lit("empty"))
        .when(filled("purchase_invoice") | F.col("__billed"), F.lit("linked"))
        .when(missing_supplier(), F.lit("supplier"))
    )

    def action(name: str, reason: Column, documents: Column, lines: str) -> Column:
        done = reason.isNull()
        return F.struct(
            F.lit(name).alias("action"),
            reason.alias("reason"),
            F.when(done, documents).otherwise(0).cast("bigint").alias("documents"),
            F.when(done, F.size(lines)).otherwise(0).cast("bigint").alias("lines"),
            F.when(done, sum_amounts(F.col(lines))).otherwise(0).cast(TOTAL).alias("amount"),
        )

    suppliers = F.size(F.array_distinct(F.transform("services", lambda x: x["supplier"])))
    both = F.array(action("issue", no_issue, F.lit(1), "materials"), action("bill", no_bill, suppliers, "services"))
    issued, billed = material_issues(cards, drafts_only=False), service_billing(cards, invoices, drafts_only=False)
    heads = billed["invoices"].withColumn("name", purchase_invoice_name(F.col("card"), F.col("supplier"))).withColumn("docstatus", F.lit(1))
    linked = (
        cards.join(issued["entries"].select(F.col("job_card").alias("name"), F.col("name").alias("__entry")), "name", "left")
        .join(heads.filter("single_link").select(F.col("card").alias("name"), F.col("name").alias("__invoice")), "name", "left")
        .withColumn("stock_entry", F.coalesce("__entry", "stock_entry"))
        .withColumn("purchase_invoice", F.coalesce("__invoice", "purchase_invoice"))
    )
    return {
        "result": d.select(F.col("name").alias("card"), F.inline(both)),
        "stock_entries": issued["entries"],
        "stock_entry_lines": issued["lines"],
        "purchase_invoices": heads,
        "purchase_invoice_lines": billed["lines"],
        "cards": linked.select(*cards.columns),
    }


def submit_job_cards(cards: DataFrame, invoices: DataFrame, vouchers: DataFrame | None = None) -> dict[str, DataFrame]:
    """Submit every draft card: totals, stock issue, purchase invoices, status.

    Materials are issued unless the card has none or links a stock entry;
    services are billed unless it has none, links an invoice, or an
    invoice names it. A card with a material lacking a warehouse is
    rejected ('warehouse'), else one with a service lacking a supplier
    ('supplier'); rejected cards post nothing and keep their state.
    Accepted cards become Completed with docstatus 1; ``completion_date``
    is not set. The card's invoice link is set only when it has exactly
    one invoice. With ``vouchers``, ``submitted_entries`` has the draft stock
    entries that accepted cards with materials link, now submitted.
    """
    d = billed_elsewhere(cards.filter(F.col("docstatus") == 0), invoices)
    issue = _has_lines("materials") & blank("stock_entry")
    bill = _has_lines("services") & blank("purchase_invoice") & ~F.col("__billed")
    reason = F.when(issue & missing_warehouse(), F.lit("warehouse")).when(bill & missing_supplier(), F.lit("supplier"))
    d = d.withColumn("__issue", issue).withColumn("__bill", bill).withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    n_suppliers = F.size(F.array_distinct(F.transform(F.coalesce("services", F.array()), lambda x: x["supplier"])))
    m = sum_amounts(F.col("materials")).cast(TOTAL)
    s = sum_amounts(F.col("services")).cast(TOTAL)
    result = d.select(
        F.col("name").alias("card"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
        m.alias("total_material_cost"),
        s.alias("total_service_cost"),
        F.when(accepted & F.col("__issue"), F.size("materials")).otherwise(F.lit(0)).cast("bigint").alias("issue_lines"),
        F.when(accepted & F.col("__bill"), n_suppliers).otherwise(F.lit(0)).cast("bigint").alias("invoices"),
        F.when(accepted, F.lit("Completed")).otherwise(F.col("status")).alias("status"),
        F.when(accepted, F.lit(1)).otherwise(F.col("docstatus")).cast("int").alias("docstatus"),
    )
    ok = d.filter(accepted)
    issued = material_issues(ok.drop("__billed", "__issue", "__bill", "reason"))
    billed = service_billing(ok.drop("__billed", "__issue", "__bill", "reason"), invoices)
    new_invoices = billed["invoices"].select(
        purchase_invoice_name(F.col("card"), F.col("supplier")).alias("name"),
        "supplier",
        "project",
        F.col("card").alias("job_card"),
        "grand_total",
        F.lit(1).alias("docstatus"),
        "first_idx",
        "single_link",
    )
    single = new_invoices.filter("single_link").select(F.col("job_card").alias("name"), F.col("name").alias("__pi"))
    entry = issued["entries"].select(F.col("job_card").alias("name"), F.col("name").alias("__ste"))
    tot = job_card_totals(ok).select(
        F.col("card").alias("name"),
        F.round("total_material_cost", 4).cast(MONEY).alias("__m"),
        F.round("total_service_cost", 4).cast(MONEY).alias("__s"),
    )
    changed = (
        ok.drop("__billed", "__issue", "__bill", "reason")
        .join(tot, "name", "left")
        .join(entry, "name", "left")
        .join(single, "name", "left")
        .withColumn("status", F.lit("Completed"))
        .withColumn("docstatus", F.lit(1))
        .withColumn("total_material_cost", F.col("__m"))
        .withColumn("total_service_cost", F.col("__s"))
        .withColumn("stock_entry", F.coalesce("__ste", "stock_entry"))
        .withColumn("purchase_invoice", F.coalesce("__pi", "purchase_invoice"))
        .select(*cards.columns)
    )
    rejects = result.filter(F.col("outcome") == "rejected").select("card", "reason")
    linked = {}
    if vouchers is not None:
        linked["submitted_entries"] = linked_entries(ok.filter(_has_lines("materials")), vouchers, 0).withColumn("docstatus", F.lit(1))
    return linked | {
        "result": result,
        "cards": changed,
        "stock_entries": issued["entries"],
        "stock_entry_lines": issued["lines"],
        "purchase_invoices": new_invoices,
        "purchase_invoice_lines": billed["lines"],
        "rejects": rejects,
    }


def cancel_job_cards(cards: DataFrame, invoices: DataFrame, vouchers: DataFrame | None = None) -> dict[str, DataFrame]:
    """Cancel every submitted card and reverse its postings.

    The invoices a card reversed are the submitted purchase invoices named
    by its link or naming it in ``job_card``; the two matches are separate
    equi-joins, unioned and de-duplicated, never one join on an OR. With
    ``vouchers``, ``stock_entries`` has the submitted entries that the cards
    link, now cancelled.
    """
    sub = cards.filter(F.col("docstatus") == 1)
    live = invoices.filter(F.col("docstatus") == 1).select(F.col("name").alias("invoice"), "job_card")
    by_link = sub.select(F.col("name").alias("card"), F.col("purchase_invoice").alias("invoice")).join(
        live.select("invoice"), "invoice"
    )
    by_card = live.filter(F.col("job_card").isNotNull()).select(F.col("job_card").alias("card"), "invoice").join(
        sub.select(F.col("name").alias("card")), "card"
    )
    pairs = by_link.unionByName(by_card).distinct()
    counts = pairs.groupBy("card").agg(F.count(F.lit(1)).alias("invoices_cancelled"))
    result = sub.select(F.col("name").alias("card"), "stock_entry").join(counts, "card", "left").select(
        "card",
        F.lit("Cancelled").alias("status"),
        F.lit(2).cast("int").alias("docstatus"),
        F.coalesce("invoices_cancelled", F.lit(0)).cast("bigint").alias("invoices_cancelled"),
        filled("stock_entry").alias("stock_entry_cancelled"),
    )
    cancelled_invoices = invoices.join(pairs.select(F.col("invoice").alias("name")).distinct(), "name", "left_semi").withColumn(
        "docstatus", F.lit(2)
    )
    changed_cards = sub.withColumn("status", F.lit("Cancelled")).withColumn("docstatus", F.lit(2))
    out = {"result": result, "cards": changed_cards, "purchase_invoices": cancelled_invoices}
    if vouchers is not None:
        out["stock_entries"] = linked_entries(sub, vouchers, 1).withColumn("docstatus", F.lit(2))
    return out


def sales_invoice_name(task: Column) -> Column:
    return F.concat(F.lit("SINV-"), task)


def invoice_tasks(tasks: DataFrame, projects: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """One draft, one-line sales invoice per task not yet invoiced.

    Rejects, in order: no project, no customer (unknown project or blank
    customer), no item code. qty is the task's, 1 when NULL or 0; rate is
    the task's when non-zero, else ``boq_amount / qty`` rounded half up to
    4 places. The sales order is the project's resolved order.
    """
    t = tasks.filter(blank("sales_invoice"))
    p = projects.select(F.col("name").alias("project"), F.col("customer").alias("__customer"), F.lit(True).alias("__known"))
    so = resolve_sales_order(projects, orders).select("project", F.col("sales_order").alias("__so"))
    # Tasks without a project skip the joins, so their NULL keys never meet in one partition.
    with_project = t.filter(filled("project")).join(p, "project", "left").join(so, "project", "left")
    without = t.filter(blank("project")).select(
        "*",
        F.lit(None).cast("string").alias("__customer"),
        F.lit(None).cast("boolean").alias("__known"),
        F.lit(None).cast("string").alias("__so"),
    )
    j = with_project.unionByName(without)
    reason = (
        F.when(blank("project"), F.lit("no project"))
        .when(F.col("__known").isNull() | blank("__customer"), F.lit("no customer"))
        .when(blank("item_code"), F.lit("no item"))
    )
    j = j.withColumn("__reason", reason)
    rejects = j.filter(F.col("__reason").isNotNull()).select(F.col("name").alias("task"), F.col("__reason").alias("reason"))
    ok = j.filter(F.col("__reason").isNull())
    qty = F.when(F.coalesce(F.col("qty"), F.lit(0)) == 0, F.lit(1).cast(MONEY)).otherwise(F.col("qty"))
    fallback = F.round(n0_money("boq_amount").cast("decimal(38,18)") / qty, 4)
    rate = F.when(F.coalesce(F.col("rate"), F.lit(0)) != 0, F.col("rate")).otherwise(fallback).cast(MONEY)
    rows = ok.select(
        F.col("name").alias("task"),
        "project",
        F.col("__customer").alias("customer"),
        "item_code",
        qty.cast(MONEY).alias("qty"),
        rate.alias("rate"),
        mul_money(qty, rate).cast(TOTAL).alias("amount"),
        F.when(filled("description"), F.col("description")).otherwise(F.col("subject")).alias("description"),
        F.col("__so").alias("sales_order"),
    )
    invoices = rows.select(
        sales_invoice_name(F.col("task")).alias("name"),
        "customer",
        "project",
        "sales_order",
        F.lit(0).alias("docstatus"),
        F.col("amount").alias("grand_total"),
        "task",
    )
    links = rows.select(F.col("task").alias("name"), sales_invoice_name(F.col("task")).alias("sales_invoice"))
    return {"rows": rows, "invoices": invoices, "links": links, "rejects": rejects}


# ---- jobs over a folder of tables -------------------------------------------------


def run_material_issues(spark: SparkSession, root: str) -> DataFrame:
    return material_issues(Tables(spark, root).job_card)["lines"]


def run_service_billing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    inv = service_billing(t.job_card, t.purchase_invoice)["invoices"]
    return inv.select("card", "supplier", "first_idx", "lines", "grand_total", "project", "single_link")


def run_job_card_manual_posting(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return post_by_hand(t.job_card, t.purchase_invoice)["result"]


def run_job_card_submission(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return submit_job_cards(t.job_card, t.purchase_invoice)["result"]


def run_job_card_cancellation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cancel_job_cards(t.job_card, t.purchase_invoice)["result"]


def run_task_sales_invoicing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoice_tasks(t.task, t.project, t.sales_order)["rows"]


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

_M = """m AS (SELECT j.name AS card, j.project, j.set_warehouse, x.idx, x.item_code, x.qty, x.uom, x.rate,
    CASE WHEN x.warehouse IS NOT NULL AND x.warehouse <> '' THEN x.warehouse
         WHEN j.set_warehouse IS NOT NULL AND j.set_warehouse <> '' THEN j.set_warehouse END AS wh
  FROM job_card j CROSS JOIN UNNEST(j.materials) AS u(x)
  WHERE j.docstatus = 0 AND (j.stock_entry IS NULL OR j.stock_entry = ''))"""

MATERIAL_ISSUES_SQL = f"""WITH {_M}
SELECT card, idx, project, item_code, qty, uom, wh AS s_warehouse, COALESCE(rate, 0) AS basic_rate FROM m
WHERE card NOT IN (SELECT card FROM m WHERE wh IS NULL)"""

_S = """named AS (SELECT DISTINCT job_card FROM purchase_invoice WHERE job_card IS NOT NULL),
s AS (SELECT j.name AS card, j.project, x.idx, x.supplier, x.amount
  FROM job_card j CROSS JOIN UNNEST(j.services) AS u(x)
  WHERE j.docstatus = 0 AND (j.purchase_invoice IS NULL OR j.purchase_invoice = '')
    AND j.name NOT IN (SELECT job_card FROM named)),
ok AS (SELECT * FROM s WHERE card NOT IN (SELECT card FROM s WHERE supplier IS NULL OR supplier = ''))"""

SERVICE_BILLING_SQL = f"""WITH {_S},
n AS (SELECT card, COUNT(DISTINCT supplier) AS k FROM ok GROUP BY card)
SELECT ok.card, supplier, MIN(idx) AS first_idx, COUNT(*) AS lines, SUM(COALESCE(amount, 0)) AS grand_total,
  ANY_VALUE(project) AS project, ANY_VALUE(n.k) = 1 AS single_link
FROM ok JOIN n ON n.card = ok.card GROUP BY ok.card, supplier"""

JOB_CARD_CANCELLATION_SQL = """
WITH sub AS (SELECT * FROM job_card WHERE docstatus = 1),
pi AS (SELECT name, job_card FROM purchase_invoice WHERE docstatus = 1),
pairs AS (
  SELECT s.name AS card, pi.name AS inv FROM sub s JOIN pi ON pi.name = s.purchase_invoice
  UNION
  SELECT s.name, pi.name FROM sub s JOIN pi ON pi.job_card = s.name)
SELECT s.name AS card, 'Cancelled' AS status, 2 AS docstatus,
  (SELECT COUNT(*) FROM pairs p WHERE p.card = s.name) AS invoices_cancelled,
  COALESCE(s.stock_entry <> '', false) AS stock_entry_cancelled
FROM sub s"""

JOB_CARD_SUBMISSION_SQL = """
WITH named AS (SELECT DISTINCT job_card FROM purchase_invoice WHERE job_card IS NOT NULL),
d AS (
  SELECT j.*,
    len(j.materials) > 0 AND (j.stock_entry IS NULL OR j.stock_entry = '') AS issue,
    len(j.services) > 0 AND (j.purchase_invoice IS NULL OR j.purchase_invoice = '')
      AND j.name NOT IN (SELECT job_card FROM named) AS bill,
    len(list_filter(j.materials, lambda x: (x.warehouse IS NULL OR x.warehouse = '')
      AND (j.set_warehouse IS NULL OR j.set_warehouse = ''))) > 0 AS no_wh,
    len(list_filter(j.services, lambda x: x.supplier IS NULL OR x.supplier = '')) > 0 AS no_sup
  FROM job_card j WHERE j.docstatus = 0),
r AS (SELECT *, CASE WHEN issue AND no_wh THEN 'warehouse' WHEN bill AND no_sup THEN 'supplier' END AS reason FROM d)
SELECT name AS card, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
  COALESCE(list_sum(list_transform(materials, lambda x: COALESCE(x.amount, 0))), 0) AS total_material_cost,
  COALESCE(list_sum(list_transform(services, lambda x: COALESCE(x.amount, 0))), 0) AS total_service_cost,
  CASE WHEN reason IS NULL AND issue THEN len(materials) ELSE 0 END AS issue_lines,
  CASE WHEN reason IS NULL AND bill THEN len(list_distinct(list_transform(services, lambda x: x.supplier))) ELSE 0 END AS invoices,
  CASE WHEN reason IS NULL THEN 'Completed' ELSE status END AS status,
  CASE WHEN reason IS NULL THEN 1 ELSE docstatus END AS docstatus
FROM r"""

TASK_SALES_INVOICING_SQL = """
WITH latest AS (
  SELECT project, name FROM sales_order WHERE docstatus = 1 AND project IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project ORDER BY creation DESC, name DESC) = 1),
t AS (
  SELECT t.*, p.name AS pname, p.customer AS pcustomer,
    CASE WHEN p.sales_order IS NOT NULL AND p.sales_order <> '' THEN p.sales_order ELSE l.name END AS so,
    CASE WHEN COALESCE(t.qty, 0) = 0 THEN CAST(1 AS DECIMAL(18,4)) ELSE t.qty END AS q
  FROM task t LEFT JOIN project p ON p.name = t.project LEFT JOIN latest l ON l.project = p.name
  WHERE t.sales_invoice IS NULL OR t.sales_invoice = ''),
ok AS (
  SELECT *, CASE WHEN COALESCE(rate, 0) <> 0 THEN rate
    ELSE CAST(round(CAST(COALESCE(boq_amount, 0) AS DECIMAL(38,10)) / q, 4) AS DECIMAL(18,4)) END AS r
  FROM t WHERE project IS NOT NULL AND project <> '' AND pname IS NOT NULL
    AND pcustomer IS NOT NULL AND pcustomer <> '' AND item_code IS NOT NULL AND item_code <> '')
SELECT name AS task, project, pcustomer AS customer, item_code, q AS qty, r AS rate,
  CAST(q AS DECIMAL(19,4)) * CAST(r AS DECIMAL(19,4)) AS amount,
  CASE WHEN description IS NOT NULL AND description <> '' THEN description ELSE subject END AS description,
  so AS sales_order
FROM ok"""

JOB_CARD_MANUAL_POSTING_SQL = """
WITH c AS (SELECT *, COALESCE(len(materials), 0) AS nm, COALESCE(len(services), 0) AS ns,
    COALESCE(purchase_invoice, '') <> '' OR name IN (SELECT job_card FROM purchase_invoice WHERE job_card IS NOT NULL) AS billed
  FROM job_card),
a AS (
  SELECT name AS card, 'issue' AS action, CASE WHEN nm = 0 THEN 'empty' WHEN stock_entry <> '' THEN 'linked'
      WHEN COALESCE(set_warehouse, '') = '' AND len(list_filter(materials, lambda x: COALESCE(x.warehouse, '') = '')) > 0 THEN 'warehouse' END AS reason,
    1 AS documents, nm AS lines, list_sum(list_transform(materials, lambda x: COALESCE(x.amount, 0))) AS amount FROM c
  UNION ALL
  SELECT name, 'bill', CASE WHEN ns = 0 THEN 'empty' WHEN billed THEN 'linked'
      WHEN len(list_filter(services, lambda x: COALESCE(x.supplier, '') = '')) > 0 THEN 'supplier' END,
    len(list_distinct(list_transform(services, lambda x: x.supplier))), ns,
    list_sum(list_transform(services, lambda x: COALESCE(x.amount, 0))) FROM c)
SELECT card, action, reason, CASE WHEN reason IS NULL THEN documents ELSE 0 END AS documents,
  CASE WHEN reason IS NULL THEN lines ELSE 0 END AS lines,
  CAST(CASE WHEN reason IS NULL THEN amount ELSE 0 END AS DECIMAL(38,4)) AS amount
FROM a"""
