"""The project ledger: every project's income and cost by day, and what each project has earned against what it billed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteledger.functions.exprs import TOTAL, lit_date, month_start, n0_money, ns, sum0
from siteledger.sources.partitioned import PartitionedTable
from siteledger.sources.tables import Tables, shared_dir

AS_OF = dt.date(2026, 3, 20)
SINCE = dt.date(2026, 3, 1)
LEDGER = "kind string, document string, project string, ledger_date date, amount decimal(38,4)"
COLUMNS = ["kind", "document", "project", "ledger_date", "amount"]


def documents(sales: DataFrame, purchases: DataFrame, cards: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every invoice and job card as a ledger row, with its ``docstatus``, ``creation`` and ``modified``.

    Sales count as income, purchases and the materials of cards as cost; the services of cards come in as purchases.
    A card belongs to the project of its task.
    """
    state = ["docstatus", "creation", "modified"]

    def invoices(kind: str, of: DataFrame, amount) -> DataFrame:
        return of.select(F.lit(kind).alias("kind"), F.col("name").alias("document"), ns("project").alias("project"), F.col("posting_date").alias("ledger_date"), amount.cast(TOTAL).alias("amount"), *state)

    owner = tasks.select(F.col("name").alias("task"), ns("project").alias("project"))
    day = F.coalesce("completion_date", "scheduled_date", F.to_date("creation")).alias("ledger_date")
    used = cards.select(F.lit("material").alias("kind"), F.col("name").alias("document"), "task", day, (-n0_money("total_material_cost")).cast(TOTAL).alias("amount"), *state)
    used = used.join(owner, "task", "left").select(*COLUMNS, *state)
    return invoices("sale", sales, F.col("grand_total")).unionByName(invoices("purchase", purchases, -F.col("grand_total"))).unionByName(used)


def ledger_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored ledger under ``path``, in parts by month."""
    return PartitionedTable(spark, path, StructType.fromDDL(LEDGER), ["kind", "document"], F.date_format("ledger_date", "yyyy-MM"))


def update_ledger(ledger: PartitionedTable, found: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Bring all ``documents`` into the ledger, or those created or modified from ``since`` on; months without changes stay as they are.

    Documents that are no longer submitted leave the ledger. Returns per month how many were added, replaced and removed.
    """
    if since is not None:
        found = found.where((F.col("creation") >= lit_date(since)) | (F.col("modified") >= lit_date(since)))
    submitted = F.coalesce(F.col("docstatus") == 1, F.lit(False))
    return ledger.upsert(found.where(submitted), gone=found.where(~submitted))


def run_project_ledger(spark: SparkSession, root: str, since: dt.date = SINCE) -> DataFrame:
    """The ledger after a first load of the documents created before ``since`` and an update with all later ones and later changes."""
    t = Tables(spark, root)
    found = documents(t.sales_invoice, t.purchase_invoice, t.job_card, t.task)
    ledger = ledger_table(spark, f"{shared_dir(spark)}/project-ledger-{uuid.uuid4().hex}")
    update_ledger(ledger, found.where(F.col("creation") < lit_date(since)))
    update_ledger(ledger, found, since)
    return ledger.read()


def billing_position(projects: DataFrame, orders: DataFrame, found: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per project and month, the revenue earned by its costs so far, and how far billing is ahead of it.

    ``found`` are ledger ``documents``. A project earns its contract in step with its costs against their estimate.
    Months run from the project's first document to ``as_of``, those without any included.
    """
    t = lit_date(as_of)
    submitted = F.col("docstatus") == 1
    agreed = orders.where(submitted & (F.col("transaction_date") <= t)).groupBy("project").agg(sum0("grand_total").alias("contract"))
    agreed = projects.where("estimated_costing > 0").select(F.col("name").alias("project"), "estimated_costing").join(agreed.where("contract > 0"), "project")
    sale, zero = F.col("kind") == "sale", F.lit(0).cast(TOTAL)
    flows = found.where(submitted & (F.col("ledger_date") <= t) & F.col("project").isNotNull()).groupBy("project", F.trunc("ledger_date", "month").alias("month"))
    flows = flows.agg(sum0(F.when(~sale, -F.col("amount"))).alias("cost"), sum0(F.when(sale, F.col("amount"))).alias("billed"))
    # From here on there is one row per project and month, however many documents there are.
    months = F.sequence(F.col("month"), F.lit(month_start(as_of)), F.expr("INTERVAL 1 MONTH"))
    every = flows.groupBy("project").agg(F.min("month").alias("month")).select("project", F.explode(months).alias("month"), zero.alias("cost"), zero.alias("billed"))
    every = flows.unionByName(every).groupBy("project", "month").agg(sum0("cost").alias("cost"), sum0("billed").alias("billed"))
    so_far = Window.partitionBy("project").orderBy("month")
    summed = every.select("project", "month", *(F.sum(c).over(so_far).cast(TOTAL).alias(c) for c in ("cost", "billed"))).join(agreed, "project")
    contract = F.col("contract").cast("double")
    earned = F.greatest(F.lit(0.0), F.least(contract, contract * F.col("cost").cast("double") / F.col("estimated_costing").cast("double")))
    return summed.select("project", "month", "contract", "cost", "billed", earned.alias("earned"), (F.col("billed").cast("double") - earned).alias("overbilled"))


def run_project_billing_position(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return billing_position(t.project, t.sales_order, documents(t.sales_invoice, t.purchase_invoice, t.job_card, t.task), as_of)


# ---- SQL stating the results for DuckDB, used by the tests --------------------------

PROJECT_LEDGER_SQL = """
SELECT 'sale' AS kind, name AS document, NULLIF(project, '') AS project, posting_date AS ledger_date, grand_total AS amount FROM sales_invoice WHERE docstatus = 1
UNION ALL SELECT 'purchase', name, NULLIF(project, ''), posting_date, -grand_total FROM purchase_invoice WHERE docstatus = 1
UNION ALL SELECT 'material', j.name, NULLIF(t.project, ''), COALESCE(completion_date, scheduled_date, j.creation::DATE), -COALESCE(total_material_cost, 0)
  FROM job_card j LEFT JOIN task t ON t.name = j.task WHERE j.docstatus = 1"""

PROJECT_BILLING_POSITION_SQL = f"""
WITH l AS (SELECT * FROM ({PROJECT_LEDGER_SQL}) WHERE ledger_date <= DATE '2026-03-20'),
o AS (SELECT project, SUM(grand_total) AS contract FROM sales_order WHERE docstatus = 1 AND transaction_date <= DATE '2026-03-20' GROUP BY project),
m AS (SELECT project, UNNEST(GENERATE_SERIES(DATE_TRUNC('month', MIN(ledger_date)), DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS month FROM l GROUP BY project),
s AS (SELECT m.project, m.month, COALESCE(-SUM(amount) FILTER (kind <> 'sale'), 0) AS cost, COALESCE(SUM(amount) FILTER (kind = 'sale'), 0) AS billed
  FROM m JOIN l ON l.project = m.project AND l.ledger_date < m.month + INTERVAL 1 MONTH GROUP BY m.project, m.month)
SELECT s.project, month, contract, cost, billed, GREATEST(0, LEAST(contract::DOUBLE, contract::DOUBLE * cost::DOUBLE / estimated_costing::DOUBLE)) AS earned,
  billed::DOUBLE - GREATEST(0, LEAST(contract::DOUBLE, contract::DOUBLE * cost::DOUBLE / estimated_costing::DOUBLE)) AS overbilled
FROM s JOIN o USING (project) JOIN project p ON p.name = s.project WHERE contract > 0 AND estimated_costing > 0"""
