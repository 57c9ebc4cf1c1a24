"""Checks that job cards have the postings they should: one stock issue, and one invoice per supplier over their services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, n0_money, sum0
from siteledger.sources.tables import Tables

REMARK = "Field Job Card: "
#: Sums that differ by no more than this are taken as equal.
CLOSE = 0.01


def _remarked() -> Column:
    """The card that a posting's remarks name."""
    return F.when(F.startswith("remarks", F.lit(REMARK)), F.substring("remarks", len(REMARK) + 1, 1 << 30))


def _linked(cards: DataFrame, link: str, postings: DataFrame, named_by: list[Column], *columns: str) -> DataFrame:
    """Each pair of a card and a posting that the card or the posting links, once."""
    own = cards.select(F.col("name").alias("card"), F.col(link).alias("name")).where("name IS NOT NULL").join(postings, "name")
    named = postings.select(F.explode(F.array_distinct(F.array_compact(F.array(*named_by)))).alias("card"), "name", *columns)
    return own.select("card", "name", *columns).unionByName(named).dropDuplicates(["card", "name"])


def posting_audit(cards: DataFrame, vouchers: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per card and finding: postings missing, doubled, left over after cancellation, or other than the card's services."""
    entries = vouchers.where((F.col("doctype") == "Stock Entry") & (F.col("docstatus") == 1)).select("name", "remarks")
    bills = invoices.where("docstatus = 1").select("name", "remarks", "job_card", "supplier", "grand_total")
    issued = _linked(cards, "stock_entry", entries, [_remarked()]).groupBy("card").agg(F.count("*").alias("issues"))
    billed = _linked(cards, "purchase_invoice", bills, [F.col("job_card"), _remarked()], "supplier", "grand_total")
    billed = billed.groupBy("card", "supplier").agg(F.count("*").alias("n"), sum0("grand_total").alias("total"))
    billed = billed.groupBy("card").agg(F.sum("n").alias("bills"), F.max("n").alias("most"), sum0("total").alias("total"))

    amounts = F.aggregate("services", F.lit(0).cast(TOTAL), lambda a, s: (a + n0_money(s["amount"])).cast(TOTAL))
    checked = cards.where("docstatus IN (1, 2)").select(F.col("name").alias("card"), "docstatus", (F.size("materials") > 0).alias("materials"), (F.size("services") > 0).alias("services"), amounts.alias("amounts"))
    checked = checked.join(issued, "card", "left").join(billed, "card", "left").fillna(0, ["issues", "bills", "most"])
    live, issues, bills = F.col("docstatus") == 1, F.col("issues"), F.col("bills")
    findings = [
        ("not issued", live & F.col("materials") & (issues == 0), issues),
        ("issued twice", live & (issues > 1), issues),
        ("not billed", live & F.col("services") & (bills == 0), bills),
        ("billed twice", live & (F.col("most") > 1), bills),
        ("billed differently", live & F.col("services") & (bills > 0) & (F.abs(F.col("total") - F.col("amounts")) > F.lit(CLOSE).cast(TOTAL)), bills),
        ("issue left over", ~live & (issues > 0), issues),
        ("bill left over", ~live & (bills > 0), bills),
    ]
    found = F.array_compact(F.array(*(F.when(applies, F.struct(F.lit(name).alias("finding"), n.alias("postings"))) for name, applies, n in findings)))
    return checked.select("card", F.inline(found))


def run_job_card_posting_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting_audit(t.job_card, t.voucher, t.purchase_invoice)


# ---- SQL stating the result for DuckDB, used by the tests ---------------------------

JOB_CARD_POSTING_AUDIT_SQL = """
WITH i AS (SELECT j.name AS card, COUNT(*) AS n FROM job_card j JOIN voucher v ON v.name = j.stock_entry OR v.remarks = 'Field Job Card: ' || j.name
  WHERE v.doctype = 'Stock Entry' AND v.docstatus = 1 GROUP BY j.name),
p AS (SELECT j.name AS card, p.supplier, p.grand_total FROM job_card j
  JOIN purchase_invoice p ON p.name = j.purchase_invoice OR p.job_card = j.name OR p.remarks = 'Field Job Card: ' || j.name WHERE p.docstatus = 1),
b AS (SELECT card, COUNT(*) AS n, SUM(grand_total) AS total FROM p GROUP BY card),
m AS (SELECT card, MAX(n) AS most FROM (SELECT card, supplier, COUNT(*) AS n FROM p GROUP BY card, supplier) GROUP BY card),
c AS (SELECT j.name AS card, docstatus, LEN(materials) AS ms, LEN(services) AS ss, COALESCE(i.n, 0) AS issues, COALESCE(b.n, 0) AS bills, COALESCE(most, 0) AS most,
    total, COALESCE(LIST_SUM(LIST_TRANSFORM(services, lambda s: COALESCE(s.amount, 0))), 0) AS amounts
  FROM job_card j LEFT JOIN i ON i.card = j.name LEFT JOIN b ON b.card = j.name LEFT JOIN m ON m.card = j.name)
SELECT card, 'not issued' AS finding, issues AS postings FROM c WHERE docstatus = 1 AND ms > 0 AND issues = 0
UNION ALL SELECT card, 'issued twice', issues FROM c WHERE docstatus = 1 AND issues > 1
UNION ALL SELECT card, 'not billed', bills FROM c WHERE docstatus = 1 AND ss > 0 AND bills = 0
UNION ALL SELECT card, 'billed twice', bills FROM c WHERE docstatus = 1 AND most > 1
UNION ALL SELECT card, 'billed differently', bills FROM c WHERE docstatus = 1 AND ss > 0 AND bills > 0 AND ABS(total - amounts) > 0.01
UNION ALL SELECT card, 'issue left over', issues FROM c WHERE docstatus = 2 AND issues > 0
UNION ALL SELECT card, 'bill left over', bills FROM c WHERE docstatus = 2 AND bills > 0"""
