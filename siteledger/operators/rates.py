"""BOQ lines priced far from what projects usually pay for the same item and unit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, filled, n0_money
from siteledger.sources.tables import Tables


def rate_outliers(lines: DataFrame, factor: float = 3, min_projects: int = 5) -> DataFrame:
    """Lines whose rate is more than ``factor`` times the usual one, or less than its ``factor``-th part, with the money at stake.

    The usual rate is the median over projects of each project's own median, so a project with many lines weighs no
    more than others. It is only taken where ``min_projects`` have one.
    """
    priced = lines.where(~F.coalesce(F.col("row_type") == "Section", F.lit(False)) & filled("item_code") & filled("uom") & (F.col("rate") > 0))
    middle = lambda c: F.percentile(c, F.lit(0.5))
    own = priced.groupBy("item_code", "uom", "parent").agg(middle("rate").alias("rate"))
    usual = own.groupBy("item_code", "uom").agg(middle("rate").cast("decimal(18,6)").alias("usual_rate"), F.count("*").alias("projects")).where(F.col("projects") >= min_projects)
    times, rate = F.lit(Decimal(str(factor))), F.col("rate")
    far = (rate > times * F.col("usual_rate")) | (rate * times < F.col("usual_rate"))
    excess = n0_money("qty") * (rate - F.col("usual_rate")).cast("decimal(19,6)")  # exact, rounded once
    found = priced.join(usual, ["item_code", "uom"]).where(far)
    return found.select(F.col("name").alias("line"), F.col("parent").alias("project"), "item_code", "uom", "rate", F.col("usual_rate").cast("decimal(38,6)").alias("usual_rate"), "projects", excess.cast(TOTAL).alias("excess"))


def run_boq_rate_outliers(spark: SparkSession, root: str, factor: float = 3, min_projects: int = 5) -> DataFrame:
    return rate_outliers(Tables(spark, root).boq_line, factor, min_projects)


# ---- SQL stating the result for DuckDB, used by the tests ---------------------------

BOQ_RATE_OUTLIERS_SQL = """
WITH p AS (SELECT * FROM boq_line WHERE row_type IS DISTINCT FROM 'Section' AND item_code <> '' AND uom <> '' AND rate > 0),
o AS (SELECT item_code, uom, parent, MEDIAN(rate::DOUBLE) AS r FROM p GROUP BY ALL),
u AS (SELECT item_code, uom, MEDIAN(r)::DECIMAL(18,6) AS usual_rate, COUNT(*) AS projects FROM o GROUP BY ALL HAVING COUNT(*) >= 5)
SELECT name AS line, parent AS project, item_code, uom, rate, usual_rate, projects, ROUND(COALESCE(qty, 0) * (rate - usual_rate), 4) AS excess
FROM p JOIN u USING (item_code, uom) WHERE rate > 3 * usual_rate OR rate * 3 < usual_rate"""
