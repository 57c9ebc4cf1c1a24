"""Load-time validation: declared defaults, then required, enum and link rules.

Tables are read with their declared schemas. Defaults are applied first;
then each row (or child line of a job card) is checked against its rules.
All failed rules of a row are produced at once by exploding an array of
optional rule names, so one pass over a table finds every violation.
Link checks are left-anti joins against the referenced table's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import COST_TYPES, TASK_STATUSES, blank, filled
from siteledger.sources.tables import Tables

# Row types a BOQ line may carry.
ROW_TYPES = ["Section", "Sub-Section"]
# Statuses a job card may carry.
CARD_STATUSES = ["Draft", "In Progress", "Completed", "Cancelled"]


def _violations(df: DataFrame, table: str, name: Column, rules: list[Column]) -> DataFrame:
    return df.select(
        F.lit(table).alias("table"),
        name.alias("name"),
        F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("rule"),
    )


def _rule(cond: Column, rule: str) -> Column:
    return F.when(cond, F.lit(rule))


def _keys(df: DataFrame, col: str = "name") -> DataFrame:
    return df.select(F.col(col).alias("__key"), F.lit(True).alias("__exists")).dropDuplicates(["__key"])


def _with_link(df: DataFrame, col: Column, keys: DataFrame, flag: str) -> DataFrame:
    j = df.join(keys, col == F.col("__key"), "left")
    return j.withColumn(flag, F.coalesce("__exists", F.lit(False))).drop("__key", "__exists")


def boq_line_defaults(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("row_type", F.when(blank("row_type"), F.lit("Sub-Section")).otherwise(F.col("row_type")))
        .withColumn("item_type", F.when(blank("item_type"), F.lit("Material")).otherwise(F.col("item_type")))
        .withColumn("qty", F.coalesce(F.col("qty"), F.lit(1).cast("decimal(18,4)")))
    )


def job_card_defaults(cards: DataFrame) -> DataFrame:
    return cards.withColumn("status", F.when(blank("status"), F.lit("Draft")).otherwise(F.col("status")))


def validate_tables(
    lines: DataFrame, tasks: DataFrame, cards: DataFrame, projects: DataFrame, items: DataFrame
) -> dict[str, DataFrame]:
    """Every violation as ``(table, name, rule)``, and the valid rows with defaults applied.

    Returns ``rejects`` and ``valid_boq_line``, ``valid_task``,
    ``valid_job_card``; a row with any violation (for a card, also one of
    its lines) is withheld from the valid output.
    """
    bl = _with_link(boq_line_defaults(lines), F.col("parent"), _keys(projects), "__parent_ok")
    bl_rules = _violations(
        bl,
        "boq_line",
        F.col("name"),
        [
            _rule(blank("title"), "required:title"),
            _rule(~F.col("row_type").isin(ROW_TYPES), "enum:row_type"),
            _rule(~F.col("item_type").isin(COST_TYPES), "enum:item_type"),
            _rule(~F.col("__parent_ok"), "link:parent"),
        ],
    )
    tk_rules = _violations(
        tasks,
        "task",
        F.col("name"),
        [_rule(F.col("status").isNotNull() & ~F.col("status").isin(TASK_STATUSES), "enum:status")],
    )
    jc = _with_link(job_card_defaults(cards), F.col("task"), _keys(tasks), "__task_ok")
    jc_rules = _violations(
        jc,
        "job_card",
        F.col("name"),
        [
            _rule(blank("task"), "required:task"),
            _rule(filled("task") & ~F.col("__task_ok"), "link:task"),
            _rule(~F.col("status").isin(CARD_STATUSES), "enum:status"),
        ],
    )
    item_keys = _keys(items)

    def line_rules(kind: str, arr: str, extra: bool) -> DataFrame:
        ln = cards.select(F.col("name").alias("__card"), F.explode(F.coalesce(arr, F.array())).alias("l")).select(
            "__card", "l.*"
        )
        ln = _with_link(ln, F.col("item_code"), item_keys, "__item_ok")
        rules = [
            _rule(blank("item_code"), "required:item_code"),
            _rule(F.col("qty").isNull(), "required:qty"),
            _rule(filled("item_code") & ~F.col("__item_ok"), "link:item_code"),
        ]
        if extra:
            rules.append(_rule(blank("supplier"), "required:supplier"))
        v = _violations(ln, kind, F.col("name"), rules)
        bad_cards = _violations(ln, kind, F.col("__card"), rules).select(F.col("name").alias("__bad")).distinct()
        return v, bad_cards

    mat_v, mat_bad = line_rules("job_card_material", "materials", False)
    svc_v, svc_bad = line_rules("job_card_service", "services", True)
    rejects = bl_rules.unionByName(tk_rules).unionByName(jc_rules).unionByName(mat_v).unionByName(svc_v).distinct()

    def withheld(df: DataFrame, table: str) -> DataFrame:
        bad = rejects.filter(F.col("table") == table).select(F.col("name").alias("__bad")).distinct()
        return df.join(bad, F.col("name") == F.col("__bad"), "left_anti")

    valid_cards = withheld(job_card_defaults(cards), "job_card")
    for bad in (mat_bad, svc_bad):
        valid_cards = valid_cards.join(bad, F.col("name") == F.col("__bad"), "left_anti")
    return {
        "rejects": rejects,
        "valid_boq_line": withheld(boq_line_defaults(lines), "boq_line"),
        "valid_task": withheld(tasks, "task"),
        "valid_job_card": valid_cards,
    }


def run_table_load_validation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate_tables(t.boq_line, t.task, t.job_card, t.project, t.item_master)["rejects"]


TABLE_LOAD_VALIDATION_SQL = """
WITH b AS (SELECT name, title, parent,
    CASE WHEN row_type IS NULL OR row_type = '' THEN 'Sub-Section' ELSE row_type END AS rt,
    CASE WHEN item_type IS NULL OR item_type = '' THEN 'Material' ELSE item_type END AS it FROM boq_line),
j AS (SELECT name, task, CASE WHEN status IS NULL OR status = '' THEN 'Draft' ELSE status END AS st FROM job_card),
m AS (SELECT x.name, x.item_code, x.qty FROM job_card c CROSS JOIN UNNEST(c.materials) AS u(x)),
s AS (SELECT x.name, x.item_code, x.qty, x.supplier FROM job_card c CROSS JOIN UNNEST(c.services) AS u(x))
SELECT DISTINCT * FROM (
  SELECT 'boq_line' AS "table", name, 'required:title' AS rule FROM b WHERE title IS NULL OR title = ''
  UNION ALL SELECT 'boq_line', name, 'enum:row_type' FROM b WHERE rt NOT IN ('Section', 'Sub-Section')
  UNION ALL SELECT 'boq_line', name, 'enum:item_type' FROM b WHERE it NOT IN ('Material', 'Labour', 'Equipment', 'Subcontract', 'Preliminary')
  UNION ALL SELECT 'boq_line', name, 'link:parent' FROM b WHERE parent NOT IN (SELECT name FROM project)
  UNION ALL SELECT 'task', name, 'enum:status' FROM task
    WHERE status IS NOT NULL AND status NOT IN ('Open', 'Working', 'Pending Review', 'Overdue', 'Completed', 'Cancelled')
  UNION ALL SELECT 'job_card', name, 'required:task' FROM j WHERE task IS NULL OR task = ''
  UNION ALL SELECT 'job_card', name, 'link:task' FROM j WHERE task <> '' AND task NOT IN (SELECT name FROM task)
  UNION ALL SELECT 'job_card', name, 'enum:status' FROM j WHERE st NOT IN ('Draft', 'In Progress', 'Completed', 'Cancelled')
  UNION ALL SELECT 'job_card_material', name, 'required:item_code' FROM m WHERE item_code IS NULL OR item_code = ''
  UNION ALL SELECT 'job_card_material', name, 'required:qty' FROM m WHERE qty IS NULL
  UNION ALL SELECT 'job_card_material', name, 'link:item_code' FROM m WHERE item_code <> '' AND item_code NOT IN (SELECT name FROM item_master)
  UNION ALL SELECT 'job_card_service', name, 'required:item_code' FROM s WHERE item_code IS NULL OR item_code = ''
  UNION ALL SELECT 'job_card_service', name, 'required:qty' FROM s WHERE qty IS NULL
  UNION ALL SELECT 'job_card_service', name, 'link:item_code' FROM s WHERE item_code <> '' AND item_code NOT IN (SELECT name FROM item_master)
  UNION ALL SELECT 'job_card_service', name, 'required:supplier' FROM s WHERE supplier IS NULL OR supplier = '')"""
