"""Bill of quantities: sections, reconciliation, roll-up, totals, task sync, imports.

A BOQ is an ordered list of lines per project (``parent``), ordered by
``idx``. A line whose ``row_type`` is exactly ``Section`` opens a section;
every other line belongs to the nearest preceding Section of its project,
or is "loose" before the first one. Amounts are recomputed as
``qty * rate`` in exact decimals; stored amounts are ignored.

Section assignment is a prefix scan, and a naive window partitioned by
project would put a hot project (a tenth or more of all lines) into a
single task. It is done in two levels instead: lines are cut into
fixed-width ``idx`` blocks, each block scans its own lines, and a small
per-block summary carries the last Section of earlier blocks forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.exprs import (
    MONEY,
    TOTAL,
    blank,
    cost_type,
    exact_sum,
    filled,
    line_amount,
    mul_money,
    n0_money,
)
from siteledger.operators.mirror import project_task_mirror, with_mirrors
from siteledger.sources.tables import Tables, apply_changes, cut_lineage

BLOCK = 4096
"""Width of the ``idx`` blocks of the two-level section scan."""

TOLERANCE = 0.01
"""A Section disagrees with its children when they differ by more than this."""


def assign_sections(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """All line columns plus ``is_section``, ``section_idx`` and a recomputed ``amount``.

    ``section_idx`` is the line's own ``idx`` for a Section, the ``idx`` of
    the nearest preceding Section otherwise, NULL for loose lines. The
    result does not depend on file or partition order.
    """
    is_sec = F.coalesce(F.col("row_type") == "Section", F.lit(False))
    blk = F.floor(F.col("idx") / block).cast("bigint")
    lw = (
        lines.withColumn("amount", line_amount("qty", "rate"))
        .withColumn("is_section", is_sec)
        .withColumn("__blk", blk)
    )
    within = Window.partitionBy("parent", "__blk").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sec_idx = F.when(F.col("is_section"), F.col("idx"))
    lw = lw.withColumn("__local", F.max(sec_idx).over(within))
    # The block summary comes straight from the scan with map-side partial
    # aggregation, so only one row per (project, block) is shuffled for it.
    blocks = (
        lines.select("parent", blk.alias("__blk"), F.when(is_sec, F.col("idx")).alias("__s"))
        .groupBy("parent", "__blk")
        .agg(F.max("__s").alias("__last"))
    )
    before = Window.partitionBy("parent").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("parent", "__blk", F.max("__last").over(before).alias("__carry"))
    out = lw.join(carry, ["parent", "__blk"], "left")
    return out.withColumn("section_idx", F.coalesce("__local", "__carry").cast("int")).drop(
        "__blk", "__local", "__carry"
    )


def section_summary(assigned: DataFrame) -> DataFrame:
    """Per Section: its title, own amount, child count and children's total.

    Children are aggregated per ``(parent, section_idx)`` with map-side
    partial aggregation before they meet the Sections.
    """
    children = (
        assigned.filter(~F.col("is_section") & F.col("section_idx").isNotNull())
        .groupBy("parent", "section_idx")
        .agg(F.count(F.lit(1)).alias("child_count"), exact_sum("amount").alias("children_total"))
    )
    sections = assigned.filter(F.col("is_section")).select(
        "parent",
        F.col("idx").alias("section_idx"),
        "name",
        "title",
        F.col("amount").alias("own_amount"),
    )
    s = sections.join(children, ["parent", "section_idx"], "left")
    return s.select(
        "parent",
        "section_idx",
        "name",
        "title",
        "own_amount",
        F.coalesce("child_count", F.lit(0)).cast("bigint").alias("child_count"),
        F.coalesce("children_total", F.lit(0)).alias("children_total"),
    ).withColumn(
        "rolled_up",
        F.when(F.col("child_count") > 0, F.col("children_total")).otherwise(F.col("own_amount")),
    )


def mismatch(summary: DataFrame) -> Column:
    """A priced Section with children whose own amount disagrees with them."""
    return (
        (F.col("child_count") > 0)
        & (F.col("own_amount") != 0)
        & (F.abs(F.col("own_amount") - F.col("children_total")) > F.lit(TOLERANCE))
    )


def reconcile_sections(lines: DataFrame) -> DataFrame:
    """Priced Sections whose own amount disagrees with their children's total."""
    s = section_summary(assign_sections(lines))
    return s.filter(mismatch(s)).select(
        F.col("parent").alias("project"),
        "section_idx",
        F.when(blank("title"), F.lit("(untitled)")).otherwise(F.col("title")).alias("title"),
        F.col("own_amount").cast(TOTAL).alias("own_amount"),
        F.col("children_total").cast(TOTAL).alias("children_total"),
    )


def rollup_sections(lines: DataFrame) -> DataFrame:
    """Each Section's rolled-up amount: its children's sum, or its own amount when childless."""
    s = section_summary(assign_sections(lines))
    return s.select(
        F.col("parent").alias("project"),
        F.col("section_idx").alias("idx"),
        "title",
        "child_count",
        F.col("rolled_up").cast(TOTAL).alias("amount"),
    )


def boq_totals(lines: DataFrame) -> DataFrame:
    """Both BOQ totals per project.

    ``lines_total`` sums every non-Section line. ``rolled_up`` sums the
    Sections' rolled-up amounts plus loose lines, which equals
    ``lines_total`` plus the own amounts of childless Sections; computing
    it that way needs only per-project aggregates.
    """
    assigned = assign_sections(lines)
    per_line = assigned.groupBy("parent").agg(
        exact_sum(F.when(~F.col("is_section"), F.col("amount"))).alias("lines_total")
    )
    s = section_summary(assigned)
    childless = (
        s.filter(F.col("child_count") == 0)
        .groupBy("parent")
        .agg(exact_sum("own_amount").alias("__childless"))
    )
    j = per_line.join(childless, "parent", "left")
    return j.select(
        F.col("parent").alias("project"),
        (F.col("lines_total") + F.coalesce("__childless", F.lit(0))).cast(TOTAL).alias("rolled_up"),
        F.col("lines_total").cast(TOTAL).alias("lines_total"),
    )


def rejected_projects(summary: DataFrame) -> DataFrame:
    """Projects with at least one disagreeing Section, and the reject details."""
    return summary.filter(mismatch(summary)).select(
        F.col("parent").alias("project"),
        F.when(blank("title"), F.lit("(untitled)")).otherwise(F.col("title")).alias("section"),
        F.col("own_amount").cast(TOTAL).alias("own_amount"),
        F.col("children_total").cast(TOTAL).alias("children_total"),
    )


def existing_links(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Lines with ``linked``: true when the line's task link names an existing task.

    Many lines have no link. Only linked lines take part in the join, so
    the NULL keys never pile up in one shuffle partition.
    """
    names = tasks.select(F.col("name").alias("task"), F.lit(True).alias("linked")).dropDuplicates(["task"])
    has = filled("task")
    joined = lines.filter(has).join(names, "task", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    rest = lines.filter(~has).withColumn("linked", F.lit(False))
    return joined.unionByName(rest)


def estimated_lines(lines: DataFrame) -> DataFrame:
    """Lines with their section and the amount a task gets: to 4 places, half up."""
    return assign_sections(lines).withColumn("amount", F.round("amount", 4))


def boq_sync_counts(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per project that reconciles: tasks a sync would create and would update."""
    assigned = estimated_lines(lines)
    bad = rejected_projects(section_summary(assigned)).select(F.col("project").alias("parent")).distinct()
    ok = existing_links(assigned.join(bad, "parent", "left_anti"), tasks)
    return ok.groupBy(F.col("parent").alias("project")).agg(
        F.count(F.when(~F.col("linked"), 1)).alias("created"),
        F.count(F.when(F.col("linked"), 1)).alias("updated"),
    )


def new_task_name(line_name: Column) -> Column:
    """Deterministic name of the task created for a BOQ line."""
    return F.concat(F.lit("TASK-BOQ-"), line_name)


def sync_plan(lines: DataFrame, tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The task each BOQ line maps to, and the rejected projects.

    Returns ``(plan, rejects)``. ``plan`` has one row per line of a
    project that reconciles: Sections become group tasks with their
    rolled-up amount and their own title as section; other lines become
    child tasks under their Section's task (none when loose) with their own
    amount and the Section title.
    """
    # Materialised once: the section scan feeds the summary, the rejects, the
    # lines and their Sections, which would otherwise each re-run its shuffle.
    assigned = cut_lineage(estimated_lines(lines))
    summary = section_summary(assigned)
    rejects = rejected_projects(summary)
    bad = rejects.select(F.col("project").alias("parent")).distinct()
    ok = existing_links(assigned.join(bad, "parent", "left_anti"), tasks)
    ok = ok.withColumn(
        "task", F.when(F.col("linked"), F.col("task")).otherwise(new_task_name(F.col("name")))
    )
    sec = (
        ok.filter(F.col("is_section"))
        .select(
            "parent",
            F.col("idx").alias("section_idx"),
            F.col("task").alias("__sec_task"),
            F.col("name").alias("__sec_line"),
            F.col("title").alias("__sec_title"),
        )
        .join(summary.select("parent", "section_idx", "rolled_up"), ["parent", "section_idx"], "left")
    )
    j = ok.join(sec, ["parent", "section_idx"], "left")
    is_sec = F.col("is_section")
    plan = j.select(
        F.col("parent").alias("project"),
        F.col("name").alias("line"),
        "idx",
        "task",
        (~F.col("linked")).alias("created"),
        is_sec.alias("is_group"),
        F.when(is_sec, F.lit(None).cast("string")).otherwise(F.col("__sec_task")).alias("parent_task"),
        F.col("title").alias("subject"),
        "item_type",
        "item_code",
        "uom",
        n0_money("qty").alias("qty"),
        n0_money("rate").alias("rate"),
        F.when(is_sec, F.col("rolled_up")).otherwise(F.col("amount")).cast(TOTAL).alias("boq_amount"),
        F.when(is_sec, F.col("title")).otherwise(F.col("__sec_title")).alias("boq_section"),
        F.when(~is_sec, F.col("__sec_line")).alias("parent_line"),
        "description",
    )
    return plan, rejects


def written_tasks(plan: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per task that a plan writes, with the BOQ line it comes from.

    Of several lines that link one task the last by project and ``idx``
    wins. A blank description keeps the stored task's, stored tasks keep
    their status, and new ones are Open. Sections are milestones.
    """
    last = plan.groupBy("task").agg(F.max_by(F.struct(*plan.columns), F.struct("project", "idx")).alias("w")).select("w.*")
    old = tasks.select(
        F.col("name").alias("task"), F.col("description").alias("__description"), F.col("status").alias("__status")
    ).dropDuplicates(["task"])
    return last.join(old, "task", "left").select(
        "line",
        "project",
        "task",
        "created",
        "subject",
        F.when(F.col("created") | filled("description"), F.col("description")).otherwise(F.col("__description")).alias("description"),
        F.when(F.col("created"), F.lit("Open")).otherwise(F.col("__status")).alias("status"),
        "is_group",
        F.col("is_group").alias("is_milestone"),
        "parent_task",
        "parent_line",
        "boq_section",
        "item_type",
        "item_code",
        "uom",
        "qty",
        "rate",
        "boq_amount",
    )


def sync_tasks_from_boq(lines: DataFrame, tasks: DataFrame, projects: DataFrame) -> dict[str, DataFrame]:
    """Turn every reconciling project's BOQ into tasks.

    Returns lazy DataFrames: ``plan`` (one row per line), ``rejects``,
    ``tasks`` (the new task table: created and updated rows, nothing
    deleted, status untouched, a blank description keeps the old one,
    Sections are group milestones), ``lines`` (BOQ lines with their task
    link stored) and ``projects`` (``boq_total`` refreshed to the rolled-up
    total, and the stored task mirror rebuilt). When two lines link one task, the later one wins.
    """
    plan, rejects = sync_plan(lines, tasks)
    # What a sync doesn't write, a stored task keeps.
    kept = ["priority", "progress", "lft", "rgt", "exp_start_date", "exp_end_date", "sales_order", "sales_invoice", "docstatus", "creation"]
    old = tasks.select("name", *kept)
    now = F.current_timestamp().cast("timestamp_ntz")
    changed = (
        written_tasks(plan, tasks)
        .withColumnRenamed("task", "name")
        .join(old, "name", "left")
        .withColumn("boq_amount", F.round("boq_amount", 4).cast(MONEY))
        .withColumn("docstatus", F.coalesce("docstatus", F.lit(0)))
        .withColumn("creation", F.coalesce("creation", now))
        .withColumn("modified", now)
    )
    new_tasks = apply_changes(tasks, changed.select(*tasks.columns), ["name"])
    link = plan.select(F.col("line").alias("name"), F.col("task").alias("__task"))
    new_lines = (
        lines.join(link, "name", "left")
        .withColumn("task", F.coalesce("__task", "task"))
        .drop("__task")
        .select(*lines.columns)
    )
    totals = boq_totals(lines).join(plan.select("project").distinct(), "project", "left_semi")
    new_projects = (
        projects.join(totals.select(F.col("project").alias("name"), "rolled_up"), "name", "left")
        .withColumn("boq_total", F.coalesce(F.round("rolled_up", 4).cast(MONEY), F.col("boq_total")))
        .drop("rolled_up")
    )
    synced = plan.select(F.col("project")).distinct()
    mirror = project_task_mirror(new_tasks.join(synced, "project", "left_semi"))
    return {
        "plan": plan,
        "rejects": rejects,
        "tasks": new_tasks,
        "lines": new_lines,
        "projects": with_mirrors(new_projects, mirror, synced),
        "mirror": mirror,
    }


def resolve_sales_order(projects: DataFrame, orders: DataFrame) -> DataFrame:
    """The sales order a project's BOQ import uses: ``project, sales_order, source``.

    The project's own non-empty ``sales_order`` wins whether or not it
    exists ('own'); else its latest submitted order by ``creation``, ties
    by higher name ('latest'); else NULL. The latest order per project is
    a ``max_by`` aggregate, which combines partially on each executor.
    """
    latest = (
        orders.filter((F.col("docstatus") == 1) & F.col("project").isNotNull())
        .groupBy("project")
        .agg(F.max_by("name", F.struct("creation", "name")).alias("__latest"))
    )
    p = projects.select(F.col("name").alias("project"), F.col("sales_order").alias("__own"))
    j = p.join(latest, "project", "left")
    own = filled("__own")
    return j.select(
        "project",
        F.when(own, F.col("__own")).otherwise(F.col("__latest")).alias("sales_order"),
        F.when(own, F.lit("own")).when(F.col("__latest").isNotNull(), F.lit("latest")).alias("source"),
    )


def item_cost_type(items: DataFrame) -> DataFrame:
    """Every catalogue item with its BOQ cost type."""
    return items.select("name", "item_group", cost_type("item_group").alias("cost_type"))


def import_boq_from_orders(
    projects: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    lines: DataFrame,
    mode: str = "append",
) -> dict[str, DataFrame]:
    """Fill each project's BOQ from its resolved sales order's items.

    Returns ``added`` (one row per added line, numbered per project),
    ``rejects`` (projects with no order or an order without items),
    ``lines`` (the new boq_line table: replace removes the project's old
    lines; new lines are Sub-Sections after the project's highest idx) and
    ``counts`` (added lines and lines-mode BOQ total per project).

    Append skips item codes already on the project's BOQ, repeats of a code
    within the order, and order rows imported before; replace keeps every item.
    A line is named after its order row, so names never repeat.
    """
    replace = mode.strip().lower() == "replace"
    resolved = resolve_sales_order(projects, orders)
    order_items = orders.select(F.col("name").alias("sales_order"), "items")
    r = resolved.join(order_items, "sales_order", "left")
    has_items = F.coalesce(F.size("items") > 0, F.lit(False))
    rejects = r.filter(F.col("sales_order").isNull() | ~has_items).select(
        "project",
        F.when(F.col("sales_order").isNull(), F.lit("no sales order")).otherwise(F.lit("no items")).alias("reason"),
    )
    ok = r.filter(F.col("sales_order").isNotNull() & has_items)
    exploded = ok.select("project", "sales_order", F.posexplode("items").alias("__pos", "it")).select(
        "project", "sales_order", "__pos", "it.*"
    )
    row = (F.lit("BOQ"), "sales_order", "project", F.col("idx").cast("string"), F.coalesce("item_code", "item_name"))
    exploded = exploded.withColumn("__name", F.concat_ws("-", *row))
    if not replace:
        imported = lines.filter(F.col("name").startswith("BOQ-")).select(F.col("name").alias("__name"))
        exploded = exploded.join(imported, "__name", "left_anti")
        on_boq = lines.filter(F.col("item_code").isNotNull()).select(
            F.col("parent").alias("project"), "item_code"
        ).distinct()
        exploded = exploded.join(on_boq, ["project", "item_code"], "left_anti")
        first = Window.partitionBy("project", "item_code").orderBy("idx", "__pos")
        exploded = (
            exploded.withColumn("__n", F.row_number().over(first))
            .filter(F.col("item_code").isNull() | (F.col("__n") == 1))
            .drop("__n")
        )
    cat = items.select(F.col("name").alias("item_code"), "item_group")
    typed = exploded.join(cat, "item_code", "left")
    order = Window.partitionBy("project").orderBy("idx", "__pos")
    added = typed.select(
        "project",
        "sales_order",
        F.row_number().over(order).cast("int").alias("position"),
        "__name",
        "item_code",
        F.when(filled("item_name"), F.col("item_name")).otherwise(F.col("item_code")).alias("title"),
        cost_type("item_group").alias("item_type"),
        "uom",
        "qty",
        "rate",
        mul_money("qty", "rate").cast(TOTAL).alias("amount"),
        "description",
    )
    touched = added.select("project").distinct()
    if replace:
        kept = lines.join(touched.withColumnRenamed("project", "parent"), "parent", "left_anti")
        with_base = added.withColumn("__base", F.lit(0))
    else:
        kept = lines
        base = lines.groupBy(F.col("parent").alias("project")).agg(F.max("idx").alias("__base"))
        with_base = added.join(base, "project", "left")
    new_rows = with_base.select(
        F.col("__name").alias("name"),
        F.col("project").alias("parent"),
        (F.coalesce("__base", F.lit(0)) + F.col("position")).cast("int").alias("idx"),
        F.lit("Sub-Section").alias("row_type"),
        "title",
        "item_type",
        "item_code",
        "uom",
        "qty",
        "rate",
        F.round("amount", 4).cast(MONEY).alias("amount"),
        "description",
        F.lit(None).cast("string").alias("task"),
        F.lit(None).cast("string").alias("remarks"),
        F.current_timestamp().cast("timestamp_ntz").alias("creation"),
        F.current_timestamp().cast("timestamp_ntz").alias("modified"),
    )
    new_lines = kept.unionByName(new_rows.select(*lines.columns))
    counts = (
        added.groupBy("project")
        .agg(F.count(F.lit(1)).alias("added"))
        .join(
            boq_totals(new_lines.join(touched.withColumnRenamed("project", "parent"), "parent", "left_semi")).select(
                "project", F.col("lines_total").alias("boq_total")
            ),
            "project",
            "left",
        )
    )
    return {"added": added.drop("__name"), "rejects": rejects, "lines": new_lines, "counts": counts}


def enrich_boq_lines(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Complete BOQ lines from the item catalogue.

    For a line whose ``item_code`` names a catalogue item: unit from the
    item (else 'Nos'); a missing (NULL or 0) rate from the standard rate; a
    missing title from the item name, else the code; the cost type from the
    item group; and the amount recomputed. Other lines keep their values.
    Adaptive execution plans the join from the catalogue's size in bytes.
    """
    cat = (
        items.select(
            F.col("name").alias("__item"),
            F.col("item_name").alias("__item_name"),
            F.col("item_group").alias("__group"),
            F.col("stock_uom").alias("__stock_uom"),
            F.col("standard_rate").alias("__std"),
        )
    )
    j = lines.join(cat, F.col("item_code") == F.col("__item"), "left")
    hit = F.col("__item").isNotNull()
    rate = F.when(F.coalesce(F.col("rate"), F.lit(0)) == 0, n0_money("__std")).otherwise(F.col("rate"))
    title = (
        F.when(~blank("title"), F.col("title"))
        .when(filled("__item_name"), F.col("__item_name"))
        .otherwise(F.col("item_code"))
    )
    return j.select(
        "name",
        "parent",
        "idx",
        F.when(hit, title).otherwise(F.col("title")).alias("title"),
        F.when(hit, cost_type("__group")).otherwise(F.col("item_type")).alias("item_type"),
        "item_code",
        F.when(hit, F.when(filled("__stock_uom"), F.col("__stock_uom")).otherwise(F.lit("Nos")))
        .otherwise(F.col("uom"))
        .alias("uom"),
        "qty",
        F.when(hit, rate).otherwise(F.col("rate")).cast(MONEY).alias("rate"),
        F.when(hit, mul_money(n0_money("qty"), rate)).otherwise(F.col("amount")).cast(TOTAL).alias("amount"),
        hit.alias("enriched"),
    )


# ---- jobs over a folder of tables -------------------------------------------------


def run_boq_section_assignment(spark: SparkSession, root: str) -> DataFrame:
    a = assign_sections(Tables(spark, root).boq_line)
    return a.select("name", "parent", "idx", "is_section", "section_idx", F.col("amount").cast(TOTAL).alias("amount"))


def run_boq_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_sections(Tables(spark, root).boq_line)


def run_boq_section_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup_sections(Tables(spark, root).boq_line)


def run_boq_totals(spark: SparkSession, root: str) -> DataFrame:
    return boq_totals(Tables(spark, root).boq_line)


def run_boq_sync_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return boq_sync_counts(t.boq_estimate, t.task)


def run_boq_task_sync(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    plan, _ = sync_plan(t.boq_estimate, t.task)
    return plan.drop("parent_line", "description")


def run_boq_task_sync_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The tasks that a sync of every reconciling estimate writes."""
    t = Tables(spark, root)
    plan, _ = sync_plan(t.boq_estimate, t.task)
    return written_tasks(plan, t.task)


def run_project_sales_order(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_sales_order(t.project, t.sales_order)


def run_item_cost_type(spark: SparkSession, root: str) -> DataFrame:
    return item_cost_type(Tables(spark, root).item_master)


def run_boq_order_import(spark: SparkSession, root: str, mode: str = "append") -> DataFrame:
    t = Tables(spark, root)
    return import_boq_from_orders(t.project, t.sales_order, t.item_master, t.boq_line, mode)["added"]


def run_boq_item_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich_boq_lines(t.boq_line, t.item_master)


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

_ASSIGNED = """assigned AS (
  SELECT *, COALESCE(row_type = 'Section', false) AS is_section,
    CAST(COALESCE(qty, 0) AS DECIMAL(19,4)) * CAST(COALESCE(rate, 0) AS DECIMAL(19,4)) AS amt,
    MAX(CASE WHEN row_type = 'Section' THEN idx END) OVER (PARTITION BY parent ORDER BY idx
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section_idx
  FROM boq_line)"""

_SUMMARY = f"""{_ASSIGNED},
children AS (SELECT parent, section_idx, COUNT(*) AS child_count, SUM(amt) AS children_total
  FROM assigned WHERE NOT is_section AND section_idx IS NOT NULL GROUP BY parent, section_idx),
summary AS (
  SELECT s.parent, s.idx AS section_idx, s.title, s.amt AS own_amount,
    COALESCE(c.child_count, 0) AS child_count, COALESCE(c.children_total, 0) AS children_total
  FROM assigned s LEFT JOIN children c ON c.parent = s.parent AND c.section_idx = s.idx
  WHERE s.is_section)"""

BOQ_SECTION_ASSIGNMENT_SQL = f"""WITH {_ASSIGNED}
SELECT name, parent, idx, is_section, section_idx, amt AS amount FROM assigned"""

BOQ_RECONCILIATION_SQL = f"""WITH {_SUMMARY}
SELECT parent AS project, section_idx, CASE WHEN title IS NULL OR title = '' THEN '(untitled)' ELSE title END AS title,
  own_amount, children_total
FROM summary WHERE child_count > 0 AND own_amount <> 0 AND abs(own_amount - children_total) > 0.01"""

BOQ_SECTION_ROLLUP_SQL = f"""WITH {_SUMMARY}
SELECT parent AS project, section_idx AS idx, title, child_count,
  CASE WHEN child_count > 0 THEN children_total ELSE own_amount END AS amount
FROM summary"""

BOQ_TOTALS_SQL = f"""WITH {_SUMMARY},
loose AS (SELECT parent, SUM(amt) AS v FROM assigned WHERE NOT is_section AND section_idx IS NULL GROUP BY parent),
secs AS (SELECT parent, SUM(CASE WHEN child_count > 0 THEN children_total ELSE own_amount END) AS v FROM summary GROUP BY parent),
lt AS (SELECT parent, COALESCE(SUM(amt) FILTER (WHERE NOT is_section), 0) AS v FROM assigned GROUP BY parent)
SELECT lt.parent AS project, COALESCE(secs.v, 0) + COALESCE(loose.v, 0) AS rolled_up, lt.v AS lines_total
FROM lt LEFT JOIN secs ON secs.parent = lt.parent LEFT JOIN loose ON loose.parent = lt.parent"""

# The estimates that tasks are made from; their amounts are rounded line by line.
_ESTIMATES = _SUMMARY.replace("FROM boq_line", "FROM boq_estimate").replace(
    "CAST(COALESCE(qty, 0) AS DECIMAL(19,4)) * CAST(COALESCE(rate, 0) AS DECIMAL(19,4)) AS amt",
    "round(CAST(COALESCE(qty, 0) AS DECIMAL(19,4)) * CAST(COALESCE(rate, 0) AS DECIMAL(19,4)), 4) AS amt",
)

BOQ_SYNC_COUNTS_SQL = f"""WITH {_ESTIMATES},
bad AS (SELECT DISTINCT parent FROM summary
  WHERE child_count > 0 AND own_amount <> 0 AND abs(own_amount - children_total) > 0.01)
SELECT b.parent AS project,
  COUNT(*) FILTER (WHERE t.name IS NULL) AS created,
  COUNT(*) FILTER (WHERE t.name IS NOT NULL) AS updated
FROM boq_estimate b LEFT JOIN (SELECT DISTINCT name FROM task) t ON t.name = b.task
WHERE b.parent NOT IN (SELECT parent FROM bad)
GROUP BY b.parent"""

PROJECT_SALES_ORDER_SQL = """
WITH latest AS (
  SELECT project, name FROM sales_order WHERE docstatus = 1 AND project IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project ORDER BY creation DESC, name DESC) = 1)
SELECT p.name AS project,
  CASE WHEN p.sales_order IS NOT NULL AND p.sales_order <> '' THEN p.sales_order ELSE l.name END AS sales_order,
  CASE WHEN p.sales_order IS NOT NULL AND p.sales_order <> '' THEN 'own' WHEN l.name IS NOT NULL THEN 'latest' END AS source
FROM project p LEFT JOIN latest l ON l.project = p.name"""

_COST_TYPE = """CASE WHEN lower(COALESCE({g}, '')) LIKE '%labour%' OR lower(COALESCE({g}, '')) LIKE '%labor%' THEN 'Labour'
  WHEN lower(COALESCE({g}, '')) LIKE '%equipment%' OR lower(COALESCE({g}, '')) LIKE '%plant%' THEN 'Equipment'
  WHEN lower(COALESCE({g}, '')) LIKE '%subcontract%' THEN 'Subcontract' ELSE 'Material' END"""

ITEM_COST_TYPE_SQL = f"SELECT name, item_group, {_COST_TYPE.format(g='item_group')} AS cost_type FROM item_master"

BOQ_ITEM_ENRICHMENT_SQL = f"""
SELECT b.name, b.parent, b.idx,
  CASE WHEN i.name IS NULL THEN b.title
       WHEN b.title IS NOT NULL AND b.title <> '' THEN b.title
       WHEN i.item_name IS NOT NULL AND i.item_name <> '' THEN i.item_name ELSE b.item_code END AS title,
  CASE WHEN i.name IS NULL THEN b.item_type ELSE {_COST_TYPE.format(g='i.item_group')} END AS item_type,
  b.item_code,
  CASE WHEN i.name IS NULL THEN b.uom WHEN i.stock_uom IS NOT NULL AND i.stock_uom <> '' THEN i.stock_uom ELSE 'Nos' END AS uom,
  b.qty,
  CASE WHEN i.name IS NULL THEN b.rate WHEN COALESCE(b.rate, 0) = 0 THEN COALESCE(i.standard_rate, 0) ELSE b.rate END AS rate,
  CASE WHEN i.name IS NULL THEN b.amount
       ELSE CAST(COALESCE(b.qty, 0) AS DECIMAL(19,4)) *
            CAST(CASE WHEN COALESCE(b.rate, 0) = 0 THEN COALESCE(i.standard_rate, 0) ELSE b.rate END AS DECIMAL(19,4)) END AS amount,
  i.name IS NOT NULL AS enriched
FROM boq_line b LEFT JOIN item_master i ON i.name = b.item_code"""

BOQ_ORDER_IMPORT_SQL = f"""
WITH latest AS (
  SELECT project, name FROM sales_order WHERE docstatus = 1 AND project IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project ORDER BY creation DESC, name DESC) = 1),
resolved AS (
  SELECT p.name AS project,
    CASE WHEN p.sales_order IS NOT NULL AND p.sales_order <> '' THEN p.sales_order ELSE l.name END AS sales_order
  FROM project p LEFT JOIN latest l ON l.project = p.name),
items AS (SELECT name AS sales_order, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM sales_order),
x AS (
  SELECT r.project, r.sales_order, i.pos, i.it.idx AS idx, i.it.item_code AS item_code, i.it.item_name AS item_name,
    i.it.description AS description, i.it.uom AS uom, i.it.qty AS qty, i.it.rate AS rate
  FROM resolved r JOIN items i ON i.sales_order = r.sales_order),
a AS (
  SELECT * FROM x
  WHERE NOT EXISTS (SELECT 1 FROM boq_line b WHERE b.parent = x.project AND b.item_code = x.item_code)
  QUALIFY item_code IS NULL OR row_number() OVER (PARTITION BY project, item_code ORDER BY idx, pos) = 1)
SELECT a.project, a.sales_order, CAST(row_number() OVER (PARTITION BY a.project ORDER BY a.idx, a.pos) AS INTEGER) AS position,
  a.item_code, CASE WHEN a.item_name IS NOT NULL AND a.item_name <> '' THEN a.item_name ELSE a.item_code END AS title,
  {_COST_TYPE.format(g='im.item_group')} AS item_type,
  a.uom, a.qty, a.rate, CAST(a.qty AS DECIMAL(19,4)) * CAST(a.rate AS DECIMAL(19,4)) AS amount, a.description
FROM a LEFT JOIN item_master im ON im.name = a.item_code"""

_SYNC = f"""{_ESTIMATES},
bad AS (SELECT DISTINCT parent FROM summary
  WHERE child_count > 0 AND own_amount <> 0 AND abs(own_amount - children_total) > 0.01),
tn AS (SELECT DISTINCT name FROM task),
ok AS (
  SELECT a.*, tn.name IS NOT NULL AS linked,
    CASE WHEN tn.name IS NOT NULL THEN a.task ELSE 'TASK-BOQ-' || a.name END AS t
  FROM assigned a LEFT JOIN tn ON tn.name = a.task
  WHERE a.parent NOT IN (SELECT parent FROM bad)),
sec AS (
  SELECT o.parent, o.idx AS section_idx, o.t AS sec_task, o.name AS sec_line, o.title AS sec_title,
    CASE WHEN s.child_count > 0 THEN s.children_total ELSE s.own_amount END AS rolled
  FROM ok o JOIN summary s ON s.parent = o.parent AND s.section_idx = o.idx WHERE o.is_section),
plan AS (
  SELECT o.parent AS project, o.name AS line, o.idx, o.t AS task, NOT o.linked AS created, o.is_section AS is_group,
    CASE WHEN o.is_section THEN NULL ELSE sec.sec_task END AS parent_task, o.title AS subject,
    o.item_type, o.item_code, o.uom, COALESCE(o.qty, 0) AS qty, COALESCE(o.rate, 0) AS rate,
    CASE WHEN o.is_section THEN sec.rolled ELSE o.amt END AS boq_amount, sec.sec_title AS boq_section,
    CASE WHEN o.is_section THEN NULL ELSE sec.sec_line END AS parent_line, o.description
  FROM ok o LEFT JOIN sec ON sec.parent = o.parent AND sec.section_idx = o.section_idx)"""

BOQ_TASK_SYNC_SQL = f"WITH {_SYNC} SELECT * EXCLUDE (parent_line, description) FROM plan"

BOQ_TASK_SYNC_TASKS_SQL = f"""WITH {_SYNC},
last AS (SELECT * FROM plan QUALIFY row_number() OVER (PARTITION BY task ORDER BY project DESC, idx DESC) = 1)
SELECT l.line, l.project, l.task, l.created, l.subject,
  CASE WHEN l.created OR l.description <> '' THEN l.description ELSE t.description END AS description,
  CASE WHEN l.created THEN 'Open' ELSE t.status END AS status, l.is_group, l.is_group AS is_milestone,
  l.parent_task, l.parent_line, l.boq_section, l.item_type, l.item_code, l.uom, l.qty, l.rate, l.boq_amount
FROM last l LEFT JOIN (SELECT DISTINCT name, description, status FROM task) t ON t.name = l.task"""
