"""Project schedule: Gantt rows, spans, calendars and statistics for all projects.

A Gantt view lists a project, then depth-first its task tree with each
task's job cards. Here every project's rows are built at once: the rows under
each task are counted, siblings are laid one after the other, and each row's position is
summed up along its ancestors in doubling steps. Siblings are range-partitioned, so a task or
project that holds a large share of all rows is spread over many partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.combine import one_row
from siteledger.functions.exprs import TOTAL, count_if, filled, lit_date, n0_money, ns
from siteledger.functions.ranking import number_all
from siteledger.functions.running import in_order, running_sum
from siteledger.operators.tasks import subtree_sums, sums_from_root
from siteledger.sources.tables import Tables

AS_OF = dt.date(2026, 3, 20)
EPOCH = dt.date(1970, 1, 1)
# Statuses of finished work, never late.
CLOSED = ["Completed", "Cancelled"]


def schedule_projects(projects: DataFrame, only: str | None = None) -> DataFrame:
    """Projects by status, expected end (no date first), latest change, then name."""
    p = projects if only is None else projects.filter(F.col("name") == F.lit(only))
    p = p.select(
        "name",
        "project_name",
        "status",
        "percent_complete",
        "expected_start_date",
        "expected_end_date",
        "customer",
        "modified",
    )
    order = [
        F.col("status").asc_nulls_first(),
        F.col("expected_end_date").asc_nulls_first(),
        F.col("modified").desc_nulls_last(),
        F.col("name").asc(),
    ]
    return number_all(p, order).drop("modified")


def delayed(as_of) -> Column:
    """Late for the schedule: ended before T and not Completed or Cancelled (NULL included)."""
    return (F.col("exp_end_date") < lit_date(as_of)) & ~F.coalesce(F.col("status").isin(CLOSED), F.lit(False))


def project_tasks(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks whose project names an existing project."""
    return tasks.join(projects.select(F.col("name").alias("project")), "project", "left_semi")


def task_states(as_of) -> dict[str, Column]:
    """The schedule states a task is counted in; it can be both pending and delayed."""
    s = F.col("status")
    return {
        "total": F.lit(True),
        "completed": s == "Completed",
        "in_progress": s == "Working",
        "pending": s.isin("Open", "Pending Review"),
        "delayed": delayed(as_of),
    }


def schedule_stats(projects: DataFrame, tasks: DataFrame, cards: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per project: task counts by schedule state, and the project's job cards.

    Counted tasks are the project's non-group tasks, or all its tasks when
    it has none; both scopes are counted in one aggregate and chosen after.
    """
    leaf = ~F.coalesce(F.col("is_group"), F.lit(False))
    states = task_states(as_of)
    aggs = []
    for k, cond in states.items():
        c = F.coalesce(cond, F.lit(False))
        aggs.append(count_if(c & leaf).alias(f"leaf_{k}"))
        aggs.append(count_if(c).alias(f"all_{k}"))
    per = tasks.filter(F.col("project").isNotNull()).groupBy("project").agg(*aggs)
    t = tasks.select(F.col("name").alias("task"), "project").filter(F.col("project").isNotNull())
    c = cards.select("task").join(t, "task").groupBy("project").agg(F.count(F.lit(1)).alias("cards"))
    j = projects.select(F.col("name").alias("project")).join(per, "project", "left").join(c, "project", "left")
    use_leaf = F.coalesce(F.col("leaf_total"), F.lit(0)) > 0
    cols = [
        F.coalesce(F.when(use_leaf, F.col(f"leaf_{k}")).otherwise(F.col(f"all_{k}")), F.lit(0)).cast("bigint").alias(k)
        for k in states
    ]
    return j.select("project", *cols, F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"))


def portfolio_stats(projects: DataFrame, tasks: DataFrame, cards: DataFrame, as_of=AS_OF, only: str | None = None) -> DataFrame:
    """One row: tasks of the whole selection by schedule state, and its job cards.

    Unlike the sum of the per-project rows, group tasks count only when the
    whole selection has no other task.
    """
    p = projects if only is None else projects.filter(F.col("name") == F.lit(only))
    chosen = project_tasks(p, tasks)
    leaf = ~F.coalesce(F.col("is_group"), F.lit(False))
    both = chosen.agg(
        *[count_if(F.coalesce(c, F.lit(False)) & leaf).alias(f"leaf_{k}") for k, c in task_states(as_of).items()],
        *[count_if(F.coalesce(c, F.lit(False))).alias(f"all_{k}") for k, c in task_states(as_of).items()],
    )
    counts = both.select(*[F.when(F.col("leaf_total") > 0, F.col(f"leaf_{k}")).otherwise(F.col(f"all_{k}")).alias(k) for k in task_states(as_of)])
    n_cards = cards.select("task").join(chosen.select(F.col("name").alias("task")), "task", "left_semi").agg(F.count(F.lit(1)).alias("cards"))
    return one_row(counts, n_cards)


def portfolio_summary(projects: DataFrame, tasks: DataFrame, cards: DataFrame) -> DataFrame:
    """Mean project progress (rounded, clamped to 0..100) and project, task and card counts."""
    p = projects.agg(
        F.avg(F.coalesce("percent_complete", F.lit(0.0))).alias("__avg"),
        F.count(F.lit(1)).alias("projects"),
    )
    pt = project_tasks(projects, tasks).select(F.col("name").alias("task"))
    t = pt.agg(F.count(F.lit(1)).alias("tasks"))
    c = cards.select("task").join(pt, "task", "left_semi").agg(F.count(F.lit(1)).alias("cards"))
    avg = F.least(F.greatest(F.floor(F.coalesce("__avg", F.lit(0.0)) + 0.5), F.lit(0)), F.lit(100))
    return one_row(p, t, c).select(avg.cast("bigint").alias("avg_progress"), "projects", "tasks", "cards")


def _date_bounds(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    dates = [F.col(c) for c in cols]
    return df.select(
        F.col(key).alias("project"),
        F.least(*dates).alias("__lo"),
        F.greatest(*dates).alias("__hi"),
    )


def schedule_spans(projects: DataFrame, tasks: DataFrame, cards: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each project's date range: two days before its earliest date to three after its latest."""
    t = tasks.filter(F.col("project").isNotNull())
    own = _date_bounds(projects, "name", ["expected_start_date", "expected_end_date"])
    tb = _date_bounds(t, "project", ["exp_start_date", "exp_end_date"])
    c = cards.select("task", "scheduled_date", "completion_date").join(
        t.select(F.col("name").alias("task"), "project"), "task"
    )
    cb = _date_bounds(c, "project", ["scheduled_date", "completion_date"])
    b = own.unionByName(tb).unionByName(cb).groupBy("project").agg(
        F.min("__lo").alias("__lo"), F.max("__hi").alias("__hi")
    )
    j = projects.select(F.col("name").alias("project")).join(b, "project", "left")
    t0 = lit_date(as_of)
    start = F.coalesce(F.date_sub("__lo", 2), F.date_sub(t0, 2))
    end = F.coalesce(F.date_add("__hi", 3), F.date_add(t0, 33))
    return j.select(
        "project",
        start.alias("range_start"),
        end.alias("range_end"),
        (F.datediff(end, start) + 1).cast("int").alias("days"),
    )


def schedule_calendar(spans: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per project and day of its range, with weekend, today and days-in-month."""
    days = spans.select("project", F.explode(F.sequence("range_start", "range_end")).alias("day"))
    # A window over (project, month) holds at most 31 rows, and the spans
    # are computed once instead of once more for a join back.
    in_month = Window.partitionBy("project", F.trunc("day", "month"))
    return days.select(
        "project",
        "day",
        F.dayofweek("day").isin(1, 7).alias("is_weekend"),
        (F.col("day") == lit_date(as_of)).alias("is_today"),
        F.count(F.lit(1)).over(in_month).cast("int").alias("month_days"),
    )


_KEY = "struct<kind:int,nulls:int,num:bigint,ts:timestamp_ntz,name:string>"


def _task_key() -> Column:
    return F.struct(
        F.lit(1).alias("kind"),
        F.col("lft").isNull().cast("int").alias("nulls"),
        F.col("lft").cast("bigint").alias("num"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.col("name").alias("name"),
    )


def _card_key() -> Column:
    return F.struct(
        F.lit(0).alias("kind"),
        F.col("scheduled_date").isNotNull().cast("int").alias("nulls"),
        F.datediff("scheduled_date", F.lit(EPOCH)).cast("bigint").alias("num"),
        F.col("creation").alias("ts"),
        F.col("c_name").alias("name"),
    )


def schedule_rows(projects: DataFrame, tasks: DataFrame, cards: DataFrame, as_of=AS_OF) -> DataFrame:
    """Depth-first Gantt rows for every project: project, its task tree, each task's cards.

    Under a task its cards (by scheduled date with undated ones first, as
    ascending sorts place NULL, then creation and name) come before its
    child tasks (by ``lft`` with NULL last, then name). Tasks whose
    parent is not among the project's tasks are dropped with their subtrees.

    A row comes after its parent and after all rows under its earlier siblings.
    So its position is the sum of such distances from the project down to it, and trees of any
    depth take few steps.
    """
    t = project_tasks(projects, tasks)
    owner = t.select(F.col("name").alias("parent_task"), F.col("project").alias("__pp"))
    t = t.join(owner, "parent_task", "left").filter(~filled("parent_task") | (F.col("__pp") == F.col("project"))).withColumn("parent_task", ns("parent_task"))
    c = cards.drop("project").join(t.select(F.col("name").alias("task"), "project"), "task")
    own = c.groupBy("task").agg(F.count(F.lit(1)).alias("size"))
    own = t.select(F.col("name").alias("task")).join(own, "task", "left").select("task", (F.coalesce("size", F.lit(0)) + 1).alias("size"))
    sizes, _ = subtree_sums(t, own)  # rows under each task, its own included

    late = (F.col("exp_end_date") < lit_date(as_of)) & ~F.coalesce(F.col("status").isin(CLOSED), F.lit(False))
    task_rows = t.join(sizes.withColumnRenamed("task", "name"), "name").select(
        "project",
        F.concat(F.lit("T::"), F.col("name")).alias("row_key"),
        F.coalesce(F.concat(F.lit("T::"), F.col("parent_task")), F.concat(F.lit("P::"), F.col("project"))).alias("parent_key"),
        F.when(F.col("is_group"), F.lit("parent")).otherwise(F.lit("child")).alias("kind"),
        F.col("subject").alias("label"),
        F.when(late, F.lit("Overdue")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("progress").cast("double"), F.lit(0.0)).alias("progress"),
        F.col("exp_start_date").alias("start_date"),
        F.col("exp_end_date").alias("end_date"),
        F.col("boq_amount").cast(TOTAL).alias("cost"),
        _task_key().cast(_KEY).alias("among"),
        "size",
    )
    card_rows = c.withColumn("c_name", F.col("name")).select(
        "project",
        F.concat(F.lit("J::"), F.col("name")).alias("row_key"),
        F.concat(F.lit("T::"), F.col("task")).alias("parent_key"),
        F.lit("jobcard").alias("kind"),
        F.col("name").alias("label"),
        "status",
        F.when(F.col("status") == "Completed", F.lit(100.0)).otherwise(F.lit(0.0)).alias("progress"),
        F.col("scheduled_date").alias("start_date"),
        F.coalesce("completion_date", "scheduled_date").alias("end_date"),
        (n0_money("total_material_cost") + n0_money("total_service_cost")).cast(TOTAL).alias("cost"),
        _card_key().cast(_KEY).alias("among"),
        F.lit(1).cast("bigint").alias("size"),
    )
    rows = in_order(task_rows.unionByName(card_rows), "parent_key", [F.col("among").asc()])
    rows = running_sum(rows, "parent_key", "size", "__end").withColumn("after", F.col("__end") - F.col("size") + 1)
    nodes = rows.filter(F.col("kind") != "jobcard").select(F.col("row_key").alias("node"), F.when(F.startswith("parent_key", F.lit("T::")), F.col("parent_key")).alias("up"), "after", F.lit(1).alias("depth"))
    start = projects.select(F.concat(F.lit("P::"), F.col("name")).alias("node"), F.lit(0).cast("bigint").alias("after"), F.lit(0).alias("depth"))
    parents = sums_from_root(nodes).unionByName(start).select(F.col("node").alias("parent_key"), F.col("after").alias("__before"), F.col("depth").alias("__depth"))
    below = rows.join(parents, "parent_key").select(
        "project",
        (F.col("__before") + F.col("after") + 1).alias("position"),
        "row_key",
        "parent_key",
        "kind",
        (F.col("__depth") + 1).alias("depth"),
        "label",
        "status",
        "progress",
        "start_date",
        "end_date",
        "cost",
        (F.col("size") > 1).alias("has_children"),
    )
    used = t.filter(F.col("parent_task").isNull()).select(F.col("project").alias("name"), F.lit(True).alias("has_children")).distinct()
    top = projects.join(used, "name", "left").select(
        F.col("name").alias("project"),
        F.lit(1).cast("bigint").alias("position"),
        F.concat(F.lit("P::"), F.col("name")).alias("row_key"),
        F.lit(None).cast("string").alias("parent_key"),
        F.lit("project").alias("kind"),
        F.lit(0).alias("depth"),
        F.col("project_name").alias("label"),
        F.when(F.col("status").isin(CLOSED), F.col("status")).otherwise(F.lit("Working")).alias("status"),
        F.coalesce(F.col("percent_complete").cast("double"), F.lit(0.0)).alias("progress"),
        F.col("expected_start_date").alias("start_date"),
        F.col("expected_end_date").alias("end_date"),
        F.lit(None).cast(TOTAL).alias("cost"),
        F.coalesce("has_children", F.lit(False)).alias("has_children"),
    )
    return top.unionByName(below)


def shown_tasks(tasks: DataFrame) -> DataFrame:
    """Names of the tasks reached from a root downwards: not those below an unknown parent or on a cycle."""
    return sums_from_root(tasks.select(F.col("name").alias("node"), ns("parent_task").alias("up"))).withColumnRenamed("node", "name")


def schedule_bars(projects: DataFrame, tasks: DataFrame, cards: DataFrame, only: str | None = None) -> DataFrame:
    """Every dated project, task and job card as a bar on one axis, which starts two days before the earliest date."""
    p = projects if only is None else projects.filter(F.col("name") == F.lit(only))
    t = project_tasks(p, tasks)
    t = t.join(shown_tasks(t), "name", "left_semi")
    c = cards.join(t.select(F.col("name").alias("task")), "task", "left_semi")

    def bars(df: DataFrame, prefix: str, start: str, end: Column, progress: Column) -> DataFrame:
        return df.select(
            F.concat(F.lit(prefix), F.col("name")).alias("row_key"),
            F.col(start).alias("start_date"),
            end.alias("end_date"),
            F.least(F.greatest(F.coalesce(progress.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(100.0)).alias("progress"),
        )

    rows = (
        bars(p, "P::", "expected_start_date", F.col("expected_end_date"), F.col("percent_complete"))
        .unionByName(bars(t, "T::", "exp_start_date", F.col("exp_end_date"), F.col("progress")))
        .unionByName(
            bars(c, "J::", "scheduled_date", F.coalesce("completion_date", "scheduled_date"), F.when(F.col("status") == "Completed", 100.0))
        )
    )
    first = rows.agg(F.least(F.min("start_date"), F.min("end_date"))).first()[0]
    axis = F.date_sub(F.lit(first).cast("date"), 2)
    return rows.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "row_key",
        "start_date",
        "end_date",
        F.datediff("start_date", axis).alias("offset_days"),
        (F.datediff("end_date", "start_date") + 1).alias("duration_days"),
        "progress",
    )


def schedule(tables: Tables, as_of=AS_OF, only: str | None = None) -> dict[str, DataFrame]:
    """The schedule for all projects, or only one, as lazy DataFrames."""
    p = tables.project if only is None else tables.project.filter(F.col("name") == F.lit(only))
    t, c = tables.task, tables.job_card
    spans = schedule_spans(p, t, c, as_of)
    return {
        "projects": schedule_projects(p),
        "stats": schedule_stats(p, t, c, as_of),
        "summary": portfolio_summary(p, t, c),
        "portfolio_stats": portfolio_stats(p, t, c, as_of),
        "bars": schedule_bars(p, t, c),
        "rows": schedule_rows(p, t, c, as_of),
        "spans": spans,
        "calendar": schedule_calendar(spans, as_of),
    }


# ---- jobs over a folder of tables -------------------------------------------------


def run_schedule_projects(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    return schedule_projects(Tables(spark, root).project, only)


def run_schedule_stats(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return schedule_stats(t.project, t.task, t.job_card, as_of)


def run_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return portfolio_summary(t.project, t.task, t.job_card)


def run_portfolio_schedule_stats(spark: SparkSession, root: str, as_of=AS_OF, only: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return portfolio_stats(t.project, t.task, t.job_card, as_of, only)


def run_schedule_bars(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return schedule_bars(t.project, t.task, t.job_card, only)


def run_schedule_spans(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return schedule_spans(t.project, t.task, t.job_card, as_of)


def run_schedule_calendar(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return schedule_calendar(schedule_spans(t.project, t.task, t.job_card, as_of), as_of)


def run_project_schedule(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return schedule_rows(t.project, t.task, t.job_card, as_of)


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

SCHEDULE_PROJECTS_SQL = """
SELECT row_number() OVER (ORDER BY status ASC NULLS FIRST, expected_end_date ASC NULLS FIRST, modified DESC NULLS LAST, name) AS position,
  name, project_name, status, percent_complete, expected_start_date, expected_end_date, customer
FROM project"""

SCHEDULE_STATS_SQL = """
WITH t AS (SELECT *, NOT COALESCE(is_group, false) AS leaf,
    COALESCE(exp_end_date < DATE '2026-03-20' AND (status IS NULL OR status NOT IN ('Completed', 'Cancelled')), false) AS late
  FROM task),
a AS (SELECT project,
    COUNT(*) FILTER (WHERE leaf) AS lt, COUNT(*) FILTER (WHERE leaf AND status = 'Completed') AS lc,
    COUNT(*) FILTER (WHERE leaf AND status = 'Working') AS lw, COUNT(*) FILTER (WHERE leaf AND status IN ('Open', 'Pending Review')) AS lp,
    COUNT(*) FILTER (WHERE leaf AND late) AS ld,
    COUNT(*) AS at, COUNT(*) FILTER (WHERE status = 'Completed') AS ac, COUNT(*) FILTER (WHERE status = 'Working') AS aw,
    COUNT(*) FILTER (WHERE status IN ('Open', 'Pending Review')) AS ap, COUNT(*) FILTER (WHERE late) AS ad
  FROM t GROUP BY project),
c AS (SELECT t.project, COUNT(*) AS n FROM job_card j JOIN task t ON t.name = j.task GROUP BY t.project)
SELECT p.name AS project,
  COALESCE(CASE WHEN COALESCE(a.lt, 0) > 0 THEN a.lt ELSE a.at END, 0) AS total,
  COALESCE(CASE WHEN COALESCE(a.lt, 0) > 0 THEN a.lc ELSE a.ac END, 0) AS completed,
  COALESCE(CASE WHEN COALESCE(a.lt, 0) > 0 THEN a.lw ELSE a.aw END, 0) AS in_progress,
  COALESCE(CASE WHEN COALESCE(a.lt, 0) > 0 THEN a.lp ELSE a.ap END, 0) AS pending,
  COALESCE(CASE WHEN COALESCE(a.lt, 0) > 0 THEN a.ld ELSE a.ad END, 0) AS delayed,
  COALESCE(c.n, 0) AS cards
FROM project p LEFT JOIN a ON a.project = p.name LEFT JOIN c ON c.project = p.name"""

PORTFOLIO_SUMMARY_SQL = """
SELECT CAST(least(greatest(floor(COALESCE((SELECT AVG(COALESCE(percent_complete, 0)) FROM project), 0) + 0.5), 0), 100) AS BIGINT) AS avg_progress,
  (SELECT COUNT(*) FROM project) AS projects,
  (SELECT COUNT(*) FROM task WHERE project IN (SELECT name FROM project)) AS tasks,
  (SELECT COUNT(*) FROM job_card WHERE task IN (SELECT name FROM task WHERE project IN (SELECT name FROM project))) AS cards"""

SCHEDULE_SPANS_SQL = """
WITH d AS (
  SELECT name AS project, expected_start_date AS d FROM project UNION ALL
  SELECT name, expected_end_date FROM project UNION ALL
  SELECT project, exp_start_date FROM task UNION ALL
  SELECT project, exp_end_date FROM task UNION ALL
  SELECT t.project, j.scheduled_date FROM job_card j JOIN task t ON t.name = j.task UNION ALL
  SELECT t.project, j.completion_date FROM job_card j JOIN task t ON t.name = j.task),
b AS (SELECT project, MIN(d) AS lo, MAX(d) AS hi FROM d GROUP BY project),
r AS (SELECT p.name AS project,
    COALESCE(b.lo - 2, DATE '2026-03-18') AS range_start, COALESCE(b.hi + 3, DATE '2026-04-22') AS range_end
  FROM project p LEFT JOIN b ON b.project = p.name)
SELECT project, range_start, range_end, CAST(range_end - range_start + 1 AS INTEGER) AS days FROM r"""

SCHEDULE_CALENDAR_SQL = f"""
WITH s AS ({SCHEDULE_SPANS_SQL}),
d AS (SELECT project, CAST(unnest(generate_series(range_start, range_end, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT project, day, dayofweek(day) IN (0, 6) AS is_weekend, day = DATE '2026-03-20' AS is_today,
  CAST(COUNT(*) OVER (PARTITION BY project, date_trunc('month', day)) AS INTEGER) AS month_days
FROM d"""

PORTFOLIO_SCHEDULE_STATS_SQL = """
WITH t AS (SELECT *, NOT COALESCE(is_group, false) AS leaf FROM task WHERE project IN (SELECT name FROM project)),
scope AS (SELECT * FROM t WHERE leaf OR NOT EXISTS (SELECT 1 FROM t WHERE leaf))
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'Completed') AS completed,
  COUNT(*) FILTER (WHERE status = 'Working') AS in_progress,
  COUNT(*) FILTER (WHERE status IN ('Open', 'Pending Review')) AS pending,
  COUNT(*) FILTER (WHERE exp_end_date < DATE '2026-03-20' AND COALESCE(status, '') NOT IN ('Completed', 'Cancelled')) AS delayed,
  (SELECT COUNT(*) FROM job_card WHERE task IN (SELECT name FROM t)) AS cards
FROM scope"""

SCHEDULE_BARS_SQL = """
WITH RECURSIVE t AS (SELECT * FROM task WHERE project IN (SELECT name FROM project)),
shown AS (
  SELECT name FROM t WHERE parent_task IS NULL OR parent_task = ''
  UNION
  SELECT t.name FROM t JOIN shown s ON s.name = t.parent_task),
r AS (
  SELECT 'P::' || name AS row_key, expected_start_date AS a, expected_end_date AS b, percent_complete AS v FROM project
  UNION ALL SELECT 'T::' || name, exp_start_date, exp_end_date, progress FROM t WHERE name IN (SELECT name FROM shown)
  UNION ALL SELECT 'J::' || name, scheduled_date, COALESCE(completion_date, scheduled_date),
    CASE WHEN status = 'Completed' THEN 100 ELSE 0 END FROM job_card WHERE task IN (SELECT name FROM shown))
SELECT row_key, a AS start_date, b AS end_date, CAST(a - (SELECT least(MIN(a), MIN(b)) - 2 FROM r) AS INTEGER) AS offset_days,
  CAST(b - a + 1 AS INTEGER) AS duration_days, CAST(least(greatest(COALESCE(v, 0), 0), 100) AS DOUBLE) AS progress
FROM r WHERE a IS NOT NULL AND b IS NOT NULL"""
