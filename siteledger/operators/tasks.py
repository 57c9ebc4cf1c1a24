"""Task trees: subtree closure, card roll-ups, budget against actual, integrity.

Sums over subtrees hold one row per task (:func:`subtree_sums`). The subtree
relation itself, for jobs that list what is below a task, is built by walking ``parent_task`` links one level
per equi-join, never by a range join on nested-set bounds (which plans as
a nested loop). Each level's frontier is checkpointed into the shared
checkpoint folder, so lineage stays short however deep the tree is, and
the walk ends when the frontier is empty.

Cycles are not valid trees. Each walking row carries the ancestors it has
passed and stops on a repeat, so chains that run into a cycle end there; a
row whose ancestor comes back to its own task marks that task as cyclic.
Cyclic tasks are left out of the relation and reported by
:func:`tree_integrity`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.exprs import TOTAL, filled, n0_money
from siteledger.sources.tables import Tables, cut_lineage, shared_dir, write_snapshot


def parent_edges(tasks: DataFrame) -> DataFrame:
    """``(child, parent, parent_is_group)`` for every link to an existing task."""
    t = tasks.select(F.col("name").alias("child"), F.col("parent_task").alias("parent")).filter(
        filled("parent")
    )
    p = tasks.select(F.col("name").alias("parent"), F.col("is_group").alias("parent_is_group")).dropDuplicates(
        ["parent"]
    )
    return t.join(p, "parent", "inner").select("child", "parent", "parent_is_group")


def walk_ancestors(tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every ``(task, ancestor, depth, ancestor_is_group)`` along parent links, and cyclic tasks.

    Each row carries the ancestors it has passed; a row stops when its next
    ancestor is one of them, so a chain that runs into a cycle ends there
    without any join, and a row whose ancestor is its own task marks that
    task as cyclic. Returns ``(pairs, cyclic)``; ``cyclic`` has one column
    ``task``, and pairs touching a cyclic task are left out.
    """
    edges = cut_lineage(parent_edges(tasks))
    frontier = edges.select(
        F.col("child").alias("task"),
        F.col("parent").alias("ancestor"),
        F.lit(1).alias("depth"),
        F.col("parent_is_group").alias("ancestor_is_group"),
        F.array(F.col("child")).alias("path"),
    )
    step = edges.select(
        F.col("child").alias("ancestor"),
        F.col("parent").alias("__next"),
        F.col("parent_is_group").alias("__next_group"),
    )
    levels: list[DataFrame] = []
    loops: list[DataFrame] = []
    while True:
        frontier = cut_lineage(frontier)
        if frontier.isEmpty():
            break
        loops.append(frontier.filter(F.col("ancestor") == F.col("task")).select("task"))
        keep = frontier.filter(~F.array_contains("path", F.col("ancestor")))
        levels.append(keep.drop("path"))
        frontier = keep.join(step, "ancestor").select(
            "task",
            F.col("__next").alias("ancestor"),
            (F.col("depth") + 1).alias("depth"),
            F.col("__next_group").alias("ancestor_is_group"),
            F.concat("path", F.array("ancestor")).alias("path"),
        )
    spark = tasks.sparkSession
    pairs = reduce(
        DataFrame.unionByName,
        levels,
        spark.createDataFrame([], "task string, ancestor string, depth int, ancestor_is_group boolean"),
    )
    cyc = reduce(DataFrame.unionByName, loops, spark.createDataFrame([], "task string")).distinct()
    pairs = pairs.join(cyc, "task", "left_anti").join(
        cyc.select(F.col("task").alias("ancestor")), "ancestor", "left_anti"
    )
    return pairs, cyc


def subtree_sums(tasks: DataFrame, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sums of ``values`` (task, numbers) over every task and all tasks below it, and the tasks on a cycle, which take no part.

    One row per task at any time: it knows the sum over the tasks fewer than
    2**k levels below it and its ancestor 2**k levels up. A step hands each sum
    to that ancestor and doubles k, so the number of steps grows with the
    logarithm of the tree's depth. Where rows still have an ancestor when
    nothing changes any more, they follow a cycle.
    """
    sums = [c for c in values.columns if c != "task"]
    links = parent_edges(tasks).select(F.col("child").alias("task"), F.col("parent").alias("up"))
    names = tasks.select(F.col("name").alias("task")).distinct()

    def summed(names: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
        return _doubled(cut_lineage(names.join(links, "task", "left").join(values, "task", "left").na.fill(0, sums)), sums)

    found, cyclic = summed(names, links)
    if not cyclic.isEmpty():
        found, _ = summed(names.join(cyclic, "task", "left_anti"), links.join(cyclic.select(F.col("task").alias("up")), "up", "left_anti"))
    return found.select("task", *sums), cyclic


def _doubled(state: DataFrame, sums: list[str]) -> tuple[DataFrame, DataFrame]:
    """The steps of :func:`subtree_sums`; sums are only right where no task is cyclic."""
    before = None
    while True:
        linked = state.filter(F.col("up").isNotNull())
        live = tuple(linked.agg(F.count(F.lit(1)), F.countDistinct("up")).first())
        # Depths have no gaps, so an unchanged number of rows with an ancestor means that all of these end in a cycle;
        # an unchanged number of ancestors means that all of them are on it.
        if not live[0] or live == before:
            return state, linked.select(F.col("up").alias("task")).distinct()
        before = live
        given = linked.groupBy(F.col("up").alias("task")).agg(*(F.sum(c).alias(f"__{c}") for c in sums), F.count(F.lit(1)).alias("__n"))
        next_up = state.select(F.col("task").alias("up"), F.col("up").alias("__up"))
        total = lambda c: (F.col(c) + F.coalesce(f"__{c}", F.lit(0))).cast(state.schema[c].dataType)
        state = cut_lineage(state.join(next_up, "up", "left").join(given, "task", "left").select("task", F.col("__up").alias("up"), *(total(c).alias(c) for c in sums)))


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder. A checkpoint would hand on what the optimizer knows of it, which doubles with every self-join."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_snapshot(df, shared_dir(spark), "steps"))


def sums_from_root(state: DataFrame) -> DataFrame:
    """Sums of numbers over every node and all its ancestors: ``state`` has ``node``, ``up`` (NULL for a root) and the numbers.

    A step adds the sums of the ancestor 2**k links up and doubles k, so the number of steps grows with the logarithm of
    the tree's depth. Nodes below an unknown one, and those that follow a cycle, lead to no root and are left out.
    """
    sums = [c for c in state.columns if c not in ("node", "up")]
    state, before = _written(state), None
    while True:
        linked = state.filter(F.col("up").isNotNull())
        live = linked.count()
        # Depths have no gaps, so what remains when nothing changes any more follows a cycle.
        if not live or live == before:
            return state.filter(F.col("up").isNull()).drop("up")
        before = live
        above = state.select(F.col("node").alias("up"), F.col("up").alias("__up"), *(F.col(c).alias(f"__{c}") for c in sums))
        moved = linked.join(above, "up").select("node", F.col("__up").alias("up"), *((F.col(c) + F.col(f"__{c}")).alias(c) for c in sums))
        state = _written(state.filter(F.col("up").isNull()).unionByName(moved))


def task_closure(tasks: DataFrame) -> DataFrame:
    """Subtree relation ``(ancestor, task, depth)``.

    Every task covers itself at depth 0; a group task also covers every
    task below it along parent links. Projects and nested-set bounds play
    no part. Tasks on a cycle are left out.
    """
    pairs, cyclic = walk_ancestors(tasks)
    selfs = tasks.select(F.col("name").alias("ancestor"), F.col("name").alias("task"), F.lit(0).alias("depth"))
    selfs = selfs.join(cyclic, "task", "left_anti").select("ancestor", "task", "depth")
    below = pairs.filter(F.coalesce("ancestor_is_group", F.lit(False))).select(
        "ancestor", "task", F.col("depth").cast("int")
    )
    return selfs.unionByName(below)


def card_cost() -> F.Column:
    return (n0_money("total_material_cost") + n0_money("total_service_cost")).cast(TOTAL)


def task_job_cards(tasks: DataFrame, cards: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Every job card booked anywhere in each task's subtree, with its stored total cost."""
    closure = closure if closure is not None else task_closure(tasks)
    c = cards.select(
        F.col("name").alias("card"),
        F.col("task").alias("card_task"),
        "status",
        "scheduled_date",
        "completion_date",
        "total_material_cost",
        "total_service_cost",
        card_cost().alias("total_cost"),
    )
    j = closure.join(c, closure["task"] == c["card_task"])
    return j.select(
        F.col("ancestor").alias("task"),
        "card",
        "card_task",
        "status",
        "scheduled_date",
        "completion_date",
        "total_material_cost",
        "total_service_cost",
        "total_cost",
    )


def subtree_card_totals(tasks: DataFrame, cards: DataFrame) -> DataFrame:
    """Per task: number and total cost of the cards in its subtree (0 when none); only group tasks cover what is below them."""
    own = cards.groupBy("task").agg(F.count(F.lit(1)).alias("cards"), F.sum(card_cost()).cast(TOTAL).alias("total_cost"))
    below, cyclic = subtree_sums(tasks, own)
    # A task that is no group keeps its own cards; one on a cycle has none.
    alone = tasks.filter(~F.coalesce("is_group", F.lit(False))).select(F.col("name").alias("task")).join(own, "task").join(cyclic, "task", "left_anti")
    groups = tasks.filter("is_group").select(F.col("name").alias("task")).join(below, "task")
    out = tasks.select(F.col("name").alias("task")).join(alone.unionByName(groups), "task", "left")
    return out.select(
        "task",
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
        F.coalesce("total_cost", F.lit(0)).cast(TOTAL).alias("total_cost"),
    )


def task_cost_rollup(tasks: DataFrame, cards: DataFrame) -> DataFrame:
    """Card count and total cost per task subtree; draft and cancelled cards count."""
    return subtree_card_totals(tasks, cards)


def boq_vs_actual_cost(tasks: DataFrame, cards: DataFrame) -> DataFrame:
    """Each task's BOQ budget against the submitted job-card cost in its subtree."""
    actual = subtree_card_totals(tasks, cards.filter(F.col("docstatus") == 1))
    t = tasks.select(F.col("name").alias("task"), "project", "boq_amount")
    j = t.join(actual, "task", "left")
    budget = n0_money("boq_amount").cast(TOTAL)
    act = F.coalesce("total_cost", F.lit(0)).cast(TOTAL)
    variance = (act - budget).cast(TOTAL)
    return j.select(
        "task",
        "project",
        budget.alias("budget"),
        act.alias("actual"),
        variance.alias("variance"),
        (variance > 0).alias("over_budget"),
    )


def card_eligible_tasks(tasks: DataFrame) -> DataFrame:
    """Tasks that may take a new job card: not a group and not Completed."""
    done = F.coalesce(F.col("status") == "Completed", F.lit(False))
    return tasks.filter(~F.coalesce("is_group", F.lit(False)) & ~done).select(
        F.col("name").alias("task"), "project", "subject", "status"
    )


def tree_integrity(tasks: DataFrame) -> DataFrame:
    """Broken tree links as ``(task, issue)`` rows.

    Issues: ``dangling_parent`` (no such parent), ``cross_project`` (the
    parent is in another project; NULL equals ''), ``parent_not_group``,
    ``cycle`` (following parents returns to the task) and ``bounds`` (the
    task's lft..rgt is not strictly inside its parent's).
    """
    t = tasks.select(
        F.col("name").alias("task"),
        "parent_task",
        F.coalesce("project", F.lit("")).alias("__project"),
        "lft",
        "rgt",
    ).filter(filled("parent_task"))
    p = tasks.select(
        F.col("name").alias("parent_task"),
        F.lit(True).alias("__exists"),
        F.coalesce("project", F.lit("")).alias("__p_project"),
        F.col("is_group").alias("__p_group"),
        F.col("lft").alias("__p_lft"),
        F.col("rgt").alias("__p_rgt"),
    ).dropDuplicates(["parent_task"])
    j = t.join(p, "parent_task", "left")
    exists = F.coalesce("__exists", F.lit(False))
    bounded = (
        F.col("lft").isNotNull()
        & F.col("rgt").isNotNull()
        & F.col("__p_lft").isNotNull()
        & F.col("__p_rgt").isNotNull()
    )
    inside = (F.col("__p_lft") < F.col("lft")) & (F.col("rgt") < F.col("__p_rgt"))
    issues = F.array(
        F.when(~exists, F.lit("dangling_parent")),
        F.when(exists & (F.col("__project") != F.col("__p_project")), F.lit("cross_project")),
        F.when(exists & ~F.coalesce("__p_group", F.lit(False)), F.lit("parent_not_group")),
        F.when(exists & bounded & ~inside, F.lit("bounds")),
    )
    links = j.select("task", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    _, cyclic = subtree_sums(tasks, tasks.select(F.col("name").alias("task")))
    return links.unionByName(cyclic.select("task", F.lit("cycle").alias("issue")))


# ---- jobs over a folder of tables -------------------------------------------------


def run_task_closure(spark: SparkSession, root: str) -> DataFrame:
    return task_closure(Tables(spark, root).task)


def run_task_job_cards(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return task_job_cards(t.task, t.job_card)


def run_task_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return task_cost_rollup(t.task, t.job_card)


def run_boq_vs_actual_cost(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return boq_vs_actual_cost(t.task, t.job_card)


def run_card_eligible_tasks(spark: SparkSession, root: str) -> DataFrame:
    return card_eligible_tasks(Tables(spark, root).task)


def run_task_tree_integrity(spark: SparkSession, root: str) -> DataFrame:
    return tree_integrity(Tables(spark, root).task)


# ---- SQL stating each result for DuckDB, used by the tests -------------------------

_CLOSURE = """closure AS (
  WITH RECURSIVE walk(task, ancestor, depth) AS (
    SELECT t.name, t.parent_task, 1 FROM task t JOIN task p ON p.name = t.parent_task
    WHERE t.parent_task IS NOT NULL AND t.parent_task <> ''
    UNION ALL
    SELECT w.task, a.parent_task, w.depth + 1 FROM walk w JOIN task a ON a.name = w.ancestor
    JOIN task p ON p.name = a.parent_task
    WHERE a.parent_task IS NOT NULL AND a.parent_task <> '' AND w.depth < 100)
  SELECT name AS ancestor, name AS task, 0 AS depth FROM task
  UNION ALL
  SELECT w.ancestor, w.task, w.depth FROM walk w JOIN (SELECT DISTINCT name, is_group FROM task) g
    ON g.name = w.ancestor WHERE g.is_group)"""

TASK_CLOSURE_SQL = f"WITH {_CLOSURE} SELECT ancestor, task, depth FROM closure"

TASK_JOB_CARDS_SQL = f"""WITH {_CLOSURE}
SELECT c.ancestor AS task, j.name AS card, j.task AS card_task, j.status, j.scheduled_date, j.completion_date,
  j.total_material_cost, j.total_service_cost,
  COALESCE(j.total_material_cost, 0) + COALESCE(j.total_service_cost, 0) AS total_cost
FROM closure c JOIN job_card j ON j.task = c.task"""

TASK_COST_ROLLUP_SQL = f"""WITH {_CLOSURE}
SELECT t.name AS task, COUNT(j.name) AS cards,
  COALESCE(SUM(COALESCE(j.total_material_cost, 0) + COALESCE(j.total_service_cost, 0)), 0) AS total_cost
FROM task t LEFT JOIN closure c ON c.ancestor = t.name LEFT JOIN job_card j ON j.task = c.task
GROUP BY t.name"""

BOQ_VS_ACTUAL_COST_SQL = f"""WITH {_CLOSURE},
a AS (SELECT c.ancestor, SUM(COALESCE(j.total_material_cost, 0) + COALESCE(j.total_service_cost, 0)) AS v
      FROM closure c JOIN job_card j ON j.task = c.task WHERE j.docstatus = 1 GROUP BY c.ancestor)
SELECT t.name AS task, t.project, COALESCE(t.boq_amount, 0) AS budget, COALESCE(a.v, 0) AS actual,
  COALESCE(a.v, 0) - COALESCE(t.boq_amount, 0) AS variance, COALESCE(a.v, 0) - COALESCE(t.boq_amount, 0) > 0 AS over_budget
FROM task t LEFT JOIN a ON a.ancestor = t.name"""

CARD_ELIGIBLE_TASKS_SQL = """
SELECT name AS task, project, subject, status FROM task
WHERE NOT COALESCE(is_group, false) AND (status IS NULL OR status <> 'Completed')"""

TASK_TREE_INTEGRITY_SQL = """
SELECT t.name AS task, 'dangling_parent' AS issue FROM task t
WHERE t.parent_task <> '' AND t.parent_task NOT IN (SELECT name FROM task)
UNION ALL
SELECT t.name, 'cross_project' FROM task t JOIN task p ON p.name = t.parent_task
WHERE COALESCE(t.project, '') <> COALESCE(p.project, '')
UNION ALL
SELECT t.name, 'parent_not_group' FROM task t JOIN task p ON p.name = t.parent_task WHERE NOT COALESCE(p.is_group, false)
UNION ALL
SELECT t.name, 'bounds' FROM task t JOIN task p ON p.name = t.parent_task
WHERE t.lft IS NOT NULL AND t.rgt IS NOT NULL AND p.lft IS NOT NULL AND p.rgt IS NOT NULL
  AND NOT (p.lft < t.lft AND t.rgt < p.rgt)"""
