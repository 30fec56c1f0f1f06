"""Dependency-graph queries over an edge table ``(src, dst)``: src must run before dst.

Every search is a loop of DataFrame joins, one join per hop or per level:
the driver only checks whether the next frontier is empty.  Each round's
state is checkpointed to the shared folder, so plans stay small and a lost
executor never replays earlier rounds.  Work grows with nodes and edges
(anti-joins against what is already known), except where the answer itself is
a list of paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpoint.session import cut_lineage


class CycleError(ValueError):
    """The edges contain a directed cycle."""


def dependency_edges(dependencies: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs with both ends non-NULL."""
    return (
        dependencies.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select("src", "dst")
        .distinct()
    )


def edge_table(dependencies: DataFrame, tasks: DataFrame) -> DataFrame:
    """Clean edges with first declaration time, declaration count and known-task flags."""
    pairs = dependencies.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    grouped = pairs.groupBy("src", "dst").agg(
        F.min("declared_at").alias("first_declared_at"),
        F.count(F.lit(1)).alias("declarations"),
    )
    ids = tasks.select(F.col("task_id").alias("_id")).distinct()
    known_src = ids.select(F.col("_id").alias("src"), F.lit(True).alias("src_known"))
    known_dst = ids.select(F.col("_id").alias("dst"), F.lit(True).alias("dst_known"))
    return (
        grouped.join(known_src, "src", "left")
        .join(known_dst, "dst", "left")
        .select(
            "src",
            "dst",
            "first_declared_at",
            "declarations",
            F.coalesce("src_known", F.lit(False)).alias("src_known"),
            F.coalesce("dst_known", F.lit(False)).alias("dst_known"),
        )
    )


def graph_nodes(edges: DataFrame, tasks: DataFrame | None = None) -> DataFrame:
    """``(node)``: every id in the edges, plus the tasks when given."""
    ends = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    if tasks is not None:
        ends = ends.union(tasks.select(F.col("task_id").alias("node")))
    return ends.distinct()


def peel_levels(nodes: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Topological level of every node, per key group: the longest path ending at it.

    Kahn's algorithm in rounds: the nodes with no remaining incoming edge form
    the next level and their outgoing edges are removed.  Raises
    :class:`CycleError` when nodes remain but none is free.
    """
    keys = list(keys)
    nodes = cut_lineage(nodes.select(*keys, "node").distinct())
    edges = cut_lineage(edges.select(*keys, "src", "dst").distinct())
    remaining = nodes.count()
    layers = []
    level = 0
    while remaining > 0:
        blocked = edges.select(*keys, F.col("dst").alias("node"))
        layer = cut_lineage(nodes.join(blocked, [*keys, "node"], "left_anti"))
        size = layer.count()
        if size == 0:
            raise CycleError("the dependency edges contain a cycle")
        layers.append(layer.withColumn("level", F.lit(level)))
        nodes = cut_lineage(nodes.join(layer, [*keys, "node"], "left_anti"))
        edges = cut_lineage(
            edges.join(layer.withColumnRenamed("node", "src"), [*keys, "src"], "left_anti")
        )
        remaining -= size
        level += 1
    if not layers:
        return nodes.withColumn("level", F.lit(0))
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out


def assert_acyclic(edges: DataFrame) -> None:
    """Raise :class:`CycleError` when the edges hold a directed cycle (self-loops included)."""
    if not edges.where(F.col("src") == F.col("dst")).isEmpty():
        raise CycleError("the dependency edges contain a self-loop")
    peel_levels(graph_nodes(edges), edges)


def successors(edges: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per task: its direct dependents (ascending), fan-out and fan-in."""
    out = edges.groupBy(F.col("src").alias("task_id")).agg(
        F.sort_array(F.collect_set("dst")).alias("next_tasks")
    )
    fan_in = edges.groupBy(F.col("dst").alias("task_id")).agg(
        F.count_distinct("src").alias("fan_in")
    )
    empty = F.array().cast("array<bigint>")
    return (
        tasks.select("task_id")
        .join(out, "task_id", "left")
        .join(fan_in, "task_id", "left")
        .select(
            "task_id",
            F.coalesce("next_tasks", empty).alias("next_tasks"),
            F.size(F.coalesce("next_tasks", empty)).cast("long").alias("fan_out"),
            F.coalesce("fan_in", F.lit(0)).cast("long").alias("fan_in"),
        )
    )


def ancestor_pairs(edges: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Transitive closure ``(task_id, ancestor_id, min_hops)`` by breadth-first rounds.

    Each round extends only the pairs found in the previous round and drops
    pairs already known, so every pair is produced once at its fewest hops.
    With ``of`` (a ``task_id`` column) the search goes back from those tasks only.
    Each round's pairs are written once; the result is their union.
    """
    edges = cut_lineage(edges.select("src", "dst"))
    first = edges.where(F.col("src") != F.col("dst")).select(
        F.col("dst").alias("task_id"), F.col("src").alias("ancestor_id")
    )
    frontier = cut_lineage(first if of is None else first.join(of, "task_id", "left_semi"))
    known = frontier.withColumn("min_hops", F.lit(1))
    hops = 1
    while True:
        step = frontier.join(edges, frontier["ancestor_id"] == edges["dst"]).select(
            frontier["task_id"], edges["src"].alias("ancestor_id")
        )
        step = step.where(F.col("task_id") != F.col("ancestor_id")).distinct()
        step = cut_lineage(step.join(known, ["task_id", "ancestor_id"], "left_anti"))
        if step.isEmpty():
            break
        hops += 1
        known = known.unionByName(step.withColumn("min_hops", F.lit(hops)))
        frontier = step
    return known.select("task_id", "ancestor_id", F.col("min_hops").cast("int").alias("min_hops"))


def descendant_counts(edges: DataFrame, tasks: DataFrame, closure: DataFrame) -> DataFrame:
    """Per task: distinct direct dependents and all transitive dependents."""
    direct = edges.groupBy(F.col("src").alias("task_id")).agg(
        F.count_distinct("dst").alias("direct")
    )
    total = closure.groupBy(F.col("ancestor_id").alias("task_id")).agg(
        F.count(F.lit(1)).alias("total")
    )
    return (
        tasks.select("task_id")
        .join(direct, "task_id", "left")
        .join(total, "task_id", "left")
        .select(
            "task_id",
            F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        )
    )


def components(edges: DataFrame, tasks: DataFrame) -> DataFrame:
    """Weakly connected components among tasks: the least task_id labels each component.

    Label propagation (every node takes the least label among itself and its
    neighbours) with a pointer jump per round (a node also takes its label's
    label), which roughly halves the remaining distance each round.
    """
    ids = tasks.select(F.col("task_id").alias("node")).distinct()
    inside = edges.join(ids.withColumnRenamed("node", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("node", "dst"), "dst", "left_semi"
    )
    und = cut_lineage(
        inside.select("src", "dst").union(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = cut_lineage(ids.select("node", F.col("node").alias("label")))
    while True:
        offered = und.join(labels, und["src"] == labels["node"]).select(
            und["dst"].alias("node"), labels["label"]
        )
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.least("a.label", "b.label").alias("label")
        )
        new = cut_lineage(hop)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        )
        labels = new
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        tasks.select("task_id", "dag_id")
        .join(labels.withColumnRenamed("node", "task_id"), "task_id")
        .join(sizes, "label")
        .select(
            "task_id",
            "dag_id",
            F.col("label").alias("component_id"),
            F.col("component_size").cast("long").alias("component_size"),
        )
    )


def longest_chains(edges: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per DAG: most tasks on a dependency path and greatest summed estimate on a path.

    Max-plus propagation along edges whose ends are both tasks, until no value
    changes (one round per level).  NULL estimates count as 0.  A cycle raises
    :class:`CycleError`.
    """
    ids = tasks.select(F.col("task_id").alias("node"))
    inside = cut_lineage(
        edges.join(ids.withColumnRenamed("node", "src"), "src", "left_semi").join(
            ids.withColumnRenamed("node", "dst"), "dst", "left_semi"
        )
    )
    assert_acyclic(inside.select("src", "dst"))
    weight = F.coalesce(F.col("est_minutes"), F.lit(0)).cast("long")
    base = tasks.select(F.col("task_id").alias("node"), weight.alias("w"))
    values = cut_lineage(base.select("node", "w", F.lit(1).cast("long").alias("chain"), F.col("w").alias("minutes")))
    while True:
        offered = inside.join(values, inside["src"] == values["node"]).groupBy(
            inside["dst"].alias("node")
        ).agg(F.max("chain").alias("_c"), F.max("minutes").alias("_m"))
        new = values.join(offered, "node", "left").select(
            "node",
            "w",
            F.greatest("chain", F.coalesce(F.col("_c") + 1, F.lit(1))).alias("chain"),
            (F.col("w") + F.greatest(F.lit(0), F.coalesce("_m", F.lit(0)))).alias("_nm"),
            "minutes",
        ).select("node", "w", "chain", F.greatest("minutes", "_nm").alias("minutes"))
        new = cut_lineage(new)
        changed = new.join(values.select("node", F.col("chain").alias("_oc"), F.col("minutes").alias("_om")), "node").where(
            (F.col("chain") != F.col("_oc")) | (F.col("minutes") != F.col("_om"))
        )
        values = new
        if changed.isEmpty():
            break
    per_task = tasks.select(F.col("task_id").alias("node"), "dag_id", "est_minutes").join(values, "node")
    return per_task.groupBy("dag_id").agg(
        F.max("chain").cast("long").alias("chain_tasks"),
        F.max("minutes").cast("long").alias("critical_minutes"),
        F.count(F.when(F.col("est_minutes").isNull(), 1)).alias("unknown_estimates"),
    )


def redundant_edges(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Edges (u, v) also implied by a path of two or more edges, with its fewest hops."""
    direct = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    detours = direct.join(edges.select(F.col("src").alias("u"), F.col("dst").alias("w")), "u")
    via = detours.join(
        closure.select(F.col("ancestor_id").alias("w"), F.col("task_id").alias("v"), "min_hops"),
        ["w", "v"],
    ).select("u", "v", (F.col("min_hops") + 1).alias("via_hops"))
    return via.groupBy("u", "v").agg(
        F.min("via_hops").cast("int").alias("via_hops")
    ).select(F.col("u").alias("src"), F.col("v").alias("dst"), "via_hops")


# --- Questions: start tasks and a goal -------------------------------------------------


def question_starts(questions: DataFrame) -> DataFrame:
    """``(question_id, goal_task, start_task)`` for each distinct start of each question."""
    return questions.select(
        "question_id", "goal_task", F.explode(F.array_distinct("start_tasks")).alias("start_task")
    )


def question_goals(questions: DataFrame) -> DataFrame:
    """The distinct goals, as ``task_id``."""
    return questions.select(F.col("goal_task").alias("task_id")).distinct()


def question_tasks(questions: DataFrame) -> DataFrame:
    """The distinct goals and start tasks, as ``task_id``."""
    starts = questions.select(F.explode("start_tasks").alias("task_id"))
    return question_goals(questions).union(starts).distinct()


def goal_reach(questions: DataFrame, closure: DataFrame) -> DataFrame:
    """``(goal_task, node)``: the goal and every task with a path to it."""
    goals = questions.select("goal_task").distinct()
    anc = goals.join(closure, goals["goal_task"] == closure["task_id"]).select(
        "goal_task", F.col("ancestor_id").alias("node")
    )
    return anc.union(goals.select("goal_task", F.col("goal_task").alias("node"))).distinct()


def question_paths(questions: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Every path from each start to the goal: ``(question_id, start_task, path, hops)``.

    Walks only through tasks that can still reach the goal, so no dead end is
    explored; a path stops at the goal.
    """
    reach = cut_lineage(goal_reach(questions, closure))
    starts = question_starts(questions).join(
        reach.withColumnRenamed("node", "start_task"), ["goal_task", "start_task"], "left_semi"
    )
    frontier = cut_lineage(
        starts.select(
            "question_id", "goal_task", "start_task",
            F.array("start_task").alias("path"), F.col("start_task").alias("node"),
        )
    )
    done = [frontier.where(F.col("node") == F.col("goal_task"))]
    frontier = frontier.where(F.col("node") != F.col("goal_task"))
    step_edges = edges.select(F.col("src").alias("node"), F.col("dst").alias("next"))
    while not frontier.isEmpty():
        ext = frontier.join(step_edges, "node").join(
            reach.withColumnRenamed("node", "next"), ["goal_task", "next"], "left_semi"
        ).where(~F.array_contains("path", F.col("next")))
        ext = cut_lineage(
            ext.select(
                "question_id", "goal_task", "start_task",
                F.array_append("path", F.col("next")).alias("path"), F.col("next").alias("node"),
            )
        )
        done.append(ext.where(F.col("node") == F.col("goal_task")))
        frontier = ext.where(F.col("node") != F.col("goal_task"))
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select(
        "question_id", "start_task", "path", (F.size("path") - 1).cast("int").alias("hops")
    )


def question_dead_ends(questions: DataFrame, edges: DataFrame) -> DataFrame:
    """Walks from each start (other than the goal) that end at a task with no dependents
    without visiting the goal: ``(question_id, start_task, walk, end_task)``."""
    starts = question_starts(questions).where(F.col("start_task") != F.col("goal_task"))
    has_out = edges.select(F.col("src").alias("node")).distinct()
    frontier = cut_lineage(
        starts.select(
            "question_id", "goal_task", "start_task",
            F.array("start_task").alias("walk"), F.col("start_task").alias("node"),
        )
    )
    step_edges = edges.select(F.col("src").alias("node"), F.col("dst").alias("next"))
    done = []
    while not frontier.isEmpty():
        done.append(frontier.join(has_out, "node", "left_anti"))
        ext = frontier.join(step_edges, "node").where(
            (F.col("next") != F.col("goal_task")) & ~F.array_contains("walk", F.col("next"))
        )
        frontier = cut_lineage(
            ext.select(
                "question_id", "goal_task", "start_task",
                F.array_append("walk", F.col("next")).alias("walk"), F.col("next").alias("node"),
            )
        )
    if not done:
        return starts.select(
            "question_id", "start_task", F.array("start_task").alias("walk"),
            F.col("start_task").alias("end_task"),
        ).limit(0)
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select("question_id", "start_task", "walk", F.col("node").alias("end_task"))


def question_reachability(questions: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Per question and distinct start: number of paths to the goal, fewest and most hops.

    Paths are counted, not listed: each round carries ``(node, paths)`` one hop
    further and sums the counts that meet at a node.  A cycle before a goal raises
    :class:`CycleError`, as it would give endlessly many paths.
    """
    reach = cut_lineage(goal_reach(questions, closure))
    nodes = reach.select("node").distinct()
    assert_acyclic(
        edges.join(nodes.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi")
        .select("src", "dst")
    )
    starts = question_starts(questions)
    live = starts.join(
        reach.withColumnRenamed("node", "start_task"), ["goal_task", "start_task"], "left_semi"
    )
    frontier = cut_lineage(
        live.select(
            "question_id", "goal_task", "start_task",
            F.col("start_task").alias("node"), F.lit(1).cast("long").alias("paths"),
        )
    )
    step_edges = edges.select(F.col("src").alias("node"), F.col("dst").alias("next"))
    arrivals = []
    hop = 0
    while not frontier.isEmpty():
        arrivals.append(
            frontier.where(F.col("node") == F.col("goal_task")).select(
                "question_id", "start_task", "paths", F.lit(hop).alias("hop")
            )
        )
        moving = frontier.where(F.col("node") != F.col("goal_task"))
        ext = moving.join(step_edges, "node").join(
            reach.withColumnRenamed("node", "next"), ["goal_task", "next"], "left_semi"
        )
        frontier = cut_lineage(
            ext.groupBy("question_id", "goal_task", "start_task", F.col("next").alias("node")).agg(
                F.sum("paths").alias("paths")
            )
        )
        hop += 1
    stats = None
    if arrivals:
        arr = arrivals[0]
        for a in arrivals[1:]:
            arr = arr.unionByName(a)
        stats = arr.groupBy("question_id", "start_task").agg(
            F.sum("paths").alias("n_paths"),
            F.min("hop").alias("min_hops"),
            F.max("hop").alias("max_hops"),
        )
    base = starts.select("question_id", "start_task")
    if stats is None:
        return base.select(
            "question_id", "start_task", F.lit(0).cast("long").alias("n_paths"),
            F.lit(None).cast("int").alias("min_hops"), F.lit(None).cast("int").alias("max_hops"),
        )
    return base.join(stats, ["question_id", "start_task"], "left").select(
        "question_id",
        "start_task",
        F.coalesce("n_paths", F.lit(0)).cast("long").alias("n_paths"),
        F.col("min_hops").cast("int").alias("min_hops"),
        F.col("max_hops").cast("int").alias("max_hops"),
    )


def needed_tasks(questions: DataFrame, closure: DataFrame) -> DataFrame:
    """``(question_id, task_id)``: the goal and its ancestors, minus strict ancestors of starts."""
    goals = questions.select("question_id", "goal_task")
    anc = goals.join(closure, goals["goal_task"] == closure["task_id"]).select(
        "question_id", closure["ancestor_id"].alias("task_id")
    )
    wanted = anc.union(goals.select("question_id", F.col("goal_task").alias("task_id"))).distinct()
    starts = questions.select("question_id", F.explode("start_tasks").alias("s")).distinct()
    covered = starts.join(closure, starts["s"] == closure["task_id"]).select(
        "question_id", closure["ancestor_id"].alias("task_id")
    )
    return wanted.join(covered, ["question_id", "task_id"], "left_anti")


def prerequisite_levels(questions: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Needed tasks per question with their level inside the needed subgraph."""
    needed = cut_lineage(needed_tasks(questions, closure))
    sub = (
        edges.join(needed.withColumnRenamed("task_id", "src"), "src")
        .join(needed.withColumnRenamed("task_id", "dst"), ["question_id", "dst"], "left_semi")
        .select("question_id", "src", "dst")
    )
    levels = peel_levels(needed.withColumnRenamed("task_id", "node"), sub, keys=["question_id"])
    return levels.select(
        "question_id", F.col("node").alias("task_id"), F.col("level").cast("int").alias("level")
    )


def run_cost(questions: DataFrame, levels: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per question: needed task count, waves, known estimated minutes, unknown estimates."""
    est = tasks.select("task_id", "est_minutes")
    joined = levels.join(est, "task_id", "left")
    per = joined.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        (F.max("level") + 1).alias("waves"),
        F.sum("est_minutes").alias("minutes"),
        F.count(F.when(F.col("est_minutes").isNull(), 1)).alias("unknown"),
    )
    return questions.select("question_id").join(per, "question_id", "left").select(
        "question_id",
        F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks"),
        F.coalesce("waves", F.lit(0)).cast("long").alias("waves"),
        F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
        F.coalesce("unknown", F.lit(0)).cast("long").alias("unknown"),
    )


def validate_questions(questions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per question: goal known, start counts, unknown and foreign starts, validity."""
    dags = tasks.select("task_id", "dag_id")
    goal = questions.select("question_id", "goal_task", "start_tasks").join(
        dags.select(F.col("task_id").alias("goal_task"), F.col("dag_id").alias("goal_dag")),
        "goal_task",
        "left",
    )
    starts = questions.select(
        "question_id", F.explode(F.array_distinct("start_tasks")).alias("task_id")
    ).join(dags, "task_id", "left")
    with_goal = starts.join(goal.select("question_id", "goal_dag"), "question_id")
    per = with_goal.groupBy("question_id").agg(
        F.count(F.when(F.col("dag_id").isNull(), 1)).alias("unknown_starts"),
        F.count(
            F.when(
                F.col("dag_id").isNotNull()
                & F.col("goal_dag").isNotNull()
                & (F.col("dag_id") != F.col("goal_dag")),
                1,
            )
        ).alias("foreign_starts"),
    )
    out = goal.join(per, "question_id", "left").select(
        "question_id",
        F.col("goal_dag").isNotNull().alias("goal_known"),
        F.size("start_tasks").cast("long").alias("starts"),
        F.size(F.array_distinct("start_tasks")).cast("long").alias("distinct_starts"),
        F.coalesce("unknown_starts", F.lit(0)).cast("long").alias("unknown_starts"),
        F.coalesce("foreign_starts", F.lit(0)).cast("long").alias("foreign_starts"),
        F.array_contains("start_tasks", F.col("goal_task")).alias("goal_in_starts"),
    )
    return out.withColumn(
        "valid",
        F.col("goal_known") & (F.col("unknown_starts") == 0) & (F.col("foreign_starts") == 0),
    )
