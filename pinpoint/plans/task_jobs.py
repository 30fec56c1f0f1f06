"""Jobs over the task dependency graph and the scheduling questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.operators import graph, timetable
from pinpoint.plans.publish import publish
from pinpoint.session import cut_lineage
from pinpoint.sources.tables import read_table


def _edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return cut_lineage(graph.dependency_edges(read_table(spark, source_dir, "task_dependency")))


def _tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "task")


def _questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "schedule_question")


def clean_task_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL edges with declaration facts and known-task flags.

    Rows with a NULL end are quarantined; the job fails, writing nothing, when
    the edges hold a directed cycle.
    """
    deps = read_table(spark, source_dir, "task_dependency")
    table = cut_lineage(graph.edge_table(deps, _tasks(spark, source_dir)))
    graph.assert_acyclic(table.select("src", "dst"))
    nulls = deps.where(F.col("src").isNull() | F.col("dst").isNull())
    out = publish(spark, "clean_task_edges", {"edges": table, "null_end_quarantine": nulls})
    return out["edges"]


def task_successors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task: its direct dependents, fan-out and fan-in."""
    return graph.successors(_edges(spark, source_dir), _tasks(spark, source_dir))


def task_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (task, ancestor) pair with the fewest hops between them."""
    return graph.ancestor_pairs(_edges(spark, source_dir))


def task_descendants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task: direct and transitive dependents."""
    edges = _edges(spark, source_dir)
    closure = graph.ancestor_pairs(edges)
    return graph.descendant_counts(edges, _tasks(spark, source_dir), closure)


def task_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topological level (longest path ending at the task) of every task and edge end."""
    edges = _edges(spark, source_dir)
    nodes = graph.graph_nodes(edges, _tasks(spark, source_dir))
    levels = graph.peel_levels(nodes, edges)
    return levels.select(F.col("node").alias("task_id"), F.col("level").cast("int").alias("level"))


def task_longest_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per DAG: longest dependency chain and critical-path minutes."""
    return graph.longest_chains(_edges(spark, source_dir), _tasks(spark, source_dir))


def task_slack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest start of every task, and how far it can slip without delaying its DAG."""
    edges = graph.dependency_edges(read_table(spark, source_dir, "task_dependency"))
    return timetable.task_slack(edges, _tasks(spark, source_dir))


def task_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weakly connected components of the task graph beside the declared DAG."""
    return graph.components(_edges(spark, source_dir), _tasks(spark, source_dir))


def redundant_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edges implied by another path of two or more edges."""
    edges = _edges(spark, source_dir)
    return graph.redundant_edges(edges, graph.ancestor_pairs(edges))


def task_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dependency path from each start task to the goal, per question."""
    edges = _edges(spark, source_dir)
    questions = _questions(spark, source_dir)
    closure = graph.ancestor_pairs(edges, graph.question_goals(questions))
    return graph.question_paths(questions, edges, closure)


def task_dead_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Walks from each start that end at a task with no dependents, avoiding the goal."""
    return graph.question_dead_ends(_questions(spark, source_dir), _edges(spark, source_dir))


def task_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per question and start: number of paths to the goal and their hop range."""
    edges = _edges(spark, source_dir)
    questions = _questions(spark, source_dir)
    closure = graph.ancestor_pairs(edges, graph.question_goals(questions))
    return graph.question_reachability(questions, edges, closure)


def task_prerequisites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per question: the tasks still to run, with their execution level."""
    edges = _edges(spark, source_dir)
    questions = _questions(spark, source_dir)
    closure = graph.ancestor_pairs(edges, graph.question_tasks(questions))
    return graph.prerequisite_levels(questions, edges, closure)


def question_run_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per question: tasks to run, waves and estimated minutes."""
    edges = _edges(spark, source_dir)
    questions = _questions(spark, source_dir)
    closure = graph.ancestor_pairs(edges, graph.question_tasks(questions))
    levels = graph.prerequisite_levels(questions, edges, closure)
    return graph.run_cost(questions, levels, _tasks(spark, source_dir))


def question_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks on each question; invalid questions are published to a quarantine."""
    checked = graph.validate_questions(_questions(spark, source_dir), _tasks(spark, source_dir))
    out = publish(
        spark,
        "question_validation",
        {"questions": checked, "invalid_questions": checked.where(~F.col("valid"))},
    )
    return out["questions"]


# --- Reference SQL (DuckDB) ----------------------------------------------------------------
# Recursive statements of what the jobs above return, over views named after the
# tables.  They enumerate walks, so they are meant for test-sized graphs.

EDGES_CTE = """
e AS (SELECT DISTINCT src, dst FROM task_dependency WHERE src IS NOT NULL AND dst IS NOT NULL)"""

CLOSURE_CTE = """
walk(task_id, ancestor_id, hops) AS (
  SELECT dst, src, 1 FROM e
  UNION
  SELECT w.task_id, e.src, w.hops + 1 FROM walk w JOIN e ON e.dst = w.ancestor_id
),
anc AS (SELECT task_id, ancestor_id, min(hops) AS min_hops FROM walk
        WHERE task_id <> ancestor_id GROUP BY 1, 2)"""

CLEAN_TASK_EDGES_SQL = """
SELECT d.src, d.dst, min(d.declared_at) AS first_declared_at, count(*) AS declarations,
  bool_or(s.task_id IS NOT NULL) AS src_known, bool_or(t.task_id IS NOT NULL) AS dst_known
FROM task_dependency d LEFT JOIN task s ON s.task_id = d.src LEFT JOIN task t ON t.task_id = d.dst
WHERE d.src IS NOT NULL AND d.dst IS NOT NULL GROUP BY d.src, d.dst"""

TASK_SUCCESSORS_SQL = (
    "WITH "
    + EDGES_CTE
    + """,
o AS (SELECT src AS task_id, list(dst ORDER BY dst) AS next_tasks FROM e GROUP BY src),
i AS (SELECT dst AS task_id, count(DISTINCT src) AS fan_in FROM e GROUP BY dst)
SELECT t.task_id, coalesce(o.next_tasks, CAST([] AS BIGINT[])) AS next_tasks,
  CAST(coalesce(len(o.next_tasks), 0) AS BIGINT) AS fan_out, coalesce(i.fan_in, 0) AS fan_in
FROM task t LEFT JOIN o USING (task_id) LEFT JOIN i USING (task_id)"""
)

TASK_ANCESTORS_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + ","
    + CLOSURE_CTE
    + "\nSELECT task_id, ancestor_id, CAST(min_hops AS INTEGER) AS min_hops FROM anc"
)

TASK_DESCENDANTS_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + ","
    + CLOSURE_CTE
    + """
SELECT t.task_id,
  (SELECT count(DISTINCT dst) FROM e WHERE e.src = t.task_id) AS direct,
  (SELECT count(*) FROM anc WHERE anc.ancestor_id = t.task_id) AS total
FROM task t"""
)

TASK_LEVELS_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + """,
nodes AS (SELECT task_id AS node FROM task UNION SELECT src FROM e UNION SELECT dst FROM e),
lv(node, level) AS (
  SELECT node, 0 FROM nodes
  UNION
  SELECT e.dst, lv.level + 1 FROM lv JOIN e ON e.src = lv.node
)
SELECT node AS task_id, CAST(max(level) AS INTEGER) AS level FROM lv GROUP BY node"""
)

TASK_LONGEST_CHAIN_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + """,
ie AS (SELECT e.* FROM e WHERE src IN (SELECT task_id FROM task) AND dst IN (SELECT task_id FROM task)),
w AS (SELECT task_id, coalesce(est_minutes, 0) AS m FROM task),
chain(node, n, minutes) AS (
  SELECT task_id, 1, m FROM w
  UNION
  SELECT ie.dst, c.n + 1, c.minutes + w.m FROM chain c JOIN ie ON ie.src = c.node
    JOIN w ON w.task_id = ie.dst
),
best AS (SELECT node, max(n) AS n, max(minutes) AS minutes FROM chain GROUP BY node)
SELECT t.dag_id, CAST(max(b.n) AS BIGINT) AS chain_tasks,
  CAST(max(b.minutes) AS BIGINT) AS critical_minutes,
  count(*) FILTER (WHERE t.est_minutes IS NULL) AS unknown_estimates
FROM task t JOIN best b ON b.node = t.task_id GROUP BY t.dag_id"""
)

TASK_GRAPH_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + """,
u AS (SELECT src AS a, dst AS b FROM e WHERE src IN (SELECT task_id FROM task)
        AND dst IN (SELECT task_id FROM task)
      UNION SELECT dst, src FROM e WHERE src IN (SELECT task_id FROM task)
        AND dst IN (SELECT task_id FROM task)),
r(node, other) AS (
  SELECT task_id, task_id FROM task
  UNION
  SELECT r.node, u.b FROM r JOIN u ON u.a = r.other
),
c AS (SELECT node, min(other) AS component_id FROM r GROUP BY node)
SELECT t.task_id, t.dag_id, c.component_id,
  count(*) OVER (PARTITION BY c.component_id) AS component_size
FROM task t JOIN c ON c.node = t.task_id"""
)

REDUNDANT_DEPENDENCIES_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + ","
    + CLOSURE_CTE
    + """
SELECT e1.src, a.task_id AS dst, CAST(min(a.min_hops + 1) AS INTEGER) AS via_hops
FROM e e1 JOIN anc a ON a.ancestor_id = e1.dst
WHERE (e1.src, a.task_id) IN (SELECT (src, dst) FROM e)
GROUP BY e1.src, a.task_id"""
)

PATHS_CTE = """
q AS (SELECT question_id, goal_task, unnest(list_distinct(start_tasks)) AS start_task
      FROM schedule_question),
p(question_id, goal_task, start_task, path, node) AS (
  SELECT question_id, goal_task, start_task, [start_task], start_task FROM q
  UNION ALL
  SELECT p.question_id, p.goal_task, p.start_task, list_append(p.path, e.dst), e.dst
  FROM p JOIN e ON e.src = p.node WHERE p.node <> p.goal_task
)"""

TASK_PATHS_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + ","
    + PATHS_CTE
    + """
SELECT question_id, start_task, path, CAST(len(path) - 1 AS INTEGER) AS hops
FROM p WHERE node = goal_task"""
)

TASK_DEAD_ENDS_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + """,
q AS (SELECT question_id, goal_task, unnest(list_distinct(start_tasks)) AS start_task
      FROM schedule_question),
p(question_id, goal_task, start_task, path, node) AS (
  SELECT question_id, goal_task, start_task, [start_task], start_task FROM q
  WHERE start_task <> goal_task
  UNION ALL
  SELECT p.question_id, p.goal_task, p.start_task, list_append(p.path, e.dst), e.dst
  FROM p JOIN e ON e.src = p.node WHERE e.dst <> p.goal_task
)
SELECT question_id, start_task, path AS walk, node AS end_task
FROM p WHERE node NOT IN (SELECT src FROM e)"""
)

TASK_REACHABILITY_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + ","
    + PATHS_CTE
    + """,
hits AS (SELECT question_id, start_task, len(path) - 1 AS hops FROM p WHERE node = goal_task)
SELECT q.question_id, q.start_task, count(h.hops) AS n_paths,
  CAST(min(h.hops) AS INTEGER) AS min_hops, CAST(max(h.hops) AS INTEGER) AS max_hops
FROM q LEFT JOIN hits h USING (question_id, start_task) GROUP BY 1, 2"""
)

NEEDED_CTE = """
needed AS (
  SELECT q.question_id, a.ancestor_id AS task_id FROM schedule_question q
    JOIN anc a ON a.task_id = q.goal_task
  UNION SELECT question_id, goal_task FROM schedule_question
  EXCEPT
  SELECT s.question_id, a.ancestor_id FROM
    (SELECT question_id, unnest(start_tasks) AS st FROM schedule_question) s
    JOIN anc a ON a.task_id = s.st
),
sub AS (
  SELECT n1.question_id, e.src, e.dst FROM e JOIN needed n1 ON n1.task_id = e.src
  JOIN needed n2 ON n2.question_id = n1.question_id AND n2.task_id = e.dst
),
lv(question_id, node, level) AS (
  SELECT question_id, task_id, 0 FROM needed
  UNION
  SELECT s.question_id, s.dst, lv.level + 1 FROM lv JOIN sub s
    ON s.question_id = lv.question_id AND s.src = lv.node
),
levels AS (SELECT question_id, node AS task_id, max(level) AS level FROM lv GROUP BY 1, 2)"""

TASK_PREREQUISITES_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + ","
    + CLOSURE_CTE
    + ","
    + NEEDED_CTE
    + "\nSELECT question_id, task_id, CAST(level AS INTEGER) AS level FROM levels"
)

QUESTION_RUN_COST_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + ","
    + CLOSURE_CTE
    + ","
    + NEEDED_CTE
    + """,
per AS (SELECT l.question_id, count(*) AS tasks, max(l.level) + 1 AS waves,
          sum(t.est_minutes) AS minutes,
          count(*) FILTER (WHERE t.est_minutes IS NULL) AS unknown
        FROM levels l LEFT JOIN task t USING (task_id) GROUP BY l.question_id)
SELECT q.question_id, coalesce(per.tasks, 0) AS tasks, CAST(coalesce(per.waves, 0) AS BIGINT) AS waves,
  CAST(coalesce(per.minutes, 0) AS BIGINT) AS minutes, coalesce(per.unknown, 0) AS unknown
FROM schedule_question q LEFT JOIN per USING (question_id)"""
)

QUESTION_VALIDATION_SQL = """
WITH s AS (SELECT question_id, unnest(list_distinct(start_tasks)) AS st FROM schedule_question),
g AS (SELECT q.question_id, t.dag_id AS goal_dag FROM schedule_question q
      LEFT JOIN task t ON t.task_id = q.goal_task),
per AS (
  SELECT s.question_id, count(*) FILTER (WHERE t.task_id IS NULL) AS unknown_starts,
    count(*) FILTER (WHERE t.task_id IS NOT NULL AND g.goal_dag IS NOT NULL
                     AND t.dag_id <> g.goal_dag) AS foreign_starts
  FROM s LEFT JOIN task t ON t.task_id = s.st JOIN g USING (question_id) GROUP BY 1
)
SELECT q.question_id, g.goal_dag IS NOT NULL AS goal_known,
  CAST(len(q.start_tasks) AS BIGINT) AS starts,
  CAST(len(list_distinct(q.start_tasks)) AS BIGINT) AS distinct_starts,
  coalesce(per.unknown_starts, 0) AS unknown_starts,
  coalesce(per.foreign_starts, 0) AS foreign_starts,
  list_contains(q.start_tasks, q.goal_task) AS goal_in_starts,
  g.goal_dag IS NOT NULL AND coalesce(per.unknown_starts, 0) = 0
    AND coalesce(per.foreign_starts, 0) = 0 AS valid
FROM schedule_question q JOIN g USING (question_id) LEFT JOIN per USING (question_id)"""

TASK_SLACK_SQL = (
    "WITH RECURSIVE "
    + EDGES_CTE
    + """,
t AS (SELECT task_id, dag_id, coalesce(est_minutes, 0) AS m FROM task),
ie AS (SELECT e.src, e.dst FROM e JOIN t a ON a.task_id = e.src JOIN t b ON b.task_id = e.dst WHERE a.dag_id = b.dag_id),
ahead(node, minutes) AS (
  SELECT task_id, 0 FROM t UNION SELECT ie.dst, a.minutes + t.m FROM ahead a JOIN ie ON ie.src = a.node JOIN t ON t.task_id = a.node),
behind(node, minutes) AS (
  SELECT task_id, m FROM t UNION SELECT ie.src, b.minutes + t.m FROM behind b JOIN ie ON ie.dst = b.node JOIN t ON t.task_id = ie.src),
s AS (SELECT node, max(minutes) AS earliest FROM ahead GROUP BY node),
r AS (SELECT node, max(minutes) AS rest FROM behind GROUP BY node),
d AS (SELECT dag_id, max(earliest + m) AS length FROM t JOIN s ON s.node = task_id GROUP BY dag_id)
SELECT task_id, dag_id, CAST(earliest AS BIGINT) AS earliest_start, CAST(length - rest AS BIGINT) AS latest_start,
  CAST(length - rest - earliest AS BIGINT) AS slack
FROM t JOIN s ON s.node = task_id JOIN r ON r.node = task_id JOIN d USING (dag_id)"""
)
