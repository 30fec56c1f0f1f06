"""When each task of a dependency graph can start, and how long it can wait."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpoint.operators.graph import CycleError

SCHEMA = "task_id long, dag_id long, earliest_start long, latest_start long, slack long"


def _plan(dag: pd.DataFrame) -> pd.DataFrame:
    """The critical path of one DAG: earliest starts forwards, then latest starts backwards."""
    minutes = dict(zip(dag["task_id"], dag["minutes"]))
    needs = dict(zip(dag["task_id"], dag["needs"]))
    waiting = {task: len(before) for task, before in needs.items()}
    unlocks: dict[int, list[int]] = {task: [] for task in needs}
    for task, before in needs.items():
        for other in before:
            unlocks[other].append(task)
    order = [task for task, n in waiting.items() if n == 0]
    earliest = dict.fromkeys(order, 0)
    for task in order:
        for after in unlocks[task]:
            earliest[after] = max(earliest.get(after, 0), earliest[task] + minutes[task])
            waiting[after] -= 1
            if waiting[after] == 0:
                order.append(after)
    if len(order) < len(needs):
        raise CycleError(f"the dependencies of DAG {dag['dag_id'].iloc[0]} form a cycle")
    length = max(earliest[task] + minutes[task] for task in order)
    latest: dict[int, int] = {}
    for task in reversed(order):
        latest[task] = min((latest[after] for after in unlocks[task]), default=length) - minutes[task]
    rows = [(task, dag["dag_id"].iloc[0], earliest[task], latest[task], latest[task] - earliest[task]) for task in order]
    return pd.DataFrame(rows, columns=["task_id", "dag_id", "earliest_start", "latest_start", "slack"])


def task_slack(edges: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per task, its earliest and latest start in minutes and the slack between them.

    Only edges between tasks of one DAG count, and a missing estimate counts as no time.  DAGs
    are independent of each other and each fits into a task of Spark's (a few hundred tasks, and
    millions would), so all are planned side by side after one shuffle, rather than level by level.
    """
    listed = tasks.select("task_id", "dag_id")
    ends = edges.join(listed.select(F.col("task_id").alias("src"), F.col("dag_id").alias("src_dag")), "src")
    inside = ends.join(listed.select(F.col("task_id").alias("dst"), "dag_id"), "dst").where("src_dag = dag_id")
    needs = inside.groupBy(F.col("dst").alias("task_id")).agg(F.collect_set("src").alias("needs"))
    minutes = F.coalesce(F.col("est_minutes"), F.lit(0)).cast("long").alias("minutes")
    planned = tasks.join(needs, "task_id", "left").select("task_id", "dag_id", minutes, F.coalesce("needs", F.array().cast("array<long>")).alias("needs"))
    return planned.groupBy("dag_id").applyInPandas(_plan, SCHEMA)
