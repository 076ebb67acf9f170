"""Compute the critical path: the chain of tasks that determined when each run finished.

The path starts at the last task to succeed. Each step moves to the upstream task that succeeded
most recently before it, which is the dependency it was waiting for. Ties are broken by smallest task id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from sluiceway.functions.times import seconds_between
from sluiceway.operators.graphs import distances
from sluiceway.operators.groups import apply_by_group_size
from sluiceway.operators.joins import skewed_join
from sluiceway.plans.workflows.task_runs import RUN_KEY, TASK_KEY, TASK_RUN_KEY
from sluiceway.sources.warehouse import read_tables
from sluiceway.workspace import materialize

MAX_COLLECTED_ROWS_PER_RUN = 2000

# Struct fields that sort tasks by finish time, latest first.
_LATEST_FIRST = "-unix_micros(finished_at) AS rank, task_id, finished_at"


def _find_paths_by_array_scan(successes: DataFrame) -> DataFrame:
    """Scan each run's tasks from latest to earliest, extending the path with the first upstream task found."""
    current_task = "element_at(path, -1)"
    is_next = f"task.finished_at < {current_task}.finished_at AND array_contains({current_task}.upstream, task.task_id)"
    path_expr = f"aggregate(tasks, array(tasks[0]), (path, task) -> if({is_next}, array_append(path, task), path))"
    return (
        _get_finish_times(successes.repartition(*RUN_KEY))
        .groupBy(*RUN_KEY)
        .agg(
            expr(
                f"sort_array(collect_list(struct({_LATEST_FIRST}, upstream))) AS tasks"
            )
        )
        .selectExpr(*RUN_KEY, f"{path_expr} AS path")
        .selectExpr(
            *RUN_KEY,
            "path.finished_at AS finishes",
            "posexplode(path.task_id) AS (steps_back, task_id)",
        )
        .selectExpr(
            *TASK_RUN_KEY,
            "steps_back",
            "finishes[steps_back] AS finished_at",
            "get(finishes, steps_back + 1) AS waited_until",
        )
    )


def _find_paths_by_joins(successes: DataFrame) -> DataFrame:
    """Join each task to its last-finishing predecessor, then traverse those edges from each run's last task."""
    finish_times = materialize(_get_finish_times(successes))
    upstream = finish_times.selectExpr(
        *RUN_KEY, "task_id AS target", f"struct({_LATEST_FIRST}) AS awaited"
    )
    dependencies = finish_times.selectExpr(
        *RUN_KEY, "task_id AS source", "finished_at", "explode(upstream) AS target"
    )
    edges = materialize(
        skewed_join(dependencies, upstream, [*RUN_KEY, "target"])
        .filter("awaited.finished_at < finished_at")
        .groupBy(*RUN_KEY, "source")
        .agg(F.min("awaited").alias("awaited"))
        .selectExpr(
            *RUN_KEY,
            "source",
            "awaited.task_id AS target",
            "awaited.finished_at AS waited_until",
        )
    )
    last_tasks = finish_times.groupBy(*RUN_KEY).agg(
        expr(f"min(struct({_LATEST_FIRST})).task_id AS last_task")
    )
    ancestors = distances(
        skewed_join(edges, last_tasks, RUN_KEY),
        RUN_KEY,
        from_origin="source = last_task",
    )
    start_nodes = last_tasks.selectExpr(
        *RUN_KEY, "last_task AS task_id", "0 AS steps_back"
    )
    path_nodes = start_nodes.union(ancestors.select(*RUN_KEY, "target", "hops"))
    ready_times = edges.selectExpr(*RUN_KEY, "source AS task_id", "waited_until")
    return path_nodes.join(finish_times.drop("upstream"), TASK_RUN_KEY).join(
        ready_times, TASK_RUN_KEY, "left"
    )


def _get_finish_times(successes: DataFrame) -> DataFrame:
    return successes.groupBy(*TASK_RUN_KEY, "upstream").agg(
        F.min("ended_at").alias("finished_at")
    )


def critical_paths(
    attempts: DataFrame,
    dag_tasks: DataFrame,
    gather_up_to: int = MAX_COLLECTED_ROWS_PER_RUN,
) -> DataFrame:
    """Return one row per task on each run's critical path, with the seconds it added to the run."""
    successes = attempts.filter("state = 'success' AND ended_at IS NOT NULL").select(
        *TASK_RUN_KEY, "ended_at"
    )
    with_upstream = skewed_join(
        successes, dag_tasks.select(*TASK_KEY, "upstream"), TASK_KEY, "left"
    )
    paths = apply_by_group_size(
        with_upstream,
        RUN_KEY,
        gather_up_to,
        _find_paths_by_array_scan,
        _find_paths_by_joins,
        successes.groupBy(*RUN_KEY).count(),
    )
    added_seconds = seconds_between(
        coalesce("waited_until", "execution_date"), "finished_at"
    )
    return paths.select(
        *RUN_KEY,
        "steps_back",
        "task_id",
        "finished_at",
        added_seconds.alias("added_seconds"),
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the critical path of each DAG run."""
    return critical_paths(*read_tables(spark, data_dir, "task_attempts", "dag_tasks"))
