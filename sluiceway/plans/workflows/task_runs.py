"""Aggregate task attempts into task runs.

A DAG run is keyed by DAG and execution date, and a task run additionally by task. The latest
attempt of a task run is the one with the highest try number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from sluiceway.functions.times import seconds_between

RUN_KEY = ["dag_id", "execution_date"]
TASK_KEY = ["dag_id", "task_id"]
TASK_RUN_KEY = [*RUN_KEY, "task_id"]
ATTEMPT_KEY = [*TASK_RUN_KEY, "try_number"]

_FINAL_STATES = "array('success', 'failed', 'upstream_failed', 'skipped')"


def aggregate_task_runs(attempts: DataFrame) -> DataFrame:
    """Return one row per task run. All aggregates are minima or maxima, so duplicate rows have no effect.

    ``final_state`` is the latest attempt's state, or null if that state is not terminal. It is encoded
    as an integer during aggregation so that Spark can use a hash aggregate instead of a sort aggregate.
    """
    return (
        attempts.groupBy(*TASK_RUN_KEY)
        .agg(
            expr(
                f"max_by(int(array_position({_FINAL_STATES}, state)), try_number) AS final_state"
            ),
            max_by(seconds_between("started_at", "ended_at"), "try_number").alias(
                "last_seconds"
            ),
            expr("min(if(state = 'success', ended_at, NULL)) AS succeeded_at"),
            expr("min(if(state = 'failed', ended_at, NULL)) AS first_failed_at"),
            expr("bool_or(state <=> 'failed') AS has_failure"),
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
        )
        .withColumn("final_state", expr(f"get({_FINAL_STATES}, final_state - 1)"))
    )


def build_task_edges(dag_tasks: DataFrame) -> DataFrame:
    """Return one dependency edge per task (``target``) and distinct upstream task ID (``source``)."""
    upstream_expr = "array_distinct(array_compact(upstream))"
    return dag_tasks.selectExpr(
        "dag_id", f"explode({upstream_expr}) AS source", "task_id AS target"
    )
