"""DAG run reports: run outcomes, branch selection rates, and missed schedule intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluiceway.functions.times import MICROS_PER_MINUTE
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.ordered import forward_fill
from sluiceway.plans.workflows.task_runs import (
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    build_task_edges,
    aggregate_task_runs,
)
from sluiceway.sources.warehouse import read_table, read_tables
from sluiceway.workspace import materialize


def dag_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task attempts into one status row per DAG run."""
    outcome_expr = "CASE WHEN unfinished > 0 THEN 'running' WHEN failed > 0 THEN 'failed' ELSE 'success' END AS outcome"
    return (
        aggregate_task_runs(read_table(spark, data_dir, "task_attempts"))
        .groupBy(*RUN_KEY)
        .agg(
            expr("count_if(final_state = 'success') AS succeeded"),
            expr("count_if(final_state IN ('failed', 'upstream_failed')) AS failed"),
            expr("count_if(final_state = 'skipped') AS skipped"),
            expr("count_if(final_state IS NULL) AS unfinished"),
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
        )
        .selectExpr(
            *RUN_KEY,
            outcome_expr,
            "succeeded",
            "failed",
            "skipped",
            "unfinished",
            "started_at",
            "ended_at",
        )
    )


def missed_schedule_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed schedule intervals between consecutive scheduled runs, which SLA checks cannot detect."""
    attempts, dags = read_tables(spark, data_dir, "task_attempts", "dags")
    intervals = dags.selectExpr(
        "dag_id", f"schedule_minutes * {MICROS_PER_MINUTE}L AS slot"
    ).filter("slot > 0")
    scheduled_runs = (
        attempts.filter("run_type = 'scheduled'").select(*RUN_KEY).distinct()
    )
    runs_with_interval = skewed_join(
        scheduled_runs, intervals, ["dag_id"], keys_like=attempts
    )
    return (
        forward_fill(
            runs_with_interval,
            ["dag_id"],
            ["execution_date"],
            "execution_date",
            "previous_date",
            own_row=False,
        )
        .selectExpr(
            "dag_id",
            "previous_date",
            "execution_date AS next_date",
            "(unix_micros(execution_date) - unix_micros(previous_date) - 1) div slot AS missed_slots",
        )
        .filter("missed_slots > 0")
    )


def branch_choice_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each direct downstream task was selected (not skipped) when its branch task succeeded."""
    attempts, dag_tasks = read_tables(spark, data_dir, "task_attempts", "dag_tasks")
    branch_tasks = dag_tasks.filter("task_kind = 'branch'").selectExpr(
        "dag_id", "task_id AS source"
    )
    branch_edges = materialize(
        skewed_join(
            build_task_edges(dag_tasks), branch_tasks, branch_tasks.columns, "left_semi"
        )
    )

    edge_tasks = branch_edges.selectExpr(
        "dag_id", "explode(array(source, target)) AS task_id"
    ).distinct()
    attempt_states = attempts.select(
        *TASK_RUN_KEY, "try_number", "state", "started_at", "ended_at"
    )
    runs = materialize(
        aggregate_task_runs(
            skewed_join(attempt_states, edge_tasks, TASK_KEY, "left_semi")
        ).select(*TASK_RUN_KEY, "final_state")
    )
    successful_runs = runs.filter("final_state = 'success'").selectExpr(
        *RUN_KEY, "task_id AS source"
    )
    unskipped_runs = runs.filter("final_state IS DISTINCT FROM 'skipped'").selectExpr(
        *RUN_KEY, "task_id AS target"
    )

    decision_counts = successful_runs.groupBy("dag_id", "source").agg(
        expr("count(*) AS decisions")
    )
    taken_edges = skewed_join(
        skewed_join(unskipped_runs, branch_edges, ["dag_id", "target"]),
        successful_runs,
        [*RUN_KEY, "source"],
    )
    taken_counts = taken_edges.groupBy(*branch_edges.columns).agg(
        expr("count(*) AS taken")
    )
    return (
        skewed_join(branch_edges, decision_counts, ["dag_id", "source"], "left")
        .join(taken_counts, branch_edges.columns, "left")
        .fillna(0)
        .selectExpr(
            "dag_id",
            "source AS branch_task_id",
            "target AS follower_task_id",
            "decisions",
            "taken",
            "try_divide(taken, decisions) AS share",
        )
    )
