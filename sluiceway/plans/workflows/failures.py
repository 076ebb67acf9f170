"""Task failure analysis: alerts, retry outcomes and root causes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string

from sluiceway.functions.times import seconds_between, utc_text
from sluiceway.operators.graphs import LINKS_PER_ROW, distances
from sluiceway.operators.joins import skewed_join
from sluiceway.plans.workflows.task_runs import (
    ATTEMPT_KEY,
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    build_task_edges,
    aggregate_task_runs,
)
from sluiceway.sources.warehouse import read_table, read_tables, save_table
from sluiceway.workspace import materialize, new_folder

DEFAULT_RETRIES = 1

# Failure alert templates.
ALERT_SUBJECT = "Failed for Task: %s"
ALERT_BODY = "DAG: %s\nTask: %s\nExecution Date: %s"


def build_failure_alerts(failed_attempts: DataFrame, dags: DataFrame) -> DataFrame:
    """Build an alert (recipient, subject and body) for each failed attempt with no retries left."""
    policies = dags.select("dag_id", "retries", "alert_email")
    return (
        skewed_join(failed_attempts.select(*ATTEMPT_KEY), policies, ["dag_id"], "left")
        .filter(f"try_number > coalesce(retries, {DEFAULT_RETRIES})")
        .select(
            *ATTEMPT_KEY,
            col("alert_email").alias("recipient"),
            format_string(ALERT_SUBJECT, "task_id").alias("subject"),
            format_string(
                ALERT_BODY, "dag_id", "task_id", utc_text("execution_date")
            ).alias("body"),
        )
    )


def failure_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save one alert per task run that failed after exhausting its retries. No email is sent."""
    attempts, dags = read_tables(spark, data_dir, "task_attempts", "dags")
    last_attempts = attempts.groupBy(*TASK_RUN_KEY).agg(
        expr("max(try_number) AS try_number"),
        expr("max_by(state = 'failed', try_number) AS failed"),
    )
    return save_table(
        build_failure_alerts(last_attempts.filter("failed"), dags),
        output or new_folder(spark, "failure_alerts"),
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per task how many runs had a failure, how many recovered on retry, and time spent on failed attempts."""
    attempts = read_table(spark, data_dir, "task_attempts")
    outcomes = aggregate_task_runs(attempts).select(
        *TASK_KEY, "has_failure", "final_state"
    )
    failures = (
        attempts.filter("state = 'failed' AND ended_at >= started_at")
        .select(
            *ATTEMPT_KEY, seconds_between("started_at", "ended_at").alias("seconds")
        )
        .distinct()
        .select(*TASK_KEY, "seconds")
    )
    return (
        outcomes.unionByName(failures, allowMissingColumns=True)
        .groupBy(*TASK_KEY)
        .agg(
            expr("count(has_failure) AS task_runs"),
            expr("count_if(has_failure) AS with_failure"),
            expr("count_if(has_failure AND final_state = 'success') AS recovered"),
            expr("coalesce(sum(seconds), 0) AS failed_seconds"),
        )
    )


def root_causes(
    attempts: DataFrame, dag_tasks: DataFrame, links_per_row: int = LINKS_PER_ROW
) -> DataFrame:
    """For each blocked task run, count the failed ancestors reachable via blocked tasks and find the nearest."""
    failed_or_blocked = aggregate_task_runs(attempts).filter(
        "final_state IN ('failed', 'upstream_failed')"
    )
    failed_or_blocked = materialize(
        failed_or_blocked.selectExpr(*TASK_RUN_KEY, "final_state = 'failed' AS is_root")
    )
    blocked = failed_or_blocked.filter("NOT is_root").selectExpr(
        *RUN_KEY, "task_id AS target"
    )
    dependencies = skewed_join(
        blocked, build_task_edges(dag_tasks), ["dag_id", "target"]
    )
    edges = skewed_join(
        dependencies,
        failed_or_blocked.withColumnRenamed("task_id", "source"),
        [*RUN_KEY, "source"],
    )
    root_distances = distances(
        edges, RUN_KEY, from_origin="is_root", links_per_row=links_per_row
    )
    return (
        root_distances.unionByName(blocked, allowMissingColumns=True)
        .groupBy(*RUN_KEY, "target")
        .agg(
            expr("count(source) AS roots"),
            expr("min(struct(hops, source)) FILTER (WHERE hops > 0) AS nearest"),
        )
        .selectExpr(
            *RUN_KEY,
            "target AS task_id",
            "roots",
            "nearest.source AS root_task_id",
            "nearest.hops",
        )
    )


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each blocked task back to the failed tasks that blocked it."""
    return root_causes(*read_tables(spark, data_dir, "task_attempts", "dag_tasks"))
