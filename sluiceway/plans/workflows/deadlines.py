"""Detect and report SLA misses.

A task uses its own SLA, falling back to its DAG's default. The SLA is measured from the run's
execution date, not from the start of the task. Tasks without an SLA, DAGs without a schedule and
skipped task runs are exempt. Any other task run misses its SLA if its first success, or the as-of
time if it has not succeeded, is after the deadline.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    upper,
)

from sluiceway.functions.times import seconds_between, utc_day, utc_text
from sluiceway.operators.joins import HotKeys, skewed_join
from sluiceway.operators.ordered import forward_fill
from sluiceway.plans.workflows.task_runs import (
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    build_task_edges,
    aggregate_task_runs,
)
from sluiceway.sources.warehouse import read_table, read_tables, save_table
from sluiceway.workspace import materialize, new_folder

# Default point in time at which the task log is evaluated.
DEFAULT_AS_OF = datetime(2024, 2, 1, tzinfo=UTC)

# SLA miss notification templates.
NOTICE_SUBJECT = "SLA MISSED %s LEVEL"
NOTICE_BODY = "DAG: %s\nTask: %s\nExecution Date: %s\nExpected Duration: %s s\nActual Duration: %s"

_SLA_COLUMNS = ["sla_seconds", "sla_level", "deadline"]


def with_deadlines(
    task_runs: DataFrame, dags: DataFrame, dag_tasks: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Filter to task runs that have an SLA, and add ``deadline``, ``sla_seconds`` and ``sla_level``."""
    scheduled_dags = dags.filter("schedule_minutes IS NOT NULL").select(
        "dag_id", "default_sla_seconds"
    )
    task_slas = dag_tasks.filter("sla_seconds IS NOT NULL").selectExpr(
        *TASK_KEY, "sla_seconds AS own_sla_seconds"
    )
    return (
        skewed_join(
            skewed_join(task_runs, scheduled_dags, ["dag_id"], "inner", hot_keys),
            task_slas,
            TASK_KEY,
            "left",
            hot_keys,
        )
        .selectExpr(
            *task_runs.columns,
            "coalesce(own_sla_seconds, default_sla_seconds) AS sla_seconds",
            "if(own_sla_seconds IS NULL, 'dag', 'task') AS sla_level",
        )
        .filter("sla_seconds IS NOT NULL")
        .withColumn(
            "deadline",
            expr(
                "timestamp_micros(unix_micros(execution_date) + sla_seconds * 1000000L)"
            ),
        )
    )


def assess_task_runs(
    attempts: DataFrame, dags: DataFrame, dag_tasks: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the non-exempt task runs with ``late_seconds`` and a ``missed`` flag."""
    task_runs = aggregate_task_runs(attempts).filter(
        "final_state IS DISTINCT FROM 'skipped'"
    )
    end_time = coalesce("succeeded_at", lit(as_of))
    return with_deadlines(
        task_runs, dags, dag_tasks, HotKeys(attempts, ["dag_id"])
    ).withColumns(
        {
            "late_seconds": seconds_between("deadline", end_time),
            "missed": end_time > col("deadline"),
        }
    )


def _read_assessed_task_runs(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return assess_task_runs(
        *read_tables(spark, data_dir, "task_attempts", "dags", "dag_tasks"), as_of
    )


def sla_misses(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Save and return the task runs that missed their SLA."""
    misses = _read_assessed_task_runs(spark, data_dir, as_of).filter("missed")
    report = misses.select(*TASK_RUN_KEY, *_SLA_COLUMNS, "succeeded_at", "late_seconds")
    return save_table(report, output or new_folder(spark, "sla_misses"))


def sla_miss_notices(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a notification per SLA miss, with its recipient and expected and actual duration. No email is sent."""
    attempts, dags, dag_tasks = read_tables(
        spark, data_dir, "task_attempts", "dags", "dag_tasks"
    )
    misses = assess_task_runs(attempts, dags, dag_tasks, as_of).filter("missed")
    actual_duration = expr(
        "coalesce(CAST(last_seconds AS DECIMAL(20, 3)) || ' s', 'unknown')"
    )
    body = format_string(
        NOTICE_BODY,
        "dag_id",
        "task_id",
        utc_text("execution_date"),
        "sla_seconds",
        actual_duration,
    )
    subject = format_string(NOTICE_SUBJECT, upper("sla_level"))
    recipients = dags.selectExpr("dag_id", "alert_email AS recipient")
    with_recipients = skewed_join(misses, recipients, ["dag_id"], keys_like=attempts)
    return with_recipients.select(
        *TASK_RUN_KEY, "recipient", subject.alias("subject"), body.alias("body")
    )


def sla_blocking_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """For each SLA miss, list the direct upstream tasks in its run that had not succeeded by the deadline.

    Skipped upstream tasks are not blocking. Upstream tasks with no logged attempt are included with
    ``is_logged`` set to false: they either never started or their log rows were lost.
    """
    attempts, dags, dag_tasks = read_tables(
        spark, data_dir, "task_attempts", "dags", "dag_tasks"
    )
    misses = (
        assess_task_runs(attempts, dags, dag_tasks, as_of)
        .filter("missed")
        .select(*TASK_RUN_KEY, "deadline")
    )
    edges = build_task_edges(dag_tasks).selectExpr(
        "dag_id", "target AS task_id", "source AS blocking_task_id"
    )
    upstream_runs = aggregate_task_runs(attempts).selectExpr(
        *RUN_KEY,
        "task_id AS blocking_task_id",
        "succeeded_at AS unblocked_at",
        "final_state <=> 'skipped' AS skipped",
    )
    dependencies = materialize(skewed_join(misses, edges, TASK_KEY, keys_like=attempts))
    return (
        skewed_join(dependencies, upstream_runs, [*RUN_KEY, "blocking_task_id"], "left")
        .filter(
            "skipped IS NOT TRUE AND (unblocked_at IS NULL OR unblocked_at > deadline)"
        )
        .selectExpr(
            *TASK_RUN_KEY,
            "deadline",
            "blocking_task_id",
            "unblocked_at",
            "skipped IS NOT NULL AS is_logged",
        )
    )


def sla_miss_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize SLA misses per DAG, task and UTC day, with the expected and maximum actual duration."""
    return (
        _read_assessed_task_runs(spark, data_dir, as_of)
        .groupBy(*TASK_KEY, utc_day("execution_date").alias("day"))
        .agg(
            expr("count(*) AS checked"),
            expr("count_if(missed) AS misses"),
            expr("max(sla_seconds) AS expected_seconds"),
            expr("max(late_seconds) FILTER (WHERE missed) AS max_late_seconds"),
            expr("max(last_seconds) FILTER (WHERE missed) AS max_actual_seconds"),
        )
    )


def sla_miss_causes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count each DAG's SLA misses by cause: unfinished, late start, earlier failure or overrun."""
    cause_expr = """
        CASE WHEN succeeded_at IS NULL THEN 'unfinished'
             WHEN started_at > deadline THEN 'late_start'
             WHEN first_failed_at < succeeded_at THEN 'failed_first'
             ELSE 'ran_over'
        END AS cause"""
    return (
        _read_assessed_task_runs(spark, data_dir, as_of)
        .filter("missed")
        .groupBy("dag_id", expr(cause_expr))
        .agg(expr("count(*) AS misses"), expr("max(late_seconds) AS max_late_seconds"))
    )


def sla_miss_streaks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Group a task's consecutive SLA misses into streaks, each with the on-time run that ended it.

    The previous on-time run is the grouping key, since a streak's misses and its recovery run all share it.
    """
    assessed = _read_assessed_task_runs(spark, data_dir, as_of).selectExpr(
        *TASK_RUN_KEY, "missed", "if(missed, NULL, execution_date) AS timely_date"
    )
    return (
        forward_fill(
            assessed,
            TASK_KEY,
            ["execution_date"],
            "timely_date",
            "last_timely_date",
            own_row=False,
        )
        .groupBy(*TASK_KEY, "last_timely_date")
        .agg(
            expr("min(execution_date) FILTER (WHERE missed) AS first_date"),
            expr("max(execution_date) FILTER (WHERE missed) AS last_date"),
            expr("count_if(missed) AS misses"),
            expr("max(timely_date) AS recovered_date"),
        )
        .filter("misses > 0")
        .drop("last_timely_date")
    )


def approx_task_finish_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from run start to each task's completion, as a basis for setting its SLA.

    The quantile sketches are mergeable across Spark tasks and have a rank error of at most 0.1%.
    """
    elapsed_seconds = seconds_between("execution_date", "succeeded_at")
    return (
        aggregate_task_runs(
            read_table(spark, data_dir, "task_attempts").filter(
                "state = 'success' AND ended_at IS NOT NULL"
            )
        )
        .groupBy(*TASK_KEY)
        .agg(
            count("*").alias("finished"),
            approx_percentile(elapsed_seconds, [0.5, 0.95, 0.99], 1000).alias("at"),
        )
        .selectExpr(
            *TASK_KEY,
            "finished",
            "at[0] AS p50_seconds",
            "at[1] AS p95_seconds",
            "at[2] AS p99_seconds",
        )
    )
