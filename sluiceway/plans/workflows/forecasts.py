"""Forecast task durations and SLA miss risk from historical runs.

Both models are tables of per-task statistics that fall back on broader groups where a task has
little history. They grow with the number of tasks, so they are joined rather than collected to the driver.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sluiceway.functions.times import seconds_between
from sluiceway.operators.joins import skewed_join
from sluiceway.plans.workflows.deadlines import DEFAULT_AS_OF, assess_task_runs
from sluiceway.plans.workflows.task_runs import ATTEMPT_KEY, TASK_KEY, TASK_RUN_KEY
from sluiceway.sources.warehouse import read_tables
from sluiceway.workspace import materialize_measuring

# Default train/test split: runs before this time are used for training, and the rest are scored.
DEFAULT_CUTOFF = datetime(2024, 1, 28, tzinfo=UTC)

# Prior strength: the run count at which a group's own miss rate has the same weight as its parent group's.
_DAG_PRIOR_RUNS = 30
_TASK_PRIOR_RUNS = 4


def predict_misses(history: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Add ``risk``: the task's past miss rate, shrunk toward its DAG's, which is shrunk toward the overall rate."""
    task_stats = history.groupBy(*TASK_KEY).agg(
        expr("count(*) AS runs"), expr("count_if(missed) AS misses")
    )
    task_stats, global_rate = materialize_measuring(
        task_stats, expr("coalesce(try_divide(sum(misses), sum(runs)), 0.5D)")
    )
    dag_rate = f"(sum(misses) + {_DAG_PRIOR_RUNS * global_rate}D) / (sum(runs) + {_DAG_PRIOR_RUNS}) AS dag_rate"
    with_dag_rate = skewed_join(
        upcoming, task_stats.groupBy("dag_id").agg(expr(dag_rate)), ["dag_id"], "left"
    )
    prior_misses = f"{_TASK_PRIOR_RUNS} * coalesce(dag_rate, {global_rate}D)"
    return skewed_join(
        with_dag_rate, task_stats, TASK_KEY, "left", keys_like=upcoming
    ).selectExpr(
        *upcoming.columns,
        f"(coalesce(misses, 0) + {prior_misses}) / (coalesce(runs, 0) + {_TASK_PRIOR_RUNS}) AS risk",
    )


def predict_durations(
    history: DataFrame, upcoming: DataFrame, dag_tasks: DataFrame
) -> DataFrame:
    """Add ``expected_seconds``: the task's mean duration, falling back to its task kind's, then the global mean.

    Durations are averaged on a log scale to limit the influence of slow outliers.
    """
    task_means = history.groupBy(*TASK_KEY).agg(
        expr("avg(log1p(actual_seconds)) AS of_task")
    )
    task_stats = task_means.join(
        dag_tasks.select(*TASK_KEY, "task_kind"), TASK_KEY, "full"
    )
    task_stats, global_mean = materialize_measuring(
        task_stats, expr("coalesce(avg(of_task), 0)")
    )
    kind_means = task_stats.groupBy("task_kind").agg(expr("avg(of_task) AS of_kind"))
    model = skewed_join(task_stats, kind_means, ["task_kind"], "left").drop("task_kind")
    return skewed_join(upcoming, model, TASK_KEY, "left").selectExpr(
        *upcoming.columns,
        f"round(expm1(coalesce(of_task, of_kind, {global_mean}D)), 3) AS expected_seconds",
    )


def _split_at_cutoff(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("execution_date") < lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def sla_miss_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on task runs before ``cutoff`` and return the SLA miss probability and actual outcome for the rest."""
    attempts, dags, dag_tasks = read_tables(
        spark, data_dir, "task_attempts", "dags", "dag_tasks"
    )
    history, upcoming = (
        assess_task_runs(split, dags, dag_tasks, as_of)
        for split in _split_at_cutoff(attempts, cutoff)
    )
    return predict_misses(history, upcoming.select(*TASK_RUN_KEY, "missed"))


def task_duration_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on runs before ``cutoff`` and return predicted and actual durations for later successful attempts."""
    attempts, dag_tasks = read_tables(spark, data_dir, "task_attempts", "dag_tasks")
    successes = attempts.filter("state = 'success' AND ended_at >= started_at")
    durations = successes.select(
        *ATTEMPT_KEY, seconds_between("started_at", "ended_at").alias("actual_seconds")
    ).distinct()
    return predict_durations(*_split_at_cutoff(durations, cutoff), dag_tasks)
