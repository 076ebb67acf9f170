"""Worker and queue reports: load, peak concurrency, and backlog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from sluiceway.functions.times import MICROS_PER_SECOND, seconds_between, utc_day
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.ordered import running_total
from sluiceway.plans.workflows.deadlines import DEFAULT_AS_OF
from sluiceway.plans.workflows.task_runs import ATTEMPT_KEY, TASK_KEY
from sluiceway.sources.warehouse import read_table, read_tables


def worker_queue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, failures, attempts outside their pinned queue, and mean wait per worker, queue and UTC day."""
    attempts, dag_tasks = read_tables(spark, data_dir, "task_attempts", "dag_tasks")
    started_attempts = attempts.filter(
        "worker IS NOT NULL AND queue IS NOT NULL AND started_at IS NOT NULL"
    ).select(
        *ATTEMPT_KEY,
        "worker",
        "queue",
        utc_day("started_at").alias("day"),
        expr("state = 'failed' AS failed"),
        seconds_between("queued_at", "started_at").alias("wait"),
    )
    return (
        skewed_join(
            started_attempts,
            dag_tasks.selectExpr(*TASK_KEY, "queue AS pinned_queue"),
            TASK_KEY,
            "left",
        )
        .distinct()
        .groupBy("worker", "queue", "day")
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(failed) AS failures"),
            expr("count_if(pinned_queue != queue) AS misrouted"),
            expr("avg(wait) FILTER (WHERE wait >= 0) AS mean_wait_seconds"),
        )
    )


def compute_peak_overlap(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return per key the ``peak`` count of overlapping half-open intervals, when it first occurs, and ``busy_seconds``.

    Uses a sweep line: a running total of +1 at starts and -1 at ends gives the load without a self-join. Busy
    time is the sum of the timestamps where the load drops to zero, minus those where it rises from zero.
    """
    load_deltas = (
        intervals.filter(f"{end} > {start}")
        .selectExpr(
            key,
            f"inline(array(struct({start} AS at, 1 AS step), struct({end} AS at, -1 AS step)))",
        )
        .groupBy(key, "at")
        .agg(F.sum("step").alias("step"))
    )
    signed_boundary_micros = (
        "CAST(unix_micros(at) AS DECIMAL(28)) * (int(load = 0) - int(load = step))"
    )
    return (
        running_total(load_deltas, [key], ["at"], "step", "load")
        .groupBy(key, "load")
        .agg(expr("min(at) AS at"), expr(f"sum({signed_boundary_micros}) AS micros"))
        .groupBy(key)
        .agg(
            expr("max(load) AS peak"),
            expr("max_by(at, load) AS peak_at"),
            expr(f"double(sum(micros)) / {MICROS_PER_SECOND} AS busy_seconds"),
        )
    )


def worker_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak task concurrency and total busy time for each worker."""
    attempts = read_table(spark, data_dir, "task_attempts").filter("worker IS NOT NULL")
    intervals = attempts.select(
        *ATTEMPT_KEY, "worker", "started_at", "ended_at"
    ).distinct()
    return compute_peak_overlap(intervals, "worker", "started_at", "ended_at")


def queue_peak_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each queue's peak backlog and total time with a backlog, to identify queues that need more workers.

    A wait ends when its attempt starts, capped at ``as_of``. Attempts that are still queued count as waiting
    until ``as_of``. Attempts that ran but have no start time are excluded because their wait is unknown.
    """
    attempts = read_table(spark, data_dir, "task_attempts").filter("queue IS NOT NULL")
    valid_attempts = attempts.filter(
        "started_at IS NOT NULL OR coalesce(state, 'queued') = 'queued'"
    )
    intervals = valid_attempts.select(
        *ATTEMPT_KEY,
        "queue",
        "queued_at",
        least("started_at", lit(as_of)).alias("until"),
    ).distinct()
    return compute_peak_overlap(
        intervals, "queue", "queued_at", "until"
    ).withColumnRenamed("busy_seconds", "backlog_seconds")
