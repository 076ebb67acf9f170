"""Detect SLA misses in the streaming task log, including for tasks that never finish."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from sluiceway.operators.joins import HotKeys
from sluiceway.plans.workflows.deadlines import with_deadlines
from sluiceway.plans.workflows.task_runs import TASK_RUN_KEY
from sluiceway.sources.keyed_table import KeyedTable, partition_by_day
from sluiceway.streaming.queries import start_foreach_batch

_COLUMNS = """
    status STRING, dag_id STRING, execution_date TIMESTAMP, task_id STRING, deadline TIMESTAMP, succeeded_at TIMESTAMP
"""
_TASK_RUN_COLUMNS = [*TASK_RUN_KEY, "deadline", "succeeded_at"]


class LiveSlaMisses:
    """Maintains a table of task runs that ``missed`` their deadline and unfinished runs that are still ``pending``.

    The stream aggregates attempts into task runs and emits those that changed. The event-time clock
    (the maximum ``logged_at``) marks a pending run as missed even if no new row arrives for that run.
    A late-arriving row that shows an on-time success or a skip retracts the miss.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        keys = ["status", *TASK_RUN_KEY]
        self._table = KeyedTable(
            spark,
            f"{root}/misses",
            _COLUMNS,
            keys,
            partition_by_day("execution_date"),
            ["status"],
        )

    def start(
        self,
        attempts: DataFrame,
        dags: DataFrame,
        dag_tasks: DataFrame,
        poll_seconds: float | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over ``attempts``."""
        updates_df = attempts.groupBy(*TASK_RUN_KEY).agg(
            expr("min(if(state = 'success', ended_at, NULL)) AS succeeded_at"),
            expr("max_by(state <=> 'skipped', try_number) AS skipped"),
            expr("max(unix_micros(logged_at)) AS logged_micros"),
        )
        return start_foreach_batch(
            updates_df,
            "update",
            partial(self._apply, dags, dag_tasks),
            self._root,
            poll_seconds,
        )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return the SLA misses as of the latest event time, or as of ``as_of`` (useful when the log is idle)."""
        is_miss = (
            "status = 'missed'"
            if as_of is None
            else coalesce("succeeded_at", lit(as_of)) > col("deadline")
        )
        return self._table.read().filter(is_miss).drop("status")

    def _apply(
        self,
        dags: DataFrame,
        dag_tasks: DataFrame,
        updates_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Re-evaluate updated task runs, and pending runs that are overdue as of the latest event time."""
        [batch_max_micros] = updates_df.selectExpr("max(logged_micros)").first()
        clock_micros = max(
            batch_max_micros, self._table.details().get("clock", batch_max_micros)
        )
        now = f"timestamp_micros({clock_micros})"

        past_due_df = self._table.read().filter(
            f"status = 'pending' AND deadline < {now}"
        )
        timed_out_df = past_due_df.join(updates_df, TASK_RUN_KEY, "left_anti")
        stale_df = self._table.read(
            matching=updates_df.select(*TASK_RUN_KEY)
        ).unionByName(timed_out_df)

        eligible_df = with_deadlines(
            updates_df.filter("NOT skipped"),
            dags,
            dag_tasks,
            HotKeys(updates_df, ["dag_id"]),
        )
        unmet_df = eligible_df.filter("succeeded_at IS NULL OR succeeded_at > deadline")
        status = f"if(coalesce(succeeded_at, {now}) > deadline, 'missed', 'pending') AS status"
        current_df = (
            unmet_df.select(*_TASK_RUN_COLUMNS)
            .union(timed_out_df.select(*_TASK_RUN_COLUMNS))
            .selectExpr("*", status)
        )
        self._table.replace(stale_df, current_df, batch_id, clock=clock_micros)
