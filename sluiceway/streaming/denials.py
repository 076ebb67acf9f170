"""Audit the streaming access log and maintain hourly counts of denied actions per user."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.times import utc_hour_start
from sluiceway.plans.access.audit import audit_events
from sluiceway.plans.access.roles import NEEDS_PERMISSION
from sluiceway.sources.keyed_table import KeyedTable, partition_by_day
from sluiceway.streaming.queries import deduplicate_stream, start_foreach_batch

_USER_HOUR_KEY = ["user_id", "hour_start"]


class LiveDenials:
    """Counts each event once in its event-time hour, regardless of late or duplicate delivery."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        schema = "user_id BIGINT, hour_start TIMESTAMP, checked BIGINT, denied BIGINT"
        self._table = KeyedTable(
            spark,
            f"{root}/hourly_counts",
            schema,
            _USER_HOUR_KEY,
            partition_by_day("hour_start"),
        )

    def start(
        self,
        events: DataFrame,
        accounts: DataFrame,
        grants: DataFrame,
        poll_seconds: float | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over ``events``."""
        auditable_df = events.filter(NEEDS_PERMISSION).filter("user_id IS NOT NULL")
        deduped_df = deduplicate_stream(auditable_df)
        return start_foreach_batch(
            deduped_df,
            "update",
            partial(self._add, accounts, grants),
            self._root,
            poll_seconds,
        )

    def read(self) -> DataFrame:
        """Return the counts for each user and hour with at least one denied action."""
        return self._table.read().filter("denied > 0")

    def _add(
        self, accounts: DataFrame, grants: DataFrame, events: DataFrame, batch_id: int
    ) -> None:
        """Add a micro-batch to the stored counts, reading only the affected day partitions."""
        events = events.select(
            "user_id", "action", "resource", utc_hour_start("ts").alias("hour_start")
        )
        existing_df = self._table.read(matching=events.select(*_USER_HOUR_KEY))
        counts_df = (
            audit_events(events, accounts, grants)
            .selectExpr(
                *_USER_HOUR_KEY, "1L AS checked", "bigint(NOT allowed) AS denied"
            )
            .unionByName(existing_df)
            .groupBy(*_USER_HOUR_KEY)
            .agg(expr("sum(checked) AS checked"), expr("sum(denied) AS denied"))
        )
        self._table.merge(counts_df, batch_id)
