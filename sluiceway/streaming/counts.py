"""Maintain a streaming report of row counts per key, such as customers per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sluiceway.operators.transforms import drop_incomplete, group_count, sort_descending
from sluiceway.sources.versions import VersionedDataset
from sluiceway.streaming.queries import start_foreach_batch


class LiveCounts:
    """Counts clean rows per ``key`` and publishes the full report, by descending count, after each micro-batch."""

    def __init__(self, spark: SparkSession, key: StructField, root: str) -> None:
        self._key = key.name
        self._root = root
        schema = StructType([key, StructField("count", LongType())])
        self._reports = VersionedDataset(spark, f"{root}/report", schema, "csv")

    def start(
        self, rows: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start or resume the aggregation. Counts are kept in streaming state, so earlier rows are not reread."""
        counts_df = group_count(drop_incomplete(rows), [self._key])
        return start_foreach_batch(
            counts_df, "complete", self._publish, self._root, poll_seconds
        )

    def read(self) -> DataFrame:
        """Return the latest complete report, or an empty DataFrame before the first micro-batch."""
        return self._reports.read_newest_or_empty()

    def _publish(self, counts_df: DataFrame, batch_id: int) -> None:
        self._reports.publish(
            sort_descending(counts_df, "count", [self._key]), batch_id
        )
