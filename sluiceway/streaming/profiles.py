"""Incrementally update each dataset's column profile as CSV files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.operators.csv_documents import explode_csv_columns
from sluiceway.sources.versions import VersionedDataset
from sluiceway.streaming.queries import start_foreach_batch

_PROFILE_KEY = ["dataset", "column_name"]
_COUNT_COLUMNS = ["files", "cells", "empty_cells", "unique_count"]


class LiveColumnProfile:
    """Publishes exact counts of files, cells, empty cells and distinct values after each micro-batch.

    Values are deduplicated within each file before the shuffle, so a value repeated throughout a column
    reaches the state store once per file. The state store holds one entry per distinct value.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        schema = ", ".join(
            [
                *[f"{name} STRING" for name in _PROFILE_KEY],
                *[f"{name} BIGINT" for name in _COUNT_COLUMNS],
            ]
        )
        self._profiles = VersionedDataset(spark, f"{root}/profile", schema)

    def start(
        self, files_df: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start or resume profiling a stream of CSV files, one row per file with ``dataset`` and ``content``."""
        columns_df = explode_csv_columns(files_df.select("dataset", "content"))
        counts_df = columns_df.selectExpr(
            *_PROFILE_KEY,
            "int(is_first_of_name) AS files",
            "size(cells) AS cells",
            "size(cells) - size(array_remove(cells, '')) AS empty_cells",
            "0 AS unique_count",
        )
        new_values_df = (
            columns_df.selectExpr(
                *_PROFILE_KEY, "explode(array_except(cells, array(''))) AS cell"
            )
            .dropDuplicates()
            .selectExpr(*_PROFILE_KEY, "0", "0", "0", "1")
        )
        profile_df = (
            counts_df.union(new_values_df)
            .groupBy(*_PROFILE_KEY)
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )
        return start_foreach_batch(
            profile_df, "complete", self._profiles.publish, self._root, poll_seconds
        )

    def read(self) -> DataFrame:
        """Return the latest complete profile, or an empty DataFrame before the first micro-batch."""
        return self._profiles.read_newest_or_empty()
