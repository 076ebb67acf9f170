"""Broadcast and partitioning heuristics based on Spark's size estimates. None of them affects query results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

# Minimum input size that justifies a separate task.
_BYTES_PER_TASK = 128 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored tables."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Whether the estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_for_parallelism(df: DataFrame, by: str | None = None) -> DataFrame:
    """Repartition a freshly read DataFrame if its input partitions would leave most cores idle.

    One CSV file or one Parquet row group is read by a single task, which would then also do all the
    downstream parsing and formatting. A source with enough files is returned without a shuffle.
    Apply any filters that need predicate pushdown first. Rows from non-file sources have no
    deterministic order, so input that may include them must name a partitioning column in ``by``.
    """
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(df) // _BYTES_PER_TASK,
    )
    if num_partitions < 2 or num_partitions < 2 * df.rdd.getNumPartitions():
        return df
    # A row's position in its file is stable across task retries, so no sort is needed before repartitioning.
    return df.repartition(num_partitions, by or monotonically_increasing_id())
