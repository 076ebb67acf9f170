"""Structured Streaming helpers shared by all jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluiceway.workspace import cached, generate_unique_name


def start_query(
    writer: DataStreamWriter, root: str, poll_seconds: float | None
) -> StreamingQuery:
    """Start or resume a query with its checkpoint location under ``root``."""
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    return (
        writer.option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    df: DataFrame,
    output_mode: str,
    handler: Callable[[DataFrame, int], object],
    root: str,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Call ``handler`` with each non-empty micro-batch and its batch ID. Interrupted batches are replayed.

    The batch is computed once and cached, which commits the streaming state and gives the optimizer
    size statistics. The handler receives it in the caller's session, because adaptive query execution
    is disabled in a stateful stream's own session.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        view_name = generate_unique_name("batch")
        batch_df.createGlobalTempView(view_name)
        try:
            with cached(spark.table(f"global_temp.{view_name}")) as cached_df:
                if cached_df.count():
                    handler(cached_df, batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    return start_query(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        root,
        poll_seconds,
    )


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call.

    Waits twice to avoid a race: the first wait can return on a source poll that began before the data arrived.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them map-side.
    In a stream, ``current_timestamp`` is the micro-batch timestamp, so it identifies the batch.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    is_new = expr("min(_batch_time) = max(_batch_time) AS _is_new")
    return (
        timestamped_df.groupBy(*df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )
