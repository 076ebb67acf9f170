"""Helpers for running NumPy code in Spark tasks with bounded memory and shuffling its records efficiently.

A corpus produces roughly one record per word, and Spark's per-row overhead exceeds the cost of such a record.
Records are therefore shuffled as packed rows: one per producer and bucket (``address``), with an array per field.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.llm.arrays import run_start_mask
from sluiceway.workspace import materialize, materialize_measuring, session_settings

MEGABYTE = 1 << 20

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64

# Above this limit, buckets share a task, unless the session is configured with more shuffle partitions.
_MAX_TASKS = 20_000

_LOW_RESOURCE_CONF = {
    # Without this, the shuffle files of a completed write stay on disk until garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * MEGABYTE),
}


def low_resource_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batch size and cleans up shuffle files after each write."""
    return session_settings(spark, _LOW_RESOURCE_CONF)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with low_resource_conf(df.sparkSession):
        return materialize(df)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute the aggregate ``metric`` in the same pass."""
    with low_resource_conf(df.sparkSession):
        return materialize_measuring(df, metric)


def task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return ``ceil(total_size / size_per_task)`` or the session's shuffle partition count, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // size_per_task),
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks with about ``chunk_bytes`` bytes of ``text``. Texts are never split."""

    def iter_chunk_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            row_sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            chunk_ids = (bytes_seen + np.cumsum(row_sizes) - row_sizes) // chunk_bytes
            bytes_seen += row_sizes.sum()
            for chunk_id, start, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)
            ):
                yield chunk_id, batch.slice(start, count)

    for _, slices in groupby(iter_chunk_slices(), itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in slices])


def map_chunks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``texts`` and return the resulting rows."""
    return texts.mapInArrow(
        lambda batches: (
            out for chunk in text_chunks(batches, chunk_bytes) for out in func(chunk)
        ),
        schema,
    )


def pack_by_bucket(addresses: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket id in ``addresses``, ascending, preserving input order within each bucket."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(run_start_mask(addresses[order]))
    offsets = pa.array(np.append(bucket_starts, len(order)), pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in fields.items()
    }
    return pa.record_batch(
        {"address": addresses[order[bucket_starts]].astype(np.int32), **arrays}
    )


def unpack_field(packed: pa.Table, field: str) -> np.ndarray:
    """Flatten one field of the packed rows into a NumPy array."""
    return pc.list_flatten(packed[field]).to_numpy()


def shuffle_and_apply(
    packed: DataFrame,
    addresses: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Distribute the buckets evenly across tasks, and call ``func`` once per bucket with all of its packed rows."""
    n_tasks = min(addresses, task_count(packed.sparkSession, _MAX_TASKS, 1))
    grouped = packed.repartitionById(n_tasks, col("address")).groupBy("address")
    return grouped.applyInArrow(
        lambda bucket: pa.Table.from_batches([func(bucket)]), schema
    )
