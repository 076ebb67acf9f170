"""Distributed row numbering and running aggregates that avoid single-task bottlenecks.

A plain window sends all rows of a key to one task. These operators range-partition by key and
sort order instead, which splits a hot key into consecutive blocks in proportion to its row
count. Each block is evaluated independently and then adjusted by a carry value from the
preceding blocks. There is one block per shuffle partition, and at most one carry per block.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from sluiceway.workspace import materialize_measuring

_BLOCK = "_block"
_CARRY = "_carry"
_ROW_POSITION = "_place"

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_ROW_POSITION_MASK = (1 << 33) - 1


def _materialize_blocks(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Tag rows with their partition id and materialize them, since every action resamples the range boundaries."""
    blocks, max_block = materialize_measuring(
        partitioned.withColumn(_BLOCK, spark_partition_id()), F.max(_BLOCK)
    )
    return blocks, (max_block or 0) + 1


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _join_carries(df: DataFrame, carries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Broadcast-join the carry values. They are few, since only a block's first key can span earlier blocks."""
    join_key = struct(*keys, _BLOCK).alias("_piece")
    lookup = carries.filter(col(_CARRY).isNotNull()).select(join_key, _CARRY)
    return (
        df.select("*", join_key)
        .join(broadcast(lookup), "_piece", "left")
        .drop("_piece", _BLOCK)
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers beginning at ``start``, ordered globally by ``order``."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks, num_blocks = _materialize_blocks(
        sorted_df.withColumn(_ROW_POSITION, monotonically_increasing_id())
    )
    block_sizes = (
        dict(blocks.groupBy(_BLOCK).count().collect()) if num_blocks > 1 else {}
    )
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(num_blocks - 1)), initial=start
    )
    row_number = f"array({', '.join(f'{n}L' for n in offsets)})[{_BLOCK}] + ({_ROW_POSITION} & {_ROW_POSITION_MASK})"
    return blocks.withColumn(name, expr(row_number)).drop(_BLOCK, _ROW_POSITION)


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of the non-null column ``value`` per key, including the current row."""
    blocks, num_blocks = _materialize_blocks(df.repartitionByRange(*keys, *order))
    windowed = blocks.withColumn(
        name, F.sum(value).over(_cumulative_window([*keys, _BLOCK], order, 0))
    )
    if num_blocks == 1:
        return windowed.drop(_BLOCK)
    block_totals = blocks.groupBy(*keys, _BLOCK).agg(F.sum(value).alias(_CARRY))
    carries = block_totals.withColumn(
        _CARRY, F.sum(_CARRY).over(_cumulative_window(keys, [_BLOCK], -1))
    )
    return (
        _join_carries(windowed, carries, keys)
        .withColumn(name, col(name) + zeroifnull(_CARRY))
        .drop(_CARRY)
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    *,
    own_row: bool = True,
) -> DataFrame:
    """Add the last non-null ``value`` per key, up to and including the current row.

    ``own_row=False`` excludes the current row, which is equivalent to ``lag`` if
    ``value`` is never null.
    """
    blocks, num_blocks = _materialize_blocks(df.repartitionByRange(*keys, *order))
    block_window = _cumulative_window([*keys, _BLOCK], order, 0 if own_row else -1)
    windowed = blocks.withColumn(name, last(value, ignorenulls=True).over(block_window))
    if num_blocks == 1:
        return windowed.drop(_BLOCK)
    last_non_null = max_by(value, struct(col(value).isNotNull(), *order)).alias(_CARRY)
    latest = blocks.groupBy(*keys, _BLOCK).agg(last_non_null)
    carries = latest.withColumn(
        _CARRY,
        last(_CARRY, ignorenulls=True).over(_cumulative_window(keys, [_BLOCK], -1)),
    )
    return (
        _join_carries(windowed, carries, keys)
        .withColumn(name, coalesce(name, _CARRY))
        .drop(_CARRY)
    )


def preceding_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` per key, excluding the current row, or null if no value precedes it."""
    blocks, num_blocks = _materialize_blocks(df.repartitionByRange(*keys, *order))
    windowed = blocks.withColumn(
        name, F.max(value).over(_cumulative_window([*keys, _BLOCK], order, -1))
    )
    if num_blocks == 1:
        return windowed.drop(_BLOCK)
    block_maxima = blocks.groupBy(*keys, _BLOCK).agg(F.max(value).alias(_CARRY))
    carries = block_maxima.withColumn(
        _CARRY, F.max(_CARRY).over(_cumulative_window(keys, [_BLOCK], -1))
    )
    return (
        _join_carries(windowed, carries, keys)
        .withColumn(name, greatest(name, _CARRY))
        .drop(_CARRY)
    )
