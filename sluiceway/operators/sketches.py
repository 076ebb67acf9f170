"""Compact, mergeable sketches for aggregations that would otherwise shuffle every distinct value."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, hll_sketch_agg
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from sluiceway.functions.cells import quoted
from sluiceway.operators.profile import unpivot_cells

# 2**14 registers take about 16 KB and give a standard error of 0.8%.
_HLL_PRECISION = 14

# Per-partition sketches are merged in this many tasks before the final merge.
_MERGE_FAN_IN = 64


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate an integer or string column into a HyperLogLog sketch."""
    return hll_sketch_agg(value, _HLL_PRECISION)


def _hash_cell(field: StructField) -> str:
    """Build SQL for a 64-bit hash of the value, so that columns of all types can share one aggregation."""
    col = quoted(field.name)
    if isinstance(field.dataType, StringType):
        is_present = f"{col} != ''"
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        is_present = f"{col} IS NOT NULL AND NOT isnan({col})"
    else:
        is_present = f"{col} IS NOT NULL"
    return f"CASE WHEN {is_present} THEN xxhash64({col}) END AS {col}"


def sketch_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and a ``sketch`` per key and ``column_name``. Sketches skip null, NaN and empty values."""
    hashed = df.selectExpr(*keys, *[_hash_cell(df.schema[name]) for name in columns])
    sketches = [distinct_sketch(quoted(name)).alias(name) for name in columns]
    summary = hashed.groupBy(*keys).agg(count("*").alias("row_count"), *sketches)
    return summary.unpivot(
        [*keys, "row_count"],
        [quoted(name) for name in columns],
        "column_name",
        "sketch",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, tolerance: float
) -> DataFrame:
    """Find values that make up at least ``share`` of a column's non-empty values, each with a ``count_estimate``.

    The estimation error is less than ``tolerance / 2`` times the non-empty count, so all qualifying
    values are reported, and none with a frequency below ``share - tolerance``.
    """
    max_tracked = ceil(8 / tolerance)
    threshold = share - tolerance / 2
    top_k = ceil(1 / (share - tolerance))
    return (
        unpivot_cells(df, columns)
        .filter("cell != ''")
        .withColumn("part", expr(f"pmod(spark_partition_id(), {_MERGE_FAN_IN})"))
        .groupBy("column_name", "part")
        .agg(
            expr(f"approx_top_k_accumulate(cell, {max_tracked}) AS summary"),
            expr("count(*) AS cells"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
            expr("sum(cells) AS cells"),
        )
        .selectExpr(
            "column_name", "cells", f"inline(approx_top_k_estimate(summary, {top_k}))"
        )
        .filter(f"count >= {threshold}D * cells")
        .selectExpr("column_name", "item AS cell", "count AS count_estimate")
    )
