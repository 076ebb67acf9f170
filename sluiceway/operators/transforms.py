"""Basic DataFrame transformations. All of them reject column names that are missing from the input."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from sluiceway.functions import numbers
from sluiceway.functions.cells import is_complete, quoted

Step = Callable[[DataFrame], DataFrame]


class UnknownColumnError(ValueError):
    """Raised when a transformation references a column that is missing from its input."""


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise if any of ``columns`` is missing; Spark's ``drop`` silently ignores unknown columns."""
    unknown_cols = [name for name in columns if name not in rows.columns]
    if unknown_cols:
        raise UnknownColumnError(
            f"Unknown columns {unknown_cols}; the table has {rows.columns}"
        )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return rows.filter(is_complete(rows.schema))


def filter_equals(rows: DataFrame, column: str, value: Any) -> DataFrame:
    """Keep rows where ``column`` equals ``value`` exactly."""
    require_columns(rows, [column])
    return rows.filter(F.col(quoted(column)) == value)


def try_cast_field(
    field: StructField, target_type: DataType, exact: bool = False
) -> Column:
    """Cast the field to ``target_type``, returning null if the cast fails.

    Fractional strings cast to an integer type are truncated toward zero, or become null if ``exact`` is set.
    """
    if field.dataType == target_type:
        return expr(quoted(field.name))
    if not (
        isinstance(field.dataType, StringType) and isinstance(target_type, NumericType)
    ):
        return F.col(quoted(field.name)).try_cast(target_type)
    if isinstance(target_type, DecimalType):
        return numbers.nearest_decimal(field.name, target_type)
    if isinstance(target_type, IntegralType):
        return (numbers.whole_number if exact else numbers.truncated)(
            field.name
        ).try_cast(target_type)
    return numbers.parse_decimal(field.name).cast(target_type)


def cast_columns(
    rows: DataFrame, types: Mapping[str, DataType], below: int | None = None
) -> DataFrame:
    """Cast columns to ``types``. Values that fail to cast, or whose magnitude is at least ``below``, become null."""
    require_columns(rows, types)
    cast_df = rows.withColumns(
        {
            name: try_cast_field(rows.schema[name], dtype)
            for name, dtype in types.items()
        }
    )
    if below is None:
        return cast_df
    cols = {name: F.col(quoted(name)) for name in types}
    return cast_df.withColumns(
        {name: when((-below < col) & (col < below), col) for name, col in cols.items()}
    )


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    require_columns(rows, columns)
    return rows.drop(*columns)


def derive_column(rows: DataFrame, name: str, expression: Column | str) -> DataFrame:
    """Add or replace a column using a column expression or a SQL string."""
    return rows.withColumn(
        name, expr(expression) if isinstance(expression, str) else expression
    )


def apply_steps(rows: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the steps in order. They form one query plan, so no intermediate results are materialized."""
    return reduce(lambda acc, step: acc.transform(step), steps, rows)


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def union_with_labels(batches: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union batches with ``union_by_name``, adding each batch's label as the first column."""
    return union_by_name(
        batch.select(lit(label).alias(column), "*") for label, batch in batches.items()
    )


def group_count(rows: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Count rows per key, excluding rows with a null in any key column."""
    require_columns(rows, keys)
    key_cols = [quoted(key) for key in keys]
    return rows.dropna(subset=key_cols).groupBy(*key_cols).agg(count("*").alias(name))


def sort_descending(
    rows: DataFrame, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Sort by ``measure`` descending, then by the ``tiebreakers`` columns ascending."""
    require_columns(rows, [measure, *tiebreakers])
    return rows.orderBy(desc(quoted(measure)), *map(quoted, tiebreakers))
