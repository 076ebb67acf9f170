"""Column profiling for any table. The number of scans does not depend on the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    lit,
    row_number,
    when,
)

from sluiceway.functions.cells import is_blank, is_missing, null_if_missing, quoted
from sluiceway.functions.choices import map_value
from sluiceway.functions.literals import create_literal_df
from sluiceway.functions.numbers import infer_type_name
from sluiceway.operators.transforms import require_columns
from sluiceway.workspace import cached


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``column_name`` and a string ``cell``, empty for nulls."""
    require_columns(df, [*columns, *id_cols])
    values_sql = ", ".join(f"coalesce(string({quoted(name)}), '')" for name in columns)
    cells = df.selectExpr(
        *map(quoted, id_cols), f"posexplode(array({values_sql})) AS (_offset, cell)"
    )
    return cells.select(
        *map(quoted, id_cols),
        get(lit(list(columns)), "_offset").alias("column_name"),
        "cell",
    )


def flag_blank_cells(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each row's key and a ``<column>_is_null`` flag per column, true for nulls and empty strings."""
    require_columns(df, [key, *columns])
    return df.select(
        quoted(key), *[is_blank(name).alias(f"{name}_is_null") for name in columns]
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each distinct non-empty ``cell`` value in each column."""
    cells = unpivot_cells(df, columns).filter("cell != ''")
    return cells.groupBy("column_name", "cell").agg(count("*").alias("occurrences"))


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows per missing-value pattern, given as a comma-separated list of column names."""
    pattern = concat_ws(
        ",", *[when(is_missing(field), field.name) for field in df.schema]
    )
    return df.groupBy(pattern.alias("missing_columns")).agg(
        count("*").alias("row_count")
    )


def infer_types(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer the widest type of each key's ``cell`` values, with counts per type and of missing values."""
    normalized = cells.select(
        *keys, isnotnull("cell").alias("counts"), null_if_missing("cell").alias("cell")
    )
    return (
        normalized.withColumn("label", infer_type_name("cell"))
        .groupBy(*keys)
        .agg(
            *[
                expr(f"count_if(label = '{dtype}') AS {dtype}_cells")
                for dtype in ("int", "float", "str")
            ],
            expr("count_if(counts AND cell IS NULL) AS missing_cells"),
        )
        .selectExpr(
            *keys,
            """CASE WHEN str_cells > 0 THEN 'str' WHEN float_cells > 0 THEN 'float' WHEN int_cells > 0 THEN 'int'
               END AS data_type""",
            "int_cells",
            "float_cells",
            "str_cells",
            "missing_cells",
        )
    )


def profile_table(
    df: DataFrame, order: str, columns: Sequence[str] | None = None, listed: int = 100
) -> DataFrame:
    """Return one row per column with its inferred type, empty and distinct counts, and smallest values.

    The type is inferred from the first row by ``order``. Counts are exact. Only the ``listed``
    smallest values are included, and ``truncated`` indicates whether there are more. Each task keeps
    only its local smallest values before the merge, which avoids a global sort of any column.
    """
    columns = list(df.columns if columns is None else columns)
    value_counts = (
        unpivot_cells(df.withColumn("_order", col(quoted(order))), columns, ["_order"])
        .groupBy("column_name", "cell")
        .agg(count("*").alias("occurrences"), F.min("_order").alias("first_seen"))
    )
    column_stats = value_counts.groupBy("column_name").agg(
        expr("min_by(cell, first_seen) AS first_cell"),
        expr("sum(if(cell = '', occurrences, 0)) AS empty_cells"),
        expr("count_if(cell != '') AS unique_count"),
    )
    smallest_values = (
        value_counts.filter("cell != ''")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("column_name").orderBy("cell")),
        )
        .filter(f"place <= {listed}")
        .groupBy("column_name")
        .agg(expr("array_join(sort_array(collect_list(cell)), ', ') AS unique_values"))
    )
    columns_df = create_literal_df(
        df.sparkSession, enumerate(columns, start=1), "position INT, column_name STRING"
    )
    return (
        columns_df.join(column_stats, "column_name", "left")
        .join(smallest_values, "column_name", "left")
        .withColumn("data_type", infer_type_name("first_cell"))
        .selectExpr(
            "position",
            "column_name",
            "data_type",
            "coalesce(empty_cells, 0) AS empty_cells",
            "coalesce(unique_count, 0) AS unique_count",
            "coalesce(unique_values, '') AS unique_values",
            f"coalesce(unique_count, 0) > {listed} AS truncated",
        )
    )


def preview(df: DataFrame, order: str, num_rows: int = 5) -> DataFrame:
    """Return the first and last ``num_rows`` rows by the unique column ``order``, deduplicated, with ``position``.

    The keys are scanned once. Only the selected rows are then fetched, using predicate pushdown.
    """
    key = col(quoted(order))
    with cached(df.select(key)) as keys:
        total = keys.count()
        head = keys.orderBy(key).take(num_rows)
        tail = keys.orderBy(key.desc()).take(num_rows)
    positions = {row[0]: i for i, row in enumerate(head, start=1)}
    positions |= {row[0]: total - i for i, row in enumerate(tail)}
    return df.filter(key.isin(list(positions))).select(
        map_value(key, positions).cast("bigint").alias("position"), "*"
    )
