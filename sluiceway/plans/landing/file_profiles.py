"""Profile CSV files whose schema is not known in advance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluiceway.functions.cells import quoted
from sluiceway.functions.numbers import infer_type_name
from sluiceway.operators.csv_documents import explode_csv_cells, explode_csv_columns
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.profile import infer_types
from sluiceway.sources.csv_records import read_csv_records
from sluiceway.sources.landing import landed_files
from sluiceway.workspace import materialize


def profile_files(files: DataFrame) -> DataFrame:
    """Profile each column of each file: the type of its first value, its distinct count and its distinct values.

    The distinct values are no larger than their file, so each file is profiled in its partition, without a shuffle.
    """
    passthrough_cols = [quoted(name) for name in files.columns if name != "content"]
    return (
        explode_csv_columns(files)
        .selectExpr(
            "*",
            "get(cells, 0) AS first_cell",
            "sort_array(array_except(cells, array(''))) AS distinct_cells",
        )
        .withColumn("data_type", infer_type_name("first_cell"))
        .selectExpr(
            *passthrough_cols,
            "position",
            "column_name",
            "data_type",
            "bigint(size(distinct_cells)) AS unique_count",
            "array_join(distinct_cells, ', ') AS unique_values",
        )
    )


def grid_of_csv_path(spark: SparkSession, path: str) -> DataFrame:
    """Explode a CSV file or directory of any size into cells, by ``file`` and 1-based ``record_no`` and ``position``.

    Records are neither padded nor truncated; fields beyond the header have a null ``column_name``.
    ``is_empty`` flags only empty strings, not missing-value markers or whitespace.
    """
    records = read_csv_records(spark, path, with_header=True).filter("record_no > 0")
    return records.selectExpr(
        "file", "record_no", "header", "posexplode_outer(fields) AS (offset, cell)"
    ).selectExpr(
        "file",
        "record_no",
        "offset + 1 AS position",
        "get(header, offset) AS column_name",
        "cell",
        "cell = '' AS is_empty",
    )


def profile_csv_path(spark: SparkSession, path: str, pooled: bool = False) -> DataFrame:
    """Profile a CSV file of any size, or each file in a directory: one row per column and distinct non-empty ``cell``.

    Each row includes its column's ``unique_count`` and the ``data_type`` of the column's first value. A column with
    no values yields one row with an empty cell. With ``pooled``, all files are profiled as a single table.
    """
    key_cols = [*([] if pooled else ["file"]), "position", "column_name"]
    records = read_csv_records(spark, path, with_header=True)
    cells = records.selectExpr(
        "*", "posexplode_outer(header) AS (offset, column_name)"
    ).selectExpr(
        "file",
        "record_no",
        "offset + 1 AS position",
        "column_name",
        "if(record_no = 0, '', coalesce(get(fields, offset), '')) AS cell",
    )
    first_record_file = expr("min(if(record_no = 1, file, NULL)) AS first_of")
    distinct_values = materialize(
        cells.groupBy(*key_cols, "cell").agg(first_record_file)
    )
    column_stats = distinct_values.groupBy(*key_cols).agg(
        expr("min_by(cell, first_of) AS first_cell"),
        expr("count_if(cell != '') AS unique_count"),
    )
    profile = skewed_join(distinct_values, materialize(column_stats), key_cols).filter(
        "cell != '' OR unique_count = 0"
    )
    return profile.select(
        *key_cols,
        infer_type_name("first_cell").alias("data_type"),
        "unique_count",
        "cell",
    )


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of every landed CSV file."""
    return profile_files(
        landed_files(spark, data_dir, "csv").select("file_id", "content")
    )


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's column types from all values in its CSV files."""
    cells = explode_csv_cells(
        landed_files(spark, data_dir, "csv").select("dataset", "content"),
        header_row=True,
    )
    return infer_types(cells, ["dataset", "column_name"])
