"""Read and write CSV files with headers, preserving whitespace, quotes and line breaks across a round trip."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.types import StructType

from sluiceway.functions.cells import quoted
from sluiceway.operators.ordered import add_row_numbers
from sluiceway.operators.routing import route_by_value
from sluiceway.sources.filesystem import safe_overwrite, require_replaceable
from sluiceway.workspace import cached, run_concurrently

# Quotes are escaped by doubling, so backslashes are treated as literal characters.
READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable (each is read by a single task), so keep them small.
    "maxRecordsPerFile": 2_000_000,
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV directory written by this library. Use ``outside_files`` for external files."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def file_order_key() -> Column:
    """Return a sort key that orders rows by file name, then position in the file. Apply it directly after the read."""
    return expr(
        "struct(_metadata.file_name AS file, monotonically_increasing_id() AS line)"
    )


def read_csv_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType | str, name: str = "position"
) -> DataFrame:
    """Read a CSV directory and add a 1-based row number, ordered by file name and position in the file."""
    rows_with_sort_key = read_csv(spark, path, schema).withColumn(
        "_in_files", file_order_key()
    )
    return add_row_numbers(rows_with_sort_key, ["_in_files"], name).drop("_in_files")


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path`` only if the write succeeds. File name order preserves any sort order."""
    require_replaceable(rows.sparkSession, path)
    with safe_overwrite(rows.sparkSession, path) as staging_path:
        rows.write.options(**WRITE_OPTIONS).csv(staging_path)


def write_csv_copies(rows: DataFrame, paths: Sequence[str]) -> None:
    """Compute ``rows`` once and overwrite multiple CSV directories, e.g. one on HDFS and one on S3."""
    with cached(rows) if len(paths) > 1 else nullcontext():
        run_concurrently(
            rows.sparkSession, [partial(write_csv, rows, path) for path in paths]
        )


def write_csv_partitioned(
    rows: DataFrame, column: str, targets_by_value: Mapping[Any, str], root: str
) -> None:
    """Overwrite one CSV partition, ``root/target=<target>``, per mapped value of ``column`` in a single pass.

    The output retains the column, rows with unmapped values are dropped, and an empty partition gets a
    header-only file. Other contents of ``root`` are left untouched.
    """
    for target in targets_by_value.values():
        require_replaceable(rows.sparkSession, f"{root}/target={target}")
    observation = Observation()
    count_exprs = [
        count_if(col("target") == target).alias(target)
        for target in set(targets_by_value.values())
    ]
    routed = route_by_value(
        rows, col(quoted(column)), targets_by_value, "target"
    ).observe(observation, *count_exprs)
    # Dynamic partition overwrite stages the output and replaces partitions only after all tasks have succeeded.
    routed.write.options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic").partitionBy(
        "target"
    ).csv(root, "overwrite")
    for target, count in observation.get.items():
        if not count:
            write_csv(rows.limit(0), f"{root}/target={target}")
