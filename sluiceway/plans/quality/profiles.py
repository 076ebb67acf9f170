"""Profiles of the source tables and of the rows dropped during cleaning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sluiceway.functions.cells import is_missing
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.profile import (
    distinct_values,
    flag_blank_cells,
    count_missing_patterns,
    preview,
    profile_table,
)
from sluiceway.operators.sketches import frequent_values
from sluiceway.operators.transforms import union_with_labels, drop_incomplete
from sluiceway.sources.warehouse import CAR_COLUMNS, CUSTOMER_COLUMNS, read_table
from sluiceway.workspace import materialize, run_concurrently

NATURAL_KEYS = {
    "customer_info": "id",
    "product_purchases": "id",
    "car_details": "registration",
}


def flag_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null or empty values in each customer row."""
    return flag_blank_cells(
        read_table(spark, data_dir, "customer_info"), "row_id", CUSTOMER_COLUMNS.names
    )


def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the car listings: inferred type, exact distinct count and the 100 smallest values per column."""
    return profile_table(
        read_table(spark, data_dir, "car_details"), "row_id", CAR_COLUMNS.names
    )


def column_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each customer column with their frequencies."""
    return distinct_values(
        read_table(spark, data_dir, "customer_info"), CUSTOMER_COLUMNS.names
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect skew by finding the customers and products that account for at least 0.5% of purchases."""
    purchases = read_table(spark, data_dir, "product_purchases")
    return frequent_values(
        purchases, ["customer_id", "product_name"], share=0.005, tolerance=0.001
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five purchases before and after cleaning."""
    purchases = read_table(spark, data_dir, "product_purchases").drop("batch_no")
    stages = {
        "read": preview(purchases, "row_id"),
        "clean": preview(drop_incomplete(purchases), "row_id"),
    }
    return union_with_labels(stages, "stage")


def missing_cell_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing-value patterns that cause rows to be dropped, and their share of each source.

    The window input is small: one row per pattern, or at most 2048 rows for eleven columns.
    """
    per_source = {
        source: count_missing_patterns(read_table(spark, data_dir, source))
        for source in NATURAL_KEYS
    }
    patterns = union_with_labels(per_source, "source")
    return patterns.withColumn(
        "share",
        col("row_count") / F.sum("row_count").over(Window.partitionBy("source")),
    )


def repeated_keys(records: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys; ``variants`` is 1 for exact duplicates and higher for conflicting records.

    Keys are counted first so that only records with duplicate keys need a full-row comparison.
    """
    keyed_records = records.filter(~is_missing(records.schema[key]))
    duplicate_keys = keyed_records.groupBy(key).count().filter("count > 1").select(key)
    return (
        skewed_join(keyed_records, materialize(duplicate_keys), [key], "left_semi")
        .groupBy(*records.drop("row_id", "batch_no").columns)
        .agg(expr("count(*) AS copies"), expr("min(row_id) AS row_id"))
        .groupBy(expr(f"string({key}) AS key_value"))
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS variants"),
            expr("min(row_id) AS first_row_id"),
        )
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in all sources, which would cause join fan-out or duplicates on reload."""
    tasks = [
        partial(repeated_keys, read_table(spark, data_dir, source), key)
        for source, key in NATURAL_KEYS.items()
    ]
    return union_with_labels(
        dict(zip(NATURAL_KEYS, run_concurrently(spark, tasks))), "source"
    )
