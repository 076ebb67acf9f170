"""Distribution drift and cumulative distinct counts across source table batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from sluiceway.functions.cells import null_if_missing
from sluiceway.functions.literals import struct_array
from sluiceway.operators.profile import unpivot_cells
from sluiceway.operators.sketches import sketch_columns
from sluiceway.sources.versions import VersionedDataset
from sluiceway.sources.warehouse import PURCHASE_COLUMNS, read_table
from sluiceway.workspace import new_folder

CAR_CATEGORICAL_COLUMNS = (
    "car_make",
    "color",
    "transmission",
    "fuel_type",
    "condition",
    "location",
)


def _build_batch_timeline(records: DataFrame) -> Column:
    """Build an array literal with the batch number and row count of each batch and its predecessor."""
    batch_sizes = sorted(records.groupBy("batch_no").count().collect())
    batch_pairs = [
        (*current, *previous)
        for current, previous in zip(batch_sizes, [(None, None), *batch_sizes])
    ]
    return struct_array(
        batch_pairs, "batch_no INT, size BIGINT, batch_before INT, size_before BIGINT"
    )


def profile_drift(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the missing-value rate, count of first-seen values and drift distance per batch and column.

    Drift is the total variation distance between the column's distributions in the current and
    previous batches, treating all missing values as one category.
    """
    category_counts = (
        unpivot_cells(records, columns, ["batch_no"])
        .groupBy("column_name", null_if_missing("cell").alias("category"), "batch_no")
        .count()
        .groupBy("column_name", "category")
        .agg(expr("map_from_entries(collect_list(struct(batch_no, count))) AS counts"))
    )
    return (
        category_counts.select("*", inline(_build_batch_timeline(records)))
        .withColumn("share", expr("coalesce(counts[batch_no], 0) / size"))
        .withColumn(
            "share_before", expr("coalesce(counts[batch_before], 0) / size_before")
        )
        .groupBy("batch_no", "column_name")
        .agg(
            expr("sum(if(category IS NULL, share, 0)) AS missing_share"),
            expr(
                "count_if(category IS NOT NULL AND array_min(map_keys(counts)) = batch_no) AS new_values"
            ),
            expr("sum(abs(share - share_before)) / 2 AS distance"),
        )
        # Clamp to 1, since floating-point error can push the sum slightly above it.
        .withColumn("distance", expr("if(distance > 1, 1, distance)"))
    )


def delivery_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the categorical car columns between consecutive batches."""
    return profile_drift(
        read_table(spark, data_dir, "car_details"), CAR_CATEGORICAL_COLUMNS
    )


def open_sketch_store(spark: SparkSession, root: str) -> VersionedDataset:
    """Open the store of HLL sketches per batch and column. Each version is numbered after its latest batch."""
    return VersionedDataset(
        spark, root, "batch_no INT, column_name STRING, row_count BIGINT, sketch BINARY"
    )


def update_distinct_counts(
    records: DataFrame, columns: Sequence[str], store: VersionedDataset
) -> DataFrame:
    """Store sketches for new batches, then estimate each column's cumulative distinct count per batch.

    Stored sketches are merged to avoid rescanning earlier batches.
    """
    last_batch_no = store.latest()
    new_records = (
        records
        if last_batch_no is None
        else records.filter(f"batch_no > {last_batch_no}")
    )
    max_batch_no = new_records.agg(F.max("batch_no")).first()[0]
    if max_batch_no is not None:
        store.publish(sketch_columns(new_records, ["batch_no"], columns), max_batch_no)
    cumulative_window = "OVER (PARTITION BY column_name ORDER BY batch_no)"
    return store.read_versions().selectExpr(
        "batch_no",
        "column_name",
        f"sum(row_count) {cumulative_window} AS rows_so_far",
        f"hll_sketch_estimate(hll_union_agg(sketch) {cumulative_window}) AS distinct_estimate",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct count of each purchase column after every batch."""
    store = open_sketch_store(spark, new_folder(spark, "distinct_sketches"))
    return update_distinct_counts(
        read_table(spark, data_dir, "product_purchases"), PURCHASE_COLUMNS.names, store
    )
