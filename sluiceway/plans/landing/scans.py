"""Parse landed CSV and JSON files into rows, and serialize rows to JSON documents for export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, isnotnull, isnull, lit, transform
from pyspark.sql.types import StringType, StructType

from sluiceway.functions.cells import null_if_missing, quoted
from sluiceway.operators.csv_documents import (
    explode_csv_cells,
    csv_records,
    with_header,
)
from sluiceway.operators.json_columns import (
    decode_documents,
    encode_documents,
    parse_documents,
)
from sluiceway.operators.transforms import try_cast_field
from sluiceway.sources.landing import landed_files
from sluiceway.sources.warehouse import (
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    read_table,
    save_table,
)
from sluiceway.workspace import new_folder


def scan_typed(files: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Return typed records from files whose header exactly matches ``schema``, along with the rejected files.

    Missing values become null. Values that fail to cast also become null and are counted in ``bad_cells``.
    """
    files_with_header = with_header(files)
    header_matches = col("header").eqNullSafe(lit(schema.names))
    raw = csv_records(
        files_with_header.filter(header_matches).select("file_id", "content")
    ).selectExpr(
        "file_id",
        "record_no",
        *[
            f"get(fields, {index}) AS {quoted(name)}"
            for index, name in enumerate(schema.names)
        ],
    )
    normalized = raw.withColumns({name: null_if_missing(name) for name in schema.names})
    typed_cols = {
        field.name: try_cast_field(
            normalized.schema[field.name], field.dataType, exact=True
        )
        for field in schema
        if field.dataType != StringType()
    }
    cast_failures = [
        (isnotnull(quoted(name)) & isnull(value)).cast("int")
        for name, value in typed_cols.items()
    ]
    records = normalized.withColumns(
        {**typed_cols, "bad_cells": sum(cast_failures, lit(0))}
    )
    return records, files_with_header.filter(~header_matches).drop("content")


def select_by_name(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from all files, resolving each name to its first occurrence in the file's header.

    A value is null if the file lacks the column, the record is too short or the field is empty.
    """
    indices = transform(
        lit(list(columns)),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    indexed_files = with_header(files).select(
        "file_id", "content", indices.alias("places")
    )
    exprs = [
        f"nullif(get(fields, places[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(columns)
    ]
    return csv_records(indexed_files).selectExpr("file_id", "record_no", *exprs)


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with any schema as raw strings, one row per cell."""
    return explode_csv_cells(
        landed_files(spark, data_dir, "csv").select("file_id", "content")
    )


def csv_scan_typed(
    spark: SparkSession, data_dir: str, refusals: str | None = None
) -> DataFrame:
    """Read the purchase files using their declared schema, saving files with a mismatched header to ``refusals``."""
    records, rejected_files = scan_typed(
        landed_files(spark, data_dir, "csv", "purchases"), PURCHASE_COLUMNS
    )
    save_table(rejected_files, refusals or new_folder(spark, "refused_files"))
    return records


def append_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine the customer files into one saved table, matching columns by name to handle schema drift."""
    files = landed_files(spark, data_dir, "csv", "customers")
    combined = select_by_name(files, [*CUSTOMER_COLUMNS.names, "channel"])
    return save_table(combined, output or new_folder(spark, "combined_customers"))


def json_columns_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the purchases as column-oriented JSON documents of at most 1000 rows each."""
    return encode_documents(
        read_table(spark, data_dir, "product_purchases").drop("batch_no"), "row_id"
    )


def json_columns_decode(
    spark: SparkSession, data_dir: str, refusals: str | None = None
) -> DataFrame:
    """Decode the landed JSON documents into typed purchases, saving malformed documents to ``refusals``."""
    documents = landed_files(spark, data_dir, "json")
    malformed = (
        parse_documents(documents, PURCHASE_COLUMNS)
        .filter("members IS NULL")
        .drop("content", "members")
    )
    save_table(malformed, refusals or new_folder(spark, "unreadable_documents"))
    return decode_documents(documents.select("file_id", "content"), PURCHASE_COLUMNS)
