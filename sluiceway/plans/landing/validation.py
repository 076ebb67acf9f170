"""Pre-load validation of landed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    isnotnull,
    sha2,
    size,
    struct,
    transform,
    when,
)

from sluiceway.functions.csv_text import parse_records
from sluiceway.operators.constraints import with_first_holder
from sluiceway.operators.csv_documents import csv_records, with_header
from sluiceway.operators.ordered import forward_fill
from sluiceway.sources.landing import landed_files
from sluiceway.sources.warehouse import save_table
from sluiceway.workspace import materialize, new_folder


def find_ragged_records(files: DataFrame) -> DataFrame:
    """Return the raw records whose field count differs from their header's."""
    records = csv_records(files.select("file_id", "file_name", "content"))
    return records.filter("size(fields) != size(header)").drop("header", "fields")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's status, record counts and, for a duplicate, the ID of its first occurrence.

    File contents are read once and compared by SHA-256 digest to avoid shuffling them.
    """
    fingerprint = struct("dataset", "file_name", sha2("content", 256))
    field_counts = files.select(
        "file_id",
        when(isnotnull("content"), fingerprint).alias("identity"),
        transform(coalesce(parse_records("content"), array()), size).alias("widths"),
    )
    file_stats = field_counts.selectExpr(
        "file_id",
        "identity",
        "coalesce(get(widths, 0), 0) AS header_fields",
        "greatest(size(widths) - 1L, 0) AS records",
        "bigint(size(filter(widths, width -> width < widths[0]))) AS short_records",
        "bigint(size(filter(widths, width -> width > widths[0]))) AS long_records",
    )
    status_expr = """
        CASE WHEN identity IS NULL THEN 'unreadable'
             WHEN header_fields = 0 THEN 'empty'
             WHEN records = 0 THEN 'header_only'
             WHEN short_records + long_records > 0 THEN 'ragged'
             ELSE 'ok'
        END AS status"""
    flagged_files = with_first_holder(
        materialize(file_stats), "identity", "file_id", "copy_of"
    )
    return flagged_files.selectExpr(
        "file_id", status_expr, "* EXCEPT (file_id, identity)"
    )


def detect_header_changes(files: DataFrame) -> DataFrame:
    """Return the columns each file adds, removes or moves relative to the previous file in its dataset."""
    headers = with_header(files).filter("header IS NOT NULL")
    header_history = headers.selectExpr(
        "dataset", "landed_at", "file_id", "struct(file_id, header) AS this"
    )
    return (
        forward_fill(
            header_history,
            ["dataset"],
            ["landed_at", "file_id"],
            "this",
            "previous",
            own_row=False,
        )
        .filter("this.header != previous.header")
        .withColumn(
            "column_name", expr("explode(array_union(previous.header, this.header))")
        )
        .selectExpr(
            "*",
            "int(nullif(array_position(previous.header, column_name), 0)) AS old_position",
            "int(nullif(array_position(this.header, column_name), 0)) AS new_position",
        )
        .filter("old_position IS DISTINCT FROM new_position")
        .selectExpr(
            "file_id",
            "column_name",
            "dataset",
            "previous.file_id AS previous_file_id",
            """CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved'
               END AS change""",
            "old_position",
            "new_position",
        )
    )


def csv_file_validation(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Detect unreadable, empty, ragged and duplicate files, and write the ragged records to ``quarantine``."""
    files = landed_files(spark, data_dir, "csv")
    save_table(
        find_ragged_records(files), quarantine or new_folder(spark, "ragged_records")
    )
    return validate_files(files)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header drift between consecutive files, which would break a positional load."""
    return detect_header_changes(landed_files(spark, data_dir, "csv"))
