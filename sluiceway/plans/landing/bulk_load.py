"""Bulk-load filtered CSV records into a typed table, accepting or rejecting each file as a whole."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sluiceway.functions.cells import quoted
from sluiceway.operators.constraints import TableSpec, check_rows
from sluiceway.operators.csv_documents import csv_records
from sluiceway.operators.joins import skewed_join
from sluiceway.plans.cars.layout import CAR_TABLE
from sluiceway.sources.csv_records import read_csv_records
from sluiceway.sources.databases import CatalogDatabase, Database
from sluiceway.sources.landing import landed_files
from sluiceway.sources.warehouse import save_table
from sluiceway.workspace import materialize, new_folder, release

_IS_INVALID = "is_ragged OR (is_wanted AND NOT fits)"


def _validate_records(
    records: DataFrame, file_col: str, spec: TableSpec, predicate: Column
) -> DataFrame:
    """Validate records against ``spec``, mapping fields by position rather than header. Empty fields become null."""
    exprs = [
        f"nullif(get(fields, {index}), '') AS {quoted(name)}"
        for index, name in enumerate(spec.names)
    ]
    raw = records.selectExpr(
        file_col,
        "record_no",
        "record",
        f"size(fields) != {len(exprs)} AS is_ragged",
        *exprs,
    )
    return check_rows(raw, spec).withColumn("is_wanted", predicate)


def _validate_file_records(
    files: DataFrame, spec: TableSpec, predicate: Column
) -> DataFrame:
    return _validate_records(
        csv_records(files.select("file_id", "content")), "file_id", spec, predicate
    )


def copy_where(
    files: DataFrame,
    database: Database,
    table: str,
    spec: TableSpec,
    predicate: Column,
    rejects_path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Append the records matching ``predicate``, creating the table if it does not exist.

    An entire file is rejected if any record has the wrong field count or a matching record violates ``spec``.
    Rejected files are saved to ``rejects_path``, each with its first error, and returned.
    """
    invalid_records = _validate_file_records(files, spec, predicate).filter(_IS_INVALID)
    error_expr = "if(is_ragged, 'field_count', concat(get(violations.column_name, 0), ': ', get(violations.rule, 0)))"
    rejected_files = invalid_records.groupBy("file_id").agg(
        expr("count(*) AS bad_records"),
        expr("min(record_no) AS first_bad_record"),
        expr(f"min_by({error_expr}, record_no) AS first_fault"),
    )
    rejected_files = save_table(rejected_files, rejects_path)
    accepted = _validate_file_records(
        files.join(rejected_files, "file_id", "left_anti"), spec, predicate
    )
    database.create_table(table, spec)
    database.insert(
        table, accepted.filter("is_wanted").select(*map(quoted, spec.names)), overwrite
    )
    return rejected_files


def copy_path_where(
    spark: SparkSession,
    path: str,
    database: Database,
    table: str,
    spec: TableSpec,
    predicate: Column,
    rejects_path: str,
    skip_invalid_records: bool = False,
) -> DataFrame:
    """Load the CSV file or directory at ``path`` as in ``copy_where``, with no limit on file size.

    Every record that causes its file to be rejected is saved to ``rejects_path`` and returned, with its ``file``,
    ``record_no`` and ``broken_rules``. Nothing is loaded from a rejected file unless ``skip_invalid_records``
    is set, in which case the file is loaded without the reported records.
    """
    validated = _validate_records(
        read_csv_records(spark, path).filter("record_no > 0"), "file", spec, predicate
    )
    validated = materialize(
        validated.withColumn("record", expr(f"if({_IS_INVALID}, record, NULL)"))
    )
    rules = "if(is_ragged, array('field_count'), transform(violations, each -> each.column_name || ': ' || each.rule))"
    invalid_records = validated.filter(_IS_INVALID).selectExpr(
        "file", "record_no", f"{rules} AS broken_rules", "record"
    )
    invalid_records = save_table(invalid_records, rejects_path)
    accepted = validated.filter("is_wanted AND fits AND NOT is_ragged")
    if not skip_invalid_records:
        accepted = skewed_join(
            accepted,
            materialize(invalid_records.select("file").distinct()),
            ["file"],
            "left_anti",
        )
    database.create_table(table, spec)
    database.insert(table, accepted.select(*map(quoted, spec.names)))
    release(validated)
    return invalid_records


def copy_cars_where(
    spark: SparkSession,
    path: str,
    database: Database,
    table: str,
    condition: str,
    rejects_path: str,
    skip_invalid_records: bool = False,
) -> DataFrame:
    """Append cars with the given condition from CSV files of any size to a typed table, using ``copy_path_where``."""
    predicate = col("condition") == condition
    return copy_path_where(
        spark,
        path,
        database,
        table,
        CAR_TABLE,
        predicate,
        rejects_path,
        skip_invalid_records,
    )


def table_copy_where(
    spark: SparkSession, data_dir: str, table: str = "used_car", condition: str = "Used"
) -> DataFrame:
    """Load cars with the given condition from the landed car files into a new table and return its rows."""
    database = CatalogDatabase.new(spark, "cars")
    files = landed_files(spark, data_dir, "csv", "cars")
    copy_where(
        files,
        database,
        table,
        CAR_TABLE,
        col("condition") == condition,
        new_folder(spark, "refused_files"),
    )
    return database.read(table)
