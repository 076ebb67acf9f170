"""Parse a DataFrame of CSV files, one file per row with its text in ``content``.

Unlike Spark's CSV source, this preserves each file's header and record numbers, so files with
different schemas can be read together. None of these functions shuffle. All other input columns
are passed through.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from sluiceway.functions import csv_text


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the array of raw column names. It is null for null or empty content."""
    return files.withColumn("header", csv_text.parse_header("content"))


def csv_records(files: DataFrame, header_row: bool = False) -> DataFrame:
    """Return one row per record, with its 1-based ``record_no``, its ``fields`` and the file's ``header``.

    If ``header_row`` is set, the header is included as record 0, so header-only files appear in the output.
    """
    exploded_records = posexplode(csv_text.records("content")).alias(
        "record_no", "record"
    )
    records = (
        with_header(files)
        .select("*", exploded_records)
        .filter(f"record_no >= {0 if header_row else 1}")
    )
    parsed_columns = {
        "record_no": expr("bigint(record_no)"),
        "fields": csv_text.fields("record"),
    }
    return records.withColumns(parsed_columns).drop("content")


def explode_csv_cells(files: DataFrame, header_row: bool = False) -> DataFrame:
    """Return one row per record and 1-based header ``position``, with its ``column_name`` and ``cell``.

    Short records are padded with empty strings and extra cells are dropped. If ``header_row`` is set, each
    column also gets a row for record 0 with a null cell; no other cell is ever null.
    """
    header_field_pairs = expr(
        "posexplode(arrays_zip(header, fields)) AS (offset, pair)"
    )
    return (
        csv_records(files, header_row)
        .select("*", header_field_pairs)
        .filter("pair.header IS NOT NULL")
        .selectExpr(
            "* EXCEPT (header, record, fields, offset, pair)",
            "offset + 1 AS position",
            "pair.header AS column_name",
            "if(record_no = 0, NULL, coalesce(pair.fields, '')) AS cell",
        )
    )


def explode_csv_columns(files: DataFrame) -> DataFrame:
    """Return one row per file and 1-based header ``position``, with its ``column_name`` and ``cells`` array.

    Records are padded and truncated as in ``explode_csv_cells``. ``is_first_of_name`` is false for later
    occurrences of a duplicate column name.
    """
    columns_expr = """
        transform(get(grid, 0), (name, offset) -> struct(
            offset + 1 AS position,
            name AS column_name,
            array_position(grid[0], name) = offset + 1 AS is_first_of_name,
            transform(slice(grid, 2, size(grid)), fields -> coalesce(get(fields, offset), '')) AS cells))"""
    parsed = files.withColumn("grid", csv_text.parse_records("content"))
    return parsed.selectExpr("* EXCEPT (content, grid)", f"inline({columns_expr})")
