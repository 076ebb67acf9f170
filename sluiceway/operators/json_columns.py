"""Encode and decode column-oriented JSON, ``{"column": {"row index": value}}``, used to pass tables between tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    explode,
    expr,
    from_json,
    lit,
    regexp_replace,
    sort_array,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from sluiceway.functions.cells import quoted
from sluiceway.operators.transforms import try_cast_field

DECIMALS = 10

# Matches the next unquoted numeric value and everything before it. Numbers are quoted before
# parsing because the JSON reader would otherwise convert them to doubles and lose precision.
_UP_TO_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _json_value(field: StructField) -> str:
    col = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"CASE WHEN abs({col}) < double('inf') THEN round({col}, {DECIMALS}) END AS {col}"
    return col


def encode_documents(
    df: DataFrame, index_col: str, rows_per_document: int = 1000
) -> DataFrame:
    """Serialize rows to JSON documents, batched by ranges of the unique integer ``index_col`` to bound their size.

    Returns ``document_no``, ``row_count`` and ``document``. Floats are rounded to ten decimal places,
    and null, NaN and infinite values are written as null.
    """
    key, size = quoted(index_col), rows_per_document
    fields = [field for field in df.schema if field.name != index_col]
    row_sql = f"struct({key} AS _index, {', '.join(map(_json_value, fields))})"
    maps_sql = ", ".join(
        f"map_from_arrays(rows._index, rows.{quoted(f.name)}) AS {quoted(f.name)}"
        for f in fields
    )
    return (
        df.selectExpr(
            f"{key} div {size} - int({key} % {size} < 0) AS document_no",
            f"{row_sql} AS row",
        )
        .groupBy("document_no")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .selectExpr(
            "document_no",
            "bigint(size(rows)) AS row_count",
            f"to_json(struct({maps_sql})) AS document",
        )
    )


def _parse_envelope(schema: StructType) -> Column:
    """Parse ``content`` inside an envelope whose ``closed`` flag is only reached if there is no trailing data."""
    fields_ddl = ", ".join(
        f"{quoted(name)}: MAP<STRING, STRING>" for name in schema.names
    )
    quoted_content = regexp_replace("content", _UP_TO_NEXT_NUMBER, '$1"$2"')
    envelope = concat(lit('{"documents": ['), quoted_content, lit('], "closed": true}'))
    return from_json(
        envelope,
        f"documents ARRAY<STRUCT<{fields_ddl}>>, closed BOOLEAN, corrupt STRING",
        _STRICT_JSON,
    )


def parse_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``members`` struct with a map from row index to string value for each column of ``schema``.

    ``members`` is null if ``content`` is null, is malformed, has trailing data or has an unexpected structure.
    """
    # Exploding a single-element array prevents downstream filters from parsing the JSON again.
    parsed = documents.select(
        "*", explode(array(_parse_envelope(schema))).alias("_parsed")
    )
    is_valid = (
        "_parsed.closed AND _parsed.corrupt IS NULL AND size(_parsed.documents) = 1"
    )
    return parsed.withColumn(
        "members", expr(f"CASE WHEN {is_valid} THEN _parsed.documents[0] END")
    ).drop("_parsed")


def decode_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize each document into one typed row per ``row_index`` found in any column of ``schema``.

    Values that are missing or cannot be cast exactly to the column type are null. Invalid documents yield no rows.
    """
    row_map = "CAST(map() AS MAP<STRING, ARRAY<STRING>>)"
    for i, name in enumerate(schema.names):
        merge_sql = (
            f"array_append(coalesce(cells, array_repeat(string(NULL), {i})), cell)"
        )
        row_map = f"map_zip_with({row_map}, coalesce(members.{quoted(name)}, map()), (key, cells, cell) -> {merge_sql})"
    passthrough_cols = [quoted(name) for name in documents.columns if name != "content"]
    value_exprs = [
        f"_cells[{i}] AS {quoted(name)}" for i, name in enumerate(schema.names)
    ]
    raw_df = (
        parse_documents(documents, schema)
        .selectExpr(*passthrough_cols, f"explode({row_map}) AS (row_index, _cells)")
        .selectExpr(*passthrough_cols, "row_index", *value_exprs)
    )
    return raw_df.withColumns(
        {
            f.name: try_cast_field(raw_df.schema[f.name], f.dataType, exact=True)
            for f in schema
        }
    )
