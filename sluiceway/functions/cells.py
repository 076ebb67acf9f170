"""Column expressions for detecting missing and blank values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MISSING_TEXTS = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _has_value(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"{column} IS NOT NULL AND {column} NOT IN ({_MISSING_TEXTS})"
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"{column} IS NOT NULL AND NOT isnan({column})"
    return f"{column} IS NOT NULL"


def is_missing(field: StructField) -> Column:
    """Return true if the value is null, NaN, empty or exactly a missing-value marker. Never null."""
    return expr(f"NOT ({_has_value(field)})")


def is_complete(fields: Iterable[StructField]) -> Column:
    """Return true if none of the fields has a missing value. Never null."""
    return expr(" AND ".join(map(_has_value, fields)) or "true")


def null_if_missing(name: str) -> Column:
    """Replace empty strings and missing-value markers in a string column with null."""
    return expr(
        f"CASE WHEN {quoted(name)} NOT IN ({_MISSING_TEXTS}) THEN {quoted(name)} END"
    )


def as_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string as a CSV viewer would."""
    return expr(f"coalesce(CAST({quoted(name)} AS STRING), '')")


def is_blank(name: str) -> Column:
    """Return true if the value is null or an empty string. Missing-value markers and whitespace are not blank."""
    return as_text(name) == ""
