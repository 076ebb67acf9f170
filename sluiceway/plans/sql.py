"""Shared SQL fragments for the DuckDB reference queries, which compute the reports independently of Spark.

Each domain keeps its queries in its own ``sql`` module, and the tests compare the reports against them.
"""

from collections.abc import Sequence

from sluiceway.functions.cells import MISSING_MARKERS
from sluiceway.sources.warehouse import CAR_COLUMNS, CUSTOMER_COLUMNS, PURCHASE_COLUMNS

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def missing(cell: str) -> str:
    """Return a predicate for a missing value of any type. NaN cast to a string matches one of the markers."""
    return f"(coalesce({cell}::VARCHAR, '') IN ('', {', '.join(map(repr, MISSING_MARKERS))}))"


def is_complete(columns: Sequence[str]) -> str:
    """Return a predicate that is true when none of the columns has a missing value."""
    return f"(NOT ({' OR '.join(map(missing, columns))}))"


def is_number(expr: str) -> str:
    """Return a predicate that is true when a string is numeric."""
    return f"regexp_full_match({expr}, ' *{_NUMBER_PATTERN} *')"


def parse_number(expr: str, sql_type: str = "DECIMAL(38, 18)") -> str:
    """Return SQL that casts a string to ``sql_type``, giving null if it is non-numeric or overflows."""
    return (
        f"(CASE WHEN {is_number(expr)} THEN TRY_CAST(trim({expr}) AS {sql_type}) END)"
    )


def parse_bigint(expr: str) -> str:
    """Return SQL that casts a string to bigint, giving null unless it is a whole number within range."""
    return f"(CASE WHEN {parse_number(expr)} = trunc({parse_number(expr)}) THEN TRY_CAST({parse_number(expr)} AS BIGINT) END)"


def infer_type_label(expr: str) -> str:
    """Return SQL that infers the narrowest type for a string: int, float or str."""
    return f"""(CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN 'int'
        WHEN {is_number(expr)} OR regexp_full_match(lower({expr}), ' *[+-]?(nan|inf|infinity) *') THEN 'float'
        WHEN {expr} IS NOT NULL THEN 'str' END)"""


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def unpivot_cells(table: str, columns: Sequence[str]) -> str:
    """Return a query that unpivots a source table to one row per record and column, with values as strings."""
    return " UNION ALL ".join(
        f"SELECT row_id, batch_no, '{name}' AS column_name, {name}::VARCHAR AS cell FROM {table}"
        for name in columns
    )


CLEAN_CUSTOMERS = f"(FROM customer_info WHERE {is_complete(CUSTOMER_COLUMNS.names)})"
CLEAN_PURCHASES = (
    f"(FROM product_purchases WHERE {is_complete(PURCHASE_COLUMNS.names)})"
)
CLEAN_CARS = f"(FROM car_details WHERE {is_complete(CAR_COLUMNS.names)})"
