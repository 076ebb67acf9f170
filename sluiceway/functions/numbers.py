"""Parse numeric strings using their exact decimal value.

A number is an optional sign, digits with an optional decimal point, and an optional exponent,
surrounded only by spaces. A plain cast is not enough: it rejects ``2001.0`` as an integer,
accepts ``1d`` as a double, and loses precision when converting via a double.

Each conversion takes the name of a string column and returns null for values it cannot convert.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit
from pyspark.sql.types import DecimalType

from sluiceway.functions.cells import quoted

_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"
_NOT_FINITE = r"[+-]?(?i:nan|inf|infinity)"

# Components of the numeric string ``text`` after shifting the decimal point by the exponent.
_DIGITS = "regexp_replace(text, '[eE].*|[^0-9]', '')"
_EXPONENT = "coalesce(try_cast(regexp_extract(text, '[eE](.*)') AS INT), 0)"
_POINT = f"greatest(length(regexp_extract(text, '^[ +-]*([0-9]*)')) + {_EXPONENT}, 0)"
_WHOLE_PART = (
    f"concat(regexp_extract(text, '^ *(-?)'), '0', rpad({_DIGITS}, {_POINT}, '0'))"
)
_FRACTION = f"substring({_DIGITS}, {_POINT} + 1)"


def _matches(text_expr: str, pattern: str) -> str:
    return rf"{text_expr} RLIKE r'\A *+(?:{pattern}) *+\z'"


def _magnitude(text_expr: str) -> str:
    return f"abs(CAST({text_expr} AS DOUBLE))"


def _parse_integer(name: str, fast_path_pattern: str, fallback_expr: str) -> Column:
    """Cast the integer part of strings matching ``fast_path_pattern``; use ``fallback_expr`` for other numbers.

    The fallback, which refers to the value as ``text``, is long and rarely needed. A lambda keeps it out
    of codegen, where a few such columns would otherwise make a method too large for the JVM to compile.
    """
    column = quoted(name)
    return expr(f"""
        CASE WHEN {_matches(column, fast_path_pattern)} THEN try_cast(substring_index({column}, '.', 1) AS BIGINT)
             WHEN {_matches(column, _NUMBER)} THEN get(transform(array({column}), text -> {fallback_expr}), 0)
        END""")


def parse_double(name: str) -> Column:
    """Return true if the entire string is a valid number."""
    return expr(_matches(quoted(name), _NUMBER))


def truncated(name: str) -> Column:
    """Parse a number as a bigint, truncating toward zero: ``-2.9`` gives -2 and ``1.2e5`` gives 120000."""
    fallback_expr = f"""
        CASE WHEN {_magnitude("text")} < 0.5 THEN 0
             WHEN {_magnitude("text")} < 1e19 THEN try_cast({_WHOLE_PART} AS BIGINT)
        END"""
    return _parse_integer(name, _INTEGER + r"(?:\.[0-9]*+)?", fallback_expr)


def whole_number(name: str) -> Column:
    """Parse a number as a bigint if it has no fractional part: ``3.0`` gives 3 and ``2.5`` gives null."""
    fallback_expr = f"""
        CASE WHEN {_DIGITS} NOT RLIKE '[1-9]' THEN 0
             WHEN {_magnitude("text")} NOT BETWEEN 0.5 AND 1e19 THEN NULL
             WHEN {_FRACTION} NOT RLIKE '[1-9]' THEN try_cast({_WHOLE_PART} AS BIGINT)
        END"""
    return _parse_integer(name, _INTEGER + r"(?:\.0*+)?", fallback_expr)


def parse_decimal(name: str) -> Column:
    """Parse a numeric string to the nearest double."""
    column = quoted(name)
    return expr(
        f"CASE WHEN {_matches(column, _NUMBER)} THEN CAST({column} AS DOUBLE) END"
    )


def nearest_decimal(name: str, decimal_type: DecimalType) -> Column:
    """Parse a numeric string as ``decimal_type``, rounding half away from zero."""
    column = quoted(name)
    sql_type = decimal_type.simpleString()
    # The magnitude checks prevent exponents such as e-999999999 from being expanded digit by digit.
    return expr(f"""
        CASE WHEN NOT {_matches(column, _NUMBER)} THEN NULL
             WHEN {_magnitude(column)} < 1e-40 THEN CAST(0 AS {sql_type})
             WHEN {_magnitude(column)} < 1e39 THEN try_cast({column} AS {sql_type})
        END""")


def is_magnitude_below(value: Column, limit: int) -> Column:
    """Return true if an integer's magnitude is below ``limit``. Unlike ``abs``, this cannot overflow."""
    return call_function("div", value, lit(limit)) == 0


def infer_type_name(name: str) -> Column:
    """Infer the narrowest type that can represent the string: ``int``, ``float`` or ``str``. Nulls are preserved."""
    column = quoted(name)
    return expr(f"""
        CASE WHEN {_matches(column, _INTEGER)} THEN 'int'
             WHEN {_matches(column, f"{_NUMBER}|{_NOT_FINITE}")} THEN 'float'
             WHEN {column} IS NOT NULL THEN 'str'
        END""")
