"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floored_micros(name: str, unit_micros: int) -> str:
    return f"(unix_micros({name}) - pmod(unix_micros({name}), {unit_micros}))"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int({_floored_micros(name, MICROS_PER_DAY)} div {MICROS_PER_DAY}))"
    )


def utc_hour_start(name: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return expr(f"timestamp_micros({_floored_micros(name, MICROS_PER_HOUR)})")


def utc_hour_of_day(name: str) -> Column:
    """Return the UTC hour of a timestamp column, from 0 to 23."""
    return expr(
        f"int(pmod(unix_micros({name}), {MICROS_PER_DAY}) div {MICROS_PER_HOUR})"
    )


def utc_text(name: str) -> Column:
    """Format a timestamp column as a UTC string, such as ``2024-01-18 06:00:00+00:00``."""
    since_epoch = f"unix_micros({name}) * INTERVAL '0.000001' SECOND"
    return expr(
        f"concat(string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch}), '+00:00')"
    )
