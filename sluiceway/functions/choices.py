"""Column expressions for routing rows to a destination."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when, xxhash64


def map_value(column: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up the column's value in ``mapping`` by exact match, returning null if it is not found."""
    return coalesce(
        *[when(column == key, value) for key, value in mapping.items()], lit(None)
    )


def seeded_choice(key: Column, seed: int, option_a: str, option_b: str) -> Column:
    """Pick one of two equally likely options by hashing the seed and key, so reruns and task retries agree."""
    return when(xxhash64(lit(seed), key) >= 0, option_a).otherwise(option_b)
