"""Route rows to named destinations."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sluiceway.functions.choices import map_value, seeded_choice


def route_by_value(
    df: DataFrame, selector: Column, routes: Mapping[Any, str], name: str = "route"
) -> DataFrame:
    """Add a route column by looking up ``selector`` in ``routes``, and drop unmatched rows.

    A constant selector such as ``lit("New")`` assigns the same route to every row in the run.
    """
    return df.filter(selector.isin(list(routes))).withColumn(
        name, map_value(selector, routes)
    )


def route_by_random_split(
    df: DataFrame,
    key: Column | str,
    seed: int,
    destinations: tuple[str, str],
    name: str = "destination",
) -> DataFrame:
    """Assign one of two ``destinations`` by a seeded 50/50 split. Equal keys, including nulls, get the same one."""
    return df.withColumn(
        name,
        seeded_choice(col(key) if isinstance(key, str) else key, seed, *destinations),
    )
