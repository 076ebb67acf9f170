"""Separate groups small enough to collect into one row from those that must stay distributed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sluiceway.operators.joins import skewed_join
from sluiceway.workspace import materialize_measuring


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    threshold: int,
    small_fn: Callable[[DataFrame], DataFrame],
    large_fn: Callable[[DataFrame], DataFrame],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``small_fn`` to groups of up to ``threshold`` rows and ``large_fn`` to the rest, then union the results.

    Both functions must be equivalent. ``small_fn`` may collect a group into an array and finish in one
    shuffle; ``large_fn`` must handle any size, and is only called if a group exceeds the threshold.
    Pass ``sizes`` with each key's ``count``, or an upper bound, when that is cheaper than counting ``df``.
    """
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    large_keys, num_large = materialize_measuring(
        sizes.filter(f"count > {threshold}").select(*keys), count("*")
    )
    if not num_large:
        return small_fn(df)
    small_df, large_df = (
        skewed_join(df, large_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return small_fn(small_df).unionByName(large_fn(large_df))
