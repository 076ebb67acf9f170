"""Equi-joins that use salting to handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from sluiceway.functions.cells import quoted
from sluiceway.operators.sizes import is_auto_broadcastable
from sluiceway.operators.transforms import require_columns

_SALT = "_salt"
_KEY = "_key"

# Sample fraction for hot key detection. Sampling affects only partitioning, never the join result.
_SAMPLED_SHARE = 0.01

# Any key beyond this limit holds under 1% of the rows and is left to Spark's adaptive skew handling.
_MAX_SALTED_KEYS = 100

# Salt buckets are hash-partitioned, so they must be small enough that collisions do not cause skew.
_SPLITS_PER_PARTITION = 8


@dataclass
class HotKeys:
    """Hot values of the join keys ``on`` in ``rows``. Sampled lazily on first use, then cached."""

    rows: DataFrame
    on: Sequence[str]

    @cached_property
    def salts(self) -> dict[int, int]:
        """Map key hashes to salt bucket counts, for keys with more rows than an average shuffle partition.

        The bucket count is proportional to the key's frequency, capped at its row count in the sample.
        """
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample = self.rows.select(xxhash64(*self.on).alias(_KEY)).sample(
            _SAMPLED_SHARE, seed=0
        )
        top_keys = (
            sample.rollup(_KEY)
            .count()
            .orderBy(desc("count"), _KEY)
            .limit(_MAX_SALTED_KEYS + 1)
        )
        counts = dict(top_keys.collect())
        total = counts.pop(None, 0)
        return {
            key: min(count, _SPLITS_PER_PARTITION * num_partitions * count // total)
            for key, count in counts.items()
            if count > 1 and count * num_partitions > total
        }


def skewed_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)`` where ``df`` may have hot keys. Supports inner and left join types.

    A small enough lookup is broadcast, so skew does not matter. Otherwise the rows of each hot key
    are salted into buckets, and only that key's lookup rows are replicated, once per bucket.
    Adaptive query execution alone is not enough: it cannot split a join that reuses the partitioning of
    an aggregated lookup. Detecting hot keys takes an extra scan of the key columns of ``df``,
    or of ``keys_like``, a table with the same hot keys that is cheaper to read. Several joins can share that
    scan by reusing a ``HotKeys`` instance built on a subset of their join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    hot_keys = (
        keys_like
        if isinstance(keys_like, HotKeys)
        else HotKeys(df if keys_like is None else keys_like, on)
    )
    if is_auto_broadcastable(lookup) or not hot_keys.salts:
        return df.join(lookup, list(on), how)

    # Equal keys produce the same hash only if they have the same type on both sides.
    schema = df.schema.toNullable()
    key_hash = xxhash64(
        *[col(key).try_cast(schema[key].dataType) for key in hot_keys.on]
    )
    salt_map = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.salts.items())})"
    )
    num_salts = coalesce(try_element_at(salt_map, key_hash), lit(1))
    # Hashing the partition id also spreads duplicate rows and, unlike a random salt, is stable across task retries.
    salted = df.withColumn(
        _SALT, pmod(F.hash(spark_partition_id(), *map(quoted, df.columns)), num_salts)
    )
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def inner_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    *,
    suffixes: tuple[str, str] = ("_x", "_y"),
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a one-to-many join on differently named keys; ``right`` is the side that may have hot keys.

    Both join keys are kept, left columns come first, and overlapping column names get ``suffixes``.
    Null keys match nothing unless ``nulls_match`` is set.
    """
    require_columns(left, [left_on])
    require_columns(right, [right_on])
    overlapping_cols = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }

    def add_join_key(df: DataFrame, key: str, suffix: str) -> DataFrame:
        key_col = col(quoted(key))
        names = [
            name + suffix if name.lower() in overlapping_cols else name
            for name in df.columns
        ]
        # Wrapping the key in an array makes the join null-safe: arrays containing null compare equal.
        return df.select(array(key_col) if nulls_match else key_col, "*").toDF(
            _KEY, *names
        )

    left_df = add_join_key(left, left_on, suffixes[0])
    right_df = add_join_key(right, right_on, suffixes[1])
    return skewed_join(right_df, left_df, [_KEY]).select(
        *map(quoted, left_df.columns[1:] + right_df.columns[1:])
    )
