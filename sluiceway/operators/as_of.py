"""As-of (point-in-time) lookups against a log, without joining each probe row to all earlier entries.

Probes and log entries are unioned and scanned in order per key, so the cost stays linear even when
a key has both many probes and many entries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, xxhash64

from sluiceway.operators.ordered import forward_fill, running_total

_PROBE = "_probe"
_ENTRY = "_entry"


def _union_probes_and_entries(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Union probes with log entries, tagging each probe with a row hash.

    The hash sorts a probe after entries at the same position and lets tied probes be split across partitions.
    """
    return probes.withColumn(_PROBE, xxhash64(*probes.columns)).unionByName(
        entries, allowMissingColumns=True
    )


def _filter_probes(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull(_PROBE)).drop(_PROBE, _ENTRY)


def latest_as_of(
    probes: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
) -> DataFrame:
    """Add ``value`` from the key's latest log entry at or before each probe, or null if there is none.

    Both DataFrames must have the ``keys`` and ``order`` columns. Ties on ``order`` resolve to the greatest value.
    """
    entries = log.groupBy(*keys, *order).agg(F.max(value).alias(_ENTRY))
    return _filter_probes(
        forward_fill(
            _union_probes_and_entries(probes, entries),
            keys,
            [*order, _PROBE],
            _ENTRY,
            value,
        )
    )


def count_as_of(
    probes: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column ``name`` with the number of the key's log entries at or before each probe."""
    combined = _union_probes_and_entries(probes, log.select(*keys, *order)).withColumn(
        _ENTRY, isnull(_PROBE).cast("int")
    )
    return _filter_probes(running_total(combined, keys, [*order, _PROBE], _ENTRY, name))
