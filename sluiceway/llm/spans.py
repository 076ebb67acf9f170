"""Uniting the spans of a text that many different tasks have found."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluiceway.llm.arrays import mix64, run_start_mask
from sluiceway.llm.tasks import shuffle_and_apply, pack_by_bucket, unpack_field

# Spans are arrays by field name: the keys of their text, ``start``, and ``stop``, which is exclusive.
Spans = Mapping[str, np.ndarray]


def span_schema(keys: Sequence[str]) -> str:
    """The columns of parcels of spans."""
    return ", ".join(
        [
            "address int",
            *[f"{key} array<long>" for key in keys],
            "start array<int>",
            "stop array<int>",
        ]
    )


def unpack_spans(
    parcels: pa.Table, keys: Sequence[str], chosen: np.ndarray | slice = slice(None)
) -> Spans:
    """The spans in ``parcels``, or the ``chosen`` ones among them."""
    return {
        field: unpack_field(parcels, field)[chosen]
        for field in (*keys, "start", "stop")
    }


def _merge_spans(spans: Spans, keys: Sequence[str]) -> Spans:
    """Sorted by text and start, with those that touch or overlap joined into one."""
    order = np.lexsort([spans[field] for field in ("start", *keys)])
    owners = {key: spans[key][order] for key in keys}
    # Lifting each text above the one before lets a single running maximum serve them all.
    lift = np.cumsum(run_start_mask(*owners.values())) << 32
    starts = spans["start"][order]
    reached = np.maximum.accumulate(spans["stop"][order] + lift)
    opens = starts + lift > np.append(0, reached)[:-1]
    stops = (reached - lift)[np.roll(opens, -1)].astype(np.int32)
    return {key: owner[opens] for key, owner in owners.items()} | {
        "start": starts[opens],
        "stop": stops,
    }


def pack_spans(spans: Spans, keys: Sequence[str], addresses: int) -> pa.RecordBatch:
    """Merge spans as far as one task can, and address them by their text."""
    merged = _merge_spans(spans, keys)
    return pack_by_bucket(mix64(sum(merged[key] for key in keys)) % addresses, **merged)


def merge_spans_by_text(
    parcels: DataFrame, keys: Sequence[str], addresses: int
) -> DataFrame:
    """From the output of ``span_parcels``, one row per text with its maximal ``spans`` in order."""

    def by_text(arrived: pa.Table) -> pa.RecordBatch:
        spans = _merge_spans(unpack_spans(arrived, keys), keys)
        firsts = np.flatnonzero(run_start_mask(*[spans[key] for key in keys]))
        bounds = pa.StructArray.from_arrays(
            [spans["start"], spans["stop"]], ["start", "stop"]
        )
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(firsts, len(bounds)), pa.int32()), bounds
        )
        return pa.record_batch(
            {key: spans[key][firsts] for key in keys} | {"spans": lists}
        )

    columns = ", ".join(f"{key} long" for key in keys)
    return shuffle_and_apply(
        parcels,
        addresses,
        by_text,
        f"{columns}, spans array<struct<start: int, stop: int>>",
    )
