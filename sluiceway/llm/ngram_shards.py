"""Distributed modified Kneser-Ney model of a full corpus that never has to fit on one machine.

The corpus is split into *shards* of a few megabytes, each with sorted hash arrays of its own n-grams.
Starting at the highest order, every shard sends its partial counts to reducers partitioned by hash range,
and stores the resulting global counts alongside its arrays. Each n-gram is assigned one *owner* shard,
which includes it in the continuation and context counts of the next lower order. Each shard ends up
with exactly the part of the model needed to score its texts.

Nothing is sampled, pruned or broadcast. A shard emits each n-gram once, so frequent n-grams do not become
hot keys. Shards are stored in a table bucketed by shard and are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sluiceway.llm.arrays import Ragged, mix64, rank_hashes, run_start_mask, word_hashes
from sluiceway.llm.corpus import KEY_COLUMNS
from sluiceway.llm.kneser_ney import (
    estimate_discounts,
    ngram_hashes,
    predicted_positions,
    add_boundary_tokens,
)
from sluiceway.llm.tasks import (
    MEGABYTE,
    shuffle_and_apply,
    low_resource_conf,
    store,
    task_count,
    text_chunks,
    unpack_field,
)
from sluiceway.workspace import scratch_folder, generate_unique_name

_TEXT_PER_SHARD = 12 * MEGABYTE
_POSITIONS_PER_SLICE = 1 << 15

# Large corpora are shuffled in up to four sequential hash ranges to reduce scratch disk usage.
_TEXT_PER_PART = 256 * MEGABYTE
_MOST_PARTS = 4

# The number of distinct words that follow a context once, twice, and more than twice.
_FOLLOWERS = ("once", "twice", "more")

_STORED_ARRAYS = "shard long, name string, part int, data binary"
_NUMBER_PARCELS = "address int, shard long, small binary, large array<long>"


def _serialize_arrays(
    shard: int, part: int, arrays: Mapping[str, np.ndarray]
) -> pa.Table:
    """Serialize integer arrays to rows, compressing by byte plane because the high bytes are mostly zero."""

    def compress_array(values: np.ndarray) -> bytes:
        values = values.astype("<u8")
        width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        planes = [
            (values >> 8 * byte_index).astype(np.uint8).tobytes()
            for byte_index in range(width)
        ]
        return bytes([width]) + zstandard.compress(b"".join(planes), 1)

    rows = [
        {"shard": shard, "name": name, "part": part, "data": compress_array(values)}
        for name, values in arrays.items()
    ]
    columns = {
        "shard": pa.int64(),
        "name": pa.string(),
        "part": pa.int32(),
        "data": pa.binary(),
    }
    return pa.Table.from_pylist(rows, pa.schema(columns))


def _deserialize_arrays(rows: pa.Table) -> dict[str, np.ndarray]:
    parts = defaultdict(list)
    for row in rows.sort_by("part").to_pylist():
        planes = np.frombuffer(zstandard.decompress(row["data"][1:]), np.uint8).reshape(
            row["data"][0], -1
        )
        values = planes[-1].astype(np.int32 if len(planes) < 4 else np.int64)
        for plane in planes[-2::-1]:
            values <<= 8
            values |= plane
        parts[row["name"]].append(values)
    return {name: np.concatenate(values) for name, values in parts.items()}


def _encode_shards(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Encode words by rank in the shard's vocabulary. Hashes are salted with the language to keep models separate."""
    for chunk_index, chunk in enumerate(text_chunks(batches, _TEXT_PER_SHARD)):
        padded_batches = [
            add_boundary_tokens(word_hashes(rows["text"].to_pylist()), order)
            for rows in text_chunks([chunk])
        ]
        lengths = np.concatenate([batch.counts for batch in padded_batches])
        hashes = np.concatenate([batch.values for batch in padded_batches])
        hashes += np.repeat(chunk["language"].to_numpy().view(np.uint64), lengths)
        vocabulary, _, tokens = rank_hashes(hashes)
        by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
        arrays = {name: chunk[name].to_numpy() for name in (*KEY_COLUMNS, "language")}
        arrays |= {
            "length": lengths,
            "vocabulary": vocabulary[by_frequency],
            "token": np.argsort(by_frequency)[tokens],
        }
        yield from _serialize_arrays(
            TaskContext.get().partitionId() << 32 | chunk_index, 0, arrays
        ).to_batches()


@dataclass(frozen=True)
class _CountExchange:
    """A shuffle round that aggregates the counts of order ``n`` for one ``part`` of the hash range."""

    order: int
    n: int
    part: int
    parts: int
    addresses: int

    def names(self) -> list[str]:
        """Return the names of the aggregated counts.

        ``count`` is a raw count at the highest order and a continuation count below it; ``total`` sums it per context.
        """
        if self.n == self.order:
            return ["count"]
        counts_of_counts = [
            f"order_{n}_seen_{frequency}"
            for n in range(1, self.order + 1)
            for frequency in (1, 2, 3, 4)
        ]
        return ["count", "total", *_FOLLOWERS, *([] if self.n else counts_of_counts)]

    def covers(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.parts >> 32 == self.part

    def address(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> 32) * (self.parts * self.addresses) >> 32
        ) - self.part * self.addresses


class _Shard:
    """An in-memory shard that lazily rebuilds its sorted hash arrays from its tokens."""

    def __init__(self, rows: pa.Table, order: int) -> None:
        self.order = order
        self.arrays = _deserialize_arrays(rows)
        self.tokens = Ragged(self.arrays["token"], self.arrays["length"])
        self._vocabulary = self.arrays["vocabulary"].astype(np.uint64)
        self._levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _hashes(self, n: int) -> np.ndarray:
        return ngram_hashes(self._vocabulary[self.tokens.values], n)[-1]

    def _level(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted hashes of order n, one position per hash, and each position's index into the hashes.

        Order 0 has one entry per language: the empty context.
        """
        if n in self._levels:
            return self._levels[n]
        if n > 1:
            return self._levels.setdefault(n, rank_hashes(self._hashes(n)))
        keys, _, ranks = rank_hashes(
            self._vocabulary if n else self.arrays["language"].astype(np.uint64)
        )
        indexes = (
            ranks[self.tokens.values] if n else np.repeat(ranks, self.tokens.counts)
        )
        positions = np.empty(len(keys), np.int32)
        positions[indexes] = np.arange(len(indexes), dtype=np.int32)
        return self._levels.setdefault(n, (keys, positions, indexes))

    def _at(self, n: int, positions: np.ndarray) -> np.ndarray:
        """Return the index of the n-gram ending at each position."""
        return self._level(n)[2][positions]

    def _contexts(self, n: int, positions: np.ndarray) -> np.ndarray:
        """Return the context index (order n - 1) of the n-gram ending at each position."""
        return self._at(n - 1, positions - (n > 1))

    def _sums(self, n: int, count_name: str) -> np.ndarray:
        return self.arrays[f"{n}.{count_name}"]

    def _owned(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one position and the global count for each n-gram this shard owns."""
        owned = np.flatnonzero(
            (self._sums(n, "owned") > 0) & (self._sums(n, "count") > 0)
        )
        return self._level(n)[1][owned], self._sums(n, "count")[owned]

    def raw_counts(
        self, exchange: _CountExchange
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the highest-order hashes in the exchange's range and their local counts at predicted positions."""
        hashes = self._hashes(self.order)
        in_range = np.flatnonzero(exchange.covers(hashes))
        is_predicted = np.ones(len(hashes), bool)
        is_predicted[self.tokens.starts()[:, None] + np.arange(self.order - 1)] = False
        keys, _, indexes = rank_hashes(hashes[in_range])
        return keys, [np.bincount(indexes[is_predicted[in_range]], minlength=len(keys))]

    def tallies(self, exchange: _CountExchange) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the lower-order hashes in the exchange's range and this shard's partial counts for them."""
        n, keys = exchange.n, self._level(exchange.n)[0]
        in_range = np.flatnonzero(exchange.covers(keys))

        def count_by_key(
            indexes: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(indexes, weights, len(keys))[in_range].astype(np.int64)

        positions, counts = self._owned(n + 1)
        contexts = self._contexts(n + 1, positions)
        count_buckets = np.minimum(counts, 3)
        partial_counts = [
            count_by_key(self._at(n, positions)),
            count_by_key(contexts, counts),
        ]
        partial_counts += [
            count_by_key(contexts[count_buckets == bucket]) for bucket in (1, 2, 3)
        ]
        if n == 0:
            for positions, counts in map(self._owned, range(1, self.order + 1)):
                partial_counts += [
                    count_by_key(self._at(0, positions[counts == frequency]))
                    for frequency in (1, 2, 3, 4)
                ]
        return keys[in_range], partial_counts

    def surprisals(self, positions: np.ndarray) -> np.ndarray:
        """Return the leave-one-out negative log probability of the token at each position.

        Without leave-one-out, every token would have been seen in its context, and noise would score as fluent text.
        """
        language = self._at(0, positions)
        held_out = np.ones(len(positions), np.int32)
        weight = 1.0
        probability = 0.0
        for n in range(self.order, 0, -1):
            counts_of_counts = zip(
                *[
                    self._sums(0, f"order_{n}_seen_{frequency}").tolist()
                    for frequency in (1, 2, 3, 4)
                ]
            )
            discounts = np.concatenate(
                [estimate_discounts(counts) for counts in counts_of_counts]
            )
            offset = 4 * language
            contexts = self._contexts(n, positions)
            full_count = self._sums(n, "count").take(self._at(n, positions))
            count = full_count - held_out
            total = self._sums(n - 1, "total").take(contexts) - held_out
            discount = discounts.take(offset + np.minimum(count, 3))
            backoff_mass = discount - discounts.take(offset + np.minimum(full_count, 3))
            for bucket, count_name in enumerate(_FOLLOWERS, 1):
                backoff_mass += discounts.take(offset + bucket) * self._sums(
                    n - 1, count_name
                ).take(contexts)
            probability += weight * (count - discount) / np.maximum(total, 1)
            weight *= np.where(total > 0, backoff_mass / np.maximum(total, 1), 1)
            # The lower-order n-gram loses a continuation only if this n-gram's count drops to zero.
            held_out &= count == 0
        return -np.log(
            probability
            + weight / (self._sums(0, "count").take(language) - held_out + 1)
        )


def _encode_counts(counts: list[np.ndarray], bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as blocks split at ``bounds``. Most fit one byte in ``small``; 255 marks an overflow to ``large``."""
    values = np.stack(counts, axis=1).ravel()
    offsets = (bounds * len(counts)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.minimum(values, 255).astype(np.uint8)),
    ]
    large_indexes = np.flatnonzero(values >= 255)
    return {
        "small": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
        "large": pa.ListArray.from_arrays(
            np.searchsorted(large_indexes, offsets).astype(np.int32),
            values[large_indexes],
        ),
    }


def _numbers(parcels: pa.Table, counts_per_key: int) -> np.ndarray:
    values = np.frombuffer(b"".join(parcels["small"].to_pylist()), np.uint8).astype(
        np.int64
    )
    values[values == 255] = unpack_field(parcels, "large")
    return values.reshape(-1, counts_per_key).T


def _emit_shard_counts(rows: pa.Table, exchange: _CountExchange) -> pa.Table:
    shard = _Shard(rows, exchange.order)
    keys, partial_counts = (
        shard.raw_counts(exchange)
        if exchange.n == exchange.order
        else shard.tallies(exchange)
    )
    reducer_ids = exchange.address(keys).astype(np.int32)
    run_starts = np.flatnonzero(run_start_mask(reducer_ids))
    bounds = np.append(run_starts, len(keys)).astype(np.int32)
    routing_columns = {
        "address": reducer_ids[run_starts],
        "shard": pa.repeat(rows["shard"][0], len(run_starts)),
    }
    key_lists = pa.ListArray.from_arrays(bounds, keys.view(np.int64))
    return pa.table(
        routing_columns | _encode_counts(partial_counts, bounds) | {"key": key_lists}
    )


def _aggregate_counts(parcels: pa.Table, exchange: _CountExchange) -> pa.RecordBatch:
    """Sum the partial counts for one hash range and return each shard's totals in its original key order."""
    parcels = parcels.sort_by("shard")
    _, first_positions, indexes = rank_hashes(mix64(unpack_field(parcels, "key")))
    totals = [
        np.bincount(indexes, counts).astype(np.int64)[indexes]
        for counts in _numbers(parcels, len(exchange.names()))
    ]
    owned = np.bincount(first_positions, minlength=len(indexes))
    bounds = np.append(0, np.cumsum(pc.list_value_length(parcels["key"]).to_numpy()))
    routing_columns = {
        name: parcels[name].combine_chunks() for name in ("address", "shard")
    }
    return pa.record_batch(routing_columns | _encode_counts([*totals, owned], bounds))


def _serialize_totals(answers: pa.Table, exchange: _CountExchange) -> pa.Table:
    names = [f"{exchange.n}.{name}" for name in (*exchange.names(), "owned")]
    totals = _numbers(answers.sort_by("address"), len(names))
    return _serialize_arrays(
        answers["shard"][0].as_py(), exchange.part, dict(zip(names, totals))
    )


def _score(rows: pa.Table, order: int) -> pa.Table:
    shard = _Shard(rows, order)
    predicted = predicted_positions(shard.tokens, order)
    surprisals = np.zeros(len(shard.tokens.values))
    for positions in np.array_split(
        predicted, len(predicted) // _POSITIONS_PER_SLICE + 1
    ):
        surprisals[positions] = shard.surprisals(positions)
    word_counts = shard.tokens.counts - order
    entropy = pa.array(
        np.add.reduceat(surprisals, shard.tokens.starts()) / (word_counts + 1),
        mask=word_counts == 0,
    )
    return pa.table(
        {
            name: shard.arrays[name].astype(np.int64)
            for name in (*KEY_COLUMNS, "language")
        }
        | {"entropy": entropy}
    )


def _apply_per_shard(rows: DataFrame, func: partial, schema: str) -> DataFrame:
    return rows.groupBy("shard").applyInArrow(
        lambda shard_rows: func(shard_rows), schema
    )


def _compute_global_counts(shards: DataFrame, exchange: _CountExchange) -> DataFrame:
    """Run one exchange and return each shard's global counts as rows to append to the shard table."""
    inputs = shards.filter(~col("name").startswith(f"{exchange.n}."))
    counts = _apply_per_shard(
        inputs,
        partial(_emit_shard_counts, exchange=exchange),
        f"{_NUMBER_PARCELS}, key array<long>",
    )
    totals = shuffle_and_apply(
        counts,
        exchange.addresses,
        partial(_aggregate_counts, exchange=exchange),
        _NUMBER_PARCELS,
    )
    return _apply_per_shard(
        totals, partial(_serialize_totals, exchange=exchange), _STORED_ARRAYS
    )


def compute_cross_entropies(
    texts: DataFrame, total_bytes: int, order: int
) -> DataFrame:
    """Train one model per ``language`` (a long) on ``total_bytes`` of keyed texts and score each text with its model.

    Returns each distinct key with its ``language`` and ``entropy`` in nats per token (null for texts without words).
    """
    spark = texts.sparkSession
    table = generate_unique_name("ngram_shards")
    num_parts = min(_MOST_PARTS, total_bytes // _TEXT_PER_PART + 1)
    num_reducers = task_count(spark, total_bytes // num_parts, _TEXT_PER_SHARD)
    exchanges = [
        _CountExchange(order, n, part, num_parts, num_reducers)
        for n in range(order, 0, -1)
        for part in range(num_parts)
    ]
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    encoded = texts.mapInArrow(partial(_encode_shards, order=order), _STORED_ARRAYS)
    writer = encoded.write.bucketBy(
        min(task_count(spark, total_bytes, _TEXT_PER_SHARD), max_buckets), "shard"
    )
    with scratch_folder(spark, "ngram_shards") as folder, low_resource_conf(spark):
        writer.saveAsTable(table, "parquet", path=folder)
        try:
            for exchange in [*exchanges, _CountExchange(order, 0, 0, 1, num_reducers)]:
                _compute_global_counts(spark.table(table), exchange).write.insertInto(
                    table
                )
            schema = "doc_id long, variant long, language long, entropy double"
            scored = _apply_per_shard(
                spark.table(table), partial(_score, order=order), schema
            )
            return store(
                scored.groupBy(*KEY_COLUMNS, "language").agg(
                    F.min("entropy").alias("entropy")
                )
            )
        finally:
            spark.sql(f"DROP TABLE {table}")
