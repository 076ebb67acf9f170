"""Remove every long byte string that occurs more than once, using a distributed merge sort of suffixes.

The suffix array is sparse. Each *window* of ``length`` bytes selects one of its positions as its *anchor*
(a minimizer) based only on its content, so identical windows have their anchors at the same offset.
Adjacent windows usually share an anchor and form one *piece*: the suffix from the anchor to the end of the
last window, plus the bytes those windows cover before the anchor (the *lead*). No repeated window is missed.

1. Each task sorts its pieces by suffix and range-partitions them into front-coded runs using sampled splitters.
2. Each range merges its runs with a loser tree, which also yields the longest common prefix (LCP) lengths.
3. A window is repeated if another piece matches its piece for enough bytes both after and before the anchor.

Pieces are partitioned by their *core*, the prefix of the suffix that lies within every window with that anchor.
When a hot core would skew a range, its pieces are split in half, which lengthens their cores until they differ.
"""

import zlib
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from sluiceway.llm.arrays import GOLDEN_GAMMA, find_duplicates, sliding_uint64_view
from sluiceway.llm.corpus import (
    KEY_COLUMNS,
    join_annotations,
    select_keyed_texts,
    let,
    text_bytes,
    total_bytes,
)
from sluiceway.llm.spans import (
    pack_spans,
    span_schema,
    merge_spans_by_text,
    unpack_spans,
)
from sluiceway.llm.suffix_runs import (
    Entry,
    front_decode,
    merge_runs,
    common_prefix_lengths,
)
from sluiceway.llm.tasks import (
    MEGABYTE,
    shuffle_and_apply,
    pack_by_bucket,
    map_chunks,
    store,
    task_count,
)
from sluiceway.operators.sizes import repartition_for_parallelism

REPEAT_BYTES = 200

_TEXT_PER_CHUNK = 6 * MEGABYTE
_TEXT_PER_RANGE = 10 * MEGABYTE

# Anchors are computed in blocks small enough for a position to fit in the bits below a 16-bit hash rank.
_WINDOWS_PER_BLOCK = 1 << 15

# The sample only affects how suffixes are partitioned. It holds at most 16 million windows.
_WINDOWS_PER_EXCERPT = 1024
_EXCERPTS_PER_RANGE = 8
_MOST_SAMPLED_RANGES = 2048

_RUN_PARCELS = (
    f"{span_schema(KEY_COLUMNS)}, lead array<int>, shared array<int>, letters binary"
)
_RUN_FIELDS = np.dtype(
    [
        *[(key, "i8") for key in KEY_COLUMNS],
        *[(name, "i4") for name in ("start", "stop", "lead", "shared")],
    ]
)

# (core, start of the first window, anchor position, exclusive end of the last window)
Piece = tuple[bytes, int, int, int]


@dataclass(frozen=True)
class _PartitionLayout:
    """Defines how texts are split into pieces and how pieces are assigned to merge tasks.

    If the sample is too small to give every task its own range, each range is hash-partitioned into ``lanes`` buckets.
    """

    length: int
    crowded: frozenset[bytes] = frozenset()
    splitters: Sequence[bytes] = ()
    lanes: int = 1

    @property
    def shortest_core(self) -> int:
        return max(8, self.length // 8)

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions at the start of each window."""
        return self.length - self.shortest_core + 1

    def address(self, core: bytes) -> int:
        return bisect(self.splitters, core) * self.lanes + zlib.crc32(core) % self.lanes

    def pieces(self, text: bytes) -> Iterator[Piece]:
        """Split the text into pieces so that every window belongs to exactly one piece."""
        length, reach = self.length, self.reach
        for base in range(0, len(text) - length + 1, _WINDOWS_PER_BLOCK):
            anchors = self._anchors(text[base : base + _WINDOWS_PER_BLOCK + length - 1])
            starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            for anchor, start, stop in zip(
                anchors[starts].tolist(), starts, [*starts[1:], len(anchors)]
            ):
                yield from self._narrowed(
                    text, base + anchor, base + start, base + stop - 1, reach
                )

    def _anchors(self, block: bytes) -> np.ndarray:
        """Return each window's anchor: the first candidate position whose eight bytes have the minimum hash."""
        hashes = (sliding_uint64_view(block) * GOLDEN_GAMMA >> 48).astype(np.uint32)
        minima = hashes << 16 | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while step := min(width, self.reach - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima[: len(block) - self.length + 1] & 0xFFFF

    def _narrowed(
        self, text: bytes, anchor: int, first: int, last: int, reach: int
    ) -> list[Piece]:
        """Return the pieces for windows ``first`` through ``last``, recursively splitting those with a hot core.

        The windows must start fewer than ``reach`` bytes before the anchor.
        """
        core = text[anchor : anchor + self.length - reach + 1]
        if reach == 1 or core not in self.crowded:
            return [(core, first, anchor, last + self.length)]
        middle = anchor - reach // 2
        left = (
            self._narrowed(text, middle, first, min(last, middle), reach - reach // 2)
            if first <= middle
            else []
        )
        right = (
            self._narrowed(text, anchor, max(first, middle + 1), last, reach // 2)
            if last > middle
            else []
        )
        return left + right


def _plan_layout(
    texts: DataFrame, length: int, corpus_bytes: int, tasks: int
) -> _PartitionLayout:
    """Detect hot cores and choose balanced range splitters from a bounded sample of excerpts."""
    buckets_per_range = -(-tasks // _MOST_SAMPLED_RANGES)
    n_ranges = tasks // buckets_per_range
    sample_size = n_ranges * _EXCERPTS_PER_RANGE
    stride = max(1, -(-corpus_bytes // (sample_size * _WINDOWS_PER_EXCERPT)))
    positions = sequence(
        lit(1), F.length("text") - (length - 1), lit(_WINDOWS_PER_EXCERPT)
    )
    sampled_positions = F.filter(
        positions, lambda pos: xxhash64(*KEY_COLUMNS, pos) % stride == 0
    )
    excerpts = transform(
        sampled_positions,
        lambda pos: substring("text", pos, _WINDOWS_PER_EXCERPT + length - 1),
    )
    sampled_excerpts = store(
        texts.filter(F.length("text") >= length).select(explode(excerpts).alias("text"))
    )
    sample = sampled_excerpts.limit(sample_size).toArrow()["text"].to_pylist()

    layout = _PartitionLayout(length, lanes=buckets_per_range)
    while True:
        distinct_pieces = {
            (core, text[start:stop])
            for text in sample
            for core, start, _, stop in layout.pieces(text)
        }
        core_counts = Counter(core for core, _ in distinct_pieces)
        hot_cores = {
            core
            for core, count in core_counts.items()
            if count > max(2, len(distinct_pieces) / (4 * tasks))
        }
        if hot_cores <= layout.crowded:
            break
        layout = replace(layout, crowded=layout.crowded | hot_cores)
    sorted_cores = sorted(core_counts.elements()) or [b""]
    return replace(
        layout,
        splitters=[
            sorted_cores[len(sorted_cores) * i // n_ranges] for i in range(1, n_ranges)
        ],
    )


def _build_run_batch(
    addresses: list[int], records: list[tuple], payloads: list[bytes] | None
) -> pa.RecordBatch:
    fields = np.array(records, _RUN_FIELDS)
    packed = pack_by_bucket(
        np.array(addresses, np.int64),
        **{name: fields[name] for name in _RUN_FIELDS.names},
    )
    return packed.append_column(
        "letters", pa.array(payloads or [None] * len(packed), pa.binary())
    )


def _build_sorted_runs(
    chunk: pa.RecordBatch, layout: _PartitionLayout, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Build one sorted, front-coded run per range. ``letters`` holds each piece's reversed lead and suffix tail.

    A piece that occurs several times in a chunk is added to its run once. All of its occurrences are known
    duplicates, so they are emitted with null ``letters`` and spread evenly across tasks.
    """
    runs, known_duplicates = defaultdict(dict), set()
    for doc_id, variant, text in zip(
        *[chunk[name].to_pylist() for name in (*KEY_COLUMNS, "text")]
    ):
        for core, start, anchor, stop in layout.pieces(text):
            span = (doc_id, variant, start, stop)
            first_span = runs[layout.address(core)].setdefault(
                (text[anchor:stop], text[start:anchor]), span
            )
            if first_span is not span:
                known_duplicates.update((first_span, span))
    yield _build_run_batch(
        [hash(span) % tasks for span in known_duplicates],
        [(*span, 0, 0) for span in known_duplicates],
        None,
    )

    bucket_ids, records, payloads = [], [], []
    for bucket_id in sorted(runs):
        run = sorted(runs.pop(bucket_id).items(), key=lambda entry: entry[0][0])
        parts = []
        for ((suffix, lead), span), lcp in zip(
            run, common_prefix_lengths([suffix for (suffix, _), _ in run])
        ):
            records.append((*span, len(lead), lcp))
            parts += (lead[::-1], suffix[lcp:])
        bucket_ids += [bucket_id] * len(run)
        payloads.append(zstandard.compress(b"".join(parts), 1))
    yield _build_run_batch(bucket_ids, records, payloads)


def _iter_encoded_entries(
    runs: pa.Table, row: int, start_index: int
) -> Iterator[Entry]:
    """Yield the front-coded entries of one run, each with its record index across all runs and its reversed lead."""
    starts, stops, lead_lengths, lcps = (
        runs[name][row].values.to_numpy()
        for name in ("start", "stop", "lead", "shared")
    )
    payload = zstandard.decompress(runs["letters"][row].as_py())
    offset = 0
    ends = np.cumsum(stops - starts - lcps)
    for index, (lead_length, lcp, end) in enumerate(
        zip(lead_lengths.tolist(), lcps.tolist(), ends.tolist()), start_index
    ):
        yield lcp, payload[offset + lead_length : end], (
            index,
            payload[offset : offset + lead_length],
        )
        offset = end


def _filter_shared_core_entries(
    merged: Iterator[Entry], core_length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (LCP length, index, lead) for each entry whose LCP with an adjacent entry is at least ``core_length``."""
    pending = None
    for lcp, _, (index, lead) in merged:
        if lcp < core_length:
            pending = (lcp, index, lead)
            continue
        if pending:
            yield pending
            pending = None
        yield lcp, index, lead


def _repeated_offsets(
    lcps: np.ndarray, leads: Sequence[bytes], layout: _PartitionLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many bytes before its anchor each piece's first and last repeated windows start, or -1 if none.

    Pieces must be sorted by suffix. Pieces that match for a given number of bytes after the anchor are adjacent
    in that order, and those that match before it are adjacent when sorted by lead. Identical windows match on both sides.
    """
    lead_order = sorted(range(len(leads)), key=leads.__getitem__)
    lead_lcps = np.array(
        common_prefix_lengths([leads[i] for i in lead_order]), np.int32
    )
    lead_ranks = np.argsort(np.array(lead_order, np.int64))
    lead_lengths = np.array([len(lead) for lead in leads])
    max_lcps = np.maximum(lcps, np.roll(lcps, -1))
    first, last = np.full((2, len(leads)), -1, np.int32)
    for offset in range(layout.reach):
        suffix_groups = np.cumsum(lcps < layout.length - offset)
        lead_groups = np.cumsum(lead_lcps < offset)
        candidates = np.flatnonzero(
            (lead_lengths >= offset) & (max_lcps >= layout.length - offset)
        )
        repeated = candidates[
            find_duplicates(
                suffix_groups[candidates] << 32 | lead_groups[lead_ranks[candidates]]
            )[0]
        ]
        first[repeated] = last[repeated[last[repeated] < 0]] = offset
    return first, last


def _merge_range(
    parcels: pa.Table, layout: _PartitionLayout, tasks: int
) -> pa.RecordBatch:
    """Merge the runs of one range and return the spans covered by its repeated windows."""
    has_payload = parcels["letters"].is_valid().to_numpy()
    sizes = pc.list_value_length(parcels["start"]).to_numpy()
    run_starts = list(accumulate(sizes.tolist(), initial=0))
    runs = [
        front_decode(_iter_encoded_entries(parcels, row, run_starts[row]))
        for row in np.flatnonzero(has_payload).tolist()
    ]
    lcps, indices, leads = list(
        zip(*_filter_shared_core_entries(merge_runs(runs), layout.shortest_core))
    ) or [(), (), ()]
    first, last = _repeated_offsets(np.array(lcps, np.int32), leads, layout)

    has_repeat = first >= 0
    spans = unpack_spans(parcels, KEY_COLUMNS, np.array(indices, np.int64)[has_repeat])
    anchors = (
        spans["start"] + np.array([len(lead) for lead in leads], np.int32)[has_repeat]
    )
    spans |= {
        "start": anchors - first[has_repeat],
        "stop": anchors - last[has_repeat] + layout.length,
    }
    known_duplicates = unpack_spans(
        parcels, KEY_COLUMNS, np.repeat(~has_payload, sizes)
    )
    return pack_spans(
        {field: np.append(spans[field], known_duplicates[field]) for field in spans},
        KEY_COLUMNS,
        tasks,
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``data`` that fall outside ``spans``."""
    starts = array_prepend(spans.stop, 0)
    stops = array_append(spans.start, F.length(data))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def remove_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Find every byte of UTF-8 text in a ``length``-byte window that also occurs elsewhere in the corpus.

    All occurrences count, including overlapping ones and those in the same text. Matches never cross documents.
    Adds ``removed_spans``, the maximal 0-based ``[start, stop)`` ranges of such bytes; ``kept_bytes``, the
    remaining bytes; and ``kept_text``, those bytes decoded with U+FFFD for any character that was split.

    Every row is returned. Null texts are treated as empty, and long texts are never truncated. Ids are ignored:
    each row is a document, so duplicate rows count as repeats of each other. Other columns pass through unless
    their names collide with the added columns.
    """
    if not 8 <= length <= _WINDOWS_PER_BLOCK:
        raise ValueError(
            f"The length of a repeat must lie between 8 and {_WINDOWS_PER_BLOCK} bytes"
        )
    texts = select_keyed_texts(docs)
    corpus_bytes = total_bytes(docs)
    tasks = task_count(docs.sparkSession, corpus_bytes, _TEXT_PER_RANGE)
    layout = _plan_layout(texts, length, corpus_bytes, tasks)
    # Sort for determinism: a retried task must build the same chunks and emit the same runs.
    sorted_texts = texts.sortWithinPartitions(*KEY_COLUMNS)
    runs = map_chunks(
        sorted_texts,
        partial(_build_sorted_runs, layout=layout, tasks=tasks),
        _RUN_PARCELS,
        _TEXT_PER_CHUNK,
    )
    packed_spans = shuffle_and_apply(
        runs,
        tasks,
        partial(_merge_range, layout=layout, tasks=tasks),
        span_schema(KEY_COLUMNS),
    )
    spans = store(
        merge_spans_by_text(packed_spans, KEY_COLUMNS, tasks).withColumnRenamed(
            "spans", "removed_spans"
        )
    )
    return (
        join_annotations(repartition_for_parallelism(docs, by="text"), spans)
        .withColumn("removed_spans", coalesce("removed_spans", array()))
        .withColumn(
            "kept_bytes",
            let(
                text_bytes(),
                lambda data: _bytes_outside_spans(data, col("removed_spans")),
            ),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )
