"""Bin-pack document pieces into as few training sequences as possible.

Pieces are hash-partitioned into groups, each packed by a single task using only the lengths. Best-fit
decreasing produces the initial packing. A local search then moves and swaps pieces between underfull bins.
Each step increases the sum of squared loads, which fills the fuller bins and drains the emptiest ones.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    zeroifnull,
)

from sluiceway.llm.arrays import Ragged
from sluiceway.llm.tasks import shuffle_and_apply, materialize_with_metric
from sluiceway.llm.tokenization import SEQUENCE_TOKENS

# Each group wastes about half a sequence, and its local search takes about a second.
PIECES_PER_GROUP = 20_000

# A Bin holds the piece lengths of one sequence; a Bundle holds those of up to two pieces that move together.
Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the bin with the least remaining capacity that fits it."""
    bins, by_free_space = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(by_free_space, (length, 0))
        free_space, bin_index = (
            by_free_space.pop(best_fit)
            if best_fit < len(by_free_space)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        insort(by_free_space, (free_space - length, bin_index))
    return bins


def _bundles(pieces: Bin) -> dict[int, Bundle]:
    """Map each total length achievable with one or two pieces to a bundle with that total."""
    candidate_lengths = [
        length
        for length, count in Counter(pieces).items()
        for _ in range(min(count, 2))
    ]
    return {
        sum(bundle): bundle
        for size in (2, 1)
        for bundle in combinations(candidate_lengths, size)
    }


class _SwapPass:
    """A local search pass in which each underfull bin, fullest first, receives pieces from emptier bins.

    Bins are indexed by the bundle totals they can donate, to avoid checking pairs with no feasible swap.
    """

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._capacity = capacity
        self._bins = sorted(
            (pieces for pieces in bins if sum(pieces) < capacity), key=sum
        )
        self._bundles: list[dict[int, Bundle]] = [{} for _ in self._bins]
        self._givers: dict[int, list[int]] = defaultdict(list)
        self._totals: list[int] = []
        for donor in range(len(self._bins)):
            self._offer(donor)

    def _offer(self, donor: int) -> None:
        self._bundles[donor] = _bundles(self._bins[donor])
        for total in self._bundles[donor]:
            if not self._givers[total]:
                insort(self._totals, total)
            heappush(self._givers[total], donor)

    def _largest_offer(
        self, receiver: int, low: int, high: int
    ) -> tuple[int, int] | None:
        """Return the largest bundle total in ``(low, high]`` from a bin before ``receiver``, and the emptiest such bin."""
        while (index := bisect_right(self._totals, high) - 1) >= 0 and (
            total := self._totals[index]
        ) > low:
            donors = self._givers[total]
            while donors and (
                donors[0] >= receiver or total not in self._bundles[donors[0]]
            ):
                heappop(donors)
            if donors:
                return total, donors[0]
            del self._totals[index]
        return None

    def _exchanges(
        self, receiver: int
    ) -> Iterator[tuple[int, int, int, Bundle, Bundle]]:
        """Yield swaps that increase the sum of squared loads, keyed by tokens gained and then net pieces removed."""
        load = sum(self._bins[receiver])
        for outgoing_total, outgoing in [
            (0, ()),
            *_bundles(self._bins[receiver]).items(),
        ]:
            if candidate := self._largest_offer(
                receiver, outgoing_total, outgoing_total + self._capacity - load
            ):
                total, donor = candidate
                if load + total - outgoing_total > sum(self._bins[donor]):
                    incoming = self._bundles[donor][total]
                    yield total - outgoing_total, len(outgoing) - len(
                        incoming
                    ), donor, incoming, outgoing

    def run(self) -> bool:
        """Apply swaps in place and return whether any bin changed."""
        changed = False
        for receiver in reversed(range(len(self._bins))):
            while best_swap := max(self._exchanges(receiver), default=None):
                *_, donor, incoming, outgoing = best_swap
                for source, target, bundle in (
                    (donor, receiver, incoming),
                    (receiver, donor, outgoing),
                ):
                    for length in bundle:
                        self._bins[source].remove(length)
                        self._bins[target].append(length)
                self._offer(donor)
                changed = True
        return changed


def improve_by_swaps(bins: list[Bin], capacity: int, sweeps: int) -> list[Bin]:
    """Run up to ``sweeps`` swap passes, stopping early if no swap helps or the bin count reaches its lower bound."""
    bins = [list(pieces) for pieces in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    for _ in range(sweeps):
        if len(bins) <= min_bins or not _SwapPass(bins, capacity).run():
            break
        bins = [pieces for pieces in bins if pieces]
    return bins


def _pack_group(pieces: pa.Table, capacity: int, sweeps: int) -> pa.RecordBatch:
    pieces = pieces.sort_by([("length", "ascending"), ("serial", "ascending")])
    bins = improve_by_swaps(
        best_fit_decreasing(pieces["length"].to_pylist(), capacity), capacity, sweeps
    )
    lengths = Ragged(
        np.fromiter(chain.from_iterable(bins), np.int64),
        np.fromiter(map(len, bins), np.int64),
    )
    prefix_sums = np.cumsum(lengths.values) - lengths.values
    offsets = prefix_sums - np.repeat(prefix_sums[lengths.starts()], lengths.counts)
    by_length = np.argsort(lengths.values, kind="stable")
    sequence_ids = pieces["address"][0].as_py() << 32 | lengths.rows()[by_length]
    return pa.record_batch(
        {
            "serial": pieces["serial"].to_numpy(),
            "sequence_id": sequence_ids,
            "offset": offsets[by_length],
        }
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    sweeps: int = 20,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``. Pieces in a sequence are contiguous.

    Every row is placed separately, including duplicates. The result is deterministic for the same input and
    partitioning. A null length counts as zero, and a length above ``capacity`` raises an error. Other columns pass
    through unless their names collide with the added columns; they are never sent to Python workers.
    """
    length = zeroifnull(col("length").cast("long")).alias("length")
    indexed = pieces.select(
        struct("*").alias("row"), length, monotonically_increasing_id().alias("serial")
    )
    metrics = array(F.count("*"), count_if(~col("length").between(0, capacity)))
    indexed, (num_pieces, num_invalid) = materialize_with_metric(indexed, metrics)
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")
    num_groups = max(1, -(-num_pieces // pieces_per_group))
    assignments = indexed.select(
        pmod(F.hash("serial"), lit(num_groups)).alias("address"), "serial", "length"
    )
    pack = partial(_pack_group, capacity=capacity, sweeps=sweeps)
    placements = shuffle_and_apply(
        assignments, num_groups, pack, "serial long, sequence_id long, offset long"
    )
    added_columns = ["sequence_id", "offset"]
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in added_columns
    ]
    return indexed.join(placements, "serial").select(
        *passthrough_columns, *added_columns
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
