"""Order MinHash: fingerprints whose similarity tracks the edit distance between texts.

Standard MinHash treats a text as a set, so it ignores both reordering and repetition. Here each
occurrence of a k-mer is a distinct element, and each fingerprint slot records the order in which its
few smallest elements appear in the text (Marçais et al., "Locality-sensitive hashing for the edit
distance", 2019). A single hash ranks all elements and assigns them to slots, so the cost does not grow
with the number of slots.

Implemented entirely as per-row array expressions, with no shuffle or Python UDFs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sluiceway.llm.corpus import WORD_PATTERN, let
from sluiceway.operators.sizes import repartition_for_parallelism

# Each element packs a hash (high bits) and its text position (low bits) into one long to avoid sorting structs.
_LOW_32_MASK = (1 << 32) - 1


def _pack_element(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_LOW_32_MASK).bitwiseOR(position)


def _high_bits(element: Column) -> Column:
    return shiftright(element, 32)


def _low_bits(element: Column) -> Column:
    return element.bitwiseAND(_LOW_32_MASK)


def _map_runs(
    elements: Column,
    key: Callable[[Column], Column],
    func: Callable[[Column, Column, Column], Column],
) -> Column:
    """Sort the elements and call ``func`` with the sorted array and the first and last index of each run of equal keys."""

    def map_sorted(ordered: Column) -> Column:
        def mark_run_end(element: Column, i: Column) -> Column:
            return when(~key(element).eqNullSafe(key(get(ordered, i + 1))), i)

        def apply_to_runs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda last, i: func(
                    ordered, zeroifnull(get(run_ends, i - 1) + 1), last
                ),
            )

        return let(array_compact(transform(ordered, mark_run_end)), apply_to_runs)

    return let(sort_array(elements), map_sorted)


def order_minhash(
    text: Column, k: int = 2, picks: int = 2, slots: int = 64, token: str = WORD_PATTERN
) -> Column:
    """Compute the fingerprint of a full text as ``slots`` integers, with null for slots that receive no k-mer.

    A k-mer is ``k`` consecutive matches of the ``token`` regex; use ``(?s).`` for character k-mers.
    A text with fewer tokens yields a single k-mer of all of them. Each slot hashes its ``picks`` smallest k-mers
    in text order: ``picks=1`` ignores order, and larger values make similarity fall faster with edit distance.
    """
    if min(k, picks, slots) < 1:
        raise ValueError("k, picks and slots must be positive")

    def hash_kmers(tokens: Column) -> Column:
        start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (k - 1), lit(1)))
        return transform(
            start_tokens,
            lambda first, i: _pack_element(
                xxhash64(first, *[get(tokens, i + n) for n in range(1, k)]), i
            ),
        )

    def rank_occurrences(ordered: Column, first: Column, last: Column) -> Column:
        def hash_occurrence(i: Column, occurrence: Column) -> Column:
            return _pack_element(
                xxhash64(_high_bits(get(ordered, i)), occurrence),
                _low_bits(get(ordered, i)),
            )

        return transform(
            when(first == last, array(last)).otherwise(sequence(first, last)),
            hash_occurrence,
        )

    def get_slot(element: Column) -> Column:
        return _high_bits((_high_bits(element) + (1 << 31)) * slots)

    def fill_slot(ordered: Column, first: Column, last: Column) -> Column:
        smallest = transform(
            sequence(first, least(last, first + (picks - 1))), lambda i: get(ordered, i)
        )
        with_positions = transform(
            smallest,
            lambda x: struct(_low_bits(x).alias("at"), _high_bits(x).alias("rank")),
        )
        return struct(
            get_slot(get(ordered, last)).cast("int"),
            F.hash(sort_array(with_positions)["rank"]),
        )

    tokens = regexp_extract_all(coalesce(text, lit("")), lit(token), 0)
    ranks = flatten(_map_runs(let(tokens, hash_kmers), _high_bits, rank_occurrences))
    slot_hashes = map_from_entries(_map_runs(ranks, get_slot, fill_slot))
    slot_indexes = sequence(lit(0), lit(slots - 1))
    return let(
        slot_hashes,
        lambda by_slot: transform(
            slot_indexes, lambda slot: try_element_at(by_slot, slot)
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots among those non-null in either fingerprint; 1 if neither text has tokens."""
    num_matching = size(
        F.filter(zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match)
    )
    num_filled = size(array_compact(zip_with(left, right, lambda x, y: coalesce(x, y))))
    return coalesce(try_divide(num_matching, num_filled), lit(1.0))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string, with eight digits per slot and zeros for empty slots."""
    digits = transform(
        fingerprint,
        lambda slot: lpad(F.hex(_low_bits(zeroifnull(slot).cast("long"))), 8, "0"),
    )
    return lower(array_join(digits, ""))


def add_fingerprints(docs: DataFrame, **options: int | str) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, passing ``options`` to ``order_minhash``.

    All rows are returned. A fingerprint depends only on its text, so identical texts get identical fingerprints.
    Null and empty texts leave all slots null, and a text of n tokens takes O(n log n) time. Other columns pass
    through, but an existing ``fingerprint`` column is overwritten.
    """
    return repartition_for_parallelism(docs, by="text").withColumn(
        "fingerprint", order_minhash(col("text"), **options)
    )
