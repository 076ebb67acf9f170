"""Vectorized NumPy helpers for processing the words of a batch of texts within a task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of 64-bit hashes, and the sorted hashes.

    Packing the indices into the low bits and sorting is several times faster than an argsort. A fallback
    sort is only needed when two hashes differ in those low bits alone.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits
    packed |= np.arange(len(hashes), dtype=hashes.dtype)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order[fixup_order], sorted_hashes[fixup_order]
    return order, sorted_hashes


def rank_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, their first-occurrence indices, and each input's zero-based dense rank."""
    order, sorted_hashes = sort_hashes(hashes)
    is_run_start = run_start_mask(sorted_hashes)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_hashes[is_run_start], order[is_run_start], ranks


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over integers: all occurrences of duplicated values, and the first occurrence of each value."""
    order, sorted_hashes = sort_hashes(mix64(values))
    is_run_start = run_start_mask(sorted_hashes)
    is_duplicate = np.zeros(len(values), bool)
    is_first = np.ones(len(values), bool)
    is_duplicate[order[~(is_run_start & np.roll(is_run_start, -1))]] = True
    is_first[order[~is_run_start]] = False
    return is_duplicate, is_first


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text, stored as flat ``values`` and per-row ``counts``."""

    values: np.ndarray
    counts: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the start offset of each row."""
        return np.cumsum(self.counts) - self.counts

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.counts)

    def lists(self) -> list[np.ndarray]:
        """Split the values into one array per row."""
        return [
            self.values[start : start + count]
            for start, count in zip(self.starts(), self.counts)
        ]

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return np.bincount(self.rows(), self.values, len(self.counts))

    def padded(
        self, before: int, after: np.ndarray | int, fill_value: int = 0
    ) -> "Ragged":
        """Pad each row with ``before`` leading and ``after`` trailing copies of ``fill_value``."""
        counts = self.counts + before + after
        result = Ragged(np.full(counts.sum(), fill_value, self.values.dtype), counts)
        result.values[concat_ranges(result.starts() + before, self.counts)] = (
            self.values
        )
        return result


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each whitespace-delimited word."""
    codes = np.frombuffer(data, np.uint8)
    boundaries = np.flatnonzero(
        np.diff(
            (codes != 32) & ((codes < 9) | (codes > 13)), prepend=False, append=False
        )
    )
    return boundaries[::2], boundaries[1::2]


def word_hashes(texts: Sequence[bytes]) -> Ragged:
    """Compute a 64-bit hash of each word, processing all of its bytes in 8-byte blocks."""
    data = b" ".join([*texts, b" " * 8])
    starts, stops = word_bounds(data)
    lengths = stops - starts

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(
                sliding_uint64_view(data)[offsets]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            + remaining.astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return Ragged(hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0))


def window_hashes(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` consecutive words within each text."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[offset : offset + n_windows]
    counts = np.maximum(words.counts - width + 1, 0)
    return Ragged(mix64(hashes[concat_ranges(words.starts(), counts)]), counts)
