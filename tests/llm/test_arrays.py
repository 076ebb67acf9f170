"""The NumPy helpers that tasks build on."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm.arrays import (
    find_duplicates,
    rank_hashes,
    window_hashes,
    word_hashes,
)
from sluiceway.llm.tasks import text_chunks
from tests.llm.brute_force import sliding_windows

TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"abcdefgh", b"\0", b"\xc3\xa9", b"\x1f", b" ", b"\v"])
    ).map(b"".join)
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_windows_have_equal_hashes_exactly_if_they_have_equal_words(texts, width):
    expected = [sliding_windows(tuple(text.split()), width) for text in texts]
    hashes = window_hashes(word_hashes(texts), width)
    assert hashes.counts.tolist() == [len(of_text) for of_text in expected]
    pairs = set(zip(hashes.values.tolist(), sum(expected, [])))
    assert len(pairs) == len(set(hashes.values.tolist())) == len(set(sum(expected, [])))


@settings(deadline=None)
@given(st.lists(st.integers(0, 20) | st.integers(2**64 - 9, 2**64 - 1)))
def test_hashes_are_ranked_exactly_even_if_only_their_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    for got, expected in zip(
        rank_hashes(hashes), np.unique(hashes, return_index=True, return_inverse=True)
    ):
        assert got.tolist() == expected.tolist()
    repeated, first = find_duplicates(hashes)
    assert repeated.tolist() == [Counter(values)[value] > 1 for value in values]
    assert first.tolist() == [
        values.index(value) == place for place, value in enumerate(values)
    ]


def test_chunks_are_bounded_and_do_not_depend_on_the_batches():
    rows = pa.table(
        {"text": [b"x" * size for size in [0] * 40 + [5000, 300, 300, 900, 1]]}
    )
    sizes = [
        [len(chunk) for chunk in text_chunks(rows.to_batches(most), 1000)]
        for most in (1, 7, 100)
    ]
    assert sizes[0] == sizes[1] == sizes[2]
    assert sum(sizes[0]) == len(rows) and max(sizes[0]) <= 16
