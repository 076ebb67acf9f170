"""Tests for merging sorted suffix runs and for byte-level deduplication against a brute-force reference."""

import os
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import suffix_dedup, suffix_runs
from sluiceway.llm.corpus import select_keyed_texts
from sluiceway.llm.suffix_dedup import remove_repeated_bytes
from sluiceway.llm.suffix_runs import front_decode, merge_runs, common_prefix_lengths
from tests.llm.brute_force import remove_byte_spans, find_repeated_byte_spans
from tests.llm.corpora import (
    make_documents_df,
    collect_and_check_passthrough,
    make_edge_case_docs,
    generate_words,
)


def round_trip_front_coding(strings):
    sorted_strings = sorted(strings)
    return front_decode(
        [
            (prefix_len, text[prefix_len:], text)
            for text, prefix_len in zip(
                sorted_strings, common_prefix_lengths(sorted_strings)
            )
        ]
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)))
)
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    sorted_strings = sorted(sum(runs, []))
    expected = [
        (len(os.path.commonprefix(pair)), pair[1], pair[1])
        for pair in pairwise([b"", *sorted_strings])
    ]
    assert list(merge_runs([round_trip_front_coding(run) for run in runs])) == expected


def test_merge_scans_long_common_prefix_once_per_run(monkeypatch):
    rng = Random(1)
    original_common_prefix = suffix_runs.common_prefix
    matched_lengths = []
    runs = [
        round_trip_front_coding([b"p" * 1000 + rng.randbytes(4) for _ in range(200)])
        for _ in range(8)
    ]

    def spy_common_prefix(left, right, known=0):
        matched_lengths.append(original_common_prefix(left, right, known) - known)
        return known + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(merge_runs(runs))) == 1600
    assert sum(matched_lengths) < 8 * 1000


def assert_matches_brute_force(spark, docs, min_length):
    rows = collect_and_check_passthrough(
        remove_repeated_bytes(make_documents_df(spark, docs), min_length),
        ["kept_bytes"],
    )
    assert [(row.removed_spans, row.kept_bytes) for row in rows] == [
        (spans, remove_byte_spans(text, spans))
        for (_, text), spans in zip(docs, find_repeated_byte_spans(docs, min_length))
    ]
    return rows


def make_docs_with_shared_passage(num_docs):
    rng = Random(2)
    passage = " ".join(generate_words(rng, 40))
    return [
        (doc_id, f"{rng.randbytes(99).hex()}{passage}{rng.randbytes(99).hex()}")
        for doc_id in range(num_docs)
    ]


def test_handles_edge_case_rows_shared_passage_and_repeats_at_length_threshold(
    spark, as_if_huge
):
    rng = Random(3)
    repeats = [rng.randbytes(200).hex()[:size] for size in (199, 200, 200, 201, 237)]
    docs = [
        (1, "<" + "><".join(repeats) + ">"),
        (1, "[" + "][".join(repeats) + "]"),
        (2, "é" * 101 + "è"),
    ]
    rows = assert_matches_brute_force(
        spark, docs + make_docs_with_shared_passage(150) + make_edge_case_docs(), 200
    )
    assert [stop - start for start, stop in rows[0].removed_spans] == [
        200,
        200,
        201,
        237,
    ]
    assert rows[2].kept_text == "�"


@pytest.mark.parametrize("length", [8, 15])
def test_handles_overlapping_repeats_in_binary_alphabet_across_runs(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "_TEXT_PER_CHUNK", 400)
    monkeypatch.setattr(suffix_dedup, "_MOST_SAMPLED_RANGES", 3)
    rng = Random(length)
    docs = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(length**2))))
        for doc_id in range(4 * length - 24)
    ]
    assert_matches_brute_force(spark, docs, length)


def test_passage_shared_by_all_documents_does_not_skew_range_partitions(spark):
    docs = make_docs_with_shared_passage(600)
    layout = suffix_dedup._plan_layout(
        select_keyed_texts(make_documents_df(spark, docs)), 200, 600 * 560, tasks=40
    )
    partition_sizes = Counter(
        layout.address(core)
        for _, text in docs
        for core, *_ in layout.pieces(text.encode())
    )
    assert layout.crowded and max(
        partition_sizes.values()
    ) < 2 * partition_sizes.total() / 40 < len(docs)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).isEmpty()
