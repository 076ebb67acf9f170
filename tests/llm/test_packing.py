"""Tests for tokenization, bin-packing local search and the text-to-sequence round trip."""

import os
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluiceway.llm import tokenization
from sluiceway.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from sluiceway.llm.tokenization import tokenize
from tests.llm.corpora import make_documents_df, make_edge_case_docs
from tests.support import collect_sorted_rows, table


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sum_squared_bin_sizes(bins):
    return sum(sum(pieces) ** 2 for pieces in bins)


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), max_size=80))
def test_local_search_preserves_pieces_and_never_worsens_packing(lengths):
    initial_bins = best_fit_decreasing(lengths, 40)
    improved_bins = improve_by_swaps(initial_bins, 40, sweeps=20)
    assert sorted(sum(improved_bins, [])) == sorted(lengths)
    assert all(pieces and sum(pieces) <= 40 for pieces in improved_bins)
    assert len(improved_bins) <= len(initial_bins) and sum_squared_bin_sizes(
        improved_bins
    ) >= sum_squared_bin_sizes(initial_bins)


def test_swaps_reduce_bin_count_after_best_fit():
    assert len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert (
        list(map(sorted, improve_by_swaps([[4, 4], [3, 3, 3], [3]], 10, sweeps=5)))
        == [[3, 3, 4]] * 2
    )
    initial_bins = best_fit_decreasing(
        Random(1).choices(range(900, 2000), k=3000), 4096
    )
    assert len(improve_by_swaps(initial_bins, 4096, sweeps=20)) < 0.97 * len(
        initial_bins
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokenization, "_TEXT_PER_CHUNK", 300)
    monkeypatch.setattr(tokenization, "_MOST_CACHED_WORDS", 50)
    docs = [
        (1, "It's ΟΔΟΣ e ́ <|endoftext|>x\x1c\x85y"),
        (2, "a " * 63),
        (3, "a " * 64),
        *make_edge_case_docs(3000),
    ]
    packed_df = pack_pieces(
        tokenize(make_documents_df(spark, docs), tokenizer_file(name), 1, 64),
        64,
        pieces_per_group=60,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    actual, sequence_lengths = [], defaultdict(int)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        piece_tokens = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        actual.append((piece.doc_id, piece.piece, piece.start, piece_tokens))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in docs
    ]
    expected = [
        (doc_id, start // 64, start, tokens[start : start + 64])
        for doc_id, tokens in encoded_docs
        for start in range(0, len(tokens), 64)
    ]
    assert (
        sorted(actual, key=repr) == sorted(expected, key=repr)
        and max(sequence_lengths.values()) == 64
    )


def test_distributes_duplicate_rows_across_groups_and_preserves_extra_columns(spark):
    rows = [(5, "own", "own")] * 400 + [(None, "own", "own")]
    pieces_df = table(spark, rows, "length INT, serial STRING, offset STRING")
    packed_df = pack_pieces(pieces_df, 10, pieces_per_group=101)
    groups_df = packed_df.selectExpr("serial", "sequence_id >> 32").distinct()
    assert collect_sorted_rows(groups_df) == [("own", group) for group in range(4)]
    assert (
        packed_df.count() == 401
        and packed_df.select("sequence_id").distinct().count() <= 202
    )
    with pytest.raises(ValueError, match="400 pieces"):
        pack_pieces(pieces_df, 4)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize(make_documents_df(spark, []), tokenizer_file(), 1)
    ).isEmpty()
