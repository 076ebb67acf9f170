"""Tests for substring deduplication against a brute-force reference."""

from random import Random

import pytest

from sluiceway.llm import substring_dedup
from sluiceway.llm.substring_dedup import remove_repeated_passages, find_repeated_spans
from tests.llm.brute_force import words, words_without_earlier_passages
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    collect_and_check_passthrough,
    make_edge_case_docs,
)

ADDED_COLUMNS = ["n_words", "n_removed"]


def assert_matches_brute_force(spark, docs, k):
    rows = collect_and_check_passthrough(
        remove_repeated_passages(make_documents_df(spark, docs), k), ADDED_COLUMNS
    )
    assert [(words(row.text), row.n_words, row.n_removed) for row in rows] == [
        (expected_words, len(words(text)), len(words(text)) - len(expected_words))
        for (_, text), expected_words in zip(
            docs, words_without_earlier_passages(docs, k)
        )
    ]
    assert all(
        row.text == text for row, (_, text) in zip(rows, docs) if not row.n_removed
    )
    return rows


def test_handles_edge_case_rows_near_duplicates_and_passages_at_length_threshold(
    spark, as_if_huge
):
    rng = Random(1)
    base_words = [f"b{i}" for i in range(80)]
    docs = [
        (100, "\tfirst\n" + " ".join(base_words[:13]) + "  last\n"),
        (101, " ".join(base_words[20:32])),
        (0, " ".join(base_words)),
    ]
    docs += [
        (doc_id, " ".join(replace_random_words(rng, base_words, 2)))
        for doc_id in range(1, 40)
    ] + make_edge_case_docs()
    rows = assert_matches_brute_force(spark, docs, 13)
    assert (rows[0].text, rows[1].n_removed, rows[2].n_removed) == (
        "\tfirst\nlast\n",
        0,
        0,
    )


def test_handles_graph_with_branches_and_cycles_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_TEXT_PER_CHUNK", 300)
    rng = Random(2)
    docs = [
        (rng.randrange(50), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, docs, 6)


def test_spans_reference_earliest_occurrence(spark):
    docs = [(1, "a b c d e"), (2, "x b c d e y z"), (3, "d e y z b c d")]
    spans = sorted(find_repeated_spans(make_documents_df(spark, docs), 3).collect())
    assert spans == [(2, 1, 4, 1, 1), (2, 2, 5, 1, 2), (3, 0, 4, 2, 3), (3, 4, 7, 1, 1)]


def test_accepts_empty_input_and_rejects_k_below_two(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        remove_repeated_passages(make_documents_df(spark, []), 1)
