"""Test near-duplicate grouping and connected components against brute-force references."""

from random import Random

from sluiceway.llm import chosen_path
from sluiceway.llm.chosen_path import near_duplicate_groups, trees_for_recall
from sluiceway.llm.components import connected_components
from tests.llm.brute_force import find_connected_components, shingles
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    collect_and_check_passthrough,
    make_edge_case_docs,
    generate_words,
)
from tests.support import collect_sorted_rows, table


def assert_matches_brute_force(spark, docs, threshold):
    rows = collect_and_check_passthrough(
        near_duplicate_groups(make_documents_df(spark, docs), float(threshold)),
        ["kept"],
    )
    expected = find_connected_components(docs, threshold)
    assert [(row.n_shingles, row.component_id, row.kept) for row in rows] == [
        (len(shingles(text)), expected.get(doc_id), expected.get(doc_id) == doc_id)
        for doc_id, text in docs
    ]
    return expected


def test_matches_brute_force_on_edge_cases_and_threshold_boundary_pairs(spark):
    docs = [
        (-20, "Two WORDS"),
        (-19, "two\twords"),
        (-18, "two words more"),
        (-17, "É"),
        (-16, "é"),
        *make_edge_case_docs(),
    ]
    for pair_id in range(300):
        words = [f"p{pair_id}w{i}" for i in range(104)]
        docs += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 89 - pair_id % 2])),
        ]
    expected = assert_matches_brute_force(spark, docs, "0.85")
    assert [expected[doc_id] for doc_id in (-19, -18, -16, 1, 3)] == [
        -20,
        -18,
        -16,
        0,
        3,
    ]


def test_matches_brute_force_on_sparse_multi_block_group_and_shared_passage(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(chosen_path, "_BLOCK_LOAD", 8 * chosen_path._LEAST_LOAD)
    rng = Random(1)
    base_words = generate_words(rng, 300)
    passage = generate_words(rng, 100)
    texts = [
        replace_random_words(rng, base_words, rng.choice([2, 3, 4, 5]))
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, text, 3) for text in texts[:20]] + [
        passage + generate_words(rng, 45) for _ in range(200)
    ]
    expected = assert_matches_brute_force(
        spark, list(zip(rng.sample(range(999), 370), map(" ".join, texts))), "0.85"
    )
    assert 210 < len(set(expected.values())) < 350


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_higher_recall_requires_more_trees():
    assert (
        1
        == trees_for_recall(1.0, 0.999)
        < trees_for_recall(0.8, 0.9)
        < trees_for_recall(0.8, 0.999)
    )


def test_connected_components_resolves_long_chains_to_min_id(spark):
    chains = [Random(start).sample(range(start, 300, 2), 150) for start in (0, 1)]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]
    components_df = connected_components(
        table(spark, edges, "doc_id BIGINT, root BIGINT")
    )
    assert collect_sorted_rows(components_df) == [
        (doc_id, doc_id % 2) for doc_id in range(2, 300)
    ]
