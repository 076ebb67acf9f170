"""Tests for base quality rules and perplexities against brute force, and for filtering by perplexity range."""

from random import Random

import pytest

from sluiceway.llm import ngram_shards
from sluiceway.llm.quality import apply_quality_rules
from tests.llm.brute_force import base_counts, leave_one_out_perplexities
from tests.llm.corpora import (
    make_documents_df,
    collect_and_check_passthrough,
    make_edge_case_docs,
    generate_words,
)


def run_quality_rules(spark, docs, **options):
    return collect_and_check_passthrough(
        apply_quality_rules(make_documents_df(spark, docs, ", lang STRING"), **options),
        ["n_words", "kept"],
    )


@pytest.mark.parametrize("order, text_per_part", [(2, 2000), (3, 10**6)])
def test_sharded_perplexities_match_single_model_per_language(
    spark, monkeypatch, order, text_per_part
):
    monkeypatch.setattr(ngram_shards, "_TEXT_PER_SHARD", 500)
    monkeypatch.setattr(ngram_shards, "_TEXT_PER_PART", text_per_part)
    rng = Random(order)
    texts_by_lang = {
        lang: [
            " ".join(generate_words(rng, rng.randint(1, 40), 150)) for _ in range(15)
        ]
        for lang in ("en", None)
    }
    texts_by_lang |= {"de": ["la " * 300], "fr": ["un"]}
    rows = run_quality_rules(
        spark,
        [(1, text, lang) for lang in texts_by_lang for text in texts_by_lang[lang]],
        order=order,
    )
    expected = [
        value
        for texts in texts_by_lang.values()
        for value in leave_one_out_perplexities(texts, order)
    ]
    assert [row.perplexity for row in rows] == pytest.approx(expected)


def test_rejects_noise_and_boilerplate_per_language_and_computes_edge_case_counts(
    spark,
):
    rng = Random(1)
    vocab_sizes = {"en": 60, "de": 3000}
    docs = [
        (doc_id, " ".join(generate_words(rng, 200, size)), lang)
        for lang, size in vocab_sizes.items()
        for doc_id in range(300)
    ]
    docs += [(1000, docs[-1][1], "en")] + [
        (doc_id, " ".join(f"menu{i}" for i in range(30)), "en") for doc_id in range(50)
    ]
    repetitive_text = (
        "a #b\n\n \n \na #b\na #b\r\n<|>\n"
        + "1 2 3 4 5 6 7 8 x "
        + "1 2 3 4 5 6 7 8 y 1 2 3 4 5 6 7"
    )
    docs += [
        (doc_id, text, None)
        for doc_id, text in [(0, repetitive_text), *make_edge_case_docs()]
    ]
    rows = run_quality_rules(spark, docs)
    assert [row.kept for row in rows[:651]] == [True] * 600 + [False] * 51
    assert (
        rows[600].perplexity > rows[600].highest_perplexity
        and rows[601].perplexity < rows[601].lowest_perplexity
    )
    for row, (_, text, _) in zip(rows, docs):
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == base_counts(text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert (row.perplexity is None) == (row.n_words == 0) and (
            row.kept is False or not row.base_failed
        )


def test_empty_input_returns_no_rows_and_leaves_no_catalog_tables(spark):
    assert run_quality_rules(spark, []) == []
    assert not spark.catalog.listTables(pattern="ngram_shards*")
