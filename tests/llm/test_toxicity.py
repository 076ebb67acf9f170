"""Tests for toxicity scoring on held-out documents. The toxic words are made up."""

from random import Random

import numpy as np
import pytest

from sluiceway.llm import toxicity
from sluiceway.llm.kneser_ney import lookup_indices
from sluiceway.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    make_documents_df,
    collect_and_check_passthrough,
    make_edge_case_docs,
    generate_words,
)
from tests.support import table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_corpus(seed, num_docs):
    """Generate documents of up to 400 words and insert three toxic words into every fifth one."""
    rng, docs = Random(seed), []
    for doc_id in range(num_docs):
        words = generate_words(rng, rng.randint(30, 400))
        for _ in range(0 if doc_id % 5 else 3):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["Grobnik!", "snarf,", "blarg", "zork***"]),
            )
        docs.append((doc_id, " ".join(words)))
    return docs


@pytest.fixture(scope="module")
def model(spark):
    """Train on noisy labels: one in 23 non-toxic documents is mislabeled, and some labels are null or duplicated."""
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id % 23 == 0)) for doc_id in range(600)
    ]
    labels += [(1, None), (None, 1), (5, 1)]
    return train_toxicity_model(
        make_documents_df(spark, generate_corpus(1, 600) + make_edge_case_docs()),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents_and_scores_edge_case_rows_low(spark, model):
    rows = collect_and_check_passthrough(
        score_toxicity(
            make_documents_df(spark, generate_corpus(2, 500) + make_edge_case_docs()),
            model,
        ),
        ["toxicity"],
    )
    assert (
        sum((row.toxicity >= 0.5) == (row.doc_id % 5 == 0) for row in rows[:500]) >= 495
    )
    assert all(0 <= row.toxicity < 0.5 for row in rows[500:])


@pytest.mark.parametrize("context", [b"w1", b"snarf", b"unseen", b""])
def test_next_word_probabilities_sum_to_one_for_both_classes(model, context):
    next_words = [f"w{i}".encode() for i in range(5001)] + [
        b"grobnik",
        b"snarf",
        b"blarg",
        b"zork",
        b"",
    ]
    hashes, target_positions, row_indices = toxicity._normalized_ngrams(
        [context + b" " + word for word in next_words], 2
    )
    next_positions = target_positions[
        np.searchsorted(row_indices, range(len(next_words))) + bool(context)
    ]
    (unigram_keys, unigram_probs, unigram_backoff), (
        bigram_keys,
        bigram_probs,
        bigram_backoff,
    ) = model.levels
    word_idx, context_idx = (
        lookup_indices(unigram_keys, hashes[0].view(np.int64)[positions])
        for positions in (next_positions, next_positions - 1)
    )
    lower_order_probs = unigram_probs[:, word_idx] + unigram_backoff[:, :1] / (
        len(unigram_keys) + 1
    )
    probs = (
        bigram_probs[
            :, lookup_indices(bigram_keys, hashes[1].view(np.int64)[next_positions])
        ]
        + bigram_backoff[:, context_idx] * lower_order_probs
    )
    assert probs[:, word_idx >= 0].sum(axis=1) + probs[:, 0] == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_sample_byte_limit_bounds_model_size(spark):
    labels_df = table(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    small_model = train_toxicity_model(
        make_documents_df(spark, generate_corpus(1, 200)),
        labels_df,
        order=3,
        most_bytes=4000,
    )
    assert all(0 < len(keys) <= 4000 for keys, _, _ in small_model.levels)


@pytest.mark.parametrize(
    "docs, labels", [([], []), (generate_corpus(1, 10), [(0, 1), (5, 1)])]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, docs, labels):
    docs_df = make_documents_df(spark, docs)
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert [row.toxicity < 0.5 for row in scored_df.collect()] == [True] * len(docs)
