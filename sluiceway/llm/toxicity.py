"""Score toxicity by the log-likelihood ratio between Kneser-Ney models of toxic and non-toxic text.

Independently trained models would differ mostly by sampling noise on rare n-grams, which would mask a few
insults in a long text. Both models therefore start from the same pooled counts and weight each n-gram by
its class rate. An n-gram's toxic rate departs from its prior only as far as its document counts support.
Otherwise it backs off to the rate of its (n-1)-gram suffix, or for a unigram to the overall sample rate.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    length,
    lit,
    shiftright,
    sqrt,
    xxhash64,
)

from sluiceway.llm.arrays import run_start_mask, word_hashes
from sluiceway.llm.corpus import text_bytes
from sluiceway.llm.kneser_ney import (
    estimate_discounts,
    lookup_indices,
    ngram_hashes,
    predicted_positions,
    add_boundary_tokens,
)
from sluiceway.llm.tasks import (
    MEGABYTE,
    map_chunks,
    store,
    materialize_with_metric,
    text_chunks,
)
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.workspace import release

# Lowercases A-Z and replaces ASCII punctuation with spaces.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

# Prior odds that a unigram discriminates between the classes. Raised to the power n for an n-gram.
_INFORMATIVE_PRIOR_ODDS = 1e-3

# N-grams below this document frequency are too rare to be informative.
_MIN_DOCUMENTS = 3

# Sigmoid steepness: the score's log odds are -_STEEPNESS with no evidence and 0 at the threshold.
_STEEPNESS = 4.0

# The only key of order 0.
_EMPTY_CONTEXT = np.zeros(1, np.int64)

_NGRAM_COUNTS_SCHEMA = "n int, gram long, context long, ending long, count long, documents long, toxic long"

# One n-gram order of both models: sorted hashes, the discounted probability of each n-gram, and the
# backoff weight of each context. The last two have one row per class (non-toxic first) and a trailing
# column for unseen n-grams or contexts.
NgramLevel = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, their baseline log-likelihood ratio on non-toxic text, and the decision threshold."""

    levels: Sequence[NgramLevel]
    usual_gap: float = 0.0
    threshold: float = 1.0


def _normalized_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Normalize the texts and return n-gram hashes per order, predicted positions, and each position's text index."""
    tokens = add_boundary_tokens(
        word_hashes([text.translate(_NORMALIZATION_TABLE) for text in texts]), order
    )
    positions = predicted_positions(tokens, order)
    return ngram_hashes(tokens.values, order), positions, tokens.rows()[positions]


def _count_ngrams(chunk: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    """Yield the occurrence count, document count and toxic document count of each n-gram in a chunk."""
    hashes, positions, rows = _normalized_ngrams(chunk["text"].to_pylist(), order)
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
    for n, (lower_order_hashes, order_hashes) in enumerate(
        zip([np.zeros_like(hashes[0]), *hashes], hashes), 1
    ):
        ngrams, first_indices, inverse = np.unique(
            order_hashes, return_index=True, return_inverse=True
        )
        ngram_doc_pairs = np.sort(inverse[positions] * len(chunk) + rows)
        ngram_indices, doc_indices = np.divmod(
            ngram_doc_pairs[run_start_mask(ngram_doc_pairs)], len(chunk)
        )
        key_columns = {
            "gram": ngrams,
            "context": lower_order_hashes[first_indices - 1],
            "ending": lower_order_hashes[first_indices],
        }
        indices_to_count = {
            "count": inverse[positions],
            "documents": ngram_indices,
            "toxic": ngram_indices[is_toxic[doc_indices]],
        }
        yield pa.record_batch(
            {"n": np.full(len(ngrams), n, np.int32)}
            | {name: values.view(np.int64) for name, values in key_columns.items()}
            | {
                name: np.bincount(indices, minlength=len(ngrams))
                for name, indices in indices_to_count.items()
            }
        )


def _posterior_toxic_rates(
    doc_counts: np.ndarray,
    toxic_counts: np.ndarray,
    prior_rates: np.ndarray,
    prior_odds: float,
) -> np.ndarray:
    """Return each n-gram's posterior mean toxic rate under a spike-and-slab prior.

    The prior mixes a point mass at ``prior_rates`` with a uniform distribution, which has odds ``prior_odds``.
    """
    rates = prior_rates.copy()
    eligible = np.flatnonzero(doc_counts >= _MIN_DOCUMENTS)
    doc_counts = doc_counts[eligible]
    toxic_counts = toxic_counts[eligible]
    prior_rates = prior_rates[eligible]
    log_factorial = np.append(
        0, np.cumsum(np.log(np.arange(1, doc_counts.max(initial=0) + 2)))
    )
    log_lik_slab = (
        log_factorial[toxic_counts]
        + log_factorial[doc_counts - toxic_counts]
        - log_factorial[doc_counts + 1]
    )
    log_lik_spike = toxic_counts * np.log(prior_rates) + (
        doc_counts - toxic_counts
    ) * np.log1p(-prior_rates)
    p_informative = np.exp(
        -np.logaddexp(0, log_lik_spike - log_lik_slab - np.log(prior_odds))
    )
    rates[eligible] = (
        p_informative * (toxic_counts + 1) / (doc_counts + 2)
        + (1 - p_informative) * prior_rates
    )
    return rates


def _collect_order_counts(
    counts: DataFrame, lower_order_hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Collect one order's counts sorted by hash, with ``context`` and ``ending`` indexing ``lower_order_hashes``.

    Collecting one hash range at a time and downcasting it immediately halves memory usage.
    """
    column_chunks = defaultdict(list)
    for hash_range in range(-2, 2):
        table = (
            counts.filter(shiftright("gram", 62) == hash_range)
            .toArrow()
            .sort_by("gram")
        )
        for name in table.column_names:
            values = table[name].to_numpy()
            encoded = (
                lookup_indices(lower_order_hashes, values)
                if name in ("context", "ending")
                else values
            )
            column_chunks[name].append(
                encoded.astype(np.int64 if name == "gram" else np.int32)
            )
    return {
        name: np.concatenate(column_chunks.pop(name)) for name in list(column_chunks)
    }


def _fit_kneser_ney(counts: Sequence[dict[str, np.ndarray]]) -> list[NgramLevel]:
    """Fit interpolated modified Kneser-Ney models for both classes from per-order counts sorted by hash."""
    keys = [_EMPTY_CONTEXT, *[level["gram"] for level in counts]]
    # Lower orders use continuation counts: the number of distinct words preceding the n-gram.
    adjusted_counts = [counts[-1]["count"]]
    for n in range(len(counts) - 1, 0, -1):
        adjusted_counts.insert(
            0,
            np.bincount(
                counts[n]["ending"][adjusted_counts[0] > 0], minlength=len(keys[n])
            ),
        )

    base_rate = (counts[0]["toxic"].sum() + 1) / (counts[0]["documents"].sum() + 2)
    toxic_rates, levels = np.array([base_rate]), []
    for n, (level, count) in enumerate(zip(counts, adjusted_counts), 1):
        toxic_rates = _posterior_toxic_rates(
            level["documents"],
            level["toxic"],
            toxic_rates[level["ending"]],
            _INFORMATIVE_PRIOR_ODDS**n,
        )
        contexts = level["context"]
        discounts = estimate_discounts(
            [np.count_nonzero(count == frequency) for frequency in (1, 2, 3, 4)]
        )[np.minimum(count, 3)]
        backoff_mass = np.bincount(contexts, discounts, len(keys[n - 1]))
        ngram_probs = np.zeros((2, len(count) + 1), np.float32)
        backoff = np.ones((2, len(backoff_mass) + 1), np.float32)
        for label in (0, 1):
            mass = (
                toxic_rates / base_rate
                if label
                else (1 - toxic_rates) / (1 - base_rate)
            )
            mass *= count - discounts
            total = backoff_mass + np.bincount(contexts, mass, len(backoff_mass))
            ngram_probs[label, :-1] = mass / np.where(total > 0, total, 1)[contexts]
            np.divide(backoff_mass, total, out=backoff[label, :-1], where=total > 0)
        levels.append((keys[n], ngram_probs, backoff))
    return levels


def _mean_log_likelihoods(
    texts: Sequence[bytes], levels: Sequence[NgramLevel]
) -> pa.StructArray:
    hashes, positions, rows = _normalized_ngrams(texts, len(levels))
    probs, contexts = 1 / (len(levels[0][0]) + 1), np.zeros(len(positions), np.int64)
    for order_hashes, (keys, ngram_probs, backoff) in zip(hashes, levels):
        indices = lookup_indices(keys, order_hashes.view(np.int64))
        probs = (
            ngram_probs.take(indices[positions], axis=1)
            + backoff.take(contexts, axis=1) * probs
        )
        contexts = indices[positions - 1]
    token_counts = np.bincount(rows)
    log_lik_nontoxic, log_lik_toxic = (
        np.bincount(rows, np.log(class_probs)) / token_counts for class_probs in probs
    )
    return pa.StructArray.from_arrays(
        [token_counts, log_lik_nontoxic, log_lik_toxic], ["tokens", "ordinary", "toxic"]
    )


def _likelihoods(
    spark: SparkSession, levels: Sequence[NgramLevel], text: Column
) -> Column:
    """Return a struct of the token count (``tokens``) and the ``ordinary`` and ``toxic`` per-token log-likelihoods."""
    broadcast_levels = spark.sparkContext.broadcast(list(levels))

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _mean_log_likelihoods(chunk["text"].to_pylist(), broadcast_levels.value)
                for chunk in chunks
            ]
        )

    return arrow_udf(
        score_batch, "tokens long, ordinary double, toxic double"
    ).asNondeterministic()(text)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, most_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return deduplicated labelled texts, sampled per class in hash order, and the class sizes before sampling."""
    digest = xxhash64(text_bytes()).alias("digest")
    valid_labels = labels.filter("toxic IS NOT NULL").select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    )
    labelled = docs.select("doc_id", digest, length(text_bytes()).alias("bytes")).join(
        valid_labels, "doc_id"
    )
    majority_labels = labelled.groupBy("digest", "bytes").agg(
        (2 * count_if("toxic") > F.count("*")).alias("toxic")
    )
    class_sizes_expr = array(count_if(~col("toxic")), count_if("toxic"))
    majority_labels, class_sizes = materialize_with_metric(
        majority_labels.filter(col("bytes") <= most_bytes), class_sizes_expr
    )

    def sample_class(is_toxic: bool) -> DataFrame:
        candidates = (
            majority_labels.filter((col("toxic") == is_toxic) & lit(all(class_sizes)))
            .orderBy("digest")
            .limit(max_documents)
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("toxic").orderBy("digest")
        )
        return (
            candidates.withColumn("bytes", cumulative_bytes)
            .filter(col("bytes") <= most_bytes)
            .select("digest", "toxic")
        )

    sampled_labels = broadcast(sample_class(False).union(sample_class(True)))
    texts = (
        docs.select(digest, text_bytes().alias("text"))
        .join(sampled_labels, "digest")
        .dropDuplicates(["digest"])
    )
    return store(texts.drop("digest")), np.array(class_sizes)


def _calibrate_threshold(
    model: ToxicityModel, sample: DataFrame, class_sizes: np.ndarray
) -> ToxicityModel:
    """Choose the threshold that minimizes squared error, which is more robust to label noise than log loss."""
    likelihoods = _likelihoods(sample.sparkSession, model.levels, col("text"))
    scored = (
        sample.select(col("toxic").cast("int").alias("label"), likelihoods.alias("of"))
        .toArrow()
        .flatten()
    )
    if not len(scored):
        return model
    labels, token_counts, log_lik_nontoxic, log_lik_toxic = (
        column.to_numpy() for column in scored.columns
    )
    baseline = float(np.median((log_lik_toxic - log_lik_nontoxic)[labels == 0]))
    evidence = (log_lik_toxic - log_lik_nontoxic - baseline) * np.sqrt(token_counts - 1)
    weights = (class_sizes / np.bincount(labels))[labels]

    def squared_error(threshold: float) -> float:
        return (
            weights
            @ (
                labels
                - np.exp(-np.logaddexp(0, _STEEPNESS * (1 - evidence / threshold)))
            )
            ** 2
        )

    return replace(
        model,
        usual_gap=baseline,
        threshold=float(min(np.geomspace(0.01, 100, 200), key=squared_error)),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    max_documents: int = 50_000,
    most_bytes: int = 8 * MEGABYTE,
) -> ToxicityModel:
    """Train on the documents that have a non-null label in ``labels`` (``doc_id``, ``toxic``).

    Samples up to ``max_documents`` untruncated texts per class, totalling at most ``most_bytes`` per class,
    independent of row order and partitioning. The model has at most one entry per token and n-gram order, so
    this keeps it small enough to broadcast. Identical texts are deduplicated and take their majority label,
    with ties treated as non-toxic. If either class has no examples, the model classifies nothing as toxic.
    """
    stored_sample, class_sizes = _sample_training_data(
        docs, labels, max_documents, most_bytes
    )
    sample = repartition_for_parallelism(stored_sample)
    partial_counts = map_chunks(
        sample, partial(_count_ngrams, order=order), _NGRAM_COUNTS_SCHEMA, 4 * MEGABYTE
    )
    agg_exprs = [
        F.sum(name).cast("int").alias(name) for name in ("count", "documents", "toxic")
    ]
    counts = store(
        partial_counts.groupBy("n", "gram", "context", "ending").agg(*agg_exprs)
    )
    counts_by_order = []
    for n in range(1, order + 1):
        lower_order_hashes = (
            counts_by_order[-1]["gram"] if counts_by_order else _EMPTY_CONTEXT
        )
        counts_by_order.append(
            _collect_order_counts(
                counts.filter(f"n = {n}").drop("n"), lower_order_hashes
            )
        )
    pa.default_memory_pool().release_unused()
    model = _calibrate_threshold(
        ToxicityModel(_fit_kneser_ney(counts_by_order)), sample, class_sizes
    )
    release(stored_sample, counts)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``likelihoods`` (per-token log-likelihoods under both models) and a ``toxicity`` score from 0 to 1.

    The score increases with the log-likelihood ratio, measured in standard errors from the non-toxic baseline,
    since a mean over more tokens has lower variance. A score of 0.5 or higher is considered toxic.

    All rows are returned, each scored only on its own text, which is never truncated or shuffled.
    Null and empty texts provide no evidence and score low. Other columns pass through unless their names
    collide with the added columns.
    """
    log_lik = col("likelihoods")
    evidence = (log_lik.toxic - log_lik.ordinary - model.usual_gap) * sqrt(
        log_lik.tokens - 1
    )
    likelihoods = _likelihoods(docs.sparkSession, model.levels, text_bytes())
    scored = repartition_for_parallelism(docs, by="text").withColumn(
        "likelihoods", likelihoods
    )
    return scored.withColumn(
        "toxicity", 1 / (1 + exp(_STEEPNESS * (1 - evidence / model.threshold)))
    )
