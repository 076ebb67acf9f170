"""Quality rules based on simple text statistics and per-language n-gram perplexity thresholds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, xxhash64

from sluiceway.llm.arrays import (
    Ragged,
    find_duplicates,
    mix64,
    concat_ranges,
    window_hashes,
    word_hashes,
)
from sluiceway.llm.corpus import KEY_COLUMNS, join_annotations, select_keyed_texts
from sluiceway.llm.ngram_shards import compute_cross_entropies
from sluiceway.llm.tasks import map_chunks, store, materialize_with_metric
from sluiceway.operators.joins import skewed_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_NGRAM_SIZE = 8
SYMBOLS = b"#*$%&|<>"

# Bytes excluded when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Resolution of the histogram used to approximate each language's median entropy.
_BINS_PER_NAT = 100

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text."""
    ngrams = window_hashes(words, REPEAT_NGRAM_SIZE)
    repeated, _ = find_duplicates(ngrams.values + mix64(ngrams.rows()))
    ngram_starts = concat_ranges(words.starts(), ngrams.counts)[repeated]
    covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        covered[ngram_starts + offset] = True
    return Ragged(covered, words.counts).sums().astype(np.int64)


def _compute_text_stats(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = chunk["text"].to_pylist()
    words = word_hashes(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
        "n_bytes": [len(text) for text in texts],
    }
    yield pa.record_batch({key: chunk[key] for key in KEY_COLUMNS} | counts)


def _median_entropies(scored: DataFrame) -> DataFrame:
    """Compute each language's ``median`` entropy from a histogram, sorting a few hundred bins instead of all rows."""
    bins = scored.filter("entropy IS NOT NULL").groupBy(
        "language", expr(f"round(entropy * {_BINS_PER_NAT}) AS step")
    )
    language_window = Window.partitionBy("language")
    reaches_half = 2 * F.sum("count").over(language_window.orderBy("step")) >= F.sum(
        "count"
    ).over(language_window)
    upper_half = (
        bins.count().withColumn("reaches_half", reaches_half).filter("reaches_half")
    )
    return store(
        upper_half.groupBy("language").agg(
            (F.min("step") / _BINS_PER_NAT).alias("median")
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    language_col: str = "lang",
    order: int = 2,
    band: tuple[float, float] = (0.25, 1.25),
) -> DataFrame:
    """Evaluate each document on its text statistics and its perplexity relative to documents in the same language.

    Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words in 8-grams that repeat within the text).
    - ``base_failed``: the text has fewer than 20 words, or more than 30% of them are repeated.
    - ``perplexity`` under a modified Kneser-Ney model of the given ``order``, trained on all texts in the language.
    - ``lowest_perplexity`` and ``highest_perplexity``: the language's median raised to the exponents in ``band``.
      Noise scores above the band and heavily duplicated boilerplate below it; a few copies are not enough for that.
      Word lists usually fall within the band because their separators are easy to predict; see ``n_symbols``.
    - ``kept``: the base rules pass and the perplexity is within the band, inclusive.

    All rows are returned and counted, including duplicates, and texts are never truncated. Null texts and texts
    without words have null perplexity and are not kept. A null language is treated as a separate language, and ids
    do not affect the result. Other columns pass through unless their names collide with the added columns.
    """
    if order < 1:
        raise ValueError("The order of the model must be positive")
    texts = select_keyed_texts(docs, [language_col]).select(
        *KEY_COLUMNS, "text", xxhash64(language_col).alias("language")
    )
    counts = map_chunks(
        texts,
        _compute_text_stats,
        ", ".join(f"{name} long" for name in (*KEY_COLUMNS, *BASE_COUNTS, "n_bytes")),
    )
    counts, total_bytes = materialize_with_metric(counts, F.sum("n_bytes"))
    scored = compute_cross_entropies(texts, total_bytes or 0, order)
    perplexities = skewed_join(
        scored, _median_entropies(scored), ["language"], "left"
    ).select(
        *KEY_COLUMNS,
        exp("entropy").alias("perplexity"),
        exp(col("median") * band[0]).alias("lowest_perplexity"),
        exp(col("median") * band[1]).alias("highest_perplexity"),
    )
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    kept_expr = "NOT base_failed AND perplexity BETWEEN lowest_perplexity AND highest_perplexity"
    flagged = (
        counts.select(*KEY_COLUMNS, *BASE_COUNTS)
        .distinct()
        .withColumn("base_failed", expr(base_failed_expr))
    )
    return join_annotations(
        docs,
        store(
            flagged.join(perplexities, KEY_COLUMNS).withColumn("kept", expr(kept_expr))
        ),
        [language_col],
    )
