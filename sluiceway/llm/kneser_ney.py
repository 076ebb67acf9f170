"""Shared helpers for the modified Kneser-Ney perplexity and toxicity models.

N-grams are identified by 64-bit hashes. A model stores one sorted hash array per order, with parallel
arrays for the counts or weights.
"""

from collections.abc import Sequence

import numpy as np

from sluiceway.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, sort_hashes

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def add_boundary_tokens(words: Ragged, order: int) -> Ragged:
    """Pad each text with leading boundary tokens, as context for its first word, and one trailing token."""
    return words.padded(order - 1, 1)


def predicted_positions(tokens: Ragged, order: int) -> np.ndarray:
    """Return the positions of the tokens that the model predicts: each text's words and its end token."""
    return np.flatnonzero(tokens.places() >= order - 1)


def ngram_hashes(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each position, for each n from 1 to ``order``."""
    hashes = [tokens]
    while len(hashes) < order:
        hashes.append(mix64(np.roll(hashes[-1], 1) * GOLDEN_GAMMA + tokens))
    return hashes


def estimate_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate Chen and Goodman's discounts for counts of 0, 1, 2 and 3+.

    ``count_of_counts`` holds the number of n-grams that occur exactly 1, 2, 3 and 4 times.
    """
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(_FALLBACK_DISCOUNTS)


def lookup_indices(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted array ``keys``, or -1 if it is missing."""
    indices = np.full(len(hashes), -1)
    if len(keys):
        # Sort the hashes so the search makes one sequential pass over the keys, avoiding random access.
        order, sorted_hashes = sort_hashes(hashes)
        positions = np.minimum(np.searchsorted(keys, sorted_hashes), len(keys) - 1)
        indices[order] = np.where(keys[positions] == sorted_hashes, positions, -1)
    return indices
