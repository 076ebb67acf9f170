"""Brute-force reference implementations of the operators, written directly from their definitions."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

Docs = Sequence[tuple[int | None, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list:
    return [items[i : i + width] for i in range(len(items) - width + 1)]


def words_without_earlier_passages(docs: Docs, k: int) -> list[list[str]]:
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, tuple(words(text)))
        for doc_id, text in docs
    ]
    min_rank = {}
    for rank, tokens in sorted(ranked_docs):
        for window in sliding_windows(tokens, k):
            min_rank.setdefault(window, rank)
    deduped_docs = []
    for rank, tokens in ranked_docs:
        covered = {
            i + j
            for i, window in enumerate(sliding_windows(tokens, k))
            if min_rank[window] < rank
            for j in range(k)
        }
        deduped_docs.append([word for i, word in enumerate(tokens) if i not in covered])
    return deduped_docs


def find_repeated_byte_spans(
    docs: Docs, min_length: int
) -> list[list[tuple[int, int]]]:
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, min_length)
    )
    spans = []
    for text in texts:
        mask = bytearray(len(text))
        for offset, window in enumerate(sliding_windows(text, min_length)):
            if counts[window] > 1:
                mask[offset : offset + min_length] = b"\1" * min_length
        spans.append([match.span() for match in re.finditer(b"\1+", mask)])
    return spans


def remove_byte_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = tuple(words((text or "").encode().lower().decode()))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def find_connected_components(docs: Docs, threshold: str) -> dict[int, int]:
    parent = {doc_id: doc_id for doc_id, _ in docs if doc_id is not None}

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    min_jaccard = Fraction(threshold)
    shingle_sets = [
        (doc_id, set(map(hash, shingles(text))))
        for doc_id, text in docs
        if doc_id is not None
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (overlap := len(left_set & right_set)) and overlap >= min_jaccard * (
            len(left_set) + len(right_set) - overlap
        ):
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in parent}


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = tuple(words(text))
    lines = (text or "").split("\n")
    counts = Counter(sliding_windows(tokens, 8))
    repeated = {
        i + j
        for i, window in enumerate(sliding_windows(tokens, 8))
        if counts[window] > 1
        for j in range(8)
    }
    num_duplicate_lines = sum(
        bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        num_duplicate_lines,
        len(repeated),
    )


def _adjusted_counts(ngrams: Counter, order: int) -> dict[int, Counter]:
    counts = {order: +ngrams}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    return counts


def _discounts(counts: Counter) -> list[float]:
    count_of_counts = Counter(counts.values())
    if all(count_of_counts[k] for k in (1, 2, 3, 4)):
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts = [
            k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return [0, *discounts]
    return [0, 0.5, 1, 1.5]


def leave_one_out_perplexities(texts: Sequence[str], order: int) -> list[float]:
    """Return each text's perplexity, scoring every token with a modified Kneser-Ney model of all other tokens."""
    ngrams_per_text = [
        sliding_windows(("",) * (order - 1) + (*words(text), ""), order)
        for text in texts
    ]
    corpus_counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    discounts = {
        n: _discounts(counts)
        for n, counts in _adjusted_counts(corpus_counts, order).items()
    }
    log_probs = defaultdict(float)
    for ngram in corpus_counts:
        counts = _adjusted_counts(corpus_counts - Counter([ngram]), order)
        prob = 1 / (len(counts[1]) + 1)
        for n in range(1, order + 1):
            if successor_counts := [
                count
                for other, count in counts[n].items()
                if other[:-1] == ngram[-n:-1]
            ]:
                ngram_count = counts[n][ngram[-n:]]
                backoff_mass = sum(
                    discounts[n][min(count, 3)] for count in successor_counts
                )
                prob = (
                    ngram_count
                    - discounts[n][min(ngram_count, 3)]
                    + backoff_mass * prob
                ) / sum(successor_counts)
        log_probs[ngram] = math.log(prob)
    return [
        math.exp(-sum(map(log_probs.get, ngrams)) / len(ngrams))
        for ngrams in ngrams_per_text
    ]
