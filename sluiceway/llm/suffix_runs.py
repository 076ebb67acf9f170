"""Front coding for sorted suffix runs, and a k-way merge that reuses longest common prefix (LCP) lengths."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

# One entry of a run: (LCP length with the previous suffix, suffix, payload).
Entry = tuple[int, bytes, Any]

# The head of each run has an offset-value code: its LCP length with the last winner in the high bits, and
# the rank of its next byte in the low nine bits. A larger code means a smaller suffix.
_RANK_BITS = 9
_EXHAUSTED = -1


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length. The first ``known`` bytes are assumed to match and are skipped."""
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def common_prefix_lengths(sorted_strings: Sequence[bytes]) -> list[int]:
    """Return each string's LCP length with the previous one. Front coding stores only the bytes after that prefix."""
    return [
        common_prefix(previous, current)
        for previous, current in pairwise([b"", *sorted_strings])
    ]


def front_decode(encoded_entries: Iterable[Entry]) -> Iterator[Entry]:
    """Restore the full suffixes of a front-coded run, whose entries hold only the bytes after the common prefix."""
    suffix = b""
    for lcp, tail, payload in encoded_entries:
        suffix = suffix[:lcp] + tail
        yield lcp, suffix, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one with a loser tree.

    Most comparisons are resolved by the offset-value codes alone. Suffixes are only compared when their codes
    tie, starting after the known common prefix, and the result is cached in the loser's code.
    """
    n_runs = len(runs)
    suffixes = [b""] * n_runs
    payloads = [None] * n_runs
    codes = [_EXHAUSTED] * n_runs

    def compute_code(suffix: bytes, lcp: int) -> int:
        return lcp << _RANK_BITS | (255 - suffix[lcp] if lcp < len(suffix) else 256)

    def advance(run: int) -> None:
        if entry := next(runs[run], None):
            lcp, suffixes[run], payloads[run] = entry
            codes[run] = compute_code(suffixes[run], lcp)
        else:
            codes[run] = _EXHAUSTED

    def wins_tie(run: int, other: int) -> bool:
        if codes[run] == _EXHAUSTED:
            return False
        lcp = common_prefix(
            suffixes[run], suffixes[other], (codes[run] >> _RANK_BITS) + 1
        )
        run_code = compute_code(suffixes[run], lcp)
        other_code = compute_code(suffixes[other], lcp)
        codes[other if run_code > other_code else run] = min(run_code, other_code)
        return run_code > other_code

    for run in range(n_runs):
        advance(run)
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        winner = winners[2 * node]
        challenger = winners[2 * node + 1]
        if codes[challenger] > codes[winner] or (
            codes[challenger] == codes[winner] and wins_tie(challenger, winner)
        ):
            winner, challenger = challenger, winner
        winners[node], losers[node] = winner, challenger

    winner = winners[1] if n_runs else None
    while n_runs and codes[winner] != _EXHAUSTED:
        yield codes[winner] >> _RANK_BITS, suffixes[winner], payloads[winner]
        advance(winner)
        node = n_runs + winner
        while node := node >> 1:
            challenger = losers[node]
            if codes[challenger] > codes[winner] or (
                codes[challenger] == codes[winner] and wins_tie(challenger, winner)
            ):
                winner, losers[node] = challenger, winner
