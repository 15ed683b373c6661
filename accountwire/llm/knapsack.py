"""Select how many documents of each length to use so that the total is closest to a token budget.

The search starts from a proportional allocation, which preserves the length distribution and falls
short by less than one document. A bounded knapsack then adds and removes documents. Removals are
limited to a window of tokens, which grows until no closer sum can exist. The size of the dynamic
programming (DP) table therefore depends on the document lengths, not on the budget.

Reachable sums are stored as a bitset in one Python integer, so each knapsack step is a bit shift.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class _Move(NamedTuple):
    """A change of ``documents`` to the count at length index ``place``; negative for a removal."""

    place: int
    documents: int
    tokens: int


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subsets sum to every number up to ``count``."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, 2 * size


def _reachable_sums(sums: int, moves: Sequence[_Move], mask: int, target: int) -> int:
    """Return the bitset of reachable sums within ``mask``, stopping once it includes ``target``."""
    for move in moves:
        if sums >> target & 1:
            break
        sums |= sums << move.tokens & mask if move.tokens > 0 else sums >> -move.tokens
    return sums


def _backtrack_moves(
    sums: int, moves: Sequence[_Move], mask: int, target: int
) -> list[_Move]:
    """Reconstruct the moves that lead from one of ``sums`` to ``target``.

    Divide and conquer keeps only a few DP tables in memory at a time.
    """
    if sums >> target & 1:
        return []
    if len(moves) == 1:
        return list(moves)
    left = moves[: len(moves) // 2]
    right = moves[len(moves) // 2 :]
    suffix = _backtrack_moves(
        _reachable_sums(sums, left, mask, target), right, mask, target
    )
    return (
        _backtrack_moves(sums, left, mask, target - sum(move.tokens for move in suffix))
        + suffix
    )


def _nearest_sum(sums: int, target: int) -> int:
    """Return the sum closest to ``target``, preferring the lower one on ties.

    Requires at least one sum at or below ``target``.
    """
    below = (sums & (2 << target) - 1).bit_length() - 1
    upper_bits = sums >> target
    above = target + (upper_bits & -upper_bits).bit_length() - 1
    return above if upper_bits and above - target < target - below else below


def _error_lower_bound(lengths: list[int], counts: list[int], budget: int) -> int:
    """Return a lower bound on the budget error, using the GCDs of the most frequent lengths."""
    lengths_by_frequency = [
        length for _, length in sorted(zip(counts, lengths), reverse=True)
    ]
    lower_bound = 0
    for modulus in set(accumulate(lengths_by_frequency, math.gcd)):
        residues = 1
        mask = (1 << modulus) - 1
        target = budget % modulus
        for tokens in (
            n * length for length, c in zip(lengths, counts) for n in _binary_split(c)
        ):
            if residues >> target & 1:
                break
            shifted = residues << tokens % modulus
            residues |= shifted & mask | shifted >> modulus
        lower_bound = max(
            lower_bound, abs(_nearest_sum(residues | 1 << modulus, target) - target)
        )
    return lower_bound


def _allocate_proportionally(
    lengths: list[int], counts: list[int], budget: int
) -> list[int]:
    total = math.sumprod(lengths, counts)
    cumulative = 0
    allocated = 0
    selected = []
    for length, count in zip(reversed(lengths), reversed(counts)):
        cumulative += length * count
        selected.append(
            min(count, (cumulative * budget // total - allocated) // length)
        )
        allocated += length * selected[-1]
    return selected[::-1]


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the number of documents to select for each length.

    ``lengths`` must be positive and ascending. No other selection within ``counts`` has a total
    closer to ``budget``. The seed determines which lengths deviate from their proportional share.
    """
    lengths, counts, rng = (
        lengths.tolist(),
        counts.tolist(),
        np.random.default_rng(seed),
    )
    budget = min(budget, math.sumprod(lengths, counts))
    selected = _allocate_proportionally(lengths, counts, budget)
    remaining = [count - n for count, n in zip(counts, selected)]
    allocated = math.sumprod(lengths, selected)
    shortfall = budget - allocated
    min_error = _error_lower_bound(lengths, counts, budget)
    # Alternating additions and removals keeps the running sum within one document of the budget. An
    # optimal solution needs to visit each such sum at most once, which bounds the tokens removed.
    max_window = min(allocated, 2 * lengths[-1] ** 2)

    def generate_moves(max_tokens: int, available: list[int], sign: int) -> list[_Move]:
        candidates = [
            _Move(length_idx, sign * n, sign * n * length)
            for length_idx, length in enumerate(lengths)
            for n in _binary_split(min(available[length_idx], max_tokens // length))
        ]
        return [candidates[index] for index in rng.permutation(len(candidates))]

    window = 0
    while True:
        target = window + shortfall
        mask = (2 << window + 2 * shortfall) - 1
        moves = generate_moves(window, selected, -1) + generate_moves(
            window + 2 * shortfall, remaining, 1
        )
        best_sum = _nearest_sum(
            _reachable_sums(1 << window, moves, mask, target), target
        )
        if abs(best_sum - target) == min_error or window == max_window:
            break
        window = min(max(4 * window, lengths[-1]), max_window)
    for move in _backtrack_moves(1 << window, moves, mask, best_sum):
        selected[move.place] += move.documents
    return np.array(selected)
