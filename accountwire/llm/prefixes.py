"""Prefix filtering with token combinations: any two similar sets share at least one signature.

All sets use the same token order, rarest first. Tokens are classified by frequency. A rare token
is a signature on its own. Frequent tokens form signatures only as pairs or triples from the same
group within their class, which far fewer sets have in common.

If two sets share no signature, they share at most ``k - 1`` tokens per group, so each additional
token in the group implies one mismatch. A prefix is extended until it implies more mismatches than
the threshold allows (the k-wise prefix filter of Wang et al., 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from accountwire.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    runs,
)
from accountwire.llm.shingles import frequency_level

# Minimum document frequencies for combining tokens into pairs and triples, respectively.
CLASS_LIMITS = (32, 1024)

_GROUP_TOKENS = 3


@dataclass(frozen=True)
class OrderedSets:
    """Sets of ``size`` tokens. Only the ``shared`` non-unique tokens are stored, rarest first."""

    size: np.ndarray
    shared: np.ndarray
    token: np.ndarray
    level: np.ndarray

    def only(self, mask: np.ndarray) -> OrderedSets:
        token_mask = np.repeat(mask, self.shared)
        return OrderedSets(
            self.size[mask],
            self.shared[mask],
            self.token[token_mask],
            self.level[token_mask],
        )


def min_overlap(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the overlap required for a match, which is also a matching set's minimum size."""
    return -(-size * threshold.numerator // threshold.denominator)


def _size_band(size: np.ndarray) -> np.ndarray:
    return np.frexp(size)[1].astype(np.int64) - 1


def _band_signatures(
    sets: OrderedSets, band: np.ndarray, threshold: Fraction, limits: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate signatures for pairs whose smaller set's size is in ``[2**band, 2**(band + 1))``."""
    min_size = 1 << band
    set_idx = parent_indices(sets.shared)
    # Up to k - 1 tokens per group imply no mismatch. Larger sets get more groups to limit the
    # number of combinations, but never so many that a whole set could imply too few mismatches.
    slack_per_group = sum(range(len(limits) + 1))
    groups_per_token = float(
        min((1 - threshold) / _GROUP_TOKENS, threshold / (2 * slack_per_group + 1))
    )
    n_groups = np.maximum(min_size * groups_per_token, 1).astype(np.int64)
    can_combine = slack_per_group * n_groups < min_overlap(min_size, threshold)
    n_extra_tokens = np.searchsorted(
        frequency_level(np.array(limits)), sets.level, "right"
    )
    n_extra_tokens *= can_combine[set_idx]
    group = (sets.token % n_groups[set_idx].astype(np.uint64)).view(np.int64) * (
        n_extra_tokens > 0
    )

    group_order = np.lexsort((group * (len(limits) + 1) + n_extra_tokens, set_idx))
    rank_in_group = np.empty(len(set_idx), np.int64)
    rank_in_group[group_order] = element_positions(
        runs(set_idx[group_order], n_extra_tokens[group_order], group[group_order])[1]
    )
    implies_mismatch = rank_in_group >= n_extra_tokens
    mismatch_cumsum = lengths_to_offsets(implies_mismatch)
    max_overlap = (
        sets.shared[set_idx]
        - mismatch_cumsum[:-1]
        + mismatch_cumsum[lengths_to_offsets(sets.shared)[:-1]][set_idx]
    )
    # The upper bound on overlap limits a matching set to `max_match_size` tokens.
    size = sets.size[set_idx]
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = max_overlap * (numerator + denominator) // numerator - size
    max_match_size = np.where(
        size >= 2 * min_size[set_idx],
        np.minimum(max_match_size, 2 * min_size[set_idx] - 1),
        max_match_size,
    )
    in_prefix = (
        implies_mismatch
        & (max_overlap >= min_overlap(size, threshold))
        & (max_match_size >= min_size[set_idx])
    )

    # Combine each prefix token with the preceding tokens in its group.
    positions = np.flatnonzero(in_prefix[group_order])
    last_idx = group_order[positions]
    signature = mix64(sets.token[last_idx] + band[set_idx[last_idx]].astype(np.uint64))
    for n_added in range(len(limits)):
        needs_token = n_extra_tokens[last_idx] > n_added
        n_choices = np.where(needs_token, rank_in_group[group_order[positions]], 1)
        positions = np.repeat(positions - needs_token, n_choices) - element_positions(
            n_choices
        )
        last_idx = np.repeat(last_idx, n_choices)
        signature = np.repeat(signature, n_choices)
        signature = mix64(signature + sets.token[group_order[positions]])
    return set_idx[last_idx], signature, max_match_size[last_idx]


def prefix_signatures(
    sets: OrderedSets, threshold: Fraction, limits: tuple[int, ...] = CLASS_LIMITS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of set indices, signatures and maximum match sizes, sorted by set index.

    Two sets that meet the threshold share a signature for which each set's maximum match size is at
    least the other's size. Groups depend on a pair's size band, so a set near a band boundary emits
    signatures for both bands.
    """

    def iter_band_signatures() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        band = _size_band(sets.size)
        min_band = _size_band(min_overlap(sets.size, threshold))
        for offset in range(int((band - min_band).max(initial=0)) + 1):
            mask = band - offset >= min_band
            set_idx, *rest = _band_signatures(
                sets.only(mask), band[mask] - offset, threshold, limits
            )
            yield np.flatnonzero(mask)[set_idx], *rest

    set_idx, signature, max_match_size = map(
        np.concatenate, zip(*iter_band_signatures())
    )
    order = np.argsort(set_idx, kind="stable")
    return set_idx[order], signature[order], max_match_size[order]
