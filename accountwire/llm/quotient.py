"""Lossless counting quotient filters for n-grams of word ids.

An n-gram's ids are packed into one wide integer, which is permuted so that its top bits are
uniformly distributed. These bits form the quotient and cost about two bits per key, as they only
identify the run of slots that holds the key. All other bits are stored as the remainder, so n-grams
never collide and each can be decoded from its slot.

Filters are built in bulk and never grow, so their runs are contiguous with no empty slots. Keys are
arrays with one row per 64-bit limb; the first limb is permuted and is the primary sort key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from accountwire.llm.arrays import mix64, element_positions, run_start_mask, runs

# The odd multipliers of SplitMix64's finaliser, which have inverses modulo every power of two.
_MULTIPLIERS = [0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
_INVERSE_MULTIPLIERS = [
    pow(multiplier, -1, 1 << 64) for multiplier in reversed(_MULTIPLIERS)
]

# Ensures that keys have enough bits for any number of shards, even with a tiny vocabulary.
_MIN_KEY_BITS = 32


def key_bits(ngram_size: int, id_bits: int) -> int:
    """Return the key width in bits for n-grams of ``ngram_size`` ids of ``id_bits`` bits each."""
    return max(ngram_size * id_bits, _MIN_KEY_BITS)


def _limb_bits(width: int) -> list[int]:
    return [min(64, width - start) for start in range(0, width, 64)]


def _low(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _scramble(limb: np.ndarray, bits: int, multipliers: Sequence[int]) -> None:
    """Permute ``bits``-bit integers in place. An xorshift by half the width is its own inverse."""
    shift = (bits + 1) // 2
    for multiplier in multipliers:
        limb ^= limb >> shift
        limb *= np.uint64(multiplier)
        limb &= _low(bits)
    limb ^= limb >> shift


def _hash_remaining_limbs(keys: np.ndarray) -> np.ndarray:
    digest = np.zeros(keys.shape[1], np.uint64)
    for limb in keys[1:]:
        digest = mix64(digest + limb)
    return digest


def to_keys(ids: Sequence[np.ndarray], id_bits: int) -> np.ndarray:
    """Encode n-grams as permuted keys, given one array of ids per n-gram position."""
    limb_bits = _limb_bits(key_bits(len(ids), id_bits))
    keys = np.zeros((len(limb_bits), len(ids[0])), np.uint64)
    for position, values in enumerate(ids):
        limb, shift = divmod(position * id_bits, 64)
        values = values.astype(np.uint64)
        keys[limb] |= values << shift
        if shift + id_bits > 64:
            keys[limb + 1] |= values >> 64 - shift
    keys[0] ^= _hash_remaining_limbs(keys)
    _scramble(keys[0], limb_bits[0], _MULTIPLIERS)
    return keys


def to_ids(keys: np.ndarray, ngram_size: int, id_bits: int) -> np.ndarray:
    """Decode keys into word ids. This is the inverse of :func:`to_keys`."""
    keys = keys.copy()
    _scramble(
        keys[0], _limb_bits(key_bits(ngram_size, id_bits))[0], _INVERSE_MULTIPLIERS
    )
    keys[0] ^= _hash_remaining_limbs(keys)
    ids = np.empty((ngram_size, keys.shape[1]), np.uint64)
    for position in range(ngram_size):
        limb, shift = divmod(position * id_bits, 64)
        ids[position] = keys[limb] >> shift
        if shift + id_bits > 64:
            ids[position] |= keys[limb + 1] << 64 - shift
    return (ids & _low(id_bits)).astype(np.int64)


def _to_varints(values: np.ndarray) -> bytes:
    """Encode values as varints: seven bits per byte, lowest first, plus a continuation bit."""
    sizes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    groups = np.repeat(values, sizes) >> 7 * element_positions(sizes)
    return (groups & 127 | (groups > 127) << 7).astype(np.uint8).tobytes()


def _from_varints(data: bytes) -> np.ndarray:
    groups = np.frombuffer(data, np.uint8).astype(np.int64)
    ends = np.flatnonzero(groups < 128)
    parts = (groups & 127) << 7 * element_positions(np.diff(ends, prepend=-1))
    return np.diff(np.cumsum(parts)[ends], prepend=0)


def _set_bit_indices(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))


def _remainder_bytes(width: int, top_bits: int) -> list[int]:
    """Return the little-endian indices of the key bytes that contain remainder bits."""
    first_limb_bits, *other_limb_bits = _limb_bits(width)
    remainder_bits = enumerate([first_limb_bits - top_bits, *other_limb_bits])
    return [
        8 * limb + byte
        for limb, bits in remainder_bits
        for byte in range(-(-bits // 8))
    ]


class QuotientFilter(NamedTuple):
    """Counts for the ``width``-bit keys whose top ``prefix_bits`` bits equal ``prefix``.

    ``occupied`` has one bit per quotient and ``run_ends`` has one bit per slot: the n-th occupied
    quotient maps to the n-th run. A slot's count is 1 unless its bit in ``repeated`` is set, in
    which case it is the next varint in ``counters``.
    """

    width: int
    prefix_bits: int
    prefix: int
    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def of(cls, key_counts: KeyCounts, prefix_bits: int = 0) -> QuotientFilter:
        """Build a filter from one or more keys that share their top ``prefix_bits`` bits."""
        keys, counts, width = key_counts
        suffix_bits = min(width, 64) - prefix_bits
        quotient_bits = min(len(counts).bit_length(), suffix_bits)
        quotients = keys[0] >> suffix_bits - quotient_bits & _low(quotient_bits)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        remainders = keys.T.astype("<u8", order="C")
        remainders[:, 0] &= _low(suffix_bits - quotient_bits)
        byte_indices = _remainder_bytes(width, prefix_bits + quotient_bits)
        return cls(
            width,
            prefix_bits,
            int(keys[0, 0]) >> suffix_bits,
            quotient_bits,
            np.packbits(occupied).tobytes(),
            np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
            remainders.view(np.uint8).take(byte_indices, axis=1).tobytes(),
            np.packbits(counts > 1).tobytes(),
            _to_varints(counts[counts > 1]),
        )

    def entries(self) -> KeyCounts:
        """Decode all keys and their counts."""
        run_lengths = np.diff(_set_bit_indices(self.run_ends), prepend=-1)
        num_slots = int(run_lengths.sum())
        top_bits = self.prefix_bits + self.quotient_bits
        byte_indices = _remainder_bytes(self.width, top_bits)
        keys = np.zeros((num_slots, len(_limb_bits(self.width))), "<u8")
        remainders = np.frombuffer(self.remainders, np.uint8).reshape(
            num_slots, len(byte_indices)
        )
        keys.view(np.uint8)[:, byte_indices] = remainders
        prefixes = (
            _set_bit_indices(self.occupied).astype(np.uint64)
            | self.prefix << self.quotient_bits
        )
        keys[:, 0] |= np.repeat(prefixes << min(self.width, 64) - top_bits, run_lengths)
        counts = np.ones(num_slots, np.int64)
        counts[_set_bit_indices(self.repeated)] = _from_varints(self.counters)
        return KeyCounts(keys.T, counts, self.width)


class KeyCounts(NamedTuple):
    """Distinct keys of ``width`` bits in ascending order, each with its count."""

    keys: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def of(cls, keys: np.ndarray, width: int) -> KeyCounts:
        """Count the occurrences of each key. The input need not be sorted."""
        return cls._added(
            keys, np.ones(keys.shape[1], np.int64), width, np.argsort(keys[0])
        )

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> KeyCounts:
        """Sum counts across same-width filters. Each is sorted, so a stable sort only merges runs."""
        keys, counts, widths = zip(
            *(quotient_filter.entries() for quotient_filter in filters)
        )
        keys = np.concatenate(keys, axis=1)
        order = np.argsort(keys[0], kind="stable")
        return cls._added(keys, np.concatenate(counts), widths[0], order)

    @classmethod
    def _added(
        cls, keys: np.ndarray, counts: np.ndarray, width: int, order: np.ndarray
    ) -> KeyCounts:
        """Sum counts by key. ``order`` sorts by the first limb, where distinct keys rarely collide."""
        sorted_keys = keys.take(order, axis=1)
        is_run_start = run_start_mask(*sorted_keys)
        collisions = is_run_start & ~run_start_mask(sorted_keys[0])
        if collisions.any():
            tied = np.flatnonzero(np.isin(sorted_keys[0], sorted_keys[0, collisions]))
            order[tied] = order[tied][np.lexsort(sorted_keys[::-1, tied])]
            sorted_keys = keys.take(order, axis=1)
            is_run_start = run_start_mask(*sorted_keys)
        starts = np.flatnonzero(is_run_start)
        return cls(
            sorted_keys.take(starts, axis=1),
            np.add.reduceat(counts[order], starts),
            width,
        )

    def filters(self, prefix_bits: int) -> Iterator[QuotientFilter]:
        """Shard the keys by their top ``prefix_bits`` bits and yield a filter per non-empty shard."""
        prefixes = self.keys[0] >> min(self.width, 64) - prefix_bits
        for start, length in zip(*runs(prefixes)):
            shard_slice = slice(start, start + length)
            shard = KeyCounts(
                self.keys[:, shard_slice], self.counts[shard_slice], self.width
            )
            yield QuotientFilter.of(shard, prefix_bits)
