"""Bloom filter for pre-filtering a large table by key before a shuffle.

The keys may be too numerous to broadcast, but their Bloom filter needs only two bytes per key. It
is split into blocks of four 64-bit words, and each key sets two bits in every word of one block.
The filter is therefore a small table with one row per block, built by an aggregation and probed
with a broadcast join.

Spark injects runtime Bloom filters only for some join types, and only if one side is a filtered
scan. That excludes the feed's left joins and keys produced by a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwire.operators.joins import skew_join
from accountwire.operators.latest import drop_null_keys
from accountwire.storage import materialize

# A 64 MiB filter, sized for 33 million keys and still useful at four times that.
MAX_BLOCKS = 1 << 21

_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 64
_MAX_BROADCAST_FALSE_POSITIVES = 1_000_000

# SQL bitmask for each word of a block: twelve bits of the key's hash select the two bits to set.
_MASKS = {
    f"_word_{word}": " | ".join(
        f"shiftleft(1L, int(shiftright(_bits, {12 * word + start}) & 63))"
        for start in (0, 6)
    )
    for word in range(4)
}


@dataclass(frozen=True)
class KeySet:
    """Non-null ``keys``, possibly with duplicates, and the block count of their filter, if any."""

    keys: DataFrame
    blocks: int | None

    @classmethod
    def of(
        cls, df: DataFrame, on: Sequence[str], max_blocks: int = MAX_BLOCKS
    ) -> KeySet:
        """Build a key set from ``df``. Keys are counted eagerly and re-read on every use.

        The Bloom filter is skipped if the keys would saturate ``max_blocks`` blocks.
        """
        keys_df = drop_null_keys(df, on).select(*on)
        n_keys = keys_df.agg(F.approx_count_distinct(F.xxhash64(*on))).first()[0]
        n_blocks = min(math.ceil((n_keys + 1) / _KEYS_PER_BLOCK), max_blocks)
        return cls(
            keys_df, n_blocks if n_keys <= n_blocks * _MAX_KEYS_PER_BLOCK else None
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(*self.keys.columns)
        return df.withColumns(
            {"_block": F.pmod(key_hash, self.blocks), "_bits": F.xxhash64(key_hash)}
        )

    def thin(self, df: DataFrame) -> DataFrame:
        """Apply the Bloom filter, keeping all matches and typically about 0.1% of other rows.

        Only the filter's blocks are shuffled, and there are at most ``max_blocks`` of them.
        """
        if not set(self.keys.dtypes) <= set(df.dtypes):
            raise TypeError(
                f"Keys hash by type, so the rows must have {self.keys.dtypes}."
            )
        if self.blocks is None:
            return df
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in _MASKS.items()
        )
        bloom_df = self._hashed(self.keys).groupBy("_block").agg(*word_aggs)
        all_bits_set = " AND ".join(
            f"~{word} & ({mask}) = 0" for word, mask in _MASKS.items()
        )
        probed_df = self._hashed(df).join(F.broadcast(bloom_df), "_block")
        return probed_df.filter(all_bits_set).drop("_block", "_bits", *_MASKS)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, with no false positives."""
        # Use an inner join, because the optimiser would push a semi join below the Bloom filter.
        joined_df = skew_join(self.thin(df), self.keys.distinct(), self.keys.columns)
        return joined_df.select(df.columns)

    def matching_in_place(self, stored_df: DataFrame) -> DataFrame:
        """Like :meth:`matching`, but shuffle only keys. For wide stored rows with non-null keys.

        The filter's few false-positive keys are computed eagerly and their rows are excluded.
        """
        on = self.keys.columns
        false_positives_df = materialize(
            skew_join(self.thin(stored_df.select(*on)), self.keys, on, "anti")
        )
        if false_positives_df.count() <= _MAX_BROADCAST_FALSE_POSITIVES:
            false_positives_df = F.broadcast(false_positives_df)
        return skew_join(self.thin(stored_df), false_positives_df, on, "anti").select(
            stored_df.columns
        )
