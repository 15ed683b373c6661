"""Deterministic random sampling.

Each value is a hash of the seed, the stream name and the row id. Unlike ``rand``, the result does
not depend on partitioning or task retries.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountwire.functions.columns import constants


def build_alias_table(weights: Mapping[int, int]) -> list[tuple[int, int, int]]:
    """Build the equally likely ``(value, threshold, alias)`` buckets of the alias method.

    A bucket yields its value if a sample from ``[0, total weight)`` is below the threshold, and its
    alias otherwise.
    """
    total = sum(weights.values())
    remaining = {
        value: weight * len(weights) for value, weight in sorted(weights.items())
    }
    underfull = [value for value in remaining if remaining[value] < total]
    overfull = [value for value in remaining if remaining[value] >= total]
    buckets = []
    while underfull:
        value, alias = underfull.pop(), overfull[-1]
        buckets.append((value, remaining[value], alias))
        remaining[alias] -= total - remaining[value]
        if remaining[alias] < total:
            underfull.append(overfull.pop())
    return buckets + [(value, total, value) for value in overfull]


@dataclass(frozen=True)
class RowSampler:
    """Deterministic sampler keyed by ``row_id``, with an independent random stream per name."""

    row_id: Column
    seed: str

    def below(self, stream: str, bound: Column | int) -> Column:
        """Sample an integer uniformly from ``[0, bound)``."""
        return F.pmod(F.xxhash64(F.lit(f"{self.seed}/{stream}"), self.row_id), bound)

    def one_in(self, stream: str, n: int) -> Column:
        """Return true with probability ``1 / n``."""
        return self.below(stream, n) == 0

    def choice(self, stream: str, options: Sequence[str]) -> Column:
        """Sample uniformly from ``options``, which must not contain ``|``."""
        return F.split(F.lit("|".join(options)), r"\|")[
            self.below(stream, len(options))
        ]

    def weighted(
        self,
        stream: str,
        weight_tables: Sequence[Mapping[int, int]],
        table_index: Column,
    ) -> Column:
        """Sample a value by weight from the table at ``table_index``, or return 0 if it is empty.

        The alias method needs two random numbers and no search, regardless of the table's size.
        """
        weight_tables = [weights or {0: 1} for weights in weight_tables]
        buckets = [
            bucket for weights in weight_tables for bucket in build_alias_table(weights)
        ]
        values, thresholds, aliases = map(constants, zip(*buckets))
        sizes = list(map(len, weight_tables))
        totals = [sum(weights.values()) for weights in weight_tables]
        offset = constants(list(accumulate(sizes, initial=0)))[table_index]
        bucket_index = offset + self.below(
            f"{stream} column", constants(sizes)[table_index]
        )
        is_below_threshold = (
            self.below(stream, constants(totals)[table_index])
            < thresholds[bucket_index]
        )
        return F.when(is_below_threshold, values[bucket_index]).otherwise(
            aliases[bucket_index]
        )

    def digits(self, stream: str, length: int) -> Column:
        """Generate a zero-padded string of ``length`` random decimal digits (at most 18)."""
        return F.lpad(self.below(stream, 10**length).cast("string"), length, "0")

    def capitals(self, stream: str, length: int) -> Column:
        """Generate a string of ``length`` random letters from A to Z (at most 13)."""
        base_26 = F.lpad(
            F.conv(self.below(stream, 26**length).cast("string"), 10, 26), length, "0"
        )
        return F.translate(
            base_26, string.digits + string.ascii_uppercase[:16], string.ascii_uppercase
        )
