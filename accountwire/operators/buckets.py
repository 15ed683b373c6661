"""Shuffle-free joins and comparisons for tables bucketed by their join key.

Each bucket is read by one task, and adaptive query execution cannot split unshuffled partitions.
The few hot keys that would skew a bucket are detected first, and only their rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.operators.joins import clear_partitioning, skew_join
from accountwire.storage import materialize

HOT_KEY_ROWS = 1_000_000

# Expected number of sampled rows for a key at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 100


@dataclass(frozen=True)
class BucketSpec:
    """The bucket count for both sides of a join, and the ``hot`` keys of its left side."""

    count: int
    hot: Sequence[str | None] = ()

    @classmethod
    def of(
        cls, df: DataFrame, key: str, n_buckets: int, hot_rows: int = HOT_KEY_ROWS
    ) -> BucketSpec:
        """Detect hot keys, whose row counts exceed both ``hot_rows`` and the average bucket size.

        There are therefore fewer hot keys than buckets. Sampling is sufficient, because the choice
        of hot keys does not affect results.
        """
        n_rows = df.count()
        if n_rows <= (threshold := max(n_rows / n_buckets, hot_rows)):
            return cls(n_buckets)
        fraction = min(_HOT_KEY_SAMPLE_HITS / threshold, 1.0)
        key_counts_df = (
            clear_partitioning(df.select(key), [key])
            .sample(fraction, 0)
            .groupBy(key)
            .count()
        )
        hot_keys_df = key_counts_df.filter(F.col("count") > fraction * threshold)
        return cls(n_buckets, [row[key] for row in hot_keys_df.collect()])

    def left_join(self, left: DataFrame, right: DataFrame, on: str) -> DataFrame:
        """Left join two tables bucketed by this spec, using a skew join for hot keys."""
        if not self.hot:
            return left.join(right, on, "left")
        is_hot = self._is_hot(on)
        bucketed_df = left.filter(~is_hot).join(right.filter(~is_hot), on, "left")
        hot_left_df = clear_partitioning(left.filter(is_hot), [on])
        return bucketed_df.unionByName(
            skew_join(hot_left_df, right.filter(is_hot), [on], "left")
        )

    def per_key(
        self, transform: Callable[..., DataFrame], tables: Sequence[DataFrame], on: str
    ) -> DataFrame:
        """Apply ``transform(join, *tables)``, which must only combine rows with the same ``on`` key.

        The transform runs once on regular keys with a bucketed join, and once on hot keys with a
        skew join. Hot rows are eagerly materialised to scratch storage, because Spark would
        otherwise read their entire bucket in one task.
        """
        if not self.hot:
            return transform(DataFrame.join, *tables)
        is_hot = self._is_hot(on)
        bucketed_df = transform(DataFrame.join, *(df.filter(~is_hot) for df in tables))
        hot_df = transform(
            skew_join, *(materialize(df.filter(is_hot)) for df in tables)
        )
        return bucketed_df.unionByName(hot_df)

    def _is_hot(self, on: str) -> Column:
        in_hot_keys = F.col(on).isin([key for key in self.hot if key is not None])
        return (
            in_hot_keys | F.isnull(on)
            if None in self.hot
            else in_hot_keys & F.isnotnull(on)
        )
