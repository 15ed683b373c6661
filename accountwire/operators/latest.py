"""Deduplication and snapshot comparison by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, using a filter that is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's sorted distinct non-null dates, which are few enough to collect."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row per key, ordered by ``by`` and then the other columns, nulls first.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle. ``keep`` limits the output to the keys and those columns. Sort columns that come after
    the last output column cannot affect the result and are pruned.
    """
    sort_columns = [
        *by,
        *(name for name in df.columns if name not in keys and name not in by),
    ]
    output_columns = df.columns if keep is None else [*keys, *keep]
    while sort_columns and sort_columns[-1] not in output_columns:
        sort_columns.pop()
    latest = df.groupBy(*keys).agg(F.max(F.struct(*sort_columns)).alias("_last"))
    return latest.select(
        *(name if name in keys else f"_last.{name}" for name in output_columns)
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key`` in each Arrow batch, preserving order and avoiding a shuffle.

    Streaming ``dropDuplicates`` has no map-side partial aggregation. Nulls count as a single key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(codes, return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


def align_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``value_columns`` as ``old`` and ``new`` structs per non-null key in either snapshot.

    A struct is null if its snapshot lacks the key. Duplicate keys resolve to the latest row, as in
    :func:`latest_per_key`. Both sides are deduplicated and matched in one shuffle, with no join.
    """
    sort_columns = [
        *by,
        *(name for name in new.columns if name not in keys and name not in by),
    ]
    row = F.struct(*sort_columns)
    combined = old.select(*keys, row.alias("old")).unionByName(
        new.select(*keys, row.alias("new")), allowMissingColumns=True
    )
    latest = drop_null_keys(combined, keys).groupBy(*keys)
    latest = latest.agg(F.max("old").alias("old"), F.max("new").alias("new"))
    snapshot_structs = [
        F.when(
            F.isnotnull(side), F.struct(*(f"{side}.{name}" for name in value_columns))
        ).alias(side)
        for side in ("old", "new")
    ]
    return latest.select(*keys, *snapshot_structs)


def compare_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct rows with non-null keys; ``one_sided`` flags those in only one snapshot."""
    combined = old.withColumn("_side", F.lit(0)).unionByName(
        new.withColumn("_side", F.lit(1))
    )
    grouped = drop_null_keys(combined, keys).groupBy(*new.columns)
    return grouped.agg((F.min("_side") == F.max("_side")).alias("one_sided"))


def find_changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-null keys whose row sets differ between snapshots. May contain duplicates."""
    return compare_rows(old, new, keys).filter("one_sided").select(*keys)


def compare_digests(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return ``old_rows`` and ``new_rows`` counts and a ``differs`` flag for each non-null key.

    Only sums of 64-bit row hashes are shuffled. A change in a row's duplicate count also counts as
    a difference. A hash collision hides a difference with a probability of one in 2 ** 64.
    """
    # xxhash64 skips nulls, so null flags are needed to distinguish (x, null) from (null, x).
    digest = F.xxhash64(
        *(part for name in new.columns for part in (F.isnull(name), name))
    )
    # Sum the 32-bit halves separately to avoid overflow.
    digest_halves = {
        "_high": F.shiftright(digest, 32),
        "_low": digest.bitwiseAND(0xFFFFFFFF),
    }
    old, new = (
        df.withColumns({**digest_halves, "_sign": F.lit(sign)}).select(
            key, *digest_halves, "_sign"
        )
        for df, sign in ((old, -1), (new, 1))
    )
    return (
        drop_null_keys(old.union(new), [key])
        .groupBy(key)
        .agg(
            F.expr("count_if(_sign < 0) AS old_rows"),
            F.expr("count_if(_sign > 0) AS new_rows"),
            F.expr("sum(_sign * _high) != 0 OR sum(_sign * _low) != 0 AS differs"),
        )
    )


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null ``value_col`` per key. Ties go to the smallest value."""
    counts = drop_null_keys(df, [*keys, value_col]).groupBy(*keys, value_col).count()
    mode = F.min(F.struct(-F.col("count"), value_col))
    return counts.groupBy(*keys).agg(mode[value_col].alias(value_col))
