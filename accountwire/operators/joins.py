"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountwire.operators.latest import drop_null_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def clear_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide any existing partitioning on ``keys`` from the planner without changing the rows."""
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``left.join(right, on, how)`` so that adaptive query execution can split hot keys.

    Spark splits a skewed partition only if no other operator shares the join's shuffles. An
    aggregation on the join key directly before or after the join would share them and pin the hot
    key to one task. Passing the keys through an identity expression prevents both cases.
    No join hints are used, so Spark can still broadcast a side that is small enough.
    """
    joined = left.join(clear_partitioning(right, on), list(on), how)
    return clear_partitioning(joined, on)


def left_join_many(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join two DataFrames when the right side may also be skewed.

    Spark can split both sides of an inner join but only the left side of a left join, so the
    matched and unmatched rows are computed separately.
    """
    unmatched = skew_join(left, right.select(*on).distinct(), on, "anti")
    return union_all([skew_join(left, right, on), unmatched])


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    date_col: str,
    valid_from_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each row from its key's latest version on or before ``date_col``.

    The largest value wins among versions with the same date; rows with no version get null.
    Both sides are first reduced to one row per key and date, so each window is bounded by the
    number of dates and rows are never joined to every version of their key.
    """
    join_keys = [*on, date_col]
    entries = union_all(
        [
            df.select(*join_keys),
            versions.select(*on, F.col(valid_from_col).alias(date_col), value_col),
        ]
    )
    timeline = (
        drop_null_keys(entries, join_keys)
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias(value_col))
    )
    running_window = (
        Window.partitionBy(*on)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(running_window)
    )
    return skew_join(
        df, forward_filled.filter(F.isnotnull(value_col)), join_keys, "left"
    )
