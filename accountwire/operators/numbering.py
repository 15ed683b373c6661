"""Row numbers and running totals within groups that are too large for a window function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountwire.storage import materialize


def _build_sorted_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
        .select(
            *df.columns,
            *extra_columns,
            F.spark_partition_id().alias("_run"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``position`` (zero-based, ascending by ``order``) and ``group_size`` within each key.

    A window would send each key to one task. Range partitioning instead spreads a large key over
    many tasks. Each numbers its own sorted run, and the run lengths give the offsets. Rows that
    sort equally are distributed by their source partition ID. Keys must not be null.
    """
    runs = _build_sorted_runs(df, keys, order)
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_length").over(key_window.orderBy("_run")) - F.col(
        "_length"
    )
    offsets = (
        runs.groupBy(*keys, "_run")
        .agg(F.count("*").alias("_length"), F.min("_serial").alias("_first"))
        .select(
            *keys,
            "_run",
            (preceding_count - F.col("_first")).alias("_offset"),
            F.sum("_length").over(key_window).alias("group_size"),
        )
    )
    position = (F.col("_serial") + F.col("_offset")).alias("position")
    return runs.join(offsets, [*keys, "_run"]).select(
        *df.columns, position, "group_size"
    )


def add_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], measure: Column
) -> DataFrame:
    """Add the exclusive prefix sum (``start``) and ``total`` of ``measure`` within each key.

    As in :func:`number_rows`, a large key spans many sorted runs, each summed independently.
    """
    runs = _build_sorted_runs(df, keys, order, measure.alias("_amount"))
    amount = F.col("_amount")
    key_window = Window.partitionBy(*keys)
    run_window = Window.partitionBy(*keys, "_run").orderBy("_serial")
    offsets = runs.groupBy(*keys, "_run").agg(F.sum(amount).alias("_amount"))
    offsets = offsets.select(
        *keys,
        "_run",
        (F.sum(amount).over(key_window.orderBy("_run")) - amount).alias("_offset"),
        F.sum(amount).over(key_window).alias("total"),
    )
    start = (F.col("_offset") + F.sum(amount).over(run_window) - amount).alias("start")
    return runs.join(offsets, [*keys, "_run"]).select(*df.columns, start, "total")
