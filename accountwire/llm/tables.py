"""Helpers for materializing intermediate tables and drawing bounded samples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountwire.operators.joins import skew_join
from accountwire.storage import materialize, scratch_folder

SAMPLE_ROWS = 100_000

_SAMPLE_HASH_RANGE = 1 << 53
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each action's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table under ``spark.checkpoint.dir``, without the shuffle files that made it."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def materialize_blocks(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`stored`, with small row groups to limit reader memory for megabyte-sized rows."""
    path = scratch_folder(df.sparkSession, "blocks")
    with releasing_shuffles(df.sparkSession):
        df.write.options(**_SMALL_ROW_GROUP_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stratified_sample(
    df: DataFrame,
    label: str,
    key: Column,
    rows_per_class: int,
    total_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Sample up to ``rows_per_class`` rows per non-null ``label``, using a hash of ``key``.

    If that would exceed ``total_rows``, the budget is split evenly across classes, but each keeps at
    least one key. Sampling is independent of partitioning, and rows with the same class and key are
    kept or dropped together. The added ``weight`` column is the number of rows each sampled row
    represents. Per-class hash thresholds are computed from labels and keys only, then used to filter
    the full rows.
    """
    labelled_df = df.filter(F.isnotnull(label))
    class_size = F.col("_rows")
    class_counts = stored(labelled_df.groupBy(label).agg(F.count("*").alias("_rows")))
    quota = max(min(rows_per_class, total_rows // max(class_counts.count(), 1)), 1)

    key_hash = F.pmod(F.xxhash64(key), _SAMPLE_HASH_RANGE)
    # Prefilter so that only slightly more hashes than the quota are ranked, regardless of class size.
    hashed_df = skew_join(
        labelled_df.select(label, key_hash.alias("_draw")), class_counts, [label]
    )
    candidates = hashed_df.filter(
        F.col("_draw") / _SAMPLE_HASH_RANGE * class_size < 1.1 * quota + 50
    )
    running_count = F.sum("count").over(Window.partitionBy(label).orderBy("_draw"))
    ranked_df = (
        candidates.groupBy(label, "_rows", "_draw")
        .count()
        .withColumn("seen", running_count)
    )
    selected_by_class = ranked_df.filter(f"seen <= {quota} OR seen = count").groupBy(
        label, "_rows"
    )
    thresholds = stored(selected_by_class.agg(F.max("_draw").alias("_highest")))
    sample_df = skew_join(labelled_df, thresholds, [label]).filter(
        key_hash <= F.col("_highest")
    )
    return sample_df.select(
        *df.columns, F.greatest(class_size / quota, F.lit(1.0)).alias("weight")
    )
