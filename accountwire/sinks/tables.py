"""Parquet tables with atomic commits.

Each write goes to its own folder and is committed only once the ``_SUCCESS`` marker exists. A job
that fails midway therefore leaves the previous data readable, and a retry can detect writes that
are already committed. Replaced folders are archived in a sibling ``_replaced`` folder. Concurrent
writers to a table are not supported.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructField, StructType

from accountwire.operators.bloom import KeySet
from accountwire.operators.joins import skew_join
from accountwire.schemas import LONG, STRING
from accountwire.storage import (
    draft_beside,
    exists,
    materialize,
    move,
    list_partition_values,
    replacing,
    require_replaceable,
    archive_path,
    touch,
    create_writer,
)

DELETED_COLUMN = "_deleted"
DEFAULT_NUM_BUCKETS = 16
TARGET_ROWS_PER_BUCKET = 2_000_000

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PARTITION_COLUMN = "_part"
_VERSION_COLUMN = "_version"


def assign_bucket(key: str, num_buckets: int = DEFAULT_NUM_BUCKETS) -> Column:
    """Hash ``key`` into one of ``num_buckets`` buckets, for use as a partition expression."""
    return F.pmod(F.xxhash64(key), num_buckets)


def compute_num_buckets(row_count: int) -> int:
    """Return a bucket count sized for ``TARGET_ROWS_PER_BUCKET``, at least ``DEFAULT_NUM_BUCKETS``."""
    return max(math.ceil(row_count / TARGET_ROWS_PER_BUCKET), DEFAULT_NUM_BUCKETS)


def write_with_success_marker(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> None:
    """Overwrite the Parquet folder at ``path`` and write a ``_SUCCESS`` marker on completion."""
    writer = create_writer(df, codec).option(_SUCCESS_MARKER_CONF, "true")
    with replacing(df.sparkSession, path) as output_path:
        writer.mode("append").partitionBy(*partition_by).parquet(output_path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_with_success_marker` has finished writing ``path``."""
    return exists(spark, f"{path}/_SUCCESS")


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table.

    Raises if the folder contains anything other than a previously stored table.
    """
    require_replaceable(df.sparkSession, path, "parquet")
    write_with_success_marker(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, values: Iterable[object]
) -> None:
    """Overwrite the partitions listed in ``values`` or present in ``df``, leaving others intact.

    Listed partitions with no rows in ``df`` are cleared. All data is staged before any is replaced.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        df.write.partitionBy(partition_col).parquet(path)
        return
    with draft_beside(spark, path) as staging_path:
        df.write.partitionBy(partition_col).parquet(staging_path)
        staged_values = set(list_partition_values(spark, staging_path, partition_col))
        for value in sorted(staged_values | set(map(str, values))):
            archive_path(spark, f"{path}/{partition_col}={value}")
            if value in staged_values:
                move(
                    spark,
                    f"{staging_path}/{partition_col}={value}",
                    f"{path}/{partition_col}={value}",
                )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


class BatchTable:
    """A table of named batches, partitioned by ``batch_column``.

    ``part`` is an optional low-cardinality expression that subpartitions each batch to allow
    partition pruning. Rows are shuffled by it before writing, unless ``arranged`` indicates that
    each subpartition is already clustered in a few tasks. ``codec`` overrides the session's
    compression codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        batch_column: str = "batch",
        batch_type: DataType = LONG,
        part: Column | None = None,
        codec: str | None = None,
        arranged: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.batch_field = StructField(batch_column, batch_type)
        self.part = None if part is None else part.cast(STRING)
        self.codec = codec
        self.arranged = arranged

    def folder(self, batch_id: object) -> str:
        """Return the path of a batch."""
        return f"{self.path}/{self.batch_field.name}={batch_id}"

    def has(self, batch_id: object) -> bool:
        """Return whether the batch is committed."""
        return has_success_marker(self.spark, self.folder(batch_id))

    def batches(self) -> list[str]:
        """List the committed batch IDs."""
        return list(filter(self.has, self._begun()))

    def newest_first(self) -> Iterator[int]:
        """Iterate over committed numeric batch IDs in descending order, checking each lazily."""
        return filter(self.has, sorted(map(int, self._begun()), reverse=True))

    def _begun(self) -> list[str]:
        return list_partition_values(self.spark, self.path, self.batch_field.name)

    def replace(self, df: DataFrame, batch_id: object) -> None:
        """Write or overwrite one batch, leaving the others intact."""
        df = df.select(self.schema.names)
        if self.part is None:
            write_with_success_marker(df, self.folder(batch_id), codec=self.codec)
        else:
            partitioned_df = df.withColumn(_PARTITION_COLUMN, self.part)
            partitioned_df = (
                partitioned_df
                if self.arranged
                else partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            )
            write_with_success_marker(
                partitioned_df, self.folder(batch_id), [_PARTITION_COLUMN], self.codec
            )

    def append(self, df: DataFrame, batch_id: object) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            self.replace(df, batch_id)

    @contextmanager
    def staged(self, df: DataFrame, batch_id: object) -> Iterator[None]:
        """Stage a new batch without subpartitions and commit it if the ``with`` block succeeds."""
        with draft_beside(self.spark, self.path) as staging_path:
            writer = create_writer(df.select(self.schema.names), self.codec)
            writer.option(_SUCCESS_MARKER_CONF, "false").parquet(staging_path)
            yield
            move(self.spark, staging_path, self.folder(batch_id))
        touch(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct subpartition values for the rows in ``df``."""
        return [row[0] for row in df.select(self.part).distinct().collect()]

    def read(
        self,
        batch_ids: Iterable[object] | None = None,
        partitions: list[str] | None = None,
    ) -> DataFrame:
        """Read the given batches (all committed batches by default), including the batch column."""
        schema = StructType([*self.schema, self.batch_field])
        paths = [
            self.folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.part is None:
            return reader.schema(schema).parquet(*paths)
        df = reader.schema(
            StructType([*schema]).add(_PARTITION_COLUMN, STRING)
        ).parquet(*paths)
        return (
            df
            if partitions is None
            else df.filter(F.col(_PARTITION_COLUMN).isin(partitions))
        ).drop(_PARTITION_COLUMN)


def quarantine_rows(df: DataFrame, path: str, run_id: str) -> None:
    """Append rows to the quarantine table as batch ``run_id``, preserving other runs' batches."""
    BatchTable(df.sparkSession, path, df.schema, batch_type=STRING).append(df, run_id)


class KeyedTable:
    """A versioned merge-on-read table that supports upserts and deletes by key.

    A merge writes only its changes, so its cost is independent of table size. Reads apply later
    merges on top of the latest snapshot. The table is compacted into a new snapshot every
    ``snapshot_every`` merges to limit read cost and file count. Without ``keys`` the table is
    append-only and snapshots are incremental, so no row is written more than twice. ``part``
    partitions the table as in :class:`BatchTable` and must be derived from the keys. ``arranged``
    applies only to merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
        part: Column | None = None,
        codec: str | None = None,
        arranged: bool = False,
    ) -> None:
        storage_schema = StructType(
            [*schema, StructField(DELETED_COLUMN, BooleanType())]
        )
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._merges, self._snapshots = (
            BatchTable(
                spark,
                f"{path}/{name}",
                storage_schema,
                _VERSION_COLUMN,
                LONG,
                part,
                codec,
                is_clustered,
            )
            for name, is_clustered in (("merges", arranged), ("snapshots", False))
        )

    def has(self, version: int) -> bool:
        """Return whether the merge for ``version`` is committed."""
        return self._merges.has(version)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return next(self._merges.newest_first(), -1) + 1

    def merge(self, changes_df: DataFrame, version: int) -> None:
        """Upsert the changes; a row with ``_deleted`` set to true deletes its key.

        Versions must increase. Repeating a committed version is a no-op.
        """
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        self._merges.append(changes_df, version)
        if len(merge_versions := self._layers(version + 1)[1]) >= self.snapshot_every:
            snapshot_df = (
                self.read(before=version + 1)
                if self.keys
                else self._merges.read(merge_versions)
            )
            self._snapshots.append(
                snapshot_df.withColumn(DELETED_COLUMN, F.lit(False)), version
            )

    def merged_in(self, version: int) -> DataFrame:
        """Return the rows upserted by one merge, excluding deletes."""
        return (
            self._merges.read([version])
            .filter(~F.col(DELETED_COLUMN))
            .select(self.schema.names)
        )

    def _layers(self, before: float) -> tuple[list[int], list[int]]:
        """Return the snapshot and later merge versions needed to read up to ``before`` (exclusive)."""
        earlier_snapshots = (
            version for version in self._snapshots.newest_first() if version < before
        )
        snapshot_versions = list(
            itertools.islice(earlier_snapshots, 1 if self.keys else None)
        )
        latest_snapshot = max(snapshot_versions, default=-1)
        merge_versions = itertools.takewhile(
            lambda v: v > latest_snapshot, self._merges.newest_first()
        )
        return snapshot_versions, sorted(
            version for version in merge_versions if version < before
        )

    def superseded(self) -> list[str]:
        """List paths needed only to read earlier versions, for a retention job to delete."""
        active_snapshots, _ = self._layers(math.inf)
        stale_snapshots = [
            v for v in self._snapshots.newest_first() if v not in active_snapshots
        ]
        stale_merges = [
            v
            for v in self._merges.newest_first()
            if v < max(active_snapshots, default=-1)
        ]
        stale_by_table = [
            (self._snapshots, stale_snapshots),
            (self._merges, stale_merges),
        ]
        return [
            table.folder(version)
            for table, versions in stale_by_table
            for version in versions
        ]

    def read(
        self, pruning_df: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the table as it was prior to version ``before``, or its current state by default.

        If ``pruning_df`` is given, only the partitions that its rows map to are read.
        """
        df, delta_df = self._first_and_later(pruning_df, before)
        if delta_df is not None:
            if self.keys:
                df = _null_safe_join(df, self._newest(delta_df), self.keys, "anti")
                delta_df = _null_safe_join(
                    delta_df,
                    self._newest(delta_df),
                    [*self.keys, _VERSION_COLUMN],
                    "semi",
                )
            df = df.unionByName(delta_df)
        return df.filter(~F.col(DELETED_COLUMN)).select(self.schema.names)

    def lookup(self, key_set: KeySet, before: float = math.inf) -> DataFrame:
        """Return the rows that match ``key_set``.

        The key set may use a subset of the key columns, but these must determine the partition.
        All versions of the matching rows are materialized eagerly, and no other rows are shuffled.
        """
        df, delta_df = self._first_and_later(key_set.keys, before)
        df = materialize(
            key_set.matching(df if delta_df is None else df.unionByName(delta_df))
        )
        if self.keys and delta_df is not None:
            df = _null_safe_join(
                df, self._newest(df), [*self.keys, _VERSION_COLUMN], "semi"
            )
        return df.filter(~F.col(DELETED_COLUMN)).select(self.schema.names)

    def versions(self, key_set: KeySet, before: int) -> DataFrame:
        """Like :meth:`lookup`, but for callers that deduplicate versions in their own shuffle.

        Nothing is shuffled or materialized here. The result includes superseded rows, tombstones
        and all rows for a few false-positive keys. Each row has an ``age`` in merges, starting at 1.
        """
        df = key_set.thin(self._every_version(key_set.keys, before))
        return df.select(
            *self.schema.names,
            DELETED_COLUMN,
            (before - F.col(_VERSION_COLUMN)).alias("age"),
        )

    def read_grouped(self, partition_key: str, before: float = math.inf) -> DataFrame:
        """Like :meth:`read`, but with one shuffle on ``partition_key`` that later steps can reuse."""
        rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
        )
        ranked_df = (
            self._every_version(None, before)
            .repartition(partition_key)
            .withColumn("_rank", rank)
        )
        return ranked_df.filter(f"_rank = 1 AND NOT {DELETED_COLUMN}").select(
            self.schema.names
        )

    def _every_version(self, pruning_df: DataFrame | None, before: float) -> DataFrame:
        base_df, delta_df = self._first_and_later(pruning_df, before)
        return base_df if delta_df is None else base_df.unionByName(delta_df)

    def _newest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.keys).agg(F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN))

    def _first_and_later(
        self, pruning_df: DataFrame | None, before: float
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the base rows (snapshots or first merge) and the delta from later merges, if any."""
        snapshot_versions, merge_versions = self._layers(before)
        can_prune = self._merges.part is not None and (
            snapshot_versions or merge_versions
        )
        partitions = (
            self._merges.parts_of(pruning_df)
            if can_prune and pruning_df is not None
            else None
        )
        if snapshot_versions:
            base_df = self._snapshots.read(snapshot_versions, partitions)
        else:
            base_df = self._merges.read(merge_versions[:1], partitions)
            merge_versions = merge_versions[1:]
        return base_df, (
            self._merges.read(merge_versions, partitions) if merge_versions else None
        )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe key equality."""
    right_df = right_df.select(F.struct(*keys).alias("_key"))
    return skew_join(
        left_df.withColumn("_key", F.struct(*keys)), right_df, ["_key"], how
    ).drop("_key")
