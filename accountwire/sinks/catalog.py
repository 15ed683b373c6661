"""Catalog tables for the three feeds, with a layout optimized for the daily job.

Each table is partitioned by load date, so a run reads a single extract, and bucketed and sorted by
its join key, so the run avoids shuffling accounts and addresses.

A load writes all three feeds to new directories before updating any partition location. A failed
write therefore leaves the tables unchanged, files are never moved or deleted, and a run that is
already reading an extract finishes on that version. The tables assume a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.concurrency import map_concurrently
from accountwire.schemas import FEED_ID_COLUMNS, FEED_SCHEMAS, Extract
from accountwire.sources.tables import (
    get_bucket_counts,
    quote_sql_string,
    describe_table,
)
from accountwire.storage import new_folder_in, list_partition_values, touch

# Spark's placeholder for a null partition value in directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ExtractTables:
    """Manages the ``accounts``, ``parties`` and ``party_address`` tables in a database."""

    spark: SparkSession
    database: str

    def create(self, buckets: int) -> None:
        """Create any missing tables. Aim for a few million relations per bucket per day."""
        for feed, schema in FEED_SCHEMAS.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{feed} ({schema.toDDL()}) "
                f"USING parquet PARTITIONED BY (load_date) CLUSTERED BY ({FEED_ID_COLUMNS[feed]}) "
                f"SORTED BY ({FEED_ID_COLUMNS[feed]}) INTO {buckets} BUCKETS"
            )

    def load(
        self, extract: Extract, load_dates: Sequence[date] | None = None
    ) -> list[date | None]:
        """Overwrite the partitions for ``load_dates`` and return the dates loaded.

        Defaults to every load date in the extract. Rows with a null date get their own partition.
        Each partition is replaced in all three tables, even if a feed has no rows for that date.
        """
        if not (bucket_counts := get_bucket_counts(self.spark, self.database)):
            raise ValueError(
                f"The tables of {self.database} are not in buckets of their ids."
            )
        if load_dates is not None:
            extract = extract.map(
                lambda df: df.filter(F.col("load_date").isin(list(load_dates)))
            )
        with ExitStack() as stack:
            load_paths = {
                feed: stack.enter_context(
                    new_folder_in(self.spark, self._location(feed), "load")
                )
                for feed in FEED_SCHEMAS
            }
            jobs = [
                (df, feed, bucket_counts[feed], load_paths[feed])
                for feed, df in extract.feeds()
            ]
            map_concurrently(self.spark, lambda job: self._write(*job), jobs)

        written_dates = (
            list_partition_values(self.spark, path, "load_date")
            for path in load_paths.values()
        )
        partition_values = sorted(set(map(str, load_dates or [])).union(*written_dates))
        for load_date in partition_values:
            for feed, path in load_paths.items():
                self._point(feed, load_date, f"{path}/load_date={load_date}")
        return [
            None if value == _HIVE_DEFAULT_PARTITION else date.fromisoformat(value)
            for value in partition_values
        ]

    def superseded(self) -> list[str]:
        """Return partition directories replaced by later loads, for a retention job to delete."""
        stale_paths = []
        for feed in FEED_SCHEMAS:
            root = self._location(feed)
            for load_id in list_partition_values(self.spark, root, "load"):
                for load_date in list_partition_values(
                    self.spark, f"{root}/load={load_id}", "load_date"
                ):
                    if f"/load={load_id}/" not in self._location(
                        f"{feed} {_partition_clause(load_date)}"
                    ):
                        stale_paths.append(
                            f"{root}/load={load_id}/load_date={load_date}"
                        )
        return stale_paths

    def _location(self, table: str) -> str:
        return describe_table(self.spark, f"{self.database}.{table}")["Location"]

    def _write(self, df: DataFrame, feed: str, buckets: int, path: str) -> None:
        """Write a feed through an external staging table, as Spark only buckets table writes."""
        join_key = FEED_ID_COLUMNS[feed]
        staging_table = f"{self.database}.load_{uuid.uuid4().hex}"
        df = df.select(
            *FEED_SCHEMAS[feed].names, F.pmod(F.hash(join_key), buckets).alias("bucket")
        )
        # Write one file per bucket, unless a bucket is large enough to be split across tasks.
        writer = df.hint("rebalance", "load_date", "bucket").drop("bucket").write
        writer = (
            writer.partitionBy("load_date").bucketBy(buckets, join_key).sortBy(join_key)
        )
        try:
            writer.saveAsTable(staging_table, format="parquet", path=path)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _point(self, feed: str, load_date: str, path: str) -> None:
        table = f"{self.database}.{feed}"
        location_clause = f"LOCATION {quote_sql_string(path)}"
        # The marker also creates the partition directory when the feed has no rows for this date.
        touch(self.spark, f"{path}/_SUCCESS")
        self.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {_partition_clause(load_date)} {location_clause}"
        )
        self.spark.sql(
            f"ALTER TABLE {table} {_partition_clause(load_date)} SET {location_clause}"
        )


def _partition_clause(load_date: str) -> str:
    return f"PARTITION (load_date = {'NULL' if load_date == _HIVE_DEFAULT_PARTITION else quote_sql_string(load_date)})"
