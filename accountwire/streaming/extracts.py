"""Streaming jobs that process extracts and deliveries.

State is kept in tables rather than in Spark's state store: each batch is matched against stored rows
with regular joins, which can split a hot key where a stateful operator cannot. The tables are
partitioned by date and into ``buckets`` by id, and a batch reads only the partitions it touches.
The bucket count is fixed on first start; ``compute_num_buckets`` derives it from the expected row count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from accountwire.concurrency import map_concurrently
from accountwire.jobs.outbox import send_once
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.envelope import Envelope
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import drop_null_keys
from accountwire.plans import history, landing
from accountwire.plans.contracts import build_contract_messages
from accountwire.schemas import (
    ACCOUNTS_SCHEMA,
    ADDRESS_ATTRIBUTES,
    ADDRESSES_SCHEMA,
    DATE,
    FEED_ID_COLUMNS,
    FEED_SCHEMAS,
    LANDING_LINES_SCHEMA,
    LONG,
    RELATIONS_SCHEMA,
    STRING,
    Extract,
    build_schema,
)
from accountwire.sinks.tables import (
    DELETED_COLUMN,
    KeyedTable,
    assign_bucket,
    compute_num_buckets,
)
from accountwire.sinks.topics import Topic
from accountwire.storage import materialize, scratch_folder
from accountwire.streaming.base import BucketedJob, MicroBatchJob


def _merge_all(
    spark: SparkSession, merges: Iterable[tuple[KeyedTable, DataFrame]], batch_id: int
) -> None:
    map_concurrently(spark, lambda merge: merge[0].merge(merge[1], batch_id), merges)


def _date_bucket_partition(date_column: str, bucket_key: str, buckets: int) -> Column:
    return F.concat_ws("-", date_column, assign_bucket(bucket_key, buckets))


class ContractPublisher(MicroBatchJob):
    """Publishes an event for each incoming account row, enriched with stored parties and addresses.

    Both lookup tables are copied into buckets on each start, so batches avoid a full scan. Unless
    ``buckets`` is given, each table's bucket count is derived from its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        relations: DataFrame,
        addresses: DataFrame,
        topic: Topic,
        envelope: Envelope = CONTRACT_ENVELOPE,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.topic = topic
        self.envelope = envelope

        def create_bucketed_table(
            df: DataFrame, schema: StructType, bucket_key: str
        ) -> KeyedTable:
            partition_expr = assign_bucket(
                bucket_key, buckets or compute_num_buckets(df.count())
            )
            return KeyedTable(
                spark, scratch_folder(spark, "buckets"), schema, [], part=partition_expr
            )

        self.relations = create_bucketed_table(
            relations, RELATIONS_SCHEMA, "account_id"
        )
        self.addresses = create_bucketed_table(addresses, ADDRESSES_SCHEMA, "party_id")
        self._copies = [(self.relations, relations), (self.addresses, addresses)]

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        _merge_all(self.spark, self._copies, 0)
        return super()._writer(source)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        def read_matching_rows(
            table: KeyedTable, parent_df: DataFrame, join_key: str
        ) -> DataFrame:
            return skew_join(
                table.read(parent_df),
                parent_df.select(join_key).distinct(),
                [join_key],
                "semi",
            )

        def build_messages() -> DataFrame:
            accounts = materialize(batch, self.spark)
            relations = materialize(
                read_matching_rows(self.relations, accounts, "account_id")
            )
            addresses = read_matching_rows(self.addresses, relations, "party_id")
            return build_contract_messages(
                Extract(accounts, relations, addresses), self.envelope
            )

        # Several streams may share a topic, so the batch name includes a hash of the stream's root.
        batch_name = (
            f"stream-{hashlib.sha256(self.root.encode()).hexdigest()[:12]}-{batch_id}"
        )
        send_once(
            self.spark, build_messages, self.topic, f"{self.root}/outbox", batch_name
        )

    def result(self) -> DataFrame:
        return self.topic.read(self.spark)


class LandingIngest(BucketedJob):
    """Loads CSV lines into one typed table per feed, with a quarantine table and per-delivery totals.

    Distinct counts are not additive, so files and ids are deduplicated against a table of seen values.
    """

    _DELIVERY = ["delivery_date", "feed"]
    _COUNTS = ["file_count", "loaded", "quarantined", "distinct_ids"]

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root, buckets)
        position_schema = build_schema(
            delivery_date=DATE, file_name=STRING, line_no=LONG
        )
        self.tables = {
            feed: KeyedTable(
                spark, f"{root}/{feed}", StructType([*position_schema, *schema]), []
            )
            for feed, schema in FEED_SCHEMAS.items()
        }
        quarantine_schema = StructType(
            [*LANDING_LINES_SCHEMA, *build_schema(problem=STRING, bad_column=STRING)]
        )
        self.quarantine = KeyedTable(spark, f"{root}/quarantine", quarantine_schema, [])
        seen_schema = build_schema(
            delivery_date=DATE, feed=STRING, counter=STRING, value=STRING
        )
        partition_expr = _date_bucket_partition("delivery_date", "value", self.buckets)
        self.seen = KeyedTable(
            spark, f"{root}/seen", seen_schema, [], part=partition_expr
        )
        count_fields = dict.fromkeys(self._COUNTS, LONG)
        totals_schema = build_schema(
            delivery_date=DATE, feed=STRING, **count_fields, max_load_date=DATE
        )
        self.totals = KeyedTable(spark, f"{root}/totals", totals_schema, self._DELIVERY)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        records_by_feed = {feed: landing.records(batch, feed) for feed in FEED_SCHEMAS}
        valid_dfs = [df.filter("problem IS NULL") for df in records_by_feed.values()]
        malformed_df = union_all(
            df.filter("problem IS NOT NULL").select(self.quarantine.schema.names)
            for df in records_by_feed.values()
        )
        merges = [
            *zip(self.tables.values(), valid_dfs),
            (self.quarantine, malformed_df),
        ]
        _merge_all(self.spark, merges, batch_id)

        ingested_df = self._stored_by(batch_id)
        unpivot_expr = (
            "stack(2, 'file_count', file_name, 'distinct_ids', id) AS (counter, value)"
        )
        batch_values = ingested_df.selectExpr(*self._DELIVERY, unpivot_expr).dropna()
        seen_values = self.seen.read(batch_values, before=batch_id)
        self.seen.merge(
            batch_values.distinct().join(seen_values, batch_values.columns, "anti"),
            batch_id,
        )
        self.totals.merge(self._new_totals(ingested_df, batch_id), batch_id)

    def _stored_by(self, batch_id: int) -> DataFrame:
        def read_loaded_rows(feed: str) -> DataFrame:
            feed_columns = {"feed": F.lit(feed), "id": F.col(FEED_ID_COLUMNS[feed])}
            df = self.tables[feed].merged_in(batch_id).withColumns(feed_columns)
            return df.select(*landing.FILE_KEY, "load_date", "id")

        malformed_df = self.quarantine.merged_in(batch_id).select(
            *landing.FILE_KEY, "problem"
        )
        return union_all([*map(read_loaded_rows, FEED_SCHEMAS), malformed_df])

    def _new_totals(self, ingested_df: DataFrame, batch_id: int) -> DataFrame:
        """Add this batch's counts to the previous totals of the deliveries it affects."""
        record_increments = ingested_df.selectExpr(
            *self._DELIVERY,
            "bigint(problem IS NULL) AS loaded",
            "bigint(problem IS NOT NULL) AS quarantined",
            "load_date AS max_load_date",
        )
        distinct_increments = self.seen.merged_in(batch_id).selectExpr(
            *self._DELIVERY,
            *(
                f"bigint(counter = '{name}') AS {name}"
                for name in ("file_count", "distinct_ids")
            ),
        )
        affected_deliveries = ingested_df.select(self._DELIVERY).distinct()
        previous_totals = self.totals.read(before=batch_id).join(
            affected_deliveries, self._DELIVERY, "semi"
        )
        return (
            union_all([previous_totals, record_increments, distinct_increments])
            .groupBy(self._DELIVERY)
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in self._COUNTS
                ),
                F.max("max_load_date").alias("max_load_date"),
            )
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class AccountChangeLog(BucketedJob):
    """Builds a change log from a stream of full extracts, correcting it as late rows arrive.

    The table stores every account snapshot with its change log entry, if any. Each batch recomputes
    the log for the affected accounts and upserts only the new or changed rows.
    """

    _ENTRY = build_schema(
        operation=STRING, previous_load_date=DATE, changed_fields=STRING
    )

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root, buckets)
        schema = StructType([*ACCOUNTS_SCHEMA, *self._ENTRY])
        partition_expr = assign_bucket("account_id", self.buckets)
        self.table = KeyedTable(
            spark, f"{root}/table", schema, history.SNAPSHOT_KEY, part=partition_expr
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        if self.table.next_version() == 0:
            changes = history.account_change_log(history.account_snapshots(batch))
        else:
            new_snapshots = materialize(history.account_snapshots(batch), self.spark)
            existing_df = self.table.read(new_snapshots).join(
                new_snapshots.select("account_id"), "account_id", "semi"
            )
            existing_df = materialize(existing_df.select(self.table.schema.names))
            all_snapshots = history.account_snapshots(
                new_snapshots.unionByName(existing_df.select(ACCOUNTS_SCHEMA.names))
            )
            changes = (
                history.account_change_log(all_snapshots)
                .select(existing_df.columns)
                .subtract(existing_df)
            )
        self.table.merge(changes, batch_id)

    def result(self) -> DataFrame:
        entries = self.table.read().filter(F.isnotnull("operation"))
        return entries.select(*history.SNAPSHOT_KEY, *self._ENTRY.names)


class RelationAddressMatcher(BucketedJob):
    """Joins relations to addresses on party and load date, regardless of arrival order.

    Each batch appends newly matched pairs to ``matches``. An unmatched relation is buffered in
    ``waiting`` and deleted from it when its first matching address arrives.
    """

    _ON = ["party_id", "load_date"]

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root, buckets)
        partition_expr = _date_bucket_partition("load_date", "party_id", self.buckets)
        self.relations = KeyedTable(
            spark, f"{root}/relations", RELATIONS_SCHEMA, [], part=partition_expr
        )
        self.addresses = KeyedTable(
            spark, f"{root}/addresses", ADDRESSES_SCHEMA, [], part=partition_expr
        )
        waiting_schema = StructType([*RELATIONS_SCHEMA]).add("batch", LONG)
        waiting_keys = [*self._ON, "batch"]
        self.waiting = KeyedTable(
            spark, f"{root}/waiting", waiting_schema, waiting_keys, part=partition_expr
        )
        matches_schema = StructType(
            [
                *RELATIONS_SCHEMA,
                *(ADDRESSES_SCHEMA[name] for name in ADDRESS_ATTRIBUTES),
            ]
        )
        self.matches = KeyedTable(spark, f"{root}/matches", matches_schema, [])

    @staticmethod
    def source(relations: DataFrame, addresses: DataFrame) -> DataFrame:
        """Union the relation and address streams into a single source for this job."""
        return union_all(
            [
                relations.withColumn("is_relation", F.lit(True)),
                addresses.withColumn("is_relation", F.lit(False)),
            ]
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        merges = [
            (self.relations, batch.filter("is_relation")),
            (self.addresses, drop_null_keys(batch.filter("NOT is_relation"), self._ON)),
        ]
        _merge_all(self.spark, merges, batch_id)
        new_relations, new_addresses = (
            table.merged_in(batch_id) for table, _ in merges
        )
        existing_relations = self.relations.read(new_addresses, before=batch_id)
        addresses = self.addresses.read(new_relations, before=batch_id).union(
            new_addresses
        )
        new_matches = skew_join(new_relations, addresses, self._ON).unionByName(
            skew_join(existing_relations, new_addresses, self._ON)
        )

        def get_distinct_keys(df: DataFrame) -> DataFrame:
            return df.select(self._ON).distinct()

        unmatched_df = skew_join(
            new_relations, get_distinct_keys(addresses), self._ON, "anti"
        )
        unmatched_df = unmatched_df.withColumns(
            {"batch": F.lit(batch_id).cast(LONG), DELETED_COLUMN: F.lit(False)}
        )
        buffered_df = self.waiting.read(new_addresses, before=batch_id)
        matched_keys = skew_join(
            buffered_df, get_distinct_keys(new_addresses), self._ON, "semi"
        ).select(self.waiting.keys)
        buffer_changes = union_all(
            [
                unmatched_df,
                matched_keys.distinct().withColumn(DELETED_COLUMN, F.lit(True)),
            ]
        )
        _merge_all(
            self.spark,
            [(self.matches, new_matches), (self.waiting, buffer_changes)],
            batch_id,
        )

    def result(self) -> DataFrame:
        # Read only batches committed to both tables, in case the job stopped between the two merges.
        version_cutoff = min(
            table.next_version() for table in (self.matches, self.waiting)
        )
        df = union_all(
            table.read(before=version_cutoff).withColumn(
                "has_address", F.lit(table is self.matches)
            )
            for table in (self.matches, self.waiting)
        )
        return df.select(*RELATIONS_SCHEMA.names, "has_address", *ADDRESS_ATTRIBUTES)
