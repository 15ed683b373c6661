"""Structured Streaming jobs that consume the topic."""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from accountwire.functions.columns import alias_columns
from accountwire.functions.times import utc_hour
from accountwire.operators.latest import deduplicate_within_batches, drop_null_keys
from accountwire.plans.topic import SUMMARY_PAYLOAD, is_readable_contract
from accountwire.schemas import TIMESTAMP, INT, LONG, STRING, build_schema
from accountwire.sinks.tables import DELETED_COLUMN, KeyedTable
from accountwire.sources.events import (
    account_columns,
    element_count,
    parse_events,
    parse_messages,
    prune_payload_schema,
)
from accountwire.streaming.base import MicroBatchJob, StreamJob

LATE_THRESHOLD_SECONDS = 3600


class _AggregateJob(MicroBatchJob):
    """Materializes a streaming aggregate by upserting each micro-batch's changed keys into a table.

    Partial aggregation runs in each task first, so a hot key sends few rows to its state partition.
    """

    output_mode = "update"
    schema: ClassVar[StructType]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = KeyedTable(spark, f"{root}/table", self.schema, self.keys)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Force evaluation: Spark only commits a batch's state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        self.table.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestContracts(_AggregateJob):
    """Maintains the latest state of each contract.

    Events are ordered by their header timestamp and tombstones by their message timestamp.
    Tombstones stay in the state store, so replaying an old event cannot restore a deleted contract.
    """

    keys = ["msg_key"]
    schema = build_schema(
        msg_key=STRING,
        as_of=TIMESTAMP,
        event_id=STRING,
        source_sys=STRING,
        tax_id=STRING,
        branch_code=STRING,
        country=STRING,
        element_count=INT,
    )

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        is_tombstone = F.isnull("msg_value")
        valid_df = parse_messages(
            drop_null_keys(source_df, self.keys), SUMMARY_PAYLOAD
        ).filter(is_tombstone | (is_readable_contract() & F.isnotnull("event_time")))
        account_cols = account_columns()
        state_cols = {
            "as_of": F.coalesce("event_time", "msg_time"),
            "msg_partition": "msg_partition",
            "msg_offset": "msg_offset",
            DELETED_COLUMN: is_tombstone,
            "event_id": "event_id",
            **{
                name: account_cols[name]
                for name in self.schema.names
                if name in account_cols
            },
            "element_count": F.coalesce(element_count(), F.lit(0)),
        }
        latest_df = valid_df.groupBy(self.keys).agg(
            F.max(F.struct(*alias_columns(state_cols))).alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*")


class HourlyVolume(_AggregateJob):
    """Counts events, bytes and late arrivals by event-time hour (UTC) and source system."""

    keys = ["hour_start", "source_sys"]
    schema = build_schema(
        hour_start=TIMESTAMP,
        source_sys=STRING,
        event_count=LONG,
        value_bytes=LONG,
        late_count=LONG,
    )

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("msg_time") - F.unix_micros("event_time")
        events_df = parse_events(
            source_df, prune_payload_schema("sourceSystemIdentifier")
        )
        return (
            events_df.filter(F.isnotnull("event_time"))
            .groupBy(
                utc_hour("event_time").alias("hour_start"),
                account_columns()["source_sys"].alias("source_sys"),
            )
            .agg(
                F.count("*").alias("event_count"),
                F.sum(F.octet_length("msg_value")).alias("value_bytes"),
                F.count_if(delay_micros > LATE_THRESHOLD_SECONDS * 1_000_000).alias(
                    "late_count"
                ),
            )
        )


class UniqueEvents(StreamJob):
    """Deduplicates events with no watermark and appends them to a Parquet directory.

    The state store holds only a 32-byte digest per event. With ``thin_floods``, duplicates that are
    read together are dropped before the shuffle, so a heavily duplicated message does not skew one
    task. This sends every message through a Python worker, which the job otherwise avoids.
    """

    schema = build_schema(
        msg_key=STRING, msg_value=STRING, event_id=STRING, event_time=TIMESTAMP
    )

    def __init__(
        self, spark: SparkSession, root: str, thin_floods: bool = False
    ) -> None:
        super().__init__(spark, root)
        self.thin_floods = thin_floods

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        # The prefix distinguishes an empty key from a null key.
        prefixed_key = F.coalesce(F.concat(F.lit("="), "msg_key"), F.lit(""))
        dedup_key = F.concat(F.sha2("msg_value", 256), prefixed_key)
        messages_df = drop_null_keys(source_df, ["msg_value"]).select(
            "msg_key", "msg_value", F.unhex(F.sha2(dedup_key, 256)).alias("digest")
        )
        if self.thin_floods:
            messages_df = deduplicate_within_batches(messages_df, "digest")
        deduplicated_df = messages_df.dropDuplicates(["digest"])
        events_df = parse_events(deduplicated_df, prune_payload_schema()).select(
            self.schema.names
        )
        return events_df.writeStream.format("parquet").option(
            "path", f"{self.root}/events"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/events")
