"""Resumable, exactly-once publishing using the outbox pattern."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.operators.envelope import order_by_page
from accountwire.sinks.tables import has_success_marker, write_with_success_marker
from accountwire.sinks.topics import MESSAGE_SCHEMA, PartitionedLog, Offsets, Topic
from accountwire.storage import (
    exists,
    materialize,
    list_partition_values,
    read_text_file,
    scratch_scope,
    touch,
    write_text_atomic,
)

log = logging.getLogger(__name__)


def _with_digest(messages: DataFrame) -> DataFrame:
    """Add a deduplication key. Event IDs make values unique; tombstones are identified by key."""
    return messages.withColumn("digest", F.struct("key", F.unhex(F.sha2("value", 256))))


@dataclass(frozen=True)
class Outbox:
    """One run's events, persisted under ``path`` before sending, with a ledger to track progress.

    Persisting the events keeps their IDs stable. They are sent in slices, with a ledger marker
    written before and after each. The first marker records the topic's end offsets. An unconfirmed
    slice may be partially sent, so a restart reads the topic from those offsets and sends only the
    missing messages. All pages for a key belong to the same slice and are sent in order.
    """

    spark: SparkSession
    path: str
    run_id: str
    slices: int = 8

    def publish(
        self,
        build_messages: Callable[[], DataFrame],
        topic: Topic,
        max_slices: int | None = None,
    ) -> int:
        """Send up to ``max_slices`` pending slices and return the number sent.

        ``build_messages`` is called only if the run's events have not been persisted yet.
        """
        if not has_success_marker(self.spark, self._events):
            slice_column = F.pmod(
                F.xxhash64(F.coalesce("key", "value")), self.slices
            ).alias("slice")
            sliced_messages = build_messages().select(
                *MESSAGE_SCHEMA.names, slice_column
            )
            write_with_success_marker(
                sliced_messages, self._events, partition_by=["slice"]
            )
        slices_to_send = self.pending()[:max_slices]
        for slice_id in slices_to_send:
            self._send(slice_id, topic)
        return len(slices_to_send)

    def pending(self) -> list[str]:
        """Return the IDs of persisted slices that are not marked as sent in the ledger."""
        slice_ids = list_partition_values(self.spark, self._events, "slice")
        return [
            slice_id
            for slice_id in slice_ids
            if not exists(self.spark, self._mark(slice_id, "sent"))
        ]

    def receipts(self, topic: PartitionedLog) -> DataFrame:
        """Read this run's messages back from the topic, beginning at the run's starting offsets."""
        slice_ids = list_partition_values(self.spark, self._events, "slice")
        if not slice_ids or not exists(self.spark, self._mark(slice_ids[0], "begun")):
            return topic.read(self.spark).limit(0)
        published = _with_digest(topic.read(self.spark, self._start_of(slice_ids[0])))
        stored = _with_digest(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._events)
        )
        return published.join(stored, "digest", "semi").drop("digest")

    @property
    def _events(self) -> str:
        return f"{self.path}/{self.run_id}/events"

    def _mark(self, slice_id: str, state: str) -> str:
        return f"{self.path}/{self.run_id}/ledger/{slice_id}.{state}"

    def _start_of(self, slice_id: str) -> Offsets:
        saved_offsets = json.loads(
            read_text_file(self.spark, self._mark(slice_id, "begun")) or "{}"
        )
        return {int(partition): offset for partition, offset in saved_offsets.items()}

    def _unsent(
        self, messages: DataFrame, slice_id: str, topic: PartitionedLog
    ) -> DataFrame:
        if not exists(self.spark, start_marker := self._mark(slice_id, "begun")):
            write_text_atomic(
                self.spark, start_marker, json.dumps(topic.end_offsets(self.spark))
            )
            return messages
        published = _with_digest(topic.read(self.spark, self._start_of(slice_id)))
        return materialize(
            _with_digest(messages).join(published, "digest", "anti").drop("digest")
        )

    def _send(self, slice_id: str, topic: Topic) -> None:
        messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            f"{self._events}/slice={slice_id}"
        )
        with scratch_scope(self.spark):
            if not topic.atomic:
                messages = order_by_page(self._unsent(messages, slice_id, topic))
            topic.send(messages, f"{self.run_id}-{slice_id}")
        touch(self.spark, self._mark(slice_id, "sent"))
        log.info("Sent slice %s of %s", slice_id, self.run_id)


def send_once(
    spark: SparkSession,
    build_messages: Callable[[], DataFrame],
    topic: Topic,
    outbox_dir: str,
    batch: str,
) -> None:
    """Send a batch idempotently, using an outbox under ``outbox_dir`` for non-atomic topics."""
    if topic.atomic:
        topic.send(build_messages(), batch)
    else:
        Outbox(spark, outbox_dir, batch, slices=1).publish(build_messages, topic)
