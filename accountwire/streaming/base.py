"""Base classes for streaming jobs: a root directory, checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from accountwire.sinks.tables import DEFAULT_NUM_BUCKETS
from accountwire.storage import list_partition_values, scratch_scope, touch


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``.

    Restarting a job with the same root resumes from its checkpoint. None of the jobs uses a
    watermark: rows may arrive arbitrarily late, and the results must still be exact.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(self, source: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the job, passing any ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = self._writer(source).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(source, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to stored tables.

    On restart, Spark replays the last batch with the same id and rows. Writes are tagged with the
    batch id, which each table commits only once, so replays are idempotent.
    """

    output_mode = "append"

    def _prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return source

    @abstractmethod
    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch."""

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self._apply(batch, batch_id)

        return (
            self._prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


class BucketedJob(MicroBatchJob):
    """A job whose tables are bucketed by id. The count, ``buckets``, is recorded on first start.

    With a different count, batches would look up stored rows in the wrong partitions. Later jobs on
    the same root therefore default to the recorded count and reject any other.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root)
        self.buckets = buckets or self._recorded_buckets() or DEFAULT_NUM_BUCKETS

    def _recorded_buckets(self) -> int | None:
        bucket_counts = list_partition_values(
            self.spark, f"{self.root}/layout", "buckets"
        )
        return int(bucket_counts[0]) if bucket_counts else None

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        if (recorded_buckets := self._recorded_buckets()) is None:
            touch(self.spark, f"{self.root}/layout/buckets={self.buckets}")
        elif recorded_buckets != self.buckets:
            raise ValueError(
                f"{self.root} is divided into {recorded_buckets} buckets, not {self.buckets}."
            )
        return super()._writer(source)
