"""Sinks for keyed messages: Kafka topics and file-backed substitutes."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.operators.numbering import number_rows
from accountwire.schemas import STRING, TOPIC_MESSAGES_SCHEMA, build_schema
from accountwire.sinks.tables import BatchTable
from accountwire.storage import materialize, scratch_scope

MESSAGE_SCHEMA = build_schema(key=STRING, value=STRING)

# Maps topic partition to offset. Missing partitions start from the earliest offset.
Offsets = Mapping[int, int]

_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
_KAFKA_METADATA_COLUMNS = [
    "offset AS msg_offset",
    "partition AS msg_partition",
    "timestamp AS msg_time",
]
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


class Topic(Protocol):
    """A sink for ``key``/``value`` messages, where a null value is a tombstone."""

    # Whether batch writes are atomic and idempotent.
    atomic: ClassVar[bool]

    def send(self, messages_df: DataFrame, batch: str) -> None:
        """Publish the messages under the given batch ID."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic."""


class PartitionedLog(Topic, Protocol):
    """A topic with sequential offsets per partition. All non-atomic topics must implement this."""

    def end_offsets(self, spark: SparkSession) -> Offsets:
        """Return the next offset to be written in each partition."""

    def read(self, spark: SparkSession, since: Offsets | None = None) -> DataFrame:
        """Read messages starting at the ``since`` offsets, with ``msg_partition`` and ``msg_offset``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet batches, for local runs, test environments and archives."""

    path: str
    codec: str | None = None
    atomic: ClassVar[bool] = True

    def _table(self, spark: SparkSession) -> BatchTable:
        return BatchTable(
            spark, self.path, MESSAGE_SCHEMA, batch_type=STRING, codec=self.codec
        )

    def send(self, messages_df: DataFrame, batch: str) -> None:
        """Publish the messages unless the batch is already committed."""
        self._table(messages_df.sparkSession).append(messages_df, batch)

    def staged(
        self, messages_df: DataFrame, batch: str
    ) -> AbstractContextManager[None]:
        """Stage the messages and publish them as a new batch if the ``with`` block succeeds."""
        return self._table(messages_df.sparkSession).staged(messages_df, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read messages from all committed batches, including the ``batch`` column."""
        return self._table(spark).read()


@dataclass(frozen=True)
class FolderLog:
    """A file-backed log with partitions and offsets, for environments without a broker.

    Its files use the topic archive schema, so all consumers and monitors can read them. Like Kafka,
    it preserves per-key ordering within a task and does not deduplicate resent batches.
    """

    path: str
    partitions: int = 12
    atomic: ClassVar[bool] = False

    def _table(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, self.path, TOPIC_MESSAGES_SCHEMA)

    @staticmethod
    def _offset_in(offsets: Offsets) -> Column:
        cases = (
            F.when(F.col("msg_partition") == partition, offset)
            for partition, offset in offsets.items()
        )
        return F.coalesce(*cases, F.lit(0))

    def restore(self, archive: DataFrame) -> None:
        """Append archived messages, preserving their partitions and offsets."""
        table = self._table(archive.sparkSession)
        table.append(archive, next(table.newest_first(), -1) + 1)

    def send(self, messages_df: DataFrame, batch: str) -> None:
        """Append messages, hash-partitioned by key. Null keys are spread across partitions."""
        spark = messages_df.sparkSession
        row_id = F.monotonically_increasing_id().alias("serial")
        partition_hash = F.when(F.isnull("msg_key"), F.col("serial")).otherwise(
            F.hash("msg_key")
        )
        with scratch_scope(spark):
            records_df = messages_df.select(*MESSAGE_SCHEMA.names, row_id).toDF(
                "msg_key", "msg_value", "serial"
            )
            records_df = records_df.withColumn(
                "msg_partition", F.pmod(partition_hash, self.partitions).cast("int")
            )
            numbered_df = number_rows(
                materialize(records_df), ["msg_partition"], ["serial"]
            )
            offset = self._offset_in(self.end_offsets(spark)) + F.col("position")
            self.restore(
                numbered_df.withColumns({"msg_offset": offset, "msg_time": F.now()})
            )

    def end_offsets(self, spark: SparkSession) -> Offsets:
        """Return the next offset to be written in each partition."""
        by_partition = self._table(spark).read().groupBy("msg_partition")
        return dict(by_partition.agg(F.max("msg_offset") + 1).collect())

    def read(self, spark: SparkSession, since: Offsets | None = None) -> DataFrame:
        """Read messages starting at the ``since`` offsets, skipping files that end before them."""
        messages_df = self._table(spark).read()
        for partition, offset in (since or {}).items():
            messages_df = messages_df.filter(
                f"msg_partition != {partition} OR msg_offset >= {offset}"
            )
        return messages_df.drop("batch").withColumnsRenamed(
            {"msg_key": "key", "msg_value": "value"}
        )


@dataclass(frozen=True)
class Credentials:
    """A SASL username and password, kept out of logs and error messages."""

    key: str = field(repr=False)
    secret: str = field(repr=False)

    def __post_init__(self) -> None:
        if not self.key or not self.secret:
            raise ValueError("Kafka credentials need both a key and a secret.")

    def jaas_config(self, mechanism: str) -> str:
        """Build the JAAS config string for a SASL mechanism."""
        if mechanism not in _LOGIN_MODULES:
            raise ValueError(
                f"A key and secret cannot log in with SASL mechanism {mechanism}."
            )
        key, secret = (
            text.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")
            for text in (self.key, self.secret)
        )
        return f'{_LOGIN_MODULES[mechanism]} required username="{key}" password="{secret}";'


def _kafka_classes(spark: SparkSession):
    """Return the JVM package of the Kafka client that ships with Spark's connector."""
    return spark._jvm.org.apache.kafka


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, written by the executors through Spark's Kafka connector.

    ``client`` holds unprefixed Kafka client properties, such as ``bootstrap.servers`` and
    ``security.protocol``. Delivery is at-least-once: a retried task resends its messages.
    """

    name: str
    client: Mapping[str, str]
    credentials: Credentials | None = None
    atomic: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if not self.name or not self.client.get("bootstrap.servers"):
            raise ValueError("A Kafka topic needs a name and bootstrap.servers.")

    def options(self) -> dict[str, str]:
        """Build the connector's broker connection options."""
        client_config = dict(self.client)
        if self.credentials is not None:
            mechanism = client_config.setdefault("sasl.mechanism", "PLAIN")
            client_config["sasl.jaas.config"] = self.credentials.jaas_config(mechanism)
        return {f"kafka.{name}": str(value) for name, value in client_config.items()}

    def records(self, messages_df: DataFrame) -> DataFrame:
        """Build the rows that the connector converts to producer records."""
        return messages_df.select(
            F.lit(self.name).alias("topic"), *MESSAGE_SCHEMA.names
        )

    def send(self, messages_df: DataFrame, batch: str) -> None:
        """Publish the messages to Kafka. ``batch`` is ignored."""
        self.records(messages_df).write.format("kafka").options(**self.options()).save()

    def end_offsets(self, spark: SparkSession) -> Offsets:
        """Return the next offset to be written in each partition, without fetching messages."""
        consumer_config = {
            name.removeprefix("kafka."): value for name, value in self.options().items()
        }
        consumer_config |= {
            "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
            "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
        }
        kafka = _kafka_classes(spark)
        with closing(kafka.clients.consumer.KafkaConsumer(consumer_config)) as consumer:
            partitions = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            offsets = consumer.endOffsets(
                [kafka.common.TopicPartition(self.name, p) for p in partitions]
            )
            return {
                topic_partition.partition(): offset
                for topic_partition, offset in offsets.items()
            }

    def read(self, spark: SparkSession, since: Offsets | None = None) -> DataFrame:
        """Read retained messages starting at ``since``, with partition, offset and timestamp.

        If the requested offsets have expired, the read fails instead of returning partial data.
        """
        options = {**self.options(), "subscribe": self.name}
        if since:
            # The connector requires an offset for every partition, even new ones; -2 means earliest.
            starting_offsets = {
                partition: since.get(partition, -2)
                for partition in self.end_offsets(spark)
            }
            options["startingOffsets"] = json.dumps({self.name: starting_offsets})
        reader = spark.read.format("kafka").options(**options)
        return reader.load().selectExpr(
            "string(key) AS key", "string(value) AS value", *_KAFKA_METADATA_COLUMNS
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offsets, in the schema the monitoring jobs expect."""
        reader = spark.readStream.format("kafka").options(
            **self.options(), subscribe=self.name, startingOffsets="earliest"
        )
        return reader.load().selectExpr(
            *_KAFKA_METADATA_COLUMNS,
            "string(key) AS msg_key",
            "string(value) AS msg_value",
        )
