"""A fake message broker for crash recovery tests."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import functions as F

from accountwire.sinks.topics import MESSAGE_SCHEMA
from tests.support import create_df, records


class Stopped(Exception):
    """Raised to simulate a process crash."""


@dataclass
class FlakyBroker:
    """A fake broker that fails once, after receiving ``stop_after`` messages in total.

    Like Kafka, it retains messages delivered before a failure. It has a single partition,
    interleaves producer tasks round-robin, and records the offsets read from it in ``fetched``.
    """

    stop_after: int | None = None
    received: list[dict] = field(default_factory=list)
    fetched: list[int] = field(default_factory=list)
    atomic: ClassVar[bool] = False

    def send(self, messages_df, batch):
        rows = records(
            messages_df.select(
                *MESSAGE_SCHEMA.names, F.monotonically_increasing_id().alias("n")
            )
        )
        for message in sorted(rows, key=lambda message: message.pop("n") % 2**33):
            self.received.append(message)
            if len(self.received) == self.stop_after:
                raise Stopped

    def end_offsets(self, spark):
        return {0: len(self.received)}

    def read(self, spark, since=None):
        start_offset = (since or {}).get(0, 0)
        self.fetched += range(start_offset, len(self.received))
        return create_df(spark, self.received[start_offset:], MESSAGE_SCHEMA)
