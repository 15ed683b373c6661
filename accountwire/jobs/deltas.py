"""Publish change events between snapshots, with sequence numbers so consumers can order them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from accountwire.jobs.outbox import send_once
from accountwire.operators.latest import distinct_dates
from accountwire.plans import deltas
from accountwire.schemas import INT, STRING, Extract, build_schema
from accountwire.sinks.tables import KeyedTable
from accountwire.sinks.topics import Topic
from accountwire.storage import HIGH_COMPRESSION_CODEC, materialize, scratch_scope


def list_snapshots(history: Extract, current: Extract) -> list[Extract]:
    """Return one extract per load date that has accounts, oldest first, followed by ``current``."""
    return [
        *map(history.on_date, distinct_dates(history.accounts, "load_date")),
        current,
    ]


class DeltaFeed:
    """A change event topic, with a table of per-contract change counts under ``root``.

    Snapshots are numbered from 1. Each is published exactly once, even across failures and reruns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topic: Topic,
        page_size: int = deltas.PAGE_SIZE,
    ) -> None:
        self.spark = spark
        self.root = root
        self.topic = topic
        self.page_size = page_size
        counts_schema = build_schema(account_id=STRING, change_no=INT)
        self.counts = KeyedTable(spark, f"{root}/counts", counts_schema, ["account_id"])

    def publish_states(self, snapshots: Sequence[Extract]) -> None:
        """Publish all unpublished snapshots. Snapshot 1 is diffed against an empty extract."""
        empty_baseline = [
            snapshot.map(lambda df: df.limit(0)) for snapshot in snapshots[:1]
        ]
        for state_no, (old, new) in enumerate(
            pairwise([*empty_baseline, *snapshots]), 1
        ):
            self.publish(old, new, state_no)

    def publish(self, old: Extract, new: Extract, state_no: int) -> None:
        """Publish the changes from the last published snapshot, ``old``, to snapshot ``state_no``."""
        if self.counts.has(state_no):
            return
        if state_no != (expected_state_no := max(self.counts.next_version(), 1)):
            raise ValueError(
                f"State {expected_state_no} comes next, not state {state_no}."
            )
        sequence_columns = {
            "state_no": F.lit(state_no),
            "change_no": F.expr("coalesce(change_no, 0) + 1"),
        }
        with scratch_scope(self.spark):
            changed, old, new = deltas.diff_extracts(old, new)
            changed = changed.join(
                self.counts.read_grouped("account_id"), "account_id", "left"
            )
            changed = materialize(
                changed.withColumns(sequence_columns), codec=HIGH_COMPRESSION_CODEC
            )
            send_once(
                self.spark,
                lambda: deltas.build_messages_from_diff(
                    changed, old, new, self.page_size
                ),
                self.topic,
                f"{self.root}/outbox",
                f"state-{state_no}",
            )
            self.counts.merge(changed, state_no)
