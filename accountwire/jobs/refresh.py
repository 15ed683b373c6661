"""Incrementally refresh the feed from deliveries that each contain a subset of the accounts."""

from __future__ import annotations

import logging
import math
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accountwire.concurrency import map_concurrently
from accountwire.functions.times import DateTimePatterns
from accountwire.jobs.deliveries import DeliveryRun
from accountwire.jobs.outbox import send_once
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.bloom import KeySet
from accountwire.operators.envelope import Envelope
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import distinct_dates, drop_null_keys
from accountwire.plans import changes, landing
from accountwire.plans.contracts import RELATION_KEY
from accountwire.schemas import DATE, FEED_SCHEMAS, STRING, Extract, build_schema
from accountwire.sinks.tables import (
    TARGET_ROWS_PER_BUCKET,
    BatchTable,
    KeyedTable,
    assign_bucket,
)
from accountwire.sinks.topics import Topic
from accountwire.sources.csv_files import MalformedRecordsError, refuse_malformed
from accountwire.sources.records import STRICT_TIME_FORMATS
from accountwire.storage import materialize, list_partition_values, scratch_scope, touch

log = logging.getLogger(__name__)

# Delivered records replace all existing rows in their feed's table with the same merge key.
MERGE_KEYS = {
    "accounts": "account_id",
    "parties": "account_id",
    "party_address": "party_id",
}

_HOLDINGS_TABLE = "holdings"


class IncrementalFeed:
    """Maintains the three feed tables under ``root`` and publishes contracts changed by deliveries.

    Each delivery is merged with its date as the version, so the tables can be read as they were
    before it. Every step is idempotent, and an interrupted run resumes where it stopped.

    Tables are bucketed by merge key, and an index table maps each party to every account it has
    ever held. A delivery reads only the buckets of the accounts and parties it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topic: Topic,
        envelope: Envelope = CONTRACT_ENVELOPE,
        forms: DateTimePatterns = STRICT_TIME_FORMATS,
    ) -> None:
        self.spark, self.root = spark, root
        self.topic = topic
        self.envelope = envelope
        self.forms = forms
        message_schema = build_schema(key=STRING, value=STRING, change_kind=STRING)
        self.sent = BatchTable(
            spark, f"{root}/sent", message_schema, "delivery_date", DATE
        )

    @cached_property
    def tables(self) -> dict[str, KeyedTable]:
        """The feed tables and the party-to-account index table, keyed by name."""
        if not (bucket_markers := self._marked("layout", "buckets")):
            raise LookupError(f"The feed under {self.root} has not been initialized.")
        [num_buckets] = map(int, bucket_markers)

        def build_table(
            name: str, schema: StructType, keys: list[str], bucket_key: str
        ) -> KeyedTable:
            bucket = assign_bucket(bucket_key, num_buckets) if num_buckets > 1 else None
            return KeyedTable(
                self.spark, f"{self.root}/{name}", schema, keys, part=bucket
            )

        feed_tables = {
            feed: build_table(feed, FEED_SCHEMAS[feed], [key], key)
            for feed, key in MERGE_KEYS.items()
        }
        holdings_schema = build_schema(party_id=STRING, account_id=STRING)
        return feed_tables | {
            _HOLDINGS_TABLE: build_table(
                _HOLDINGS_TABLE, holdings_schema, [], "party_id"
            )
        }

    def initialize(
        self, extract: Extract, rows_per_bucket: int = TARGET_ROWS_PER_BUCKET
    ) -> None:
        """Seed the tables from an extract, unless already initialized. Nothing is published.

        The bucket count is fixed here, targeting about ``rows_per_bucket`` relations per bucket.
        """
        if not self._marked("layout", "buckets"):
            num_buckets = max(math.ceil(extract.relations.count() / rows_per_bucket), 1)
            touch(self.spark, f"{self.root}/layout/buckets={num_buckets}")
        self._merge(extract, version=0)

    def apply_deliveries(self, lines: DataFrame) -> list[DeliveryRun]:
        """Apply pending deliveries in date order and return the result of each.

        A malformed delivery is reported once and applied when redelivered with corrections. If a
        later delivery has already started, a corrected or late-arriving one would overwrite newer
        records, so it is reported on every run until its records are resent under a new date.
        """
        completed_dates, rejected_dates = (
            self._marked(state, "delivery_date") for state in ("done", "refused")
        )
        runs = []
        for delivery_date in distinct_dates(lines, "delivery_date"):
            if delivery_date.isoformat() in completed_dates:
                continue
            try:
                with scratch_scope(self.spark):
                    runs.append(
                        self._apply(
                            lines.filter(F.col("delivery_date") == delivery_date),
                            delivery_date,
                        )
                    )
            except MalformedRecordsError as error:
                if delivery_date.isoformat() not in rejected_dates:
                    runs.append(DeliveryRun(delivery_date, failure=str(error)))
        for run in (run for run in runs if run.failure):
            log.warning(
                "The delivery of %s was refused. %s", run.delivery_date, run.failure
            )
            touch(self.spark, f"{self.root}/refused/delivery_date={run.delivery_date}")
        return runs

    def _marked(self, folder: str, partition_column: str) -> list[str]:
        return list_partition_values(
            self.spark, f"{self.root}/{folder}", partition_column
        )

    def _merge(self, extract: Extract, version: int) -> None:
        updates = {
            feed: drop_null_keys(df, [MERGE_KEYS[feed]]) for feed, df in extract.feeds()
        }
        updates[_HOLDINGS_TABLE] = drop_null_keys(extract.relations, RELATION_KEY)
        tables = self.tables
        map_concurrently(
            self.spark, lambda name: tables[name].merge(updates[name], version), updates
        )

    def _apply(self, lines: DataFrame, delivery_date: date) -> DeliveryRun:
        records = {
            feed: landing.records(lines, feed, self.forms) for feed in FEED_SCHEMAS
        }
        refuse_malformed(records)
        version = delivery_date.toordinal()
        run_id = f"delivery-{delivery_date}"
        latest_version = max(table.next_version() for table in self.tables.values()) - 1
        if version < latest_version:
            latest_date = date.fromordinal(latest_version)
            return DeliveryRun(
                delivery_date,
                failure=f"It is sound, but comes after that of {latest_date}.",
            )
        self._merge(Extract(*records.values()), version)
        if not self.sent.has(delivery_date):
            self.sent.replace(self._change_messages(version), delivery_date)
        messages = self.sent.read([delivery_date])
        send_once(
            self.spark, lambda: messages, self.topic, f"{self.root}/outbox", run_id
        )
        touch(self.spark, f"{self.root}/done/delivery_date={delivery_date}")
        return DeliveryRun(delivery_date, run_id=run_id)

    def _change_messages(self, version: int) -> DataFrame:
        """Build change messages, diffing only accounts affected directly or through a party."""
        *tables, holdings = self.tables.values()
        delivered = Extract(*(table.merged_in(version) for table in tables))
        address_keys = KeySet.of(delivered.addresses, ["party_id"])
        account_id_dfs = (
            df.select("account_id")
            for df in (*delivered[:2], holdings.lookup(address_keys))
        )
        account_keys = KeySet.of(union_all(account_id_dfs), ["account_id"])
        keys_by_table = dict(zip(tables, (account_keys, account_keys, address_keys)))
        old = Extract(
            *map_concurrently(
                self.spark, lambda t: t.lookup(keys_by_table[t], version), tables
            )
        )
        new = Extract(*map(_replace_by_key, old, delivered, MERGE_KEYS.values()))

        changed = materialize(changes.find_changed_contracts(old, new))
        related_party_keys = KeySet.of(
            old.relations.unionByName(delivered.relations), ["party_id"]
        )
        relations = skew_join(
            new.relations, changed.select("account_id"), ["account_id"], "semi"
        )
        addresses = self.tables["party_address"].lookup(related_party_keys, version + 1)
        return changes.build_change_messages(
            Extract(changed, relations, addresses), self.envelope
        )


def _replace_by_key(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    return delivered.unionByName(
        skew_join(stored, delivered.select(key).distinct(), [key], "anti")
    )
