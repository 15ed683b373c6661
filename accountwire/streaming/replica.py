"""A consumer that maintains a replica of the contracts using only change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.concurrency import map_concurrently
from accountwire.functions.json_text import to_json_text
from accountwire.operators.bloom import KeySet
from accountwire.operators.joins import union_all
from accountwire.plans import replica
from accountwire.sinks.tables import DELETED_COLUMN, KeyedTable, assign_bucket
from accountwire.storage import HIGH_COMPRESSION_CODEC, materialize
from accountwire.streaming.base import BucketedJob


class ContractReplica(BucketedJob):
    """Applies the events of a :class:`~accountwire.jobs.deltas.DeltaFeed` to stored tables.

    Events may be duplicated or arrive out of order. After every batch, each stored contract matches
    a version that existed at the producer. A batch reads only the ``buckets`` containing its accounts
    and writes only changed rows. The streaming query itself is stateless.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, root, buckets)
        self.part = (
            assign_bucket("account_id", self.buckets) if self.buckets > 1 else None
        )
        table_options = {"part": self.part, "codec": HIGH_COMPRESSION_CODEC}
        self.contracts, self.elements, self.waiting = (
            KeyedTable(
                spark,
                f"{root}/{name}",
                schema,
                key_columns,
                **table_options,
                arranged=is_prepartitioned,
            )
            for name, schema, key_columns, is_prepartitioned in [
                ("contracts", replica.CONTRACTS_SCHEMA, replica.CONTRACT_KEY, True),
                ("elements", replica.ELEMENTS_SCHEMA, replica.ELEMENT_KEY, True),
                ("waiting", replica.PAGES_SCHEMA, replica.PAGE_KEY, False),
            ]
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        tables = [self.contracts, self.elements, self.waiting]
        row_id = F.monotonically_increasing_id()
        new_pages = replica.parse_pages(replica.extract_change_pages(batch)).withColumn(
            "serial", row_id
        )
        new_pages = materialize(new_pages, self.spark, HIGH_COMPRESSION_CODEC)
        account_keys = KeySet.of(new_pages, replica.CONTRACT_KEY)
        contracts, buffered_pages = map_concurrently(
            self.spark,
            lambda table: table.versions(account_keys, batch_id),
            [self.contracts, self.waiting],
        )
        # Buffered pages get negative serials. Any that have already been applied are not scheduled.
        buffered_pages = replica.parse_pages(
            buffered_pages.filter(~F.col(DELETED_COLUMN)).select(
                *replica.PAGES_SCHEMA.names
            )
        )
        pages = new_pages.union(
            materialize(
                buffered_pages.withColumn("serial", -1 - row_id),
                codec=HIGH_COMPRESSION_CODEC,
            )
        )
        schedule = materialize(replica.schedule_pending_pages(pages, contracts))

        due_entries = schedule.filter("is_due")
        updated_keys = KeySet.of(
            due_entries.filter("change_no > 1"), replica.CONTRACT_KEY
        )
        due_pages = KeySet.of(due_entries, ["serial"]).matching_in_place(pages)
        deferred_pages = KeySet.of(schedule.filter("NOT is_due"), ["serial"]).matching(
            new_pages
        )
        deferred_pages = replica.serialize_pages(deferred_pages).withColumn(
            DELETED_COLUMN, F.lit(False)
        )
        buffer_tombstones = due_entries.filter("serial < 0").withColumn(
            DELETED_COLUMN, F.lit(True)
        )
        contracts, elements = (
            table.versions(updated_keys, batch_id) for table in tables[:2]
        )
        elements = replica.apply_element_changes(elements, due_pages, self.part)
        changes_by_table = {
            self.contracts: replica.apply_contract_changes(
                contracts, due_pages, self.part
            ),
            self.elements: elements.withColumn(DELETED_COLUMN, ~F.col("is_present")),
            self.waiting: union_all([deferred_pages, buffer_tombstones]),
        }
        map_concurrently(
            self.spark,
            lambda table: table.merge(changes_by_table[table], batch_id),
            tables,
        )

    def result(self) -> DataFrame:
        """Return the nullable JSON ``payload``, ``applied_count`` and ``last_state`` per ``msg_key``."""
        tables = self.contracts, self.elements
        version_cutoff = min(table.next_version() for table in tables)
        grouped_dfs = (
            table.read_grouped("account_id", version_cutoff) for table in tables
        )
        contracts = replica.rebuild_contract_payloads(*grouped_dfs)
        contracts = contracts.withColumn("payload", to_json_text("payload"))
        return contracts.withColumnRenamed("account_id", "msg_key")
