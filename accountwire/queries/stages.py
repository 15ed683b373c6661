"""Intermediate output of each pipeline stage, for tracing event values back to their source.

Nested values are serialised to JSON exactly as they appear in an event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire import layout
from accountwire.functions.cells import insert_cell, insert_cells
from accountwire.functions.json_text import to_json_text
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.plans import changes, contracts
from accountwire.sinks.topics import KafkaTopic
from accountwire.sources.tables import (
    mounted_database,
    read_catalog_extract,
    read_extract,
    read_history,
    read_table,
)
from accountwire.storage import materialize

_CELL_NAMES = [
    "source_cell",
    "start_cell",
    "title_cell",
    "tax_cell",
    "branch_cell",
    "country_cell",
]
_PREVIEW_TIME = "2025-06-30T02:00:00Z"


def _to_json_columns(values: dict[str, Column | str]) -> list[Column]:
    return [to_json_text(value).alias(name) for name, value in values.items()]


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account rows from a catalog database, as the daily job does."""
    with mounted_database(spark, data_dir) as database:
        return read_catalog_extract(spark, database).accounts


def active_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account rows included in an active-only run."""
    return read_extract(spark, data_dir).active_only().accounts


def title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each account row into one row per title line, with its position and type."""
    lines = F.posexplode(layout.account_values()["contractTitle"]).alias(
        "index", "line"
    )
    return (
        read_table(spark, data_dir, "accounts")
        .select("account_id", lines)
        .selectExpr(
            "account_id",
            "index + 1 AS line_no",
            f"line.{layout.TITLE_TAG} AS line_type",
            f"line.{layout.TITLE_TEXT} AS line_text",
        )
    )


def active_account_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six change cells for each active account row."""
    cells = dict(zip(_CELL_NAMES, contracts.account_cells()))
    return active_filter(spark, data_dir).select("account_id", *_to_json_columns(cells))


def party_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three change cells for each relation row."""
    cells = insert_cells(layout.RELATION_FIELDS).values()
    names = ["party_cell", "type_cell", "start_cell"]
    return read_table(spark, data_dir, "parties").select(
        "account_id", "party_id", *_to_json_columns(dict(zip(names, cells)))
    )


def address_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change cell for each address row."""
    addresses = contracts.address_lookup(
        read_table(spark, data_dir, "party_address")
    ).rows
    return addresses.select(
        "party_id", *_to_json_columns({"address_cell": insert_cell("address")})
    )


def _join_relations_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    _, relations, addresses = read_extract(spark, data_dir)
    return contracts.address_lookup(addresses).enrich(relations, has_hot_key=True)


def party_address_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one array element per relation row and party address, before aggregation."""
    return _join_relations_with_addresses(spark, data_dir).select(
        "account_id",
        "party_id",
        *_to_json_columns({"element": layout.relation_element()}),
    )


def changed_party_address_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relation elements for contracts added or changed since the previous extract."""
    previous = changes.previous_extract(read_history(spark, data_dir))
    current = read_extract(spark, data_dir)
    changed_contracts = materialize(changes.find_changed_contracts(previous, current))
    _, relations, addresses = changes.prune_to_changed_contracts(
        changed_contracts, current
    )
    return (
        contracts.address_lookup(addresses)
        .enrich(relations, has_hot_key=True)
        .select(
            "account_id",
            "party_id",
            *_to_json_columns({"element": layout.relation_element()}),
        )
    )


def collect_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relations into an array per account ID, including IDs with no matching account."""
    relation_arrays = contracts.relation_nesting().collect(
        _join_relations_with_addresses(spark, data_dir)
    )
    return relation_arrays.select(
        "account_id", *_to_json_columns({"party_relations": layout.RELATION_LIST})
    )


def entity_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account row's change cells and relation array, before the envelope is added."""
    columns = dict(
        zip(
            [*_CELL_NAMES, "party_relations"],
            [*layout.ACCOUNT_FIELDS, layout.RELATION_LIST],
        )
    )
    documents = contracts.build_contract_documents(read_extract(spark, data_dir))
    return documents.select("account_id", *_to_json_columns(columns))


def _build_deterministic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    event_time = F.lit(_PREVIEW_TIME).cast("timestamp")
    return contracts.build_deterministic_events(
        read_extract(spark, data_dir), event_time
    )


def event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's header, keys and payload, with a deterministic ID and timestamp."""
    columns = {
        "event_header": "eventHeader",
        "event_keys": "keys",
        "payload": "payload",
    }
    return _build_deterministic_events(spark, data_dir).select(
        *_to_json_columns(columns)
    )


def keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each event as a message ``key`` and ``value``, with a deterministic ID and timestamp."""
    return CONTRACT_ENVELOPE.encode(_build_deterministic_events(spark, data_dir))


def keyed_json_fragments(
    spark: SparkSession, data_dir: str, size: int = 4096
) -> DataFrame:
    """Build ``keyed_json`` messages in fragments of about ``size`` bytes without collecting arrays."""
    extract = read_extract(spark, data_dir)
    return contracts.build_event_fragments(
        extract._replace(accounts=contracts.with_deterministic_ids(extract.accounts)),
        fragment_bytes=size,
        event_id=F.col("event_id"),
        event_time=F.lit(_PREVIEW_TIME).cast("timestamp"),
    )


def kafka_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records the Kafka connector would receive. Dry run: no broker is contacted."""
    topic = KafkaTopic("contracts", {"bootstrap.servers": "broker.invalid:9092"})
    return topic.records(
        contracts.build_contract_messages(read_extract(spark, data_dir))
    )
