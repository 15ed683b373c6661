"""Read feed tables from Parquet directories or a catalog database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire import schemas
from accountwire.operators.joins import clear_partitioning
from accountwire.schemas import FEED_ID_COLUMNS, FEED_SCHEMAS, Extract
from accountwire.storage import qualify_path, scratch_folder

HISTORY_TABLES = {
    "accounts": "account_history",
    "parties": "party_history",
    "party_address": "address_history",
}
_DECLARED_SCHEMAS = {
    **FEED_SCHEMAS,
    **{HISTORY_TABLES[feed]: schema for feed, schema in FEED_SCHEMAS.items()},
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, either a Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    if table_name not in _DECLARED_SCHEMAS:
        return spark.read.parquet(table_path(data_dir, table_name))
    schema = _DECLARED_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table_name))
        .select(schema.names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table from ``data_dir`` as a stream that picks up new files as they arrive."""
    # The file source takes a directory or a glob; a glob also matches a single-file table.
    escaped_dir = re.sub(r"([\[\]{}*?\\])", r"\\\1", data_dir)
    reader = spark.readStream.schema(_DECLARED_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(escaped_dir, f"{{{table_name}}}"))


def read_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read the current extract from ``data_dir``."""
    return Extract(*(read_table(spark, data_dir, feed) for feed in FEED_SCHEMAS))


def read_history(spark: SparkSession, data_dir: str) -> Extract:
    """Read all historical extracts from ``data_dir``, each identified by its load date."""
    return Extract(
        *(read_table(spark, data_dir, HISTORY_TABLES[feed]) for feed in FEED_SCHEMAS)
    )


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", r"\'") + "'"


def describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the catalog metadata of a table or partition, keyed by property name."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {name: value for name, value, _ in reversed(rows)}


def get_bucket_counts(spark: SparkSession, database: str) -> dict[str, int]:
    """Return each feed table's bucket count, or an empty dict unless all are bucketed by id."""
    bucket_counts = {}
    for feed, id_column in FEED_ID_COLUMNS.items():
        metadata = describe_table(spark, f"{database}.{feed}")
        if metadata.get("Bucket Columns") != f"[`{id_column}`]":
            return {}
        bucket_counts[feed] = int(metadata["Num Buckets"])
    return bucket_counts


def read_catalog_extract(
    spark: SparkSession, database: str, in_buckets: bool = False
) -> Extract:
    """Read each feed from the table of the same name, with the declared column order and types.

    Bucketing would send a hot key to a single task, so it is hidden from the planner by default.
    Plans that handle skew themselves can set ``in_buckets`` to preserve it.
    """
    hide_bucketing = not in_buckets and get_bucket_counts(spark, database)

    def read_feed(feed: str) -> DataFrame:
        df = spark.table(f"{database}.{feed}")
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in FEED_SCHEMAS[feed])
        )
        return clear_partitioning(df, [FEED_ID_COLUMNS[feed]]) if hide_bucketing else df

    return Extract(*map(read_feed, FEED_SCHEMAS))


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in scratch storage, yield its name and drop it on exit."""
    database = f"accountwire_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {quote_sql_string(scratch_folder(spark, 'database'))}"
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


@contextmanager
def mounted_database(
    spark: SparkSession, data_dir: str, history: bool = False
) -> Iterator[str]:
    """Register the feeds in ``data_dir`` as external tables in a new database and yield its name.

    The database is dropped on exit; the external tables' data files are left untouched.
    """
    with scratch_database(spark) as database:
        for feed, schema in FEED_SCHEMAS.items():
            path = qualify_path(
                spark, table_path(data_dir, HISTORY_TABLES[feed] if history else feed)
            )
            spark.catalog.createTable(f"{database}.{feed}", path, "parquet", schema)
        yield database
