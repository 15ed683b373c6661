"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from accountwire import schemas
from accountwire.schemas import INT, LONG, STRING, Extract, build_schema

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SCHEMAS = {
    **schemas.FEED_SCHEMAS,
    "account_history": schemas.ACCOUNTS_SCHEMA,
    "party_history": schemas.RELATIONS_SCHEMA,
    "address_history": schemas.ADDRESSES_SCHEMA,
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
    "orders": build_schema(
        o_orderkey=LONG, o_orderstatus=STRING, o_orderdate=TimestampNTZType()
    ),
    "lineitem": build_schema(
        l_orderkey=LONG, l_partkey=LONG, l_suppkey=LONG, l_linenumber=INT
    ),
    "supplier": build_schema(s_suppkey=LONG, s_name=STRING),
}


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp with an offset and convert it to UTC."""
    return datetime.fromisoformat(text).astimezone(UTC)


def create_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def extract(spark: SparkSession, accounts=(), relations=(), addresses=()) -> Extract:
    """Build an Extract from account, relation and address rows."""
    tables = zip((accounts, relations, addresses), schemas.FEED_SCHEMAS.values())
    return Extract(*(create_df(spark, rows, schema) for rows, schema in tables))


def write_tables(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def bag(table: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, selecting only ``columns`` if given."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def events(messages_df: DataFrame) -> list[dict]:
    """Collect the messages and parse each value as JSON."""
    return [json.loads(row["value"]) for row in records(messages_df)]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each known table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> list[str]:
    """Assert column order, types and rows match for the query's columns, and return their names."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    columns = expected.column_names
    assert [name for name in actual.column_names if name in columns] == columns
    assert actual.select(columns).schema.types == expected.schema.types
    actual_rows = bag(actual, *columns)
    expected_rows = bag(expected)
    assert (
        list(actual_rows - expected_rows)[:2],
        list(expected_rows - actual_rows)[:2],
    ) == ([], [])
    return columns


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute a DataFrame and return the column names and row count of each shuffle."""
    df.collect()
    stats = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((set(node.schema().fieldNames()), row_count))
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return stats


@contextmanager
def shuffles_of_writes() -> Iterator[list[tuple[set[str], int]]]:
    """Record :func:`get_shuffle_stats` for a block's Parquet writes, including scratch tables."""
    stats = []
    original_write = DataFrameWriter.parquet

    def write_with_stats(writer: DataFrameWriter, *args, **options) -> None:
        stats.extend(get_shuffle_stats(writer._df))
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", write_with_stats):
        yield stats
