"""Synthetic texts, tables and helpers for the tests."""

from __future__ import annotations

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id size score label key row weight part digest cell tokens copies start draw".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !?",
    "no break　and\x85other\x1cspaces",
    "It's what we'll do, 'S 're!'s \n's",
    "naïve café 中文 😀 é",
    "a<|endoftext|>b <|endoftext|> 's<|endo",
    "\x00nul\x00",
    "ab" * 40_000,
    "long text with many words " * 8_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with zero-based ids, extra columns and up to three partitions."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return with_conflicting_columns(df.coalesce(3))


def values(df: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, *tables: str
) -> None:
    """Assert that the result matches a DuckDB query on the query's columns, ignoring row order."""
    connection = duckdb.connect()
    for table in tables:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(query)
    assert sorted(map(tuple, result_df.select(*expected.columns).collect())) == sorted(
        expected.fetchall()
    )
