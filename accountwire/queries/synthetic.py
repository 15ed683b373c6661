"""Synthetic datasets scaled to the size of the real extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire import layout
from accountwire.jobs.datasets import write_synthetic_extract
from accountwire.jobs.publish import run_feed
from accountwire.operators.joins import left_join_many, skew_join, union_all
from accountwire.plans.synthetic import FeedGenerator
from accountwire.queries.publishing import CURRENT_LOAD_DATE, create_scratch_topic
from accountwire.schemas import FEED_ID_COLUMNS, FIRST_NAMED, SECONDARY
from accountwire.settings import Environment
from accountwire.sinks.files import write_csv_extract
from accountwire.sources.csv_files import read_csv_extract
from accountwire.sources.events import parse_events, prune_payload_schema, relation_list
from accountwire.sources.tables import read_extract, read_table
from accountwire.storage import scratch_folder


def _create_generator(spark: SparkSession, data_dir: str) -> FeedGenerator:
    return FeedGenerator(
        spark, read_table(spark, data_dir, "accounts").count(), CURRENT_LOAD_DATE
    )


def _move_key_first(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, *(name for name in df.columns if name != key))


def _write_generated_csv(spark: SparkSession, data_dir: str) -> str:
    root = scratch_folder(spark, "generated")
    write_csv_extract(_create_generator(spark, data_dir).extract(), root)
    return root


def generate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic accounts with the value distribution the feed expects."""
    return _move_key_first(_create_generator(spark, data_dir).accounts(), "account_id")


def generate_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic relations: a first-named holder per account and random secondary parties."""
    return _move_key_first(_create_generator(spark, data_dir).relations(), "party_id")


def generate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an address for each synthetic first-named holder."""
    return _move_key_first(_create_generator(spark, data_dir).addresses(), "party_id")


def generate_csv_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic dataset as CSV and return row counts and ID statistics per feed."""

    def summarise_feed(feed: str, df: DataFrame) -> DataFrame:
        ids = df.select(F.col(FEED_ID_COLUMNS[feed]).cast("long").alias("id"))
        return ids.selectExpr(
            f"'{feed}' AS feed",
            "count(*) AS row_count",
            "count(DISTINCT id) AS distinct_ids",
            "min(id) AS min_id",
            "max(id) AS max_id",
        )

    extract = read_csv_extract(spark, _write_generated_csv(spark, data_dir))
    return union_all(summarise_feed(*feed) for feed in extract.feeds())


def generate_lookalike_dataset(
    spark: SparkSession, data_dir: str, factor: float = 2, seed: int = 0
) -> DataFrame:
    """Write a synthetic CSV dataset with the extract's skew and return its account-party pairs."""
    root = scratch_folder(spark, "lookalike")
    write_synthetic_extract(
        read_extract(spark, data_dir), root, factor, CURRENT_LOAD_DATE, seed
    )
    accounts, relations, addresses = read_csv_extract(spark, root)
    address_counts = addresses.groupBy("party_id").agg(
        F.count("*").alias("address_count")
    )
    account_parties = relations.select("account_id", "party_id").distinct()
    account_parties = skew_join(
        account_parties, address_counts, ["party_id"], "left"
    ).fillna(0)
    return left_join_many(
        accounts.select("account_id"), account_parties, ["account_id"]
    )


def generate_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load test the daily job with synthetic CSV data and summarise each published event."""
    topic = create_scratch_topic(spark)
    environment = Environment(
        "load test", topic, csv_root=_write_generated_csv(spark, data_dir)
    )
    run_feed(spark, environment, CURRENT_LOAD_DATE)

    def filter_relations_by_type(relation_type: str) -> Column:
        return F.filter(
            relation_list(),
            lambda element: element.partyRelationshipType.newValue == relation_type,
        )

    relations_with_address = F.filter(
        relation_list(), lambda element: element[layout.ADDRESS_CELL].isNotNull()
    )
    events = parse_events(
        topic.read(spark), prune_payload_schema(layout.RELATION_LIST), "value"
    )
    return events.select(
        F.col("key").alias("msg_key"),
        F.get(filter_relations_by_type(FIRST_NAMED), 0).partyIdentifier.newValue.alias(
            "holder_id"
        ),
        F.size(relations_with_address).alias("addressed_count"),
        F.size(filter_relations_by_type(SECONDARY)).alias("secondary_count"),
    )
