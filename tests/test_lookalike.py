"""Synthetic load-test data reproduces the skew of its source without copying any values."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from accountwire.functions.draws import RowSampler, build_alias_table
from accountwire.plans import lookalike, synthetic
from accountwire.plans.lookalike import LookalikeGenerator, DatasetShape
from accountwire.plans.synthetic import FeedGenerator
from accountwire.queries.synthetic import generate_lookalike_dataset
from accountwire.schemas import FEED_SCHEMAS
from tests.support import bag, extract, records, read_table_rows

SMALL_SHAPE = DatasetShape(
    {0: 5, 1: 30, 2: 20, 30: 1}, {(40, 1): 1, (2, 9): 5, (1, 0): 25, (1, 1): 25}, 99
)


def class_shares(counts) -> Counter:
    """Return the fraction of counts in each power-of-two bucket: 0, 1, 2-3, 4-7 and so on."""
    buckets = Counter(count.bit_length() for count in counts)
    return Counter({bits: n / buckets.total() for bits, n in buckets.items()})


def measure_distributions(
    accounts: set, links: set, addresses: dict
) -> tuple[list, list, list]:
    by_account, by_party = (Counter(ids) for ids in zip(*links))
    address_counts = [addresses.get(party, 0) for party in by_party]
    return (
        [by_account[account] for account in accounts],
        list(by_party.values()),
        address_counts,
    )


def test_reproduces_source_skew_at_double_scale(spark, large_dir):
    accounts, relations, addresses = (
        read_table_rows(large_dir, feed) for feed in FEED_SCHEMAS
    )
    ids = {row["account_id"] for row in accounts} - {None}
    pairs = {(row["account_id"], row["party_id"]) for row in relations}
    links = {
        (account, party)
        for account, party in pairs
        if account in ids and party is not None
    }
    address_counts = Counter(row["party_id"] for row in addresses)
    source = measure_distributions(ids, links, address_counts)

    rows = bag(generate_lookalike_dataset(spark, large_dir))
    new_ids = {row[0] for row in rows}
    new_address_counts = {row[1]: row[2] for row in rows if row[1]}
    generated = measure_distributions(
        new_ids, {row[:2] for row in rows if row[1]}, new_address_counts
    )
    assert (
        len(new_ids) == 2 * len(ids) and len({row[:2] for row in rows}) == rows.total()
    )
    assert not {*new_ids, *new_address_counts} & {
        *ids,
        *address_counts,
        *(key for pair in pairs for key in pair),
    }
    for expected, actual in zip(
        map(class_shares, source), map(class_shares, generated)
    ):
        assert all(
            abs(expected[bits] - actual[bits]) < 0.01 for bits in expected | actual
        )
    assert max(generated[1]) / sum(generated[1]) == pytest.approx(
        max(source[1]) / len(links), abs=0.003
    )
    assert sum(generated[0]) == pytest.approx(2 * len(links), rel=0.01)
    assert max(generated[0]) == pytest.approx(max(source[0]), rel=0.02)


def test_dataset_shape_counts_distinct_links_for_existing_accounts(spark):
    pairs = [
        ("7", "p"),
        ("7", "p"),
        ("7", "q"),
        ("7", None),
        (" 7", "p"),
        (None, "900"),
    ]
    tables = extract(
        spark,
        [{"account_id": account_id} for account_id in ("7", "7", "x", None)],
        [
            {"account_id": account_id, "party_id": party_id}
            for account_id, party_id in pairs
        ],
        [{"party_id": party_id} for party_id in ("p", "p", "nobody", None)],
    )
    assert DatasetShape.of(tables) == DatasetShape(
        {0: 1, 2: 1}, {(1, 0): 1, (1, 2): 1}, 900
    )


def test_same_seed_generates_same_rows_regardless_of_partitioning(spark, monkeypatch):
    def make_generator(seed: int):
        return LookalikeGenerator(
            SMALL_SHAPE, 2.5, FeedGenerator(spark, 0, date(2025, 6, 30), seed)
        )

    tables = make_generator(0).extract()
    assert [table.dtypes for table in tables] == [
        table.dtypes for table in extract(spark)
    ]
    accounts, relations, addresses = map(bag, tables)
    holders = Counter(row[1] for row in relations if row[3] == "F-N")
    assert len(accounts) == 140 and holders == dict.fromkeys(
        {row[1] for row in relations}, 1
    )
    assert (
        max(Counter(party for _, party in {row[1:3] for row in relations}).values())
        == 100
    )

    monkeypatch.setattr(synthetic, "_ROWS_PER_TASK", 11)
    monkeypatch.setattr(lookalike, "_ADDRESSES_AT_ONCE", 4)
    assert (bag(make_generator(0).relations()), bag(make_generator(0).addresses())) == (
        relations,
        addresses,
    )
    assert bag(make_generator(1).relations(), "account_id", "party_id").keys() != {
        r[1:3] for r in relations
    }


def test_empty_source_generates_empty_feeds(spark, empty_dir):
    assert records(generate_lookalike_dataset(spark, empty_dir)) == []


def test_alias_tables_preserve_exact_weights_and_samples_match_distribution(spark):
    weight_tables = [{0: 70, 1: 20, 5: 9, 9: 1}, {3: 1, 4: 3}]
    for weights in weight_tables:
        scaled_weights = Counter()
        total = sum(weights.values())
        for value, threshold, alias in build_alias_table(weights):
            scaled_weights += Counter({value: threshold}) + Counter(
                {alias: total - threshold}
            )
        assert scaled_weights == {
            value: weight * len(weights) for value, weight in weights.items()
        }
    sampled_value = RowSampler(F.col("id"), "test").weighted(
        "value", weight_tables, F.col("id") % 2
    )
    actual = dict(spark.range(100_000).groupBy(sampled_value).count().collect())
    expected = {0: 35_000, 1: 10_000, 5: 4500, 9: 500, 3: 12_500, 4: 37_500}
    assert actual == pytest.approx(expected, abs=400)
