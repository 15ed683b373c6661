"""Tests that synthetic data has the expected keys and distributions, regardless of partitioning."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date

import pytest

from accountwire import schemas
from accountwire.plans.synthetic import ACCOUNT_ID_BASE, PARTY_ID_BASE, FeedGenerator
from accountwire.queries import synthetic
from tests.support import parse_timestamp, bag, records, read_table_rows

LOAD_DATE = date(2025, 6, 30)
FIRST_START = parse_timestamp("2020-06-30T00:00:00Z")
LAST_START = parse_timestamp("2022-06-30T00:00:00Z")


def assert_proportions(values, expected_proportions):
    """Assert that each value occurs in its expected proportion, within five standard errors."""
    counts = Counter(values)
    assert set(counts) == set(expected_proportions)
    for value, proportion in expected_proportions.items():
        assert abs(counts[value] / counts.total() - proportion) <= 5 * math.sqrt(
            proportion * (1 - proportion) / counts.total()
        )


def assert_uniform(values, categories):
    assert_proportions(values, dict.fromkeys(categories, 1 / len(categories)))


def assert_uniform_in_range(values, low, high):
    assert low <= min(values) and max(values) <= high
    assert_uniform(
        [min(int(10 * (value - low) / (high - low)), 9) for value in values], range(10)
    )


def columns(df):
    return df.toArrow().to_pydict()


def ids(base, count):
    return [str(base + n) for n in range(1, count + 1)]


@pytest.fixture(scope="module")
def size(large_dir):
    return len(read_table_rows(large_dir, "accounts"))


def test_generate_accounts(spark, large_dir, size):
    accounts = columns(synthetic.generate_accounts(spark, large_dir))
    assert sorted(accounts["account_id"]) == ids(ACCOUNT_ID_BASE, size)
    assert set(accounts["load_date"]) == {LOAD_DATE}
    assert_proportions(accounts["active_ind"], {0: 1 / 9, 1: 8 / 9})
    assert_uniform(accounts["source_sys"], schemas.SOURCE_SYSTEMS)
    assert_uniform(accounts["tax_id_type"], schemas.TAX_ID_TYPES)
    assert_uniform_in_range(accounts["account_start_date"], FIRST_START, LAST_START)
    assert_uniform([len(title.split()) for title in accounts["legal_title_1"]], [2, 3])
    assert_uniform(
        [title is None for title in accounts["legal_title_2"]], [True, False]
    )
    assert all(
        re.fullmatch("[A-Z]{4}[0-9]{14}", tax_id) for tax_id in accounts["tax_id"]
    )
    country_by_branch = dict(zip(accounts["branch_code"], accounts["country"]))
    assert (
        len(set(zip(accounts["branch_code"], accounts["country"])))
        == len(country_by_branch)
        == 19
    )
    assert {len(code) for code in country_by_branch} == {8}
    assert set(country_by_branch.values()) == set(schemas.COUNTRIES)
    assert_uniform(accounts["branch_code"], country_by_branch)


def test_generate_relations(spark, large_dir, size):
    rows = sorted(
        records(synthetic.generate_relations(spark, large_dir)),
        key=lambda row: row["party_id"],
    )
    holder_rows = rows[:size]
    secondary_rows = rows[size:]
    assert [
        (row["account_id"], row["party_id"], row["relation_type"])
        for row in holder_rows
    ] == [
        (*pair, "F-N")
        for pair in zip(ids(ACCOUNT_ID_BASE, size), ids(PARTY_ID_BASE, size))
    ]
    assert [row["party_id"] for row in secondary_rows] == ids(
        PARTY_ID_BASE + size + 1, (size + 1) // 3 - 1
    )
    assert {row["relation_type"] for row in secondary_rows} == {"F-S"}
    assert_uniform_in_range(
        [int(row["account_id"]) - ACCOUNT_ID_BASE for row in secondary_rows],
        1,
        size + 1,
    )
    assert_uniform_in_range(
        [row["relation_start_date"] for row in rows], FIRST_START, LAST_START
    )


def test_generate_addresses(spark, large_dir, size):
    addresses = columns(synthetic.generate_addresses(spark, large_dir))
    assert sorted(addresses["party_id"]) == ids(PARTY_ID_BASE, size)
    assert all(all(values) for values in addresses.values())
    assert all(
        re.fullmatch(r"[1-9]\d* \w+ \w+", line) for line in addresses["address_line_1"]
    )
    assert_uniform(
        [code[0] for code in addresses["postal_code"] if re.fullmatch(r"\d{5}", code)],
        "0123456789",
    )
    assert_uniform(addresses["country_of_address"], schemas.COUNTRIES)
    assert_uniform_in_range(
        addresses["address_start_date"], FIRST_START.date(), LAST_START.date()
    )


@pytest.mark.parametrize("size, relations", [(0, 0), (1, 1), (4, 4), (5, 6)])
def test_small_feeds_match_declared_schemas(spark, size, relations):
    tables = FeedGenerator(spark, size, date(2024, 2, 29)).extract()
    assert [table.count() for table in tables] == [size, relations, size]
    assert [table.schema.simpleString() for table in tables] == [
        schema.simpleString() for schema in schemas.FEED_SCHEMAS.values()
    ]


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    baseline_rows = bag(FeedGenerator(spark, 50, LOAD_DATE).accounts())
    assert not baseline_rows - bag(FeedGenerator(spark, 999, LOAD_DATE).accounts())
    assert not baseline_rows & bag(
        FeedGenerator(spark, 50, LOAD_DATE, seed=1).accounts()
    )


def test_generate_and_publish_includes_all_secondary_parties_of_existing_accounts(
    spark, sample_dir
):
    account_ids = {
        row["account_id"]
        for row in records(synthetic.generate_accounts(spark, sample_dir))
    }
    relations = records(synthetic.generate_relations(spark, sample_dir))
    secondary_counts = Counter(
        row["account_id"] for row in relations if row["relation_type"] == "F-S"
    )
    published = bag(
        synthetic.generate_and_publish(spark, sample_dir), "msg_key", "secondary_count"
    )
    assert published == Counter(
        (account_id, secondary_counts[account_id]) for account_id in account_ids
    )
