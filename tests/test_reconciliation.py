"""Test reconciliation of a published run against the control totals of its input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accountwire.jobs.publish import FeedOptions
from accountwire.plans.quality import reconcile_totals
from accountwire.sources.tables import read_extract
from tests.support import bag, extract

ACCOUNTS = [
    {"account_id": "1", "source_sys": "COR", "legal_title_1": "A"},
    {"account_id": "2", "source_sys": "ADS"},
]
RELATIONS = [{"account_id": "1", "party_id": party} for party in "abc"]
ADDRESSES = [{"party_id": "a"}]


def get_mismatches(tables, messages_df):
    mismatches_df = reconcile_totals(tables, messages_df).filter("NOT matches")
    return set(bag(mismatches_df, "source_sys", "total_name", "expected", "published"))


@pytest.mark.parametrize("page_size", [None, 2])
def test_complete_run_reconciles_with_and_without_pagination(
    spark, awkward_dir, page_size
):
    tables = read_extract(spark, awkward_dir)
    assert not get_mismatches(tables, FeedOptions(page_size=page_size).messages(tables))


def test_detects_missing_and_duplicate_events(spark):
    tables = extract(spark, ACCOUNTS, RELATIONS, ADDRESSES)
    second_event_df = FeedOptions().messages(tables).filter("key = '2'")
    assert get_mismatches(tables, second_event_df.union(second_event_df)) == {
        ("COR", "event_count", 1, 0),
        ("COR", "element_count", 3, 0),
        ("COR", "without_address", 2, 0),
        ("COR", "title_lines", 1, 0),
        ("ADS", "event_count", 1, 2),
        ("ADS", "without_relations", 1, 2),
    }


def test_detects_missing_page(spark):
    tables = extract(spark, ACCOUNTS, RELATIONS, ADDRESSES)
    pages_df = FeedOptions(page_size=2).messages(tables)
    assert get_mismatches(
        tables, pages_df.filter(~F.col("value").contains('"pageNumber":2'))
    ) == {
        ("COR", "element_count", 3, 2),
        ("COR", "without_address", 2, 1),
    }
