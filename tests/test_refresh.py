"""Test that incremental refresh reads only affected state and never silently drops a delivery."""

from __future__ import annotations

import json
from datetime import date

from accountwire.jobs.refresh import IncrementalFeed
from accountwire.schemas import FEED_SCHEMAS, LANDING_LINES_SCHEMA
from accountwire.sinks.tables import BatchTable
from accountwire.sinks.topics import FolderTopic
from accountwire.sources.records import header_line
from tests.support import extract, create_df, records


def make_delivery_rows(day: int, **feeds: str) -> list[tuple]:
    """Build the landing rows for a delivery with a header and one synthetic record per feed."""
    return [
        (date(2025, 7, day), feed, "part.csv", line_number, text)
        for feed, record in feeds.items()
        for line_number, text in enumerate([header_line(FEED_SCHEMAS[feed]), record], 1)
    ]


def get_published_cities(spark, topic) -> list[tuple]:
    def parse_cities(value: str) -> list[str]:
        relations = json.loads(value)["payload"]["partyRelations"]
        return [
            relation["partyAddress"]["newValue"]["addressCity"]
            for relation in relations
        ]

    messages = records(topic.read(spark))
    return sorted(
        (int(row["batch"][-2:]), row["key"], parse_cities(row["value"]))
        for row in messages
    )


def create_initialized_feed(
    spark, tmp_path, num_accounts: int, bucket_rows: int
) -> IncrementalFeed:
    """Initialize a feed where account ``n`` has parties ``n`` and ``n + 1``, all in the same city."""
    feed = IncrementalFeed(
        spark, str(tmp_path / "feed"), FolderTopic(str(tmp_path / "topic"))
    )
    tables = extract(
        spark,
        [{"account_id": f"a{n}"} for n in range(num_accounts)],
        [
            {"account_id": f"a{n // 2}", "party_id": f"p{-(-n // 2)}"}
            for n in range(2 * num_accounts)
        ],
        [{"party_id": f"p{n}", "city": "Town"} for n in range(num_accounts + 1)],
    )
    feed.initialize(tables, bucket_rows)
    return feed


def test_single_party_delivery_reads_few_state_buckets(spark, tmp_path, monkeypatch):
    feed = create_initialized_feed(spark, tmp_path, 320, bucket_rows=20)
    original_read = BatchTable.read
    partition_counts = []

    def spy_read(table, batches=None, parts=None):
        if table.part is not None and 0 in batches:
            partition_counts.append(len(parts))
        return original_read(table, batches, parts)

    monkeypatch.setattr(BatchTable, "read", spy_read)
    feed.apply_deliveries(
        create_df(
            spark,
            make_delivery_rows(1, party_address=",p7,,,City,,,"),
            LANDING_LINES_SCHEMA,
        )
    )
    assert (tmp_path / "feed" / "layout" / "buckets=32").exists() and 0 < max(
        partition_counts
    ) <= 3
    assert get_published_cities(spark, feed.topic) == [
        (1, "a6", ["Town", "City"]),
        (1, "a7", ["City", "Town"]),
    ]


def test_applies_corrected_delivery_and_reports_late_delivery(spark, tmp_path):
    feed = create_initialized_feed(spark, tmp_path, 1, bucket_rows=100)
    malformed, corrected = (
        make_delivery_rows(2, party_address=f"{load_date},p0,,,City,,,")
        for load_date in ("bad", "")
    )
    late = make_delivery_rows(1, party_address=",p0,,,Village,,,")

    def apply_and_get_failures(lines: list[tuple]) -> list[str | None]:
        return [
            run.failure
            for run in feed.apply_deliveries(
                create_df(spark, lines, LANDING_LINES_SCHEMA)
            )
        ]

    assert apply_and_get_failures(malformed) == [
        "Malformed records: 1 in party_address."
    ]
    assert apply_and_get_failures(malformed) == []
    assert apply_and_get_failures(corrected) == [None]
    for _ in range(2):
        assert apply_and_get_failures(late + corrected) == [
            "It is sound, but comes after that of 2025-07-02."
        ]
    assert get_published_cities(spark, feed.topic) == [(2, "a0", ["City", "Town"])]
