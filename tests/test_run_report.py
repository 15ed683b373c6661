"""Test that publishing to a folder scans each file once, reports metrics and rejects bad input."""

from __future__ import annotations

import pytest

from accountwire.jobs.publish import FeedOptions, run_feed
from accountwire.schemas import FEED_SCHEMAS
from accountwire.settings import Environment
from accountwire.sinks.topics import FolderTopic
from accountwire.sources.csv_files import MalformedRecordsError
from accountwire.sources.records import header_line
from tests.support import records

LOAD_DATE = "2025-06-30"
VALID_FEEDS = {
    "accounts": [f"{LOAD_DATE},{n % 2},a{n},,,,,,,," for n in range(600)],
    "parties": [f"{LOAD_DATE},a{n // 2},p{n},F-N," for n in range(900)],
    "party_address": [f"{LOAD_DATE},p{n},,,Town,,," for n in range(700)],
}


def create_environment(tmp_path, feeds: dict[str, list[str]]) -> Environment:
    for feed, lines in feeds.items():
        (feed_dir := tmp_path / "input" / feed).mkdir(parents=True)
        (feed_dir / "part.csv").write_text(
            "\n".join([header_line(FEED_SCHEMAS[feed]), *lines])
        )
    topic = FolderTopic(str(tmp_path / "topic"))
    return Environment("test", topic, csv_root=str(tmp_path / "input"))


def get_bytes_read(spark) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def test_single_scan_produces_events_and_metrics(spark, tmp_path):
    environment = create_environment(tmp_path, VALID_FEEDS)
    bytes_before = get_bytes_read(spark)
    report = run_feed(spark, environment, LOAD_DATE, FeedOptions(active_only=True))
    assert get_bytes_read(spark) - bytes_before == sum(
        f.stat().st_size for f in tmp_path.rglob("*.csv")
    )
    assert report.feeds == {
        feed: (len(lines), 0) for feed, lines in VALID_FEEDS.items()
    }
    sizes = [
        len(row["value"].encode()) for row in records(environment.topic.read(spark))
    ]
    assert (report.events, report.value_bytes) == (len(sizes), sum(sizes)) and len(
        sizes
    ) == 300


@pytest.mark.parametrize(
    "changed",
    [
        {
            "accounts": [
                *VALID_FEEDS["accounts"],
                "2025-06-23,0,inactive and late,,no time,,,,,,",
            ]
        },
        {"accounts": [], "party_address": ["of no party"]},
    ],
    ids=["in a row that is filtered out", "in a feed that no account needs"],
)
def test_malformed_record_fails_run_without_leaving_output(spark, tmp_path, changed):
    environment = create_environment(tmp_path, VALID_FEEDS | changed)
    with pytest.raises(MalformedRecordsError) as exc_info:
        run_feed(
            spark,
            environment,
            LOAD_DATE,
            FeedOptions(active_only=True),
            only_load_date=True,
        )
    assert list(exc_info.value.counts.values()) == [1]
    assert exc_info.value.feeds["parties"] == (900, 0)
    assert [path.name for path in tmp_path.iterdir()] == ["input"]
