"""Compare SQL-expressible queries with their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import json
import uuid

import pytest

from accountwire.operators.envelope import decode_messages
from accountwire.queries import (
    publishing,
    publishing_sql,
    quality,
    stages,
    stages_sql,
    streams,
    synthetic,
    synthetic_sql,
)
from tests.support import assert_matches_sql

NONDETERMINISTIC_QUERIES = {
    publishing.publish_contracts_from_catalog: publishing_sql.CONTRACT_EVENTS_SQL,
    publishing.publish_contracts_for_load_date: publishing_sql.SINGLE_DATE_PAYLOADS_SQL,
    publishing.publish_contracts_from_csv: publishing_sql.DELIVERY_PAYLOADS_SQL,
    publishing.publish_resume_after_stop: publishing_sql.CONTRACT_PAYLOADS_SQL,
    synthetic.generate_and_publish: synthetic_sql.GENERATED_HOLDERS_SQL,
    streams.stream_publish_contracts: publishing_sql.CONTRACT_PAYLOADS_SQL,
}


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query", NONDETERMINISTIC_QUERIES, ids=lambda query: query.__name__
)
def test_deterministic_columns_match_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, NONDETERMINISTIC_QUERIES[query])
    if "event_id" in result_df.columns:
        event_ids = [
            uuid.UUID(row.event_id) for row in result_df.select("event_id").collect()
        ]
        assert len(set(event_ids)) == len(event_ids)


def test_dry_run_and_preview_assign_unique_uuids(spark, awkward_dir):
    dry_run_df = stages.kafka_sink(spark, awkward_dir)
    assert_matches_sql(
        decode_messages(dry_run_df), awkward_dir, stages_sql.KAFKA_RECORDS_SQL
    )
    for messages_df in (dry_run_df, stages.keyed_json(spark, awkward_dir)):
        headers = [
            json.loads(row.value)["eventHeader"] for row in messages_df.collect()
        ]
        event_ids = {uuid.UUID(header["eventIdentifier"]) for header in headers}
        assert len(event_ids) == len(headers) and {
            event_id.variant for event_id in event_ids
        } == {uuid.RFC_4122}
