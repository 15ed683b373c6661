"""Tests that Bloom filters have no false negatives and keep shuffles proportional to changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accountwire.operators.bloom import KeySet
from accountwire.operators.envelope import decode_messages
from accountwire.plans import changes
from accountwire.plans.contracts import build_contract_messages
from accountwire.storage import materialize
from tests.support import (
    NO_BROADCASTS,
    bag,
    extract,
    create_df,
    session_settings,
    get_shuffle_stats,
)


@pytest.fixture
def rows(spark):
    return spark.range(100_000).selectExpr("string(id) AS key", "id AS value")


@pytest.mark.parametrize(
    "max_blocks, most_strays", [(1000, 400), (40, 30_000), (10, 98_000)]
)
def test_no_false_negatives_at_any_filter_saturation(rows, max_blocks, most_strays):
    key_set = KeySet.of(rows.filter("value % 50 = 0"), ["key"], max_blocks)
    assert key_set.blocks is None or key_set.blocks <= max_blocks
    counts = (
        key_set.thin(rows)
        .agg(F.count_if(F.col("value") % 50 == 0), F.count("*"))
        .first()
    )
    assert counts[0] == 2000 and counts[1] <= 2000 + most_strays
    assert key_set.matching(rows).count() == 2000


def test_filter_is_applied_before_shuffle(spark, rows):
    with session_settings(spark, NO_BROADCASTS):
        matched_df = KeySet.of(rows.filter("value < 500"), ["key"]).matching(rows)
        [shuffled_count] = [
            count
            for columns, count in get_shuffle_stats(matched_df)
            if "value" in columns
        ]
    assert 500 <= shuffled_count < 1000


def test_handles_nulls_duplicates_composite_keys_and_empty_key_set(spark):
    df = create_df(
        spark, [("a", 1), ("a", 1), ("a", 2), ("a", None), (None, 1)], "x string, y int"
    )
    key_set = KeySet.of(df.filter("y IS DISTINCT FROM 2"), ["y", "x"])
    assert bag(key_set.matching(df)) == {("a", 1): 2}
    assert KeySet.of(df.limit(0), ["x"]).thin(df).isEmpty()
    with pytest.raises(TypeError, match="hash by type"):
        key_set.thin(df.withColumn("y", F.col("y").cast("long")))


@pytest.mark.parametrize("one_in", [100, 10])
def test_incremental_run_shuffles_addresses_in_proportion_to_changes(spark, one_in):
    rows = [
        {"account_id": str(n), "party_id": f"p{n}", "city": f"c{n}"}
        for n in range(10_000)
    ]
    old = extract(spark, rows, rows, rows).map(materialize)
    is_changed = F.col("account_id").cast("long") % one_in == 0
    country = F.when(is_changed, "Elsewhere").otherwise(F.col("country"))
    new = old._replace(accounts=old.accounts.withColumn("country", country))
    with session_settings(spark, NO_BROADCASTS):
        changed_df = materialize(changes.find_changed_contracts(old, new))
        messages_df = changes.build_change_messages(
            changes.prune_to_changed_contracts(changed_df, new)
        )
        [shuffled_count] = [
            n
            for columns, n in get_shuffle_stats(messages_df)
            if columns == {"party_id", "address"}
        ]
    assert 10_000 / one_in <= shuffled_count < 10_000 / one_in + 50
    expected_df = build_contract_messages(
        new._replace(accounts=new.accounts.filter(is_changed))
    )
    assert bag(decode_messages(messages_df), "payload") == bag(
        decode_messages(expected_df), "payload"
    )


def test_removes_false_positives_without_shuffling_input(spark):
    df = spark.range(20_000).selectExpr("id", "string(id) AS text")
    key_set = KeySet(df.filter("id % 10 = 0").select("id"), blocks=20)
    assert key_set.thin(df).count() > 2000
    matched_df = key_set.matching_in_place(df)
    assert not any("text" in columns for columns, _ in get_shuffle_stats(matched_df))
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 20_000, 10))
