"""Joins and per-key row selection on skewed data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accountwire.operators.joins import left_join_many, skew_join
from accountwire.operators.latest import latest_per_key, most_frequent
from accountwire.plans.contracts import current_accounts
from accountwire.sources.tables import read_table
from tests.support import bag, get_final_plan, create_df, session_settings

# Thresholds scaled down so that a few megabytes count as a skewed partition.
SMALL_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    df = spark.range(0, 90_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_between_aggregations_splits_hot_key(spark, how):
    def join_and_aggregate(join_fn):
        totals = spark.range(0, 60_000).groupBy(F.col("id").alias("key")).count()
        joined = join_fn(make_skewed_df(spark), totals, ["key"], how)
        return joined.groupBy("key").agg(*(F.max(name) for name in joined.columns[1:]))

    with session_settings(spark, SMALL_CLUSTER):
        optimized = join_and_aggregate(skew_join)
        baseline = join_and_aggregate(lambda left, *args: left.join(*args))
        assert "skew=true" in get_final_plan(optimized)
        assert "skew=true" not in get_final_plan(baseline)
        assert bag(optimized) == bag(baseline)


def test_left_join_many_splits_hot_key_on_right_side(spark):
    left = spark.range(-5, 20_000).selectExpr("nullif(id, -1) AS key")
    with session_settings(spark, SMALL_CLUSTER):
        joined = left_join_many(left, make_skewed_df(spark), ["key"])
        assert "skew=true" in get_final_plan(joined)
        assert bag(joined) == bag(left.join(make_skewed_df(spark), "key", "left"))


def test_latest_per_key_sorts_nulls_first_and_breaks_ties_in_column_order(spark):
    df = create_df(
        spark,
        [(9, "k", None), (None, "k", 2), (1, "k", 2), (0, "k", 2)],
        "a int, key string, b int",
    )
    assert bag(latest_per_key(df, ["key"], by=["b"])) == {(1, "k", 2): 1}


def test_latest_per_key_prunes_unused_columns(spark, sample_dir):
    accounts = read_table(spark, sample_dir, "accounts")
    projected = current_accounts(accounts, "source_sys")
    assert "legal_title_1" not in get_final_plan(projected)
    assert bag(projected) == bag(current_accounts(accounts), "account_id", "source_sys")


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    values = ["b", "b", "a", "a", "c", None, None, None]
    df = create_df(
        spark, [("k", value) for value in values], "key string, value string"
    )
    assert bag(most_frequent(df, ["key"], "value")) == {("k", "a"): 1}
