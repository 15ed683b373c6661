"""Test map-side deduplication, which keeps heavily duplicated keys from skewing the shuffle."""

from __future__ import annotations

from accountwire.operators.latest import deduplicate_within_batches
from accountwire.streaming.topic import UniqueEvents
from tests.support import bag, create_df, session_settings


def test_keeps_first_row_per_key_within_batch(spark):
    keys = ["b", None, "b", None, "a", "b", "a"]
    df = create_df(spark, enumerate(keys), "place int, key string").coalesce(1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert [
            row.place for row in deduplicate_within_batches(df, "key").collect()
        ] == [0, 1, 4]
    assert deduplicate_within_batches(df.limit(0), "key").isEmpty()


def test_drops_most_duplicates_before_stateful_operator(spark, tmp_path):
    skewed_id_expr = "if(id % 3 = 0, -1, id)"
    messages_df = spark.range(0, 3000, 1, 4).selectExpr(
        "'k' AS msg_key", f"to_json(named_struct('n', {skewed_id_expr})) AS msg_value"
    )
    messages_df.write.parquet(input_path := str(tmp_path / "inbox"))
    job = UniqueEvents(spark, str(tmp_path / "job"), thin_floods=True)
    query = job.start(
        spark.readStream.schema(messages_df.schema).parquet(input_path),
        availableNow=True,
    )
    query.awaitTermination()
    assert bag(job.result(), "msg_value") == bag(messages_df.distinct(), "msg_value")
    [state_operator] = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 4
