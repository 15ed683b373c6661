"""Tests that top-k search matches brute force and that pivots prune candidates."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountwire.llm import queries, queries_sql
from accountwire.llm.search import PivotIndex, PivotTable, quantize, top_k
from tests.llm.corpora import assert_matches_sql, with_conflicting_columns


def brute_force_top_k(
    vectors: dict[int, list[int]], query_id: int, k: int
) -> list[tuple]:
    scores = (
        (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )
    ranked_hits = enumerate(sorted(scores)[:k], 1)
    return [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked_hits]


def test_query_matches_sql(spark, sample_dir):
    result = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(
        result, queries_sql.NEAREST_VECTORS_SQL, sample_dir, "embeddings"
    )


@pytest.mark.parametrize("spread", [2, 10**8])
def test_top_k_matches_brute_force_across_blocks_with_ties_and_large_values(
    spark, spread
):
    random_vectors = (
        np.random.default_rng(1).integers(-spread, spread + 1, (200, 4)).tolist()
    )
    vectors = dict(
        enumerate(
            random_vectors
            + [[0, 0, 0, 0], [1], [], random_vectors[0], random_vectors[0]]
        )
    )
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, embedding array<long>"
    )
    df = with_conflicting_columns(df)
    queries_df = df.filter("vec_id % 10 = 0 OR vec_id > 200")
    actual = top_k(
        queries_df, df, 7, pivots=5, block_rows=70, block_queries=16
    ).collect()
    query_ids = [i for i in vectors if i % 10 == 0 or i > 200]
    assert sorted(map(tuple, actual)) == [
        hit for i in query_ids for hit in brute_force_top_k(vectors, i, 7)
    ]


def test_pivots_prune_most_low_dimensional_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5000, 4))
    table = PivotTable(np.arange(5000), vectors)
    scored_counts = []
    for query in rng.normal(size=(50, 4)):
        ids, _, num_scored = table.search(query, 5)
        assert ids.tolist() == np.argsort(-(vectors @ query))[:5].tolist()
        scored_counts.append(num_scored)
    assert np.mean(scored_counts) < 250


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate([[0.5, -0.001], [1.0, 1.0], *invalid_vectors]),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    quantized_df = df.withColumn("embedding", quantize(F.col("embedding"), 256))
    assert sorted(map(tuple, top_k(quantized_df, quantized_df, 5).collect())) == [
        (0, 1, 1, 32512),
        (1, 1, 0, 32512),
    ]
    assert [row.score for row in top_k(df, df, 5).collect()] == pytest.approx(
        [0.499] * 2
    )


def test_duplicate_rows_are_separate_candidates_and_empty_inputs_return_no_hits(spark):
    df = spark.createDataFrame(
        [(1, [2]), (1, [2]), (2, [3])], "vec_id long, embedding array<int>"
    )
    actual = top_k(df.filter("vec_id = 2"), df, 5).collect()
    assert sorted(map(tuple, actual)) == [(2, 1, 1, 6), (2, 2, 1, 6)]
    assert top_k(df, df.limit(0), 5).isEmpty() and top_k(df.limit(0), df, 5).isEmpty()


def test_queries_skip_most_blocks_of_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(20, 32))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    clustered_vectors = (
        centroids[rng.integers(0, 20, 2000)] + rng.normal(0, 10, (2000, 32))
    ).astype(int)
    vectors = dict(enumerate(clustered_vectors.tolist()))
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, embedding array<long>"
    )
    probe_counts, original_hits = [], PivotIndex.hits

    def hits_spy(index, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_hits(index, probes_df, *args)

    monkeypatch.setattr(PivotIndex, "hits", hits_spy)
    actual = sorted(
        map(tuple, top_k(df.filter("vec_id < 30"), df, 5, block_rows=50).collect())
    )
    assert actual == [
        hit for i in range(30) for hit in brute_force_top_k(vectors, i, 5)
    ]
    assert sum(probe_counts) < 30 * 40 / 4


def test_large_norm_vector_is_supported_when_scores_do_not_overflow(spark):
    vectors = {0: [2**32, 2**32], 1: [3, -1], 2: [-2, 1], 3: [1, 1]}
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, embedding array<long>"
    )
    actual = sorted(map(tuple, top_k(df, df, 2).collect()))
    assert actual == [hit for i in vectors for hit in brute_force_top_k(vectors, i, 2)]
