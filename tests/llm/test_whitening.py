"""Tests that block matrix products match NumPy and whitened vectors have identity covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountwire.llm import queries, whitening
from accountwire.llm.whitening import Moments, TuningConfig, WhiteningModel, moments
from tests.llm.corpora import with_conflicting_columns
from tests.support import read_table_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 0.0]]


def create_embeddings_df(spark, vectors: list):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def test_whitening_matches_numpy_across_blocks_and_panels_with_large_mean(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + 1e8
    df = with_conflicting_columns(
        create_embeddings_df(spark, matrix.tolist() + INVALID_VECTORS).coalesce(3)
    )
    tuning = TuningConfig(block_values=35, task_blocks=4, panel_partitions=2)
    fitted = moments(df, tuning=tuning)
    assert fitted.count == 200 and np.allclose(
        fitted.covariance, np.cov(matrix.T, bias=True)
    )

    model = WhiteningModel.of(fitted)
    result_df = model.apply(df, tuning=tuning)
    actual = sorted(result_df.collect())
    assert result_df.dtypes == df.dtypes and {row.row for row in actual} == {"extra"}
    whitened = np.array([row.embedding for row in actual])
    assert np.allclose(
        whitened, (matrix - fitted.mean) @ model.axes / np.sqrt(model.variances)
    )
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(5), atol=1e-6)
    assert list(model.variances) == sorted(model.variances, reverse=True)
    assert model.explained.sum() == pytest.approx(1)


def test_merged_moments_match_numpy_on_combined_data(spark):
    rng = np.random.default_rng(1)
    batch_a = rng.normal(size=(30, 3)) + 1e6
    batch_b = rng.normal(size=(50, 4)) * 3 + 1e6 + 2
    moments_a, moments_b = (
        moments(create_embeddings_df(spark, batch.tolist()).coalesce(1))
        for batch in (batch_a, batch_b)
    )
    matrix = np.vstack([np.pad(batch_a, [(0, 0), (0, 1)]), batch_b])
    empty = Moments(0, [], np.eye(0))
    for merged in (
        moments_a.merged(moments_b),
        empty.merged(moments_b).merged(moments_a).merged(empty),
    ):
        assert merged.count == 80 and np.allclose(
            merged.mean, matrix.mean(axis=0), rtol=1e-12
        )
        assert np.allclose(merged.covariance, np.cov(matrix.T, bias=True))


@pytest.mark.parametrize("sums", [[], [10**25 + 1, -3], [0.1, 1 / 3]])
def test_saved_moments_round_trip_exactly_and_cannot_be_overwritten(
    spark, tmp_path, sums
):
    fitted = Moments(len(sums), sums, np.eye(len(sums)) / 7)
    path = str(tmp_path / "fit.json")
    fitted.save(spark, path)
    with pytest.raises(OSError):
        Moments(1, [1], np.eye(1)).save(spark, path)
    loaded = Moments.load(spark, path)
    assert (loaded.count, loaded.sums) == (fitted.count, sums)
    assert np.array_equal(loaded.covariance, fitted.covariance)


def test_tall_matrix_product_is_evenly_partitioned(spark):
    df = spark.range(0, 64, 1, 1).selectExpr("id AS row", "array(id, 1) AS vector")
    [panel] = whitening._build_panels(
        df, np.zeros(2), TuningConfig(block_values=2, task_blocks=4)
    )
    products = []
    with pytest.MonkeyPatch.context() as patch:
        original_multiply = whitening.BlockMatrix.multiply
        patch.setattr(
            whitening.BlockMatrix,
            "multiply",
            lambda left, right: products.append(original_multiply(left, right))
            or products[-1],
        )
        assert sorted(panel.times(np.array([[2.0], [1.0]])).collect()) == [
            (n, [2 * n + 1]) for n in range(64)
        ]
    assert products[0].blocks.glom().map(len).collect() == [4] * 16


def test_handles_duplicates_short_vectors_and_zero_variance_components(spark):
    df = create_embeddings_df(spark, [[3.0, 4.0, 0.0]] * 5 + [[]] + [[-3.0, -4.0]])
    fitted = moments(df.union(df), distinct=True)
    model = WhiteningModel.of(fitted, components=4)
    assert fitted.count == 3 and model.axes.T.tolist() == [pytest.approx([0.6, 0.8, 0])]
    extra_dim_df = create_embeddings_df(spark, [[3.0, 4.0, 0.0, 9.0]] * 2)
    assert [row.embedding for row in model.apply(extra_dim_df).collect()] == [
        pytest.approx([1.5**0.5])
    ] * 2
    assert model.apply(df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "vectors", [[], [*INVALID_VECTORS, [1.0], [1.0]]], ids=["empty", "one"]
)
def test_query_returns_no_components_for_zero_variance_input(spark, tmp_path, vectors):
    create_embeddings_df(spark, vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_deviations_are_exact_beyond_64_bits(spark):
    fitted = Moments(4 * 10**11 + 1, [10**12 + 7, -5, 3], np.zeros((3, 3)))
    vector = F.lit([255, -256]).cast("array<long>")
    [[actual]] = (
        spark.range(1).select(queries._scaled_deviation(vector, fitted)).collect()
    )
    assert actual == sum(
        (fitted.count * x - s) ** 2 for x, s in zip([255, -256, 0], fitted.sums)
    )


def test_whitened_embeddings_query_matches_numpy(spark, odd_dir):
    vectors = {
        row["vec_id"]: tuple(math.floor(256 * value) for value in row["embedding"])
        for row in read_table_rows(odd_dir, "embeddings")
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    train = np.array(sorted(set(vectors.values())))
    covariance = np.cov(train.T, bias=True)
    variances, axes = (part[..., ::-1][..., :4] for part in np.linalg.eigh(covariance))
    matrix = np.array([vectors[vec_id] for vec_id in sorted(vectors)])
    expected = (matrix - train.mean(axis=0)) @ axes / np.sqrt(variances)

    result_pdf = queries.whitened_embeddings(spark, odd_dir).toPandas()
    result_pdf = result_pdf.sort_values(["vec_id", "component"])
    actual = {name: result_pdf[name].to_numpy().reshape(-1, 4) for name in result_pdf}
    assert (actual["vec_id"].T == sorted(vectors)).all() and (
        actual["n"] == len(train)
    ).all()
    assert (actual["component"] == [1, 2, 3, 4]).all()
    assert (
        actual["deviation"].T
        == ((len(train) * matrix - train.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]), expected
    )
    assert np.allclose(actual["explained"], variances / covariance.trace())
    assert actual["identity_error"].max() == actual["identity_error"].min() < 1e-9
