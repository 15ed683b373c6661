"""Exact top-k inner product search with pivot-based pruning.

The distances from every row to a few dozen pivots are precomputed. By the triangle inequality, the
largest difference between a query's and a row's pivot distances is a lower bound on their distance,
so rows are scored in order of that bound until no remaining row can enter the top k.

Rows are partitioned into blocks by nearest pivot, and the same bound applies to whole blocks. A
query first probes its most promising block, then only the blocks that could improve on that result.
Each unit of work pairs one block of rows with a bounded batch of the queries that probe it.

Inner product search is reduced to nearest neighbour search by adding a coordinate that gives all
rows the same norm: the nearest row is then the one with the highest score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from accountwire.llm.arrays import (
    flatten_lists,
    parent_indices,
    element_positions,
    to_list_array,
)
from accountwire.llm.tables import releasing_shuffles, stored
from accountwire.operators.joins import skew_join
from accountwire.operators.numbering import number_rows

PIVOTS = 32
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 16_384

# Sample size for pivot selection, and the maximum number of zones (block ranges with min/max bounds).
_PIVOT_SAMPLE_SIZE = 4096
_ZONES = 4096

# Bounds are stored in single precision and lowered by this fraction of the maximum distance, so that
# rounding errors can only cause extra work.
_TOLERANCE = 1e-5


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    points = vectors.astype(np.float64) / radius
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))]
    )


def _query_norm(query: np.ndarray) -> float:
    return float(np.linalg.norm(query.astype(np.float64))) or 1.0


@dataclass(frozen=True)
class Pivots:
    """Pivot points on the unit sphere, onto which vectors with norms up to ``radius`` are lifted."""

    radius: float
    points: np.ndarray

    @classmethod
    def among(
        cls, vectors: np.ndarray, count: int, radius: float | None = None
    ) -> Pivots:
        """Select up to ``count`` pivots from ``vectors`` by farthest-first traversal."""
        radius = radius or max(map(_query_norm, vectors))
        points = _lift_to_unit_sphere(vectors, radius)
        indices = []
        min_dist = np.full(len(vectors), np.inf)
        for _ in range(min(count, len(vectors))):
            indices.append(int(min_dist.argmax()))
            min_dist = np.minimum(
                min_dist, np.linalg.norm(points - points[indices[-1]], axis=1)
            )
        return cls(radius, points[indices])

    def to_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance matrix, with shape (pivots, vectors)."""
        points = _lift_to_unit_sphere(vectors, self.radius)
        return np.array(
            [np.linalg.norm(points - pivot, axis=1) for pivot in self.points],
            np.float32,
        )

    def to_query(self, query: np.ndarray) -> np.ndarray:
        """Return the distance from each pivot to the query, as a column vector."""
        point = np.append(query.astype(np.float64) / _query_norm(query), 0.0)
        return np.linalg.norm(self.points - point, axis=1, keepdims=True).astype(
            np.float32
        )

    def reach(self, query: np.ndarray, min_score: float | None) -> float:
        """Return the search radius covering all rows with at least ``min_score`` (infinite if None)."""
        if min_score is None:
            return math.inf
        return math.sqrt(
            max(0.0, 2 - 2 * float(min_score) / (_query_norm(query) * self.radius))
        )


class PivotTable:
    """A block of rows and their pivot distances. By default, pivots are selected from the block."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: Pivots | None = None,
        distances: np.ndarray | None = None,
    ) -> None:
        self.ids, self.vectors = ids, vectors
        self.pivots = pivots or Pivots.among(vectors, PIVOTS)
        self.distances = (
            self.pivots.to_rows(vectors) if distances is None else distances
        )

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self.vectors.take(rows, axis=0)
        if query.dtype.kind == "i" and _query_norm(query) * self.pivots.radius >= 2**62:
            if np.abs(vectors @ query.astype(np.float64)).max() >= 2**63 * (
                1 - _TOLERANCE
            ):
                raise OverflowError(
                    "These integer vectors are too large for 64-bit scores."
                )
        return vectors @ query

    def search(
        self,
        query: np.ndarray,
        k: int,
        skip_id: int | None = None,
        min_score: float | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` rows, and the number of rows scored.

        Rows that score below ``min_score`` may be pruned.
        """
        bounds = np.abs(self.distances - self.pivots.to_query(query)).max(axis=0)
        order = np.argsort(bounds)
        if skip_id is not None:
            order = order[self.ids[order] != skip_id]
        bounds = bounds[order] - 2 * _TOLERANCE

        ids = self.ids[:0]
        scores = self.vectors[:0, :1].ravel()
        num_scored = 0
        stop = np.searchsorted(bounds, self.pivots.reach(query, min_score), "right")
        while num_scored < stop:
            rows = order[
                num_scored : min(stop, num_scored + max(4 * k, 3 * num_scored))
            ]
            num_scored += len(rows)
            batch_scores = self._scores(rows, query)
            candidates = batch_scores >= scores[-1] if len(ids) == k else slice(None)
            ids = np.concatenate([ids, self.ids[rows[candidates]]])
            scores = np.concatenate([scores, batch_scores[candidates]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                search_radius = self.pivots.reach(query, scores[-1])
                stop = min(stop, np.searchsorted(bounds, search_radius, "right"))
        return ids, scores, num_scored


def _matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to ``dim`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)), values.dtype)
    matrix[parent_indices(lengths), element_positions(lengths)] = values
    return matrix[:, :dim]


def _downcast_if_exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer matrices to float32 for faster multiplication, if the scores remain exact."""
    max_product = math.prod(
        float(np.abs(matrix.astype(float)).max()) for matrix in matrices
    )
    fits_float32 = (
        matrices[0].dtype.kind == "i" and matrices[0].shape[1] * max_product < 2**24
    )
    return [
        matrix.astype(np.float32) if fits_float32 else matrix for matrix in matrices
    ]


class PivotIndex:
    """Materialized blocks of ``id`` and ``vector`` rows, with their distances to shared pivots."""

    def __init__(self, rows: DataFrame, pivots: int, block_rows: int) -> None:
        sq_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
        )
        count, dim, max_sq_norm = rows.agg(
            F.count("*"), F.max(F.size("vector")), F.max(sq_norm)
        ).first()
        self.width = dim = max(dim, 1)
        sample = (
            rows.orderBy(F.xxhash64("id")).limit(_PIVOT_SAMPLE_SIZE).toArrow()["vector"]
        )
        self.pivots = shared_pivots = Pivots.among(
            _matrix(sample, dim), pivots, math.sqrt(max_sq_norm)
        )

        def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
            distances = shared_pivots.to_rows(_matrix(vectors, dim))
            return to_list_array(
                np.arange(0, distances.size + 1, len(distances)), distances.T.ravel()
            )

        rows = rows.withColumn(
            "distances", F.arrow_udf(compute_pivot_distances, "array<float>")("vector")
        )
        min_dist = F.array_min("distances")
        rows = rows.withColumn(
            "place", F.struct(F.array_position("distances", min_dist), min_dist)
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        block_size = min(block_rows, math.ceil(count / parallelism))
        with releasing_shuffles(rows.sparkSession):
            rows = number_rows(rows, [], ["place"])
        block_expr = f"position div {block_size} AS block"
        self.rows = stored(rows.selectExpr("id", "vector", "distances", block_expr))

        self.blocks = math.ceil(count / block_size)
        self.zone_blocks = math.ceil(self.blocks / _ZONES)
        dist_exprs = [
            f"distances[{pivot}]" for pivot in range(len(shared_pivots.points))
        ]
        bounds = (
            F.expr(f"array({', '.join(f'{f}({x})' for x in dist_exprs)})")
            for f in ("min", "max")
        )
        zones = (
            self.rows.groupBy(F.expr(f"block div {self.zone_blocks}"))
            .agg(*bounds)
            .collect()
        )
        self.lowest, self.highest = (
            np.array(bound).T for bound in list(zip(*sorted(zones)))[1:]
        )

    def visits(self, queries: DataFrame, first_only: bool) -> DataFrame:
        """Return one row per query and ``block`` to probe.

        Selects every block that could reach the query's score threshold ``to_beat``, or only the
        most promising block if ``first_only`` is set.
        """
        pivots = self.pivots
        dim = self.width
        zone_min = self.lowest
        zone_max = self.highest

        def select_zones(query: np.ndarray, min_score: float | None) -> np.ndarray:
            distances = pivots.to_query(query)
            bounds = np.maximum(zone_min - distances, distances - zone_max)
            if first_only:
                return (
                    np.abs(2 * distances - zone_min - zone_max)
                    .max(axis=0)
                    .argmin(keepdims=True)
                )
            return np.flatnonzero(
                bounds.max(axis=0) - 2 * _TOLERANCE <= pivots.reach(query, min_score)
            )

        def select_zones_for_batch(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            zones = map(select_zones, _matrix(vectors, dim), min_scores.to_pylist())
            return pa.array(zones, pa.list_(pa.int64()))

        zones = F.arrow_udf(select_zones_for_batch, "array<long>")("vector", "to_beat")
        start = F.col("zone") * self.zone_blocks
        count = F.least(self.blocks - start, F.lit(self.zone_blocks))
        one_block = start + F.pmod("id", count)
        all_blocks = F.explode(F.sequence(start, start + count - 1))
        query_zones = queries.withColumn("zone", F.explode(zones))
        return query_zones.withColumn(
            "block", one_block if first_only else all_blocks
        ).drop("zone")

    def hits(
        self, probes: DataFrame, k: int, skip_own_id: bool, block_queries: int
    ) -> DataFrame:
        """Return the top ``k`` rows per materialized probe. Unprobed blocks are not shuffled."""
        pivots, dim = self.pivots, self.width
        score_type = self.rows.schema["vector"].dataType.elementType.typeName()

        def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            hits = {"query_id": [], "vec_id": [], "score": []}
            if queries.num_rows:
                matrices = (
                    _matrix(side["vector"], dim) for side in (queries, candidates)
                )
                query_vectors, vectors = _downcast_if_exact(*matrices)
                distances = (
                    flatten_lists(candidates["distances"])
                    .reshape(len(vectors), -1)
                    .T.copy()
                )
                table = PivotTable(
                    candidates["id"].to_numpy(), vectors, pivots, distances
                )
                for query, vector in zip(
                    queries.select(["id", "to_beat"]).to_pylist(), query_vectors
                ):
                    skip_id = query["id"] if skip_own_id else None
                    ids, scores, _ = table.search(vector, k, skip_id, query["to_beat"])
                    hits["query_id"] += [query["id"]] * len(ids)
                    hits["vec_id"] += ids.tolist()
                    hits["score"] += scores.astype(score_type).tolist()
            types = [
                pa.int64(),
                pa.int64(),
                pa.int64() if score_type == "long" else pa.float64(),
            ]
            return pa.table(hits, pa.schema(zip(hits, types)))

        salt_counts = probes.groupBy("block").agg(
            F.ceil(F.count("*") / block_queries).alias("shifts")
        )
        queries, candidates = (
            skew_join(df, salt_counts, ["block"]) for df in (probes, self.rows)
        )
        queries = queries.withColumn(
            "shift", F.pmod(F.xxhash64("id", "vector"), F.col("shifts"))
        )
        all_salts_expr = "explode(sequence(0L, shifts - 1)) AS shift"
        candidates = candidates.selectExpr(
            "block", all_salts_expr, "id", "vector", "distances"
        )
        # Groups are small but CPU-heavy, so set the partition count to prevent coalescing by size.
        num_partitions = min(
            2 * (self.blocks + probes.count() // block_queries), 100_000
        )
        keys = ["block", "shift"]
        queries, candidates = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (queries, candidates)
        )
        schema = f"query_id long, vec_id long, score {score_type}"
        return queries.cogroup(candidates).applyInArrow(search_block, schema)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Return null unless all are finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), scaled)


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    pivots: int = PIVOTS,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product: an exact long if both inputs hold integers, otherwise a double.
    Ties go to the smaller id. If there are fewer than ``k`` rows, all are returned. Rows and queries
    with a null id or vector, or with a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Duplicate rows are separate candidates, and queries with the same id share one
    ranking. Other columns are ignored, and the result is empty if either input is empty.
    An error is raised if a score that must be computed overflows a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, rows)
    )
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast(f"array<{score_type}>").alias("vector")
        df = df.select(F.col(id_column).cast("long").alias("id"), vector)
        return df.filter(F.isnotnull("id") & is_finite(F.col("vector")))

    def rank_hits(hits: DataFrame) -> DataFrame:
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(score_window)
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            f"rank <= {k}"
        )

    if (rows := stored(select_valid_vectors(rows))).isEmpty():
        return rank_hits(
            rows.selectExpr("id AS query_id", "id AS vec_id", "vector[0] AS score")
        )
    index = PivotIndex(rows, pivots, block_rows)
    search_args = (k, skip_own_id, block_queries)
    query_df = select_valid_vectors(queries).withColumn(
        "to_beat", F.lit(None).cast(score_type)
    )
    initial_probes = stored(index.visits(query_df, first_only=True))
    initial_hits = stored(index.hits(initial_probes, *search_args))

    min_scores = (
        rank_hits(initial_hits)
        .filter(f"rank = {k}")
        .selectExpr("query_id AS id", "score AS to_beat")
    )
    query_df = initial_probes.selectExpr("id", "vector", "block AS home").join(
        min_scores, "id", "left"
    )
    remaining_probes = stored(
        index.visits(query_df, first_only=False).filter("block != home")
    )
    return rank_hits(initial_hits.union(index.hits(remaining_probes, *search_args)))
