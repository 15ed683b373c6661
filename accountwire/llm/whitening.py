"""PCA whitening of embeddings using MLlib block matrices.

Mean-centred rows are packed into dense blocks within each partition and indexed to form a tall
``BlockMatrix``. Its transpose times itself is the scatter matrix, whose eigenvectors are computed
on the driver. Multiplying the tall matrix by the whitening matrix gives the whitened rows. Only a
d x d matrix is collected, where d is the vector dimension; input rows never are.

MLlib collects a matrix's block indices before multiplying, so the input is processed in panels.
Each panel covers a bounded number of partitions and forms a separate matrix.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from accountwire.llm.arrays import (
    flatten_lists,
    parent_indices,
    element_positions,
    to_list_array,
)
from accountwire.llm.search import is_finite
from accountwire.llm.tables import stored, materialize_blocks
from accountwire.operators.joins import union_all
from accountwire.storage import read_text_file, write_text_atomic

# Components below this fraction of the largest variance are treated as rounding noise.
_NOISE_VARIANCE_RATIO = 1e-12


@dataclass(frozen=True)
class TuningConfig:
    """Block, task and panel sizes. These affect results only through floating-point rounding."""

    block_values: int = 1 << 18
    task_blocks: int = 8
    panel_partitions: int = 2048


def _to_dense_block(values: np.ndarray) -> pa.Array:
    """Encode a matrix as one ``MatrixUDT`` value, marked as transposed for row-major order."""
    fields = {
        "type": [1],
        "numRows": [values.shape[0]],
        "numCols": [values.shape[1]],
        "values": to_list_array(np.array([0, values.size]), values.ravel()),
        "isTransposed": [True],
    }
    arrow_fields = list(to_arrow_type(MatrixUDT.sqlType()))
    columns = [
        pa.array(fields.get(field.name, [None]), field.type) for field in arrow_fields
    ]
    return pa.StructArray.from_arrays(columns, fields=arrow_fields)


@dataclass(frozen=True)
class _Panel:
    """Matrix blocks indexed by ``number`` below ``slots``. Missing blocks and rows count as zeros."""

    blocks: DataFrame
    slots: int
    block_rows: int
    width: int
    tasks: int

    def _matrix(self, lanes: int) -> BlockMatrix:
        """Assign blocks round-robin to ``lanes`` block columns, keeping the data in the JVM."""
        block_idx = F.col("number")
        blocks_df = self.blocks.select(F.struct(block_idx, block_idx % lanes), "matrix")
        shape = (
            self.block_rows,
            self.width,
            self.slots * self.block_rows,
            lanes * self.width,
        )
        return BlockMatrix(
            callMLlibFunc("createBlockMatrix", blocks_df, *shape), *shape
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X``."""
        matrix = self._matrix(lanes=1)
        # The product is a single block, so it runs as one task unless the inner dimension is
        # split. Only MLlib's JVM class exposes that argument (numMidDimSplits).
        left = matrix.transpose()._java_matrix_wrapper
        right = matrix._java_matrix_wrapper
        product = left.call("multiply", right._java_model, self.tasks)
        return BlockMatrix(product, self.width, self.width).toLocalMatrix().toArray()

    def times(self, local_matrix: np.ndarray) -> DataFrame:
        """Return each ``row`` with its ``vector`` multiplied by ``local_matrix``.

        MLlib partitions a product over a square grid of tasks, and a single block column would use
        only one grid column. Spreading the blocks over all grid columns and repeating
        ``local_matrix`` in a block-diagonal matrix balances the work across every task.
        """
        lanes, (input_dim, output_dim) = (
            math.isqrt(self.tasks - 1) + 1,
            local_matrix.shape,
        )
        block = DenseMatrix(input_dim, output_dim, local_matrix.ravel("F"))
        sc = self.blocks.sparkSession.sparkContext
        diagonal_rdd = sc.parallelize(range(lanes), lanes**2).map(
            lambda n: ((n, n), block)
        )
        block_diagonal = BlockMatrix(
            diagonal_rdd, input_dim, output_dim, lanes * input_dim, lanes * output_dim
        )
        product = (
            self._matrix(lanes)
            .multiply(block_diagonal)
            ._java_matrix_wrapper._java_model
        )
        product_df = callMLlibFunc("getMatrixBlocks", product).select(
            F.col("_1._1").alias("number"), F.unwrap_udt("_2")["values"].alias("values")
        )

        def attach_vector(row: Column, row_idx: Column) -> Column:
            value_indices = F.sequence(row_idx, F.size("values") - 1, F.size("rows"))
            vector = F.transform(value_indices, lambda index: F.col("values")[index])
            return F.struct(row.alias("row"), vector.alias("vector"))

        joined_df = self.blocks.select("number", "rows").join(product_df, "number")
        return joined_df.select(F.inline(F.transform("rows", attach_vector)))


def _build_panels(
    df: DataFrame, mean: np.ndarray, tuning: TuningConfig
) -> list[_Panel]:
    """Materialise ``vector`` minus ``mean`` as panels of blocks, keeping each vector's ``row``."""
    width = len(mean)
    block_rows = max(tuning.block_values // width, 1)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[i : i + block_rows] for b in batches for i in range(0, len(b), block_rows)
        )
        for block_idx, chunk in enumerate(chunks):
            lengths = pc.list_value_length(chunk["vector"]).to_numpy()
            values = np.zeros((len(chunk), max(width, lengths.max())))
            values[parent_indices(lengths), element_positions(lengths)] = flatten_lists(
                chunk["vector"]
            )
            source_rows = to_list_array(np.array([0, len(chunk)]), chunk["row"])
            centred = _to_dense_block(values[:, :width] - mean)
            yield pa.record_batch(
                {"serial": [block_idx], "rows": source_rows, "matrix": centred}
            )

    schema = StructType().add("serial", "long")
    schema.add("rows", ArrayType(df.schema["row"].dataType)).add("matrix", MatrixUDT())
    blocks_df = df.select("row", F.col("vector").cast("array<double>")).mapInArrow(
        build_blocks, schema
    )
    partition_id = F.spark_partition_id()
    panel_size = tuning.panel_partitions
    panel_columns = {
        "origin": partition_id % panel_size,
        "panel": F.floor(partition_id / panel_size),
    }
    blocks_df = materialize_blocks(
        blocks_df.withColumns(panel_columns), partition_by=["panel"]
    )

    def build_panel(panel_id: int, n_partitions: int, stride: int) -> _Panel:
        panel_df = blocks_df.where(F.col("panel") == panel_id)
        panel_df = panel_df.withColumn(
            "number", F.col("origin") * stride + F.col("serial")
        )
        slots = n_partitions * stride
        return _Panel(
            panel_df, slots, block_rows, width, math.ceil(slots / tuning.task_blocks)
        )

    extents_df = blocks_df.groupBy("panel").agg(
        F.max("origin") + 1, F.max("serial") + 1
    )
    return [build_panel(*extent) for extent in sorted(extents_df.collect())]


@dataclass(frozen=True)
class Moments:
    """Vector count, per-dimension sums (exact for integers) and population covariance."""

    count: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    def merged(self, other: Moments) -> Moments:
        """Merge two sets of moments, allowing incremental updates without rescanning old rows.

        A vector in both sets counts twice, and the lower-dimensional set is zero-padded.
        """
        width = max(len(self.sums), len(other.sums))
        left = self._padded(width)
        right = other._padded(width)
        if not (left.count and right.count):
            return left if left.count else right
        count = left.count + right.count
        count_product = left.count * right.count
        sum_pairs = list(zip(left.sums, right.sums))
        # Derive the difference of means from the sums to keep precision when the means are large.
        mean_diff = np.array(
            [(a * right.count - b * left.count) / count_product for a, b in sum_pairs]
        )
        between_scatter = np.outer(mean_diff, mean_diff) * (count_product / count)
        scatter = (
            left.count * left.covariance
            + right.count * right.covariance
            + between_scatter
        )
        return Moments(count, [a + b for a, b in sum_pairs], scatter / count)

    def _padded(self, width: int) -> Moments:
        padding = width - len(self.sums)
        return Moments(
            self.count,
            [*self.sums, *[0] * padding],
            np.pad(self.covariance, (0, padding)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file so later jobs can reproduce the whitening without refitting."""
        fields = {
            "count": self.count,
            "sums": self.sums,
            "covariance": self.covariance.tolist(),
        }
        write_text_atomic(spark, path, json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Moments:
        """Load moments written by :meth:`save`, with no loss of precision."""
        fields = json.loads(read_text_file(spark, path))
        shape = (len(fields["sums"]),) * 2
        return cls(
            fields["count"], fields["sums"], np.reshape(fields["covariance"], shape)
        )


def moments(
    df: DataFrame,
    vector_column: str = "embedding",
    distinct: bool = False,
    tuning: TuningConfig = TuningConfig(),
) -> Moments:
    """Compute the moments of the vectors, deduplicating them first if ``distinct`` is set.

    Null vectors and vectors with a null or non-finite element are skipped, and short vectors are
    zero-padded. Other columns are ignored, and empty input gives zero-dimensional moments.
    """
    vectors_df = df.select(F.col(vector_column).alias("vector")).where(
        is_finite(F.col("vector"))
    )
    vectors_df = stored(vectors_df.distinct() if distinct else vectors_df)
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    elements_df = vectors_df.select(F.posexplode("vector").alias("dimension", "value"))
    sum_expr = F.sum(F.col("value").cast("decimal(28, 0)" if is_integral else "double"))
    sum_rows = sorted(elements_df.groupBy("dimension").agg(sum_expr).collect())
    count = vectors_df.count()
    sums = [int(value) if is_integral else value for _, value in sum_rows]
    if not sums:
        return Moments(count, sums, np.zeros((0, 0)))
    mean = np.array([value / count for value in sums])
    panels = _build_panels(vectors_df.withColumn("row", F.lit(True)), mean, tuning)
    return Moments(count, sums, sum(panel.scatter() for panel in panels) / count)


@dataclass(frozen=True)
class WhiteningModel:
    """Principal ``axes`` as unit column vectors, with their ``variances`` in descending order."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int | None = None) -> WhiteningModel:
        """Build a model from the top ``components`` axes (default all) with non-negligible variance.

        Each axis is signed so that its largest-magnitude entry is positive. The order of axes with
        equal variance is unspecified.
        """
        variances, axes = np.linalg.eigh(moments.covariance)
        above_noise = np.flatnonzero(
            variances > _NOISE_VARIANCE_RATIO * variances.max(initial=0)
        )
        selected = above_noise[::-1][:components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[selected]]
        return cls(moments, variances[selected], axes[:, selected] * signs)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def apply(
        self,
        df: DataFrame,
        vector_column: str = "embedding",
        tuning: TuningConfig = TuningConfig(),
    ) -> DataFrame:
        """Whiten ``vector_column`` to one double per component, leaving other columns unchanged.

        Rows whose vector is null or has a null or non-finite element are dropped. Vectors are
        zero-padded or truncated to the fitted dimension. Duplicate rows are preserved, and empty
        input gives empty output.
        """
        empty_vector = F.array().cast("array<double>")
        row = F.struct("*").withField(vector_column, empty_vector).alias("row")
        valid_df = df.where(is_finite(F.col(vector_column)))
        valid_df = valid_df.select(row, F.col(vector_column).alias("vector"))
        panels = (
            _build_panels(valid_df, self.moments.mean, tuning)
            if len(self.variances)
            else []
        )
        if not panels:
            return valid_df.select("row.*")
        whitening_matrix = self.axes / np.sqrt(self.variances)
        whitened_df = union_all(panel.times(whitening_matrix) for panel in panels)
        row = F.col("row").withField(vector_column, F.col("vector")).alias("row")
        return whitened_df.select(row).select("row.*")
