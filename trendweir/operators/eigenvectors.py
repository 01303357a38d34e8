"""Leading eigenvectors of a distributed sparse symmetric matrix, by block power iteration.

The matrix is a DataFrame of `row`, `column` and `value`. A block of vectors is a DataFrame of `row`
and `vector`, with one array element per vector. Each iteration is a join and an aggregation. Only
global sums, whose size depends solely on the block width, are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, xxhash64

from trendweir.operators.joins import LookupTable
from trendweir.sources.scratch import materialize

MAX_ITERATIONS = 60

# Convergence threshold for each requested vector's residual, relative to the largest eigenvalue.
TOLERANCE = 0.02

# Extra vectors added to the block, because a wider block converges in fewer iterations.
_OVERSAMPLING_VECTORS = 10

# Shift the spectrum by this fraction of its radius so that negative eigenvalues do not dominate.
_SHIFT = 0.1

_ROTATION_ITERATIONS = 200

_Batches = Iterator[pa.RecordBatch]


def leading_eigenvectors(
    matrix: DataFrame, k: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return unit eigenvectors for up to `k` of the largest positive eigenvalues.

    The initial vectors are hashes of the row keys, so results are reproducible.
    """
    width = k + _OVERSAMPLING_VECTORS
    initial_vector = array(
        *(xxhash64("row", lit(index)) / 2.0**63 for index in range(width))
    )
    vectors = matrix.select("row").distinct().withColumn("vector", initial_vector)
    for _ in range(MAX_ITERATIONS):
        block = LookupTable(vectors.toDF("column", "vector"), ["column"])
        sums = [F.sum(col("value") * col("vector")[index]) for index in range(width)]
        product = (
            block.attach_to(matrix, "inner")
            .groupBy("row")
            .agg(array(*sums).alias("image"))
        )
        joined = product.join(block.table.toDF("row", "vector"), "row")
        augmented = materialize(
            joined.select("row", concat("vector", "image").alias("vector"))
        )

        gram = _sum_partial_aggregates(augmented, lambda rows: rows.T @ rows).reshape(
            2 * width, 2 * width
        )
        basis = _orthonormalize(gram[:width, :width])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram[:width, width:] @ basis)
        top_indices = np.flatnonzero(eigenvalues > 0)[::-1][:k]
        ritz_coeffs = (basis @ rotation)[:, top_indices]
        residual_coeffs = np.vstack(
            [-ritz_coeffs * eigenvalues[top_indices], ritz_coeffs]
        )
        max_sq_residual = np.einsum(
            "ik,ij,jk->k", residual_coeffs, gram, residual_coeffs
        ).max(initial=0)
        if len(top_indices) and max_sq_residual <= (tolerance * eigenvalues[-1]) ** 2:
            break
        shifted = np.vstack([_SHIFT * np.abs(eigenvalues).max() * basis, basis])
        update = shifted @ _orthonormalize(shifted.T @ gram @ shifted)
        vectors, width = multiply_by_matrix(augmented, update), update.shape[1]
    return materialize(
        multiply_by_matrix(augmented, np.vstack([ritz_coeffs, 0 * ritz_coeffs]))
    )


def multiply_by_matrix(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each row's `vector` by a small matrix."""

    def multiply(batches: _Batches) -> _Batches:
        for batch in batches:
            rows = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch({"row": batch["row"], "vector": list(rows @ matrix)})

    return vectors.mapInArrow(multiply, vectors.schema)


def varimax_rotation(vectors: DataFrame) -> np.ndarray:
    """Compute the rotation that gives each orthonormal vector a few large, positive loadings.

    It depends only on the third and fourth moments of the rows, so one pass is enough.
    """

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        outer_products = (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)
        return outer_products.T @ np.hstack([outer_products, rows])

    width = len(vectors.first()["vector"])
    moments = _sum_partial_aggregates(vectors, compute_moments).reshape(
        width, width, width + 1, width
    )
    fourth_moments = moments[:, :, :width]
    third_moments = moments[:, :, width]
    rotation = np.eye(width)
    for _ in range(_ROTATION_ITERATIONS):
        gradient = np.einsum(
            "abck,bk,ck->ak", fourth_moments @ rotation, rotation, rotation
        )
        u, _, vh = np.linalg.svd(gradient)
        rotation = u @ vh
    return rotation * np.where(
        np.einsum("abk,ak,bk->k", third_moments @ rotation, rotation, rotation) < 0,
        -1,
        1,
    )


def _orthonormalize(gram: np.ndarray) -> np.ndarray:
    """Return the coefficients that orthonormalize a set of vectors, given their Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _sum_partial_aggregates(
    vectors: DataFrame, aggregate_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of a fixed-size batch aggregate, summing per partition first."""

    def sum_partition(batches: _Batches) -> _Batches:
        total = sum(
            aggregate_fn(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))
            for batch in batches
        )
        yield pa.record_batch(
            {"cell": np.arange(np.size(total)), "value": np.ravel(total) * 1.0}
        )

    cells = (
        vectors.select("vector")
        .mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
    )
    return (
        cells.agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
