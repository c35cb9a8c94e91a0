"""PCA by randomised block power iteration, for vectors too wide to build the full covariance matrix.

Each pass broadcasts a few directions, and tasks compute their product with the covariance directly from the rows
(Halko, Martinsson and Tropp, 2011). The previous leading Ritz vectors stay in the basis beside the new directions,
which takes far fewer passes when the eigenvalues are close. Memory is linear in the vector size, not quadratic.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.operators.batches import (
    Columns,
    map_batches,
    split_batches_by_size,
    sum_over_partitions,
    to_matrix,
)

log = logging.getLogger(__name__)

# Maximum number of elements in a block of directions, because the block is broadcast on every pass.
MAX_BLOCK_ELEMENTS = 2**24
MAX_PASSES = 100
TOLERANCE = 1e-3

_N_OVERSAMPLES = 6
_BYTES_PER_BATCH = 2**23
_EPSILON = 1e-12


class Spectrum(NamedTuple):
    """A PCA result: the ``mean``, unit ``axes`` (one per row), their descending ``variances``, and the pass count."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    n_passes: int

    def project(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Replace ``vector_col`` with its ``coordinates`` on the principal axes."""
        bc_axes = df.sparkSession.sparkContext.broadcast(self.axes.T)
        projected_mean = self.axes @ self.mean

        def project_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield {
                "coordinates": _rows(batch[vector_col]).times(bc_axes.value)
                - projected_mean
            }

        return map_batches(df, [vector_col], project_batch, "coordinates array<double>")


class _DenseRows:
    """A dense matrix built from lists of real numbers."""

    def __init__(self, vectors: pa.ListArray):
        self._matrix = to_matrix(vectors)

    def times(self, directions: np.ndarray) -> np.ndarray:
        return self._matrix @ directions

    def add_weighted(self, totals: np.ndarray, weights: np.ndarray) -> None:
        totals += weights.T @ self._matrix


class _SparseBinaryRows:
    """A sparse binary matrix built from lists of distinct indices. Cost scales with the non-zeros, not the width."""

    def __init__(self, vectors: pa.ListArray):
        self._n_rows = len(vectors)
        self._columns = vectors.flatten().to_numpy()
        self._rows = np.repeat(
            np.arange(len(vectors)), vectors.value_lengths().to_numpy()
        )

    def times(self, directions: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._rows, vec[self._columns], self._n_rows)
                for vec in directions.T
            ]
        )

    def add_weighted(self, totals: np.ndarray, weights: np.ndarray) -> None:
        for total, weight in zip(totals, weights.T):
            np.add.at(total, self._columns, weight[self._rows])


def _rows(vectors: pa.ListArray) -> _DenseRows | _SparseBinaryRows:
    return (
        _SparseBinaryRows(vectors)
        if pa.types.is_integer(vectors.type.value_type)
        else _DenseRows(vectors)
    )


def compute_leading_axes(
    df: DataFrame,
    vector_col: str,
    size: int,
    k: int,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> Spectrum:
    """Compute the top ``k`` principal axes of a materialised table's vectors, and their population variances.

    A vector is either dense (``size`` real numbers) or sparse binary (the distinct integer indices of its ones).
    Iteration stops once each axis has a residual norm of at most ``tolerance`` times its variance. The projected
    coordinates are uncorrelated even without convergence. If ``k`` exceeds ``size``, the extra axes are zero.
    """
    block_size = min(k + _N_OVERSAMPLES, size)
    if block_size * size > MAX_BLOCK_ELEMENTS:
        raise ValueError(
            f"{block_size} directions of {size:,} numbers are too many to broadcast"
        )
    vectors = df.select(vector_col)
    n_rows = df.count()
    if not n_rows or not size:
        return Spectrum(np.zeros(size), np.eye(k, size), np.zeros(k), 0)
    mean = _weighted_sums(vectors, np.zeros((size, 1)), np.ones(1))[0][:, 0] / n_rows

    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, block_size))).Q
    basis = cov_basis = np.empty((size, 0))
    for n_passes in range(1, MAX_PASSES + 1):
        sums, total_weights = _weighted_sums(vectors, block, -mean @ block)
        basis, cov_basis = np.hstack([basis, block]), np.hstack(
            [cov_basis, (sums - np.outer(mean, total_weights)) / n_rows]
        )
        variances, eigvecs = (
            part[..., ::-1][..., : 2 * block_size]
            for part in np.linalg.eigh(basis.T @ cov_basis)
        )
        basis, cov_basis = basis @ eigvecs, cov_basis @ eigvecs
        residuals = (
            cov_basis[:, :block_size] - basis[:, :block_size] * variances[:block_size]
        )
        noise_floor = _EPSILON * (
            abs(variances[0]) + np.sqrt(abs(variances[0]) * (mean @ mean)) + _EPSILON
        )
        block = _orthonormalize_residuals(residuals, basis, noise_floor)
        if (
            not block.size
            or (
                np.linalg.norm(residuals, axis=0)
                <= tolerance * variances[:block_size] + noise_floor
            )[:k].all()
        ):
            break
    else:
        log.warning("the principal axes were still moving after %d passes", MAX_PASSES)

    axes, n_padding = basis.T[:k], max(k - size, 0)
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    variances = np.pad(variances[:k].clip(0), (0, n_padding))
    return Spectrum(
        mean, np.pad(axes * signs, ((0, n_padding), (0, 0))), variances, n_passes
    )


def _weighted_sums(
    vectors: DataFrame, directions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each direction's weighted vector sum and total weight, using weights ``vector @ direction + offset``."""
    bc_directions, (size, block_size) = (
        vectors.sparkSession.sparkContext.broadcast(directions),
        directions.shape,
    )

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((block_size, size + 1))
        for batch in split_batches_by_size(
            (batch for batch in batches if batch.num_rows), _BYTES_PER_BATCH
        ):
            rows = _rows(batch[0])
            weights = rows.times(bc_directions.value) + offsets
            rows.add_weighted(totals[:, :-1], weights)
            totals[:, -1] += weights.sum(axis=0)
        return totals

    try:
        totals = sum_over_partitions(
            vectors, aggregate_partition, block_size * (size + 1)
        ).reshape(block_size, size + 1)
    finally:
        bc_directions.destroy()
    return totals[:, :-1].T, totals[:, -1]


def _orthonormalize_residuals(
    residuals: np.ndarray, basis: np.ndarray, noise_floor: float
) -> np.ndarray:
    """Return orthonormal directions, orthogonal to ``basis``, for the residual components above ``noise_floor``."""
    directions, singular_values, _ = np.linalg.svd(
        residuals - basis @ (basis.T @ residuals), full_matrices=False
    )
    significant_directions = directions[:, singular_values > noise_floor][
        :, : len(basis) - basis.shape[1]
    ]
    return np.linalg.qr(
        significant_directions - basis @ (basis.T @ significant_directions)
    ).Q
