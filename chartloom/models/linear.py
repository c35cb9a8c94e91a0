"""Least-squares regression and PCA, fitted in a single pass from means and covariances."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.vectors import score_linear, vector_literal
from chartloom.models.power_iteration import compute_leading_axes
from chartloom.operators.batches import (
    ROWS_PER_BATCH,
    Columns,
    map_batches,
    slices,
    sum_over_partitions,
    to_matrix,
)

# Largest vector size for which the full covariance matrix is computed, which takes a single pass.
MAX_COVARIANCE_SIZE = 4_096

# Features whose correlation matrix has an eigenvalue below this are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A least-squares model, with one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Return the model's prediction as a column expression."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearFit | None:
    """Fit ``label`` on a few numeric columns by ordinary least squares. Return None if there is no unique solution."""
    columns = [*features, label]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means, pair_covariances, has_variance = df.agg(
        F.array([F.avg(name) for name in columns]),
        F.array([F.covar_pop(columns[i], columns[j]) for i, j in pairs]),
        F.array([F.min(name) < F.max(name) for name in features]),
    ).first()
    if not all(has_variance):
        return None
    covariance = np.empty((len(columns), len(columns)))
    for (i, j), value in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = value
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    if (
        np.linalg.eigvalsh(covariance[:-1, :-1] / np.outer(stddevs, stddevs)).min()
        < _COLLINEARITY_TOLERANCE
    ):
        return None
    weights = np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1])
    return LinearFit(
        float(means[-1] - weights @ means[:-1]), dict(zip(features, weights.tolist()))
    )


@dataclass(frozen=True)
class PrincipalAxes:
    """A PCA model (the optimal linear autoencoder): a mean and unit ``axes``, one per row, by descending variance."""

    mean: np.ndarray
    axes: np.ndarray

    def coordinates(self, vector_col: str) -> Column:
        """Return an expression that projects a vector onto the axes. Intended for few axes and short vectors."""
        centred = F.zip_with(
            vector_col, vector_literal(self.mean), lambda value, mean: value - mean
        )
        return score_linear(centred, self.axes.T, [0.0] * len(self.axes))

    def compress(
        self, df: DataFrame, vector_col: str, low: float, high: float
    ) -> DataFrame:
        """Add each vector's ``encoding`` and the decoded ``reconstruction``, which is clipped to ``[low, high]``."""
        mean = self.mean
        axes = np.ascontiguousarray(self.axes)

        # einsum computes every row the same way, so equal vectors get bitwise-identical results.
        def encode_and_decode(batch: pa.RecordBatch) -> Iterator[Columns]:
            encoding = np.einsum("nd,kd->nk", to_matrix(batch[vector_col]) - mean, axes)
            reconstruction = np.einsum("nk,kd->nd", encoding, axes) + mean
            yield {
                "encoding": encoding,
                "reconstruction": reconstruction.clip(low, high),
            }

        return map_batches(
            df,
            [],
            encode_and_decode,
            "encoding array<double>, reconstruction array<double>",
        )


def fit_principal_axes(
    df: DataFrame, vector_col: str, size: int, k: int
) -> PrincipalAxes:
    """Fit the top ``k`` principal axes of vectors of length ``size``. Only summed moments are collected to the driver.

    Wide vectors fall back to ``compute_leading_axes``, which takes several passes, so ``df`` should be materialised.
    """
    if k > size:
        raise ValueError(f"need k <= size, got k={k} and size={size}")
    if size > MAX_COVARIANCE_SIZE:
        spectrum = compute_leading_axes(df, vector_col, size, k)
        return PrincipalAxes(spectrum.mean, spectrum.axes)
    first_row = df.select(vector_col).first()
    if first_row is None:
        return PrincipalAxes(np.zeros(size), np.eye(k, size))
    # Shift by one of the vectors for numerical stability: the products stay small even if the data are far from zero.
    origin = np.array(first_row[0])

    def sum_outer_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((size + 1, size + 1))
        for batch in slices(batches, ROWS_PER_BATCH):
            rows = np.column_stack(
                [to_matrix(batch[vector_col]) - origin, np.ones(batch.num_rows)]
            )
            gram += rows.T @ rows
        return gram[np.tril_indices(size + 1)]

    moments = np.zeros((size + 1, size + 1))
    lower_triangle = np.tril_indices(size + 1)
    moments[lower_triangle] = sum_over_partitions(
        df.select(vector_col), sum_outer_products, len(lower_triangle[0])
    )
    moments /= moments[-1, -1]
    shift = moments[-1, :-1]
    axes = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(shift, shift), UPLO="L"
    ).eigenvectors.T[::-1][:k]
    largest_loadings = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalAxes(origin + shift, axes * np.sign(largest_loadings))
