"""Cluster unit vectors into any number of cells with two-level k-means (Babenko and Lempitsky, 2016).

A cell's centroid is a region centroid plus an offset, and all regions share the same offsets. So ``n`` centroids per
level describe ``n * n`` cells, and the broadcast size grows only with the square root of the table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.operators.batches import (
    ROWS_PER_BATCH,
    Columns,
    map_batches,
    slices,
    sum_over_partitions,
)
from chartloom.operators.neighbours import normalize_rows
from chartloom.operators.sampling import sample_at_most

# With 64-dimensional vectors, this allows for 17 billion cells.
MAX_CENTRE_NUMBERS = 2**24

_KMEANS_PASSES = 4
_ELEMENTS_PER_BATCH = 2**21
_EXTRA_REGIONS = 8


class Cells(NamedTuple):
    """A two-level quantiser. Cell ``i * len(offsets) + j`` has centroid ``regions[i] + offsets[j]`` and may be empty."""

    regions: np.ndarray
    offsets: np.ndarray

    @property
    def n_cells(self) -> int:
        """The number of cells."""
        return len(self.regions) * len(self.offsets)

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return ``n`` cells per unit vector: its assigned cell, then the nearest others in nearby regions, unordered."""
        n_regions = min(len(self.regions), n + _EXTRA_REGIONS)
        step = _rows_per_batch(
            max(len(self.regions), n_regions * max(self.offsets.shape))
        )
        return np.vstack(
            [
                self._nearest(vectors[i : i + step], n, n_regions)
                for i in range(0, len(vectors), step)
            ]
        )

    def _nearest(self, vectors: np.ndarray, n: int, n_regions: int) -> np.ndarray:
        region_ids = _squared_distances(vectors, self.regions).argpartition(
            [0, n_regions - 1], axis=1
        )[:, :n_regions]
        distances = _squared_distances(
            vectors[:, None] - self.regions[region_ids], self.offsets
        )
        # A vector is always assigned to the nearest cell of its nearest region, however many regions are searched.
        distances[np.arange(len(vectors)), 0, distances[:, 0].argmin(axis=1)] = -np.inf
        nearest_indices = distances.reshape(len(vectors), -1).argpartition(
            [0, n - 1], axis=1
        )[:, :n]
        region_positions, offset_ids = np.divmod(nearest_indices, len(self.offsets))
        return (
            np.take_along_axis(region_ids, region_positions, axis=1) * len(self.offsets)
            + offset_ids
        )


def fit_cells(vectors: DataFrame, n_cells: float, seed: int = 0) -> Cells:
    """Fit at least ``n_cells`` cells on all rows of a materialised table of ``id`` and ``vector``.

    The table must have at least ``n_cells`` rows.
    """
    n_centres = math.ceil(math.sqrt(n_cells))
    n_dims = len(vectors.first()["vector"])
    if 2 * n_centres * n_dims > MAX_CENTRE_NUMBERS:
        raise ValueError(
            f"{2 * n_centres:,} centres of {n_dims:,} numbers are too many to broadcast"
        )
    sample = normalize_rows(
        sample_at_most(
            vectors.select("id", "vector"), ["id"], 2 * n_centres, seed
        ).toArrow()["vector"]
    )
    regions = _kmeans(vectors, sample[:n_centres], origins=np.zeros((1, n_dims)))
    return Cells(
        regions,
        _kmeans(
            vectors, _compute_residuals(sample[-n_centres:], regions), origins=regions
        ),
    )


def with_nearest_cells(df: DataFrame, cells: Cells, n: int) -> DataFrame:
    """Add ``cells``: the assigned cell of the row's ``vector``, then the next ``n - 1`` nearest in any order."""
    broadcast_cells = df.sparkSession.sparkContext.broadcast(tuple(cells))

    def assign_cells(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "cells": Cells(*broadcast_cells.value).nearest(
                normalize_rows(batch["vector"]), n
            )
        }

    return map_batches(df, [], assign_cells, "cells array<bigint>", _rows_per_batch(n))


def _kmeans(vectors: DataFrame, centres: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Run k-means, initialised with ``centres``, on each unit vector's residual from the nearest of ``origins``."""
    for _ in range(_KMEANS_PASSES):
        totals = _sum_by_centroid(vectors.select("vector"), centres, origins)
        centres = np.divide(
            totals[:, :-1], totals[:, -1:], out=centres.copy(), where=totals[:, -1:] > 0
        )
    return centres


def _sum_by_centroid(
    vectors: DataFrame, centres: np.ndarray, origins: np.ndarray
) -> np.ndarray:
    """Return one row per centroid: the sum of the residuals assigned to it, followed by their count."""
    broadcast_state = vectors.sparkSession.sparkContext.broadcast(
        {"centres": centres, "origins": origins}
    )
    shape = (len(centres), centres.shape[1] + 1)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in slices(batches, _rows_per_batch(shape[0])):
            residuals = _compute_residuals(
                normalize_rows(batch["vector"]), broadcast_state.value["origins"]
            )
            assignments = _squared_distances(
                residuals, broadcast_state.value["centres"]
            ).argmin(axis=1)
            np.add.at(
                sums, assignments, np.column_stack([residuals, np.ones(len(residuals))])
            )
        return sums

    return sum_over_partitions(vectors, aggregate_partition, math.prod(shape)).reshape(
        shape
    )


def _compute_residuals(points: np.ndarray, origins: np.ndarray) -> np.ndarray:
    return points - origins[_squared_distances(points, origins).argmin(axis=1)]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with one entry per centroid along the last axis."""
    return (
        np.square(points).sum(axis=-1, keepdims=True)
        - 2 * points @ centres.T
        + np.square(centres).sum(axis=1)
    )


def _rows_per_batch(elements_per_row: int) -> int:
    return max(1, min(ROWS_PER_BATCH, _ELEMENTS_PER_BATCH // elements_per_row))
