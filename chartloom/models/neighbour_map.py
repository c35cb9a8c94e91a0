"""A neighbour-preserving 2D embedding: t-SNE (van der Maaten and Hinton, 2008) on a neighbour graph.

Attractive forces act along edges. Points are hash-partitioned into bands, and the edges between each pair of bands are
packed once into a tile. Each step replicates a point to the tiles holding its edges, and each returns a partial sum.

Repulsive forces act between all points. To avoid an all-pairs computation, the points are interpolated onto a grid of
bounded size, the field is computed by convolution, and each point's force is interpolated from the four surrounding
nodes (Linderman et al., 2019). Only the grid is collected to the driver.

Each point's force is preconditioned by dividing it by the stiffness of its edges. This scales the step to roughly the
distance to its neighbours, so about twenty steps achieve as much as hundreds with a fixed learning rate.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chartloom.functions.randomness import random_bits, random_uniform
from chartloom.operators.packing import pack_int_arrays, unpack_int_arrays
from chartloom.session import rows_per_task
from chartloom.sources.scratch import passing_snapshots, snapshot

N_STEPS = 20

# Number of grid nodes on each side of the origin. The spacing increases once the layout exceeds this range.
MESH_REACH = 128
_MIN_GRID_SPACING = 0.125

_INIT_SCALE = 3.0
_INIT_JITTER = 0.01
_MOMENTUM = 0.8
_MAX_DISPLACEMENT = 5.0
# Multiples of this value add exactly in floating point, so sums do not depend on row order.
_QUANTIZATION_STEP = 2.0**-20

_MIN_BANDS = 3
_EDGES_PER_TILE = 2**22

_AXES = ("x", "y")
_GRID_NODE_KEYS = ["node_x", "node_y"]


class Layout(NamedTuple):
    """The ``x`` and ``y`` coordinates of each ``id``, and the cross-entropy loss over the edges before each step."""

    points: DataFrame
    losses: list[float]


class _RepulsionField(NamedTuple):
    """The repulsive force at each occupied node, the summed similarity of all pairs, and grid spacing and extent."""

    pushes: DataFrame
    spacing: float
    total_closeness: float
    extent: float


def fit_layout(
    start: DataFrame, graph: DataFrame, n_steps: int = N_STEPS, seed: int = 0
) -> Layout:
    """Optimise point positions so that each ``id`` lies near its ``neighbor_id`` in ``graph``.

    ``start`` needs a unique ``id`` and finite ``x`` and ``y`` of any scale; jitter separates coincident points.
    Edges are undirected and duplicates add weight; self-loops and edges with an unknown endpoint are dropped. Isolated
    points are not updated. Distances between clusters carry little meaning, and the axes are arbitrary.
    """
    spark, losses = start.sparkSession, []
    with passing_snapshots(spark) as materialise:
        points, extent = _init_positions(materialise(start.select("id", *_AXES)), seed)
        edges = graph.select("id", "neighbor_id").filter("id != neighbor_id")
        for end in edges.columns:
            edges = edges.join(points.select(F.col("id").alias(end)), end, "left_semi")
        edges = materialise(edges)
        n_edges = edges.count()

        n_bands = math.ceil(
            max(
                _MIN_BANDS,
                points.count() / (2 * rows_per_task(spark)),
                math.sqrt(2 * n_edges / _EDGES_PER_TILE),
            )
        )
        points = points.join(_build_peer_band_masks(edges, n_bands), "id", "left")
        points = materialise(
            points.withColumns({f"move_{axis}": F.lit(0.0) for axis in _AXES})
        )
        tiles = materialise(_build_edge_tiles(points, edges, n_bands))

        for _ in range(n_steps if n_edges else 0):
            field = _compute_repulsion_field(points, extent, n_edges)
            updated = materialise(
                _update_positions(points, _pulls(points, tiles, n_bands), field)
            )
            # Avoid observe() on the write: in Spark 4.1 it leaves the session unable to apply fitted MLlib models.
            points, [edge_loss] = (
                updated.drop("strain"),
                updated.agg(F.sum("strain")).first(),
            )
            losses.append(edge_loss / (2 * n_edges) + math.log(field.total_closeness))
            extent = field.extent + _MAX_DISPLACEMENT
        return Layout(snapshot(points.select("id", *_AXES)), losses)


def _quantize(value: Column) -> Column:
    return F.rint(value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _init_positions(start: DataFrame, seed: int) -> tuple[DataFrame, float]:
    """Centre, rescale and jitter the points. Return them with an upper bound on their absolute coordinates."""
    stats = [
        F.zeroifnull(agg_fn(axis))
        for agg_fn in (F.avg, F.stddev_pop, F.min, F.max)
        for axis in _AXES
    ]
    means, stddevs, minima, maxima = np.reshape(
        tuple(start.agg(*stats).first()), (-1, len(_AXES))
    )
    scale = _INIT_SCALE / float(stddevs.max() or 1.0)
    coords = {
        axis: _quantize(
            (F.col(axis) - mean) * scale
            + _INIT_JITTER * random_uniform(seed, "id", F.lit(axis))
        )
        for axis, mean in zip(_AXES, means.tolist())
    }
    return (
        start.withColumns(coords),
        float(np.maximum(maxima - means, means - minima).max()) * scale + _INIT_JITTER,
    )


def _interpolate_to_grid(points: DataFrame, spacing: float) -> DataFrame:
    """Explode each point into one row for each of its four surrounding nodes, with the bilinear weight in ``share``."""
    weight, exploded = F.lit(1.0), points
    for axis, node_col in zip(_AXES, _GRID_NODE_KEYS):
        grid_coord = F.col(axis) / spacing
        exploded = exploded.withColumn(
            node_col, F.explode(F.array(F.floor(grid_coord), F.floor(grid_coord) + 1))
        )
        weight *= 1 - F.abs(grid_coord - F.col(node_col))
    return exploded.withColumn("share", weight)


def _compute_repulsion_field(
    points: DataFrame, extent: float, n_edges: int
) -> _RepulsionField:
    spacing = max(_MIN_GRID_SPACING, extent / MESH_REACH)
    grid = (
        _interpolate_to_grid(points, spacing)
        .groupBy(_GRID_NODE_KEYS)
        .agg(F.sum(_quantize(F.col("share"))).alias("mass"))
        .toArrow()
    )
    nodes = [grid[name].to_numpy() for name in _GRID_NODE_KEYS]
    cells = tuple(indices - indices.min() for indices in nodes)

    # Zero-pad to twice the size so that the circular convolution does not wrap around.
    masses = np.zeros([2 * (indices.max() + 1) for indices in cells])
    masses[cells] = grid["mass"].to_numpy()
    spectrum = np.fft.rfft2(masses)
    deltas = np.meshgrid(
        *(np.fft.fftfreq(size, 1 / size) * spacing for size in masses.shape),
        indexing="ij",
    )
    similarity = 1 / (1 + deltas[0] ** 2 + deltas[1] ** 2)

    def convolve(kernel: np.ndarray) -> np.ndarray:
        return np.fft.irfft2(spectrum * np.fft.rfft2(kernel))

    total = float(np.sum(masses * convolve(similarity)))
    forces = {
        f"push_{axis}": convolve(similarity**2 * delta)[cells] * (2 * n_edges / total)
        for axis, delta in zip(_AXES, deltas)
    }
    forces_df = points.sparkSession.createDataFrame(
        pa.table(dict(zip(_GRID_NODE_KEYS, nodes)) | forces)
    )
    return _RepulsionField(
        forces_df, spacing, total, float(np.abs(nodes).max()) * spacing
    )


def _band_id(end: str, n_bands: int) -> Column:
    return F.pmod(F.xxhash64(F.col(end).cast("string")), F.lit(n_bands))


def _tile_id(one: Column, other: Column, n_bands: int) -> Column:
    return (F.least(one, other) * n_bands + F.greatest(one, other)).alias("tile")


def _build_peer_band_masks(edges: DataFrame, n_bands: int) -> DataFrame:
    """Return a bitmask for each ``id`` of the bands containing its neighbours. Bands equal modulo 64 share a bit."""
    symmetric_edges = edges.select("id", "neighbor_id").union(
        edges.select("neighbor_id", "id")
    )
    bits = symmetric_edges.withColumn(
        "bit", (_band_id("neighbor_id", n_bands) % 64).cast("int")
    )
    return bits.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("peers"))


def _group_points_by_tile(points: DataFrame, n_bands: int) -> GroupedData:
    bands = F.filter(
        F.sequence(F.lit(0), F.lit(n_bands - 1)),
        lambda band: F.getbit("peers", band % 64) == 1,
    )
    replicated = points.withColumn("peer", F.explode(bands))
    return replicated.select(
        _tile_id(_band_id("id", n_bands), F.col("peer"), n_bands), "id", *_AXES
    ).groupBy("tile")


def _build_edge_tiles(points: DataFrame, edges: DataFrame, n_bands: int) -> DataFrame:
    """Pack the ``edges`` of each ``tile``, encoding endpoints as indices into the tile's points sorted by id."""

    def pack_edges(vertices: pa.Table, tile_edges: pa.Table) -> pa.Table:
        ids = vertices["id"].combine_chunks().sort()
        indices = pa.table(
            {end: pc.index_in(tile_edges[end], ids) for end in ("near", "far")}
        ).sort_by("near")
        packed = (
            [
                pack_int_arrays(
                    np.diff(indices["near"].to_numpy(), prepend=0),
                    indices["far"].to_numpy(),
                )
            ]
            if len(tile_edges)
            else []
        )
        return pa.table(
            {"tile": tile_edges["tile"][:1], "edges": pa.array(packed, pa.binary())}
        )

    tile = _tile_id(_band_id("id", n_bands), _band_id("neighbor_id", n_bands), n_bands)
    edges_by_tile = edges.select(
        tile, F.col("id").alias("near"), F.col("neighbor_id").alias("far")
    ).groupBy("tile")
    return (
        _group_points_by_tile(points, n_bands)
        .cogroup(edges_by_tile)
        .applyInArrow(pack_edges, "tile bigint, edges binary")
    )


def _pulls(points: DataFrame, tiles: DataFrame, n_bands: int) -> DataFrame:
    """Sum the attractive force, ``stiffness`` and loss (``strain``) over the edges of each ``id`` in each tile."""
    output_cols = [*(f"force_{axis}" for axis in _AXES), "stiffness", "strain"]

    def compute_attraction(vertices: pa.Table, tile: pa.Table) -> pa.Table:
        src_diffs, dst = (
            unpack_int_arrays(tile["edges"][0].as_py())
            if len(tile)
            else np.empty((2, 0), np.int64)
        )
        vertices, src = vertices.sort_by("id"), np.cumsum(src_diffs)

        def sum_by_point(values: np.ndarray, dst_sign: int) -> np.ndarray:
            quantized = np.rint(values / _QUANTIZATION_STEP)
            src_sums, dst_sums = (
                np.bincount(end, quantized, len(vertices)) for end in (src, dst)
            )
            return (src_sums + dst_sign * dst_sums) * _QUANTIZATION_STEP

        deltas = [
            coords[dst] - coords[src]
            for coords in (vertices[axis].to_numpy() for axis in _AXES)
        ]
        squared_distances = sum(delta * delta for delta in deltas)
        forces = [sum_by_point(delta / (1 + squared_distances), -1) for delta in deltas]
        sums = [
            *forces,
            sum_by_point(1 / (1 + squared_distances), 1),
            sum_by_point(np.log1p(squared_distances), 1),
        ]
        return pa.table([vertices["id"], *sums], ["id", *output_cols])

    schema = points.select(
        "id", *(F.col("x").alias(name) for name in output_cols)
    ).schema
    return (
        _group_points_by_tile(points, n_bands)
        .cogroup(tiles.groupBy("tile"))
        .applyInArrow(compute_attraction, schema)
    )


def _update_positions(
    points: DataFrame, attraction: DataFrame, field: _RepulsionField
) -> DataFrame:
    """Apply one gradient step and return the updated points, with their loss before the step in ``strain``.

    Point state is carried through the aggregation on the repulsion rows.
    """
    joined = _interpolate_to_grid(points, field.spacing).join(
        F.broadcast(field.pushes), _GRID_NODE_KEYS
    )
    repulsion_cols = [
        (F.col("share") * F.col(f"push_{axis}")).alias(f"force_{axis}")
        for axis in _AXES
    ]
    forces = joined.select(*points.columns, *repulsion_cols).unionByName(
        attraction, allowMissingColumns=True
    )
    net_forces = forces.groupBy("id").agg(
        *(F.max(name).alias(name) for name in points.drop("id").columns),
        *(
            F.sum(_quantize(F.col(name))).alias(name)
            for name in attraction.drop("id").columns
        ),
    )

    updates = {}
    for axis in _AXES:
        displacement = _MOMENTUM * F.col(f"move_{axis}") + F.zeroifnull(
            F.try_divide(f"force_{axis}", "stiffness")
        )
        displacement = F.greatest(
            F.least(displacement, F.lit(_MAX_DISPLACEMENT)), F.lit(-_MAX_DISPLACEMENT)
        )
        updates |= {f"move_{axis}": displacement, axis: F.col(axis) + displacement}
    return net_forces.withColumns(updates).select(*points.columns, "strain")
