"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.joins import prepare_for_skew_join
from chartloom.sources.scratch import Snapshot, snapshot


def contract_local_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges, preserving connectivity, by linking each node to the minimum of its local component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def connected_components(
    pairs: DataFrame, checkpoint: Snapshot = snapshot
) -> DataFrame:
    """Map each non-isolated ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Iterations use only min aggregations and joins, so skew from high-degree nodes is handled by partial aggregation
    or adaptive query execution. The iteration count is logarithmic in the component size. ``checkpoint``
    materializes each iteration.
    """
    oriented = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    edges = checkpoint(oriented.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = prepare_for_skew_join(
        _min_neighbours(edges).toDF("root", "smallest")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(prepare_for_skew_join(_min_neighbours(edges)), "node")
    return joined.select(
        relinked_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").isEmpty()
