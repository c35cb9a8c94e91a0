"""Approximate nearest-neighbour graph refinement with NN-Descent (Dong, Charikar and Li, 2011).

A vector's neighbourhood (the ``circle`` column) holds its forward and reverse neighbours. Members are likely to be
close to each other, so each iteration compares them pairwise to find candidates closer than their worst neighbour.
A high in-degree hub has several neighbourhoods, each with all forward neighbours and a bounded subset of reverse ones.

Neighbourhoods are processed in shards of nearby vectors. A vector is shuffled to a shard only once, even if it is in
several of that shard's neighbourhoods. A graph is an edge table of ``id``, ``neighbor_id`` and ``cosine``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.numeric import int_div
from chartloom.operators.neighbours import COSINE_SCALE, normalize_rows
from chartloom.operators.ordering import number_rows
from chartloom.operators.shaping import repartition_before_expansion
from chartloom.sources.scratch import snapshot

CIRCLES_PER_SHARD = 512
LISTERS_PER_CIRCLE = 128

# Cosines within this tolerance are treated as equal to allow for rounding error.
_COSINE_TOLERANCE = 1e-9


class ShardedNodes(NamedTuple):
    """Materialized vectors with their ``id`` and assigned ``shard``, and the number of shards."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def of(cls, vectors: DataFrame, locality_column: str) -> ShardedNodes:
        """Partition vectors into equal-sized shards, co-locating those with the same ``locality_column`` value."""
        numbered, n_vectors = number_rows(
            vectors.select("id", "vector", locality_column), [locality_column, "id"]
        )
        shard = int_div("position", CIRCLES_PER_SHARD).alias("shard")
        return cls(
            numbered.select("id", "vector", shard), 1 + n_vectors // CIRCLES_PER_SHARD
        )


def refine_graph(
    nodes: ShardedNodes, graph: DataFrame, width: int, around: DataFrame | None = None
) -> DataFrame:
    """Run one iteration on a materialized graph, keeping the top ``width`` neighbours within two hops of each ``id``.

    A node without outgoing edges can be a candidate for others, but receives no candidates. If ``around`` (a table of
    ``id``) is given, only neighbourhoods containing one of its ids are compared, and only their vectors go to shards.
    """
    memberships = _assign_neighbourhoods(nodes, graph)
    if around is not None:
        memberships = memberships.join(
            snapshot(
                memberships.join(around, "id", "left_semi").select("circle").distinct()
            ),
            "circle",
        )
    thresholds = graph.groupBy("id").agg(
        F.when(F.count("*") < width, -np.inf).otherwise(F.min("cosine")).alias("bar")
    )
    shard_members = memberships.groupBy("id", "shard").agg(
        F.collect_set("circle").alias("circles")
    )
    member_vectors = shard_members.join(
        nodes.rows.drop("shard").join(thresholds, "id", "left"), "id"
    )
    grouped_by_shard = repartition_before_expansion(member_vectors, "shard").groupBy(
        "shard"
    )
    schema = "id bigint, neighbor_id bigint, cosine double"
    return select_top_edges(
        graph.unionByName(
            grouped_by_shard.applyInArrow(
                lambda shard: _find_candidate_neighbours(shard, width), schema
            )
        ),
        width,
    )


def estimate_replication_factor(n_nodes: int, width: int) -> int:
    """Estimate an upper bound on the average number of shards a vector is replicated to per iteration."""
    return min(1 + n_nodes // CIRCLES_PER_SHARD, 2 * width)


def select_top_edges(edges: DataFrame, width: int) -> DataFrame:
    """Deduplicate edges and keep the ``width`` closest neighbours per ``id``, breaking ties by smaller id."""
    deduplicated = (
        edges.repartition("id")
        .groupBy("id", "neighbor_id")
        .agg(F.max("cosine").alias("cosine"))
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("cosine"), "neighbor_id")
    )
    return (
        deduplicated.withColumn("place", rank)
        .filter(F.col("place") <= width)
        .drop("place")
    )


def measure_recall(graph: DataFrame, exact: DataFrame, k: int) -> float:
    """Compute the graph's recall at ``k`` for the queries in ``exact``, a materialized ``most_similar`` result.

    Any neighbour tied with the k-th exact neighbour counts as a hit.
    """
    thresholds = exact.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("cosine").alias("limit")
    )
    is_hit = (F.col("cosine") >= F.col("limit") - _COSINE_TOLERANCE) & (
        F.col("neighbor_id") != F.col("id")
    )
    hit_counts = (
        graph.join(thresholds, "id")
        .groupBy("id")
        .agg(F.least(F.count_if(is_hit), F.lit(k)).alias("n"))
    )
    return hit_counts.agg(F.avg("n")).first()[0] / k


def _assign_neighbourhoods(nodes: ShardedNodes, graph: DataFrame) -> DataFrame:
    """Return ``id``, ``circle`` and ``shard`` for each membership. A hub's extra neighbourhoods are sharded by hash."""
    edges = graph.filter(F.col("id") != F.col("neighbor_id"))
    in_degrees = edges.groupBy(F.col("neighbor_id").alias("id")).count()
    n_neighbourhoods = F.greatest(
        F.ceil(F.col("count") / LISTERS_PER_CIRCLE), F.lit(1)
    ).alias("n_circles")
    centre_nodes = snapshot(
        nodes.rows.join(in_degrees, "id", "left").select(
            F.col("id").alias("host"), "shard", n_neighbourhoods
        )
    )

    bidirectional_edges = F.arrays_zip(
        F.array("id", "neighbor_id"), F.array("neighbor_id", "id"), F.lit([True, False])
    )
    members = edges.select(
        F.inline(bidirectional_edges).alias("host", "id", "is_neighbour")
    ).join(centre_nodes, "host")
    all_salts = F.sequence(F.lit(0), F.col("n_circles") - 1)
    hashed_salt = F.array(F.pmod(F.xxhash64("id"), "n_circles"))
    salted_members = members.withColumn(
        "turn",
        F.explode(F.when(F.col("is_neighbour"), all_salts).otherwise(hashed_salt)),
    )
    neighbourhood_id = F.xxhash64("host", "turn")
    shard = F.when(F.col("turn") == 0, F.col("shard")).otherwise(
        F.pmod(neighbourhood_id, F.lit(nodes.n_shards))
    )
    return salted_members.select(
        "id", neighbourhood_id.alias("circle"), shard.alias("shard")
    )


def _find_candidate_neighbours(shard: pa.Table, width: int) -> pa.Table:
    """Find each vector's top ``width`` candidates that share a neighbourhood and exceed its ``bar`` threshold."""
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    unit_vectors = normalize_rows(shard["vector"])
    thresholds = shard["bar"].fill_null(np.inf).to_numpy()
    neighbourhood_lists = shard["circles"].combine_chunks()
    neighbourhood_ids = neighbourhood_lists.flatten().to_numpy()
    sort_order = np.argsort(neighbourhood_ids)
    member_indices = neighbourhood_lists.value_parent_indices().to_numpy()[sort_order]
    split_points = np.flatnonzero(np.diff(neighbourhood_ids[sort_order])) + 1

    pair_keys, cosines = [], []
    for members in np.split(member_indices.astype(np.int64), split_points):
        similarities = unit_vectors[members] @ unit_vectors[members].T
        np.fill_diagonal(similarities, -np.inf)
        src_indices, dst_indices = np.nonzero(similarities > thresholds[members, None])
        pair_keys.append(members[src_indices] * len(ids) + members[dst_indices])
        cosines.append(similarities[src_indices, dst_indices])

    pair_keys, first_indices = np.unique(np.concatenate(pair_keys), return_index=True)
    src_indices, dst_indices = np.divmod(pair_keys, len(ids))
    rounded_cosines = (
        np.rint(np.concatenate(cosines)[first_indices] * COSINE_SCALE) / COSINE_SCALE
    )
    top_indices = np.lexsort((-rounded_cosines, src_indices))[
        np.arange(len(src_indices)) - np.searchsorted(src_indices, src_indices) < width
    ]
    return pa.table(
        {
            "id": ids[src_indices[top_indices]],
            "neighbor_id": ids[dst_indices[top_indices]],
            "cosine": rounded_cosines[top_indices],
        }
    )
