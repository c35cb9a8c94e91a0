"""Structural statistics, message passing and node pooling for collections of graphs.

Each graph is a row with ``graph_id``, an ``atoms`` array of node types and an ``edges`` array of ``(src, dst)``.
Nodes are indices into ``atoms``. Duplicate edges and edges that reference a nonexistent node are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.vectors import vector_mean, vector_sum
from chartloom.operators.batches import Columns, map_batches
from chartloom.operators.shaping import spread
from chartloom.session import rows_per_task
from chartloom.sources.scratch import snapshot

NODE_KEYS = ["graph_id", "node_no"]

_BATCH_COLUMNS = ("atoms", "links")


def _array_size_or_zero(column: str) -> Column:
    return F.coalesce(F.array_size(column), F.lit(0))


def _pack_edge(src: Column, dst: Column) -> Column:
    """Pack an edge into one long. Spark's set functions hash numbers, but compare structs pairwise."""
    return F.shiftleft(src.cast("long"), 32) + dst


def _unpack_edge(packed: Column) -> tuple[Column, Column]:
    return F.shiftright(packed, 32).cast("int"), packed.bitwiseAND(2**32 - 1).cast(
        "int"
    )


def _valid_edges() -> Column:
    last_node = _array_size_or_zero("atoms") - 1
    valid = F.filter(
        "edges",
        lambda edge: edge["src"].between(0, last_node)
        & edge["dst"].between(0, last_node),
    )
    return F.coalesce(
        F.array_distinct(
            F.transform(valid, lambda edge: _pack_edge(edge["src"], edge["dst"]))
        ),
        F.array(),
    )


def graph_stats(graphs: DataFrame) -> DataFrame:
    """Return each graph's node, directed edge and ignored edge counts, mean degree, and structural flags."""
    with_counts = graphs.withColumns(
        {
            "n_nodes": _array_size_or_zero("atoms"),
            "n_entries": _array_size_or_zero("edges"),
            "links": _valid_edges(),
        }
    )
    reversed_edges = F.transform(
        "links", lambda edge: _pack_edge(*reversed(_unpack_edge(edge)))
    )
    non_loop_edges = F.filter(
        F.transform("links", lambda edge: F.array(*_unpack_edge(edge))),
        lambda endpoints: endpoints[0] != endpoints[1],
    )
    n_edges = F.size("links")
    return with_counts.select(
        "graph_id",
        "n_nodes",
        n_edges.alias("n_edges"),
        (F.col("n_entries") - n_edges).alias("n_ignored"),
        F.try_divide(n_edges, "n_nodes").alias("mean_degree"),
        (F.size(F.array_distinct(F.flatten(non_loop_edges))) < F.col("n_nodes")).alias(
            "has_isolated"
        ),
        (F.size(non_loop_edges) < n_edges).alias("has_self_loop"),
        (F.size(F.array_except("links", reversed_edges)) == 0).alias("is_undirected"),
    )


def node_table(graphs: DataFrame, n_types: int) -> DataFrame:
    """Return one row per node, with its type one-hot encoded as ``features``. Unknown types encode as all zeros."""
    nodes = graphs.select("graph_id", F.posexplode("atoms").alias("node_no", "atom"))
    one_hot = F.array(
        [
            F.col("atom").eqNullSafe(node_type).cast("double")
            for node_type in range(n_types)
        ]
    )
    return nodes.select(*NODE_KEYS, one_hot.alias("features"))


def edge_table(graphs: DataFrame) -> DataFrame:
    """Return one row per distinct valid edge, with ``src`` and ``dst``."""
    src, dst = _unpack_edge(F.col("link"))
    packed_edges = graphs.select("graph_id", F.explode(_valid_edges()).alias("link"))
    return packed_edges.select("graph_id", src.alias("src"), dst.alias("dst"))


def propagate_features(
    nodes: DataFrame, edges: DataFrame, size: int, hops: int = 1
) -> DataFrame:
    """Apply ``D^-1/2 (A + I) D^-1/2`` to the ``size``-dimensional node features ``hops`` times, and add ``degree``.

    Each hop is a join and a sum keyed by node, so a large graph is distributed over many tasks. Features are
    pre-divided by the square root of their node's degree, which avoids looking up edge weights.
    """
    self_loops = nodes.select(
        "graph_id", F.col("node_no").alias("src"), F.col("node_no").alias("dst")
    )
    # The planner badly underestimates the size of exploded arrays, so force a sort-merge join to prevent a broadcast.
    adjacency = (
        edges.unionByName(self_loops).withColumnRenamed("dst", "node_no").hint("merge")
    )

    def aggregate_messages(messages: DataFrame, power: float) -> DataFrame:
        sums = messages.groupBy("graph_id", F.col("src").alias("node_no")).agg(
            F.count("*").cast("int").alias("degree"),
            vector_sum("features", size).alias("features"),
        )
        scale = F.pow("degree", power)
        return sums.withColumn(
            "features", F.array([F.col("features")[i] / scale for i in range(size)])
        )

    initial_messages = nodes.withColumnRenamed("node_no", "src").unionByName(
        edges, allowMissingColumns=True
    )
    state = aggregate_messages(initial_messages, 0.5 if hops else 0.0)
    for hops_left in reversed(range(hops)):
        state = aggregate_messages(
            adjacency.join(state, NODE_KEYS).drop("node_no"), 1.0 if hops_left else 0.5
        )
    return state


def graph_mean_pool(nodes: DataFrame, size: int) -> DataFrame:
    """Average the ``size``-dimensional node features of each non-empty graph into an ``embedding``."""
    return nodes.groupBy("graph_id").agg(
        vector_mean("features", size).alias("embedding")
    )


def node_features(graphs: DataFrame, n_types: int, hops: int) -> DataFrame:
    """Return one row per node of ``graphs``, with its ``degree`` and its one-hot type propagated ``hops`` times."""

    def compute_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        offsets, degrees, features = _propagate_batch(batch, n_types, hops)
        vectors = pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * n_types, features.ravel()
        )
        yield {
            "degree": pa.ListArray.from_arrays(offsets, degrees),
            "features": pa.ListArray.from_arrays(offsets, vectors),
        }

    def process_small(small_graphs: DataFrame) -> DataFrame:
        schema = "degree array<int>, features array<array<double>>"
        propagated = map_batches(
            small_graphs.select("graph_id", *_BATCH_COLUMNS),
            _BATCH_COLUMNS,
            compute_features,
            schema,
        )
        nodes = propagated.select(
            "graph_id",
            F.posexplode(F.arrays_zip("degree", "features")).alias("node_no", "node"),
        )
        return nodes.select(*NODE_KEYS, "node.*")

    return _dispatch_by_size(
        graphs,
        process_small,
        lambda large_graphs: _propagate_by_joins(large_graphs, n_types, hops),
    )


def embed_graphs(graphs: DataFrame, n_types: int, hops: int) -> DataFrame:
    """Return the non-empty graphs, with ``atoms`` and ``edges`` replaced by the mean of their ``node_features``."""

    def compute_embeddings(batch: pa.RecordBatch) -> Iterator[Columns]:
        offsets, _, features = _propagate_batch(batch, n_types, hops)
        yield {
            "embedding": np.add.reduceat(features, offsets[:-1])
            / np.diff(offsets)[:, None]
        }

    def process_small(small_graphs: DataFrame) -> DataFrame:
        return map_batches(
            small_graphs, _BATCH_COLUMNS, compute_embeddings, "embedding array<double>"
        )

    def process_large(large_graphs: DataFrame) -> DataFrame:
        pooled = graph_mean_pool(
            _propagate_by_joins(large_graphs, n_types, hops), n_types
        )
        return large_graphs.drop("atoms", "edges").join(pooled, "graph_id")

    return _dispatch_by_size(graphs, process_small, process_large)


def _dispatch_by_size(
    graphs: DataFrame,
    process_small: Callable[[DataFrame], DataFrame],
    process_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route graphs by size. Each is a single row, so only those too large for one task need a shuffle."""
    graphs = graphs.filter(_array_size_or_zero("atoms") > 0)
    is_large = _array_size_or_zero("atoms") + _array_size_or_zero(
        "edges"
    ) > rows_per_task(graphs.sparkSession)
    small_results = process_small(
        spread(graphs.filter(~is_large))
        .withColumn("links", _valid_edges())
        .drop("edges")
    )
    large_graphs = graphs.filter(is_large)
    return (
        small_results
        if large_graphs.isEmpty()
        else small_results.unionByName(process_large(snapshot(large_graphs)))
    )


def _propagate_by_joins(graphs: DataFrame, n_types: int, hops: int) -> DataFrame:
    return propagate_features(
        node_table(graphs, n_types), edge_table(graphs), n_types, hops
    )


def _propagate_batch(
    batch: pa.RecordBatch, n_types: int, hops: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``propagate_features`` on a batch as one graph, returning per-graph node offsets, degrees and features."""
    offsets = np.concatenate([[0], np.cumsum(batch["atoms"].value_lengths())])
    nodes = np.arange(offsets[-1])
    shift = np.repeat(offsets[:-1], batch["links"].value_lengths())
    src, dst = (
        np.concatenate([endpoint + shift, nodes])
        for endpoint in np.divmod(batch["links"].flatten().to_numpy(), 2**32)
    )
    degrees = np.bincount(src)
    weights = 1 / np.sqrt(degrees[src] * degrees[dst])
    channels = (
        batch["atoms"].flatten().fill_null(-1).to_numpy() == np.arange(n_types)[:, None]
    )
    for _ in range(hops):
        channels = [np.bincount(src, weights * channel[dst]) for channel in channels]
    return (
        offsets,
        degrees.astype(np.int32),
        np.column_stack(channels).astype(np.float64),
    )
