import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom.operators import cell_search, neighbour_graph
from chartloom.operators.cell_search import approximate_neighbours
from chartloom.operators.neighbour_graph import (
    ShardedNodes,
    measure_recall,
    refine_graph,
)
from chartloom.sources.tables import create_local_table
from tests.operators.test_neighbours import create_vectors_df, compute_pairwise_cosines
from tests.support import group_rows, compute_recall_at_k, collect_rows

GRAPH_SCHEMA = "id bigint, neighbor_id bigint, cosine double"


def create_graph_df(spark, cosines, adjacency):
    return create_local_table(
        spark,
        [
            (node, neighbour, cosines[node, neighbour])
            for node in adjacency
            for neighbour in adjacency[node]
        ],
        GRAPH_SCHEMA,
    )


def create_nodes(spark, matrix):
    return ShardedNodes.of(
        create_vectors_df(spark, matrix).withColumn("area", F.col("id") % 3), "area"
    )


def test_refinement_keeps_top_k_candidates_from_shared_neighbourhoods(
    crowded, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "CIRCLES_PER_SHARD", 16)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(150, 8))
    cosines = compute_pairwise_cosines(matrix)
    adjacency = {
        node: set(
            rng.choice(np.delete(np.arange(150), node), 4, replace=False).tolist()
        )
        for node in range(140)
    }
    neighbourhoods = [
        adjacency.get(pivot, set())
        | {node for node in adjacency if pivot in adjacency[node]}
        for pivot in range(150)
    ]

    edges_by_node = group_rows(
        collect_rows(
            refine_graph(
                create_nodes(crowded, matrix),
                create_graph_df(crowded, cosines, adjacency),
                4,
            )
        ),
        "id",
    )
    assert set(edges_by_node) == set(adjacency)
    for node, rows in edges_by_node.items():
        candidates = adjacency[node].union(
            *(members for members in neighbourhoods if node in members)
        ) - {node}
        assert {row["neighbor_id"] for row in rows} == set(
            sorted(candidates, key=lambda candidate: -cosines[node, candidate])[:4]
        )


def test_hub_is_split_into_bounded_neighbourhoods_that_each_include_its_out_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "CIRCLES_PER_SHARD", 50)
    monkeypatch.setattr(neighbour_graph, "LISTERS_PER_CIRCLE", 20)
    matrix = np.random.default_rng(2).normal(size=(600, 4))
    graph_df = create_graph_df(
        spark,
        compute_pairwise_cosines(matrix),
        {0: [1, 2]} | {node: [0] for node in range(3, 600)},
    )
    neighbourhoods = group_rows(
        collect_rows(
            neighbour_graph._assign_neighbourhoods(
                create_nodes(spark, matrix), graph_df
            )
        ),
        "circle",
        "shard",
    )
    hub_neighbourhoods = {
        key: {row["id"] for row in rows}
        for key, rows in neighbourhoods.items()
        if len(rows) > 1
    }
    assert (
        len(hub_neighbourhoods) == 30
        and len({shard for _, shard in hub_neighbourhoods}) > 5
    )
    assert all(
        {1, 2} <= members and len(members) < 45
        for members in hub_neighbourhoods.values()
    )
    assert set().union(*hub_neighbourhoods.values()) == set(range(1, 600))


def test_recall_counts_ties_and_excludes_self_matches(spark):
    exact_df = create_local_table(
        spark, [(1, 2, 0.5), (2, 2, 0.9)], "query_id bigint, rank int, cosine double"
    )
    edges = [
        (1, 7, 0.5),
        (1, 8, 0.5),
        (1, 9, 0.5),
        (2, 2, 1.0),
        (2, 7, 0.95),
        (2, 8, 0.1),
    ]
    assert (
        measure_recall(create_local_table(spark, edges, GRAPH_SCHEMA), exact_df, 2)
        == 0.75
    )


@pytest.mark.parametrize("refinement_helps", [True, False])
def test_search_iterates_until_target_recall(spark, monkeypatch, refinement_helps):
    if not refinement_helps:
        monkeypatch.setattr(
            cell_search, "refine_graph", lambda nodes, graph, width: graph
        )
    matrix = np.random.default_rng(3).normal(size=(1_200, 48))
    steps = []
    matches = collect_rows(
        approximate_neighbours(
            create_vectors_df(spark, matrix), after_step=steps.append
        )
    )
    recall = compute_recall_at_k(
        [(row["query_id"], row["neighbor_id"]) for row in matches],
        dict(enumerate(matrix)),
    )
    assert (
        steps[0].recall < 0.8
        and recall > 0.92
        and steps[-1].recall == pytest.approx(recall, abs=0.02)
    )
    assert steps[-1].kind == ("refinement" if refinement_helps else "cells")


def test_refinement_around_selected_nodes_compares_only_their_neighbourhoods(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(80, 8))
    cosines = compute_pairwise_cosines(matrix)
    adjacency = {
        node: set(rng.choice(np.delete(np.arange(80), node), 3, replace=False).tolist())
        for node in range(80)
    }
    neighbourhoods = [
        adjacency[pivot] | {node for node in adjacency if pivot in adjacency[node]}
        for pivot in adjacency
    ]
    refined_df = refine_graph(
        create_nodes(spark, matrix),
        create_graph_df(spark, cosines, adjacency),
        3,
        around=spark.range(2),
    )
    actual = {
        node: {row["neighbor_id"] for row in rows}
        for node, rows in group_rows(collect_rows(refined_df), "id").items()
    }
    candidates = {
        node: adjacency[node].union(
            *(
                members
                for members in neighbourhoods
                if node in members and members & {0, 1}
            )
        )
        - {node}
        for node in adjacency
    }
    assert (
        actual
        == {
            node: set(
                sorted(
                    candidates[node], key=lambda candidate: -cosines[node, candidate]
                )[:3]
            )
            for node in adjacency
        }
        != adjacency
    )
