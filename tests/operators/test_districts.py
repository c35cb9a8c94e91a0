"""Tests for nearest-neighbour search on tables too large for graph refinement to be cost-effective."""

import numpy as np
import pyarrow as pa
import pytest

from chartloom.operators import cell_search, districts, neighbour_graph
from chartloom.operators.cell_search import approximate_neighbours
from chartloom.operators.neighbours import TopKMatcher, find_top_k_matches
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table
from tests.operators.test_neighbours import create_vectors_df
from tests.support import group_rows, compute_recall_at_k, collect_rows

MATRIX = np.random.default_rng(3).normal(size=(1_100, 32))


@pytest.fixture(scope="module")
def searched(spark):
    """Yield the matches and search steps for all but the last 100 vectors, using small blocks to force the large-table path."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbour_graph, "CIRCLES_PER_SHARD", 16)
        patch.setattr(cell_search, "MEMBERS_PER_BLOCK", 500)
        patch.setattr(
            cell_search,
            "refine_graph",
            lambda *_, **__: pytest.fail("vectors travel to their neighbours"),
        )
        steps = []
        yield snapshot(
            approximate_neighbours(
                create_vectors_df(spark, MATRIX[:1_000]), after_step=steps.append
            )
        ), steps


def compute_match_recall(matches_df, matrix):
    return compute_recall_at_k(
        [(row["query_id"], row["neighbor_id"]) for row in collect_rows(matches_df)],
        dict(enumerate(matrix)),
    )


def test_large_table_reaches_target_recall_after_one_cell_search(searched):
    matches_df, steps = searched
    assert [step.kind for step in steps] == ["cells"] and compute_match_recall(
        matches_df, MATRIX[:1_000]
    ) > 0.94


@pytest.mark.parametrize("spread", [1.0, 1e-4, 0.0])
def test_float32_prefilter_keeps_all_true_matches(spread):
    rng = np.random.default_rng(0)
    vectors = 1 + spread * rng.normal(size=(900, 16))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = rng.permutation(900) - 50
    matcher = TopKMatcher(unit_vectors[:40], ids, 5)
    for candidate_indices in np.split(np.arange(900), [3, 400]):
        matcher.compare(
            np.arange(39), candidate_indices, unit_vectors[candidate_indices]
        )
    offsets, match_ids, _ = matcher.lists()
    assert np.diff(offsets).tolist() == [5] * 39 + [0]
    assert np.array_equal(
        np.sort(match_ids.reshape(39, 5)),
        np.sort(find_top_k_matches(unit_vectors[:39], unit_vectors, ids, 5)[0]),
    )


def test_incremental_update_of_large_table_improves_recall_without_refinement(
    spark, searched
):
    previous_df = snapshot(
        cell_search.neighbour_lists(
            create_vectors_df(spark, MATRIX[:1_000]), searched[0]
        )
    )
    assert (
        compute_match_recall(
            approximate_neighbours(
                create_vectors_df(spark, MATRIX), min_recall=1, earlier=previous_df
            ),
            MATRIX,
        )
        > 0.995
    )


def test_query_partitions_depend_on_parallelism_not_query_count():
    candidate_counts = np.array([100.0, 100, 200, 0, 100])
    query_counts = np.array([1.0, 1, 1, 1, 0])
    for factor in (1e3, 1e9):
        layout = districts.BlockLayout.of(
            candidate_counts, factor * query_counts, room=100, n_tasks=12
        )
        assert layout.parts.tolist() == [1, 1, 2, 0, 1] and layout.lanes.tolist() == [
            3,
            3,
            3,
            0,
            0,
        ]


def test_partitioned_queries_are_compared_once_with_each_candidate_in_probed_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(
        districts.BlockLayout,
        "of",
        lambda *_: districts.BlockLayout(np.array([2, 1, 3]), np.array([3, 2, 1])),
    )
    rng = np.random.default_rng(0)
    unit_vectors = MATRIX[:200] / np.linalg.norm(MATRIX[:200], axis=1, keepdims=True)
    cells = np.array([rng.permutation(40)[:6] for _ in unit_vectors])
    rows = list(zip(range(200), MATRIX.tolist(), cells.tolist()))
    vectors_df = snapshot(
        create_local_table(
            spark, rows, "id bigint, vector array<double>, cells array<bigint>"
        ).repartition(4)
    )
    results_by_query = group_rows(
        collect_rows(
            districts.search_districts(
                vectors_df, vectors_df, 32, keep=3, room=90, at_once=10
            )
        ),
        "query",
    )
    assert len(results_by_query) == 200
    for query_id, partial_results in results_by_query.items():
        candidate_ids = np.flatnonzero(np.isin(cells[:, 0], cells[query_id]))
        top_matches = sorted(
            match
            for result in partial_results
            for match in zip(result["remoteness"], result["id"])
        )[:3]
        assert sum(result["n_met"] for result in partial_results) == len(candidate_ids)
        assert np.allclose(
            top_matches,
            sorted(
                zip(
                    -unit_vectors[candidate_ids] @ unit_vectors[query_id], candidate_ids
                )
            )[:3],
            rtol=0,
            atol=1e-11,
        )


@pytest.mark.parametrize("number, n_bytes", [(0.5, 4), (0.1, 8), (1e100, 8)])
def test_vectors_are_packed_as_float32_only_when_lossless(number, n_bytes):
    batch = pa.record_batch(
        {"id": [7], "vector": [[1.0, number]], "cells": [[0]], "lot": [0]}
    )
    [chunks] = districts._pack_chunks(
        districts.BlockLayout(np.array([1]), np.array([1])), True, [batch]
    )
    _, unit_vectors, _ = districts._unpack_chunks(chunks.to_pylist(), 2, 1)
    assert len(chunks["vectors"][0].as_py()) == 2 * n_bytes
    assert np.allclose(
        unit_vectors, [1, number] / np.hypot(1, number), rtol=1e-15, atol=0
    )


def test_stores_only_requested_matches_without_refinement(spark, searched, monkeypatch):
    edge_counts = []
    monkeypatch.setattr(
        cell_search,
        "measure_recall",
        lambda graph, *_: edge_counts.append(graph.count()) or 1.0,
    )
    approximate_neighbours(create_vectors_df(spark, MATRIX[:200]), k=3)
    assert edge_counts == [200 * 4]
