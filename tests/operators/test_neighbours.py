import numpy as np
import pytest

from chartloom.operators import cell_search, cells, neighbours
from chartloom.operators.cell_search import approximate_neighbours
from chartloom.operators.neighbours import most_similar
from chartloom.sources.tables import create_local_table
from tests.support import assert_same_rows, group_rows, collect_rows


def create_vectors_df(spark, matrix):
    return create_local_table(
        spark, list(enumerate(matrix)), "id bigint, vector array<double>"
    )


def compute_pairwise_cosines(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(matrix))


def test_exact_search_breaks_ties_by_id_with_broadcast_or_blocked_queries(
    spark, monkeypatch
):
    matrix = np.random.default_rng(5).normal(size=(60, 8))
    matrix[20:45] = matrix[7] * np.arange(1, 26)[:, None]
    cosines = compute_pairwise_cosines(matrix)
    expected = [
        {
            "query_id": query_id,
            "rank": rank,
            "neighbor_id": int(neighbour_id),
            "cosine": float(row[neighbour_id]),
        }
        for query_id, row in enumerate(cosines)
        for rank, neighbour_id in enumerate(
            np.argsort(-row.round(10), kind="stable")[:3], start=1
        )
    ]
    vectors_df = create_vectors_df(spark, matrix)
    assert_same_rows(most_similar(vectors_df, vectors_df, k=3), expected)
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_QUERIES", 25)
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_BLOCK", 16)
    assert_same_rows(most_similar(vectors_df, vectors_df, k=3), expected)


def test_ten_thousand_queries_use_single_cogroup(spark, capsys):
    angles = np.arange(10_000) * 1e-4 + np.arange(10_000) % 2 * -5e-5
    vectors_df = create_vectors_df(
        spark, np.column_stack([np.cos(angles), np.sin(angles)])
    )
    matches_df = most_similar(vectors_df, vectors_df, k=1)
    matches_df.explain()
    assert capsys.readouterr().out.count("FlatMapCoGroups") == 1
    assert {
        row["query_id"]: row["neighbor_id"] for row in collect_rows(matches_df)
    } == {n: n ^ 1 for n in range(10_000)}


def generate_vector_distributions():
    rng = np.random.default_rng(6)
    isotropic = rng.normal(size=(1_500, 32))
    return {
        "even": isotropic,
        "copies": np.vstack([isotropic[:600], np.tile(isotropic[0], (300, 1))]),
        "one direction": np.vstack(
            [isotropic[:600], isotropic[0] * rng.uniform(1, 2, (300, 1))]
        ),
        "all equal": np.ones((40, 4)),
        "twelve": isotropic[:12],
        "three": isotropic[:3],
    }


@pytest.mark.parametrize("shape", generate_vector_distributions())
def test_approximate_search_is_complete_and_close_to_exact(spark, monkeypatch, shape):
    monkeypatch.setattr(cell_search, "MEMBERS_PER_BLOCK", 100)
    monkeypatch.setattr(cell_search, "VISITORS_PER_BLOCK", 300)
    matrix = generate_vector_distributions()[shape]
    cosines = compute_pairwise_cosines(matrix)
    k = min(10, len(matrix) - 1)
    all_matches = collect_rows(approximate_neighbours(create_vectors_df(spark, matrix)))
    assert len(all_matches) == k * len(matrix)
    for query_id, matches in group_rows(all_matches, "query_id").items():
        matches.sort(key=lambda match: (-match["cosine"], match["neighbor_id"]))
        assert [match["rank"] for match in matches] == list(range(1, k + 1))
        neighbour_ids = [match["neighbor_id"] for match in matches]
        assert len(set(neighbour_ids)) == k
        assert np.allclose(
            [match["cosine"] for match in matches],
            cosines[query_id, neighbour_ids],
            rtol=0,
            atol=1e-11,
        )
    assert (
        np.sort(cosines)[:, -k:].mean()
        - np.mean([match["cosine"] for match in all_matches])
        < 0.025
    )


def test_search_expands_when_probed_cells_have_too_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(cell_search, "CANDIDATES_PER_STEP", 2)
    matrix = np.random.default_rng(7).normal(size=(120, 6))
    matches_by_query = group_rows(
        collect_rows(
            approximate_neighbours(create_vectors_df(spark, matrix), max_cosine_loss=9)
        ),
        "query_id",
    )
    assert sorted(matches_by_query) == list(range(120))
    for query_id, matches in matches_by_query.items():
        assert (
            len(matches)
            == len({match["neighbor_id"] for match in matches} - {query_id})
            == 10
        )


def test_two_level_index_returns_assigned_cell_then_nearest_centroids():
    rng = np.random.default_rng(8)
    regions = rng.normal(size=(6, 5))
    offsets = rng.normal(size=(7, 5)) / 3
    points = rng.normal(size=(50, 5))
    centroids = (regions[:, None] + offsets).reshape(42, 5)
    for point, nearest_cells in zip(
        points, cells.Cells(regions, offsets).nearest(points, 9), strict=True
    ):
        region = np.linalg.norm(regions - point, axis=1).argmin()
        cells_by_distance = np.linalg.norm(centroids - point, axis=1).argsort()
        assigned_cell = next(cell for cell in cells_by_distance if cell // 7 == region)
        assert nearest_cells[0] == assigned_cell and set(nearest_cells[1:]) == set(
            cells_by_distance[cells_by_distance != assigned_cell][:8]
        )


def test_billions_of_cells_need_few_centroids():
    centroids = np.random.default_rng(9).normal(size=(2**16, 4))
    cell_index = cells.Cells(centroids, centroids / 1_000)
    assert cell_index.n_cells == 2**32
    assert (
        cell_index.nearest(cell_index.regions[-1:] + cell_index.offsets[-1:], 3)[0, 0]
        == 2**32 - 1
    )


def test_rejects_too_many_centroids_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CENTRE_NUMBERS", 20)
    with pytest.raises(ValueError, match="too many to broadcast"):
        cells.fit_cells(create_vectors_df(spark, np.eye(4)), 9)
