"""Test the neighbour map layout against brute-force pairwise forces and check that it preserves nearest neighbours."""

import numpy as np
import pytest
from pytest import approx

from chartloom.models import neighbour_map
from chartloom.models.classifiers import fit_classifier
from chartloom.models.neighbour_map import fit_layout
from chartloom.plans.corpus import word_neighbour_map
from chartloom.plans.embeddings import embedding_neighbour_map
from chartloom.session import run_concurrently
from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Workspace
from tests.support import collect_rows, write_table

POINTS = "id bigint, x double, y double"
EDGES = "id bigint, neighbor_id bigint"


def extract_coordinates(rows: list[dict]) -> np.ndarray:
    return np.array([[row["x"], row["y"]] for row in rows])


def run_layout(spark, initial_positions, edges, n_steps, n_partitions=1):
    points_df = create_local_table(
        spark,
        [(point_id, *position) for point_id, position in enumerate(initial_positions)],
        POINTS,
    )
    layout = fit_layout(
        points_df.repartition(n_partitions),
        create_local_table(spark, edges, EDGES),
        n_steps,
    )
    return extract_coordinates(collect_rows(layout.points.orderBy("id"))), layout.losses


def reference_layout_step(
    positions: np.ndarray, edges: list[tuple]
) -> tuple[np.ndarray, float]:
    """Compute each point's step (net force divided by stiffness) and the loss by brute force over all pairs."""
    adjacency = np.zeros((len(positions), len(positions)))
    np.add.at(adjacency, tuple(np.transpose(edges)), 1)
    adjacency = adjacency + adjacency.T
    deltas = positions[None] - positions[:, None]
    affinity = 1 / (1 + np.square(deltas).sum(axis=2))
    weights = (adjacency - adjacency.sum() * affinity / affinity.sum()) * affinity
    loss = -np.sum(adjacency * np.log(affinity / affinity.sum())) / adjacency.sum()
    return (weights[..., None] * deltas).sum(axis=1) / (adjacency * affinity).sum(
        axis=1, keepdims=True
    ), loss


def compute_knn_purity(positions: np.ndarray, labels: np.ndarray, k: int = 5) -> float:
    """Return the mean fraction of each point's ``k`` nearest neighbours in 2D that share its label."""
    nearest = (
        np.square(positions[None] - positions[:, None])
        .sum(axis=2)
        .argsort(axis=1)[:, 1 : k + 1]
    )
    return float(np.mean(labels[nearest] == labels[:, None]))


def test_steps_match_pairwise_forces_regardless_of_hub_partitioning(spark, crowded):
    initial_positions = np.random.default_rng(0).normal(5, 40, (60, 2)).tolist()
    edges = [
        (src, dst) for src in range(1, 60) for dst in (0, src // 2, (src + 7) % 60)
    ]
    dirty_edges = [*edges, (3, 3), (3, 99), (99, 3), (None, 3)]
    (expected, _), (actual, losses), (partitioned, _) = run_concurrently(
        spark,
        lambda: run_layout(spark, initial_positions, edges, 0),
        lambda: run_layout(spark, initial_positions, edges, 2),
        lambda: run_layout(crowded, initial_positions, dirty_edges, 2, n_partitions=8),
    )
    assert expected.std(axis=0).max() == approx(3, abs=0.01) and np.array_equal(
        actual, partitioned
    )

    velocity = np.zeros_like(expected)
    for loss in losses:
        step, expected_loss = reference_layout_step(expected, edges)
        velocity = (0.8 * velocity + step).clip(-5, 5)
        expected = expected + velocity
        assert loss == approx(expected_loss, abs=0.02)
    assert (
        len(losses) == 2
        and np.abs(actual - expected).mean() < 0.05 * np.abs(velocity).mean()
    )


def test_mesh_size_is_bounded_for_large_layout_extent(spark, monkeypatch):
    monkeypatch.setattr(neighbour_map, "MESH_REACH", 4)
    positions = np.random.default_rng(0).uniform(-500, 500, (2_000, 2)).tolist()
    field = neighbour_map._compute_repulsion_field(
        create_local_table(spark, positions, "x double, y double"), 500, n_edges=1
    )
    assert field.pushes.count() == 9 * 9 and field.extent == 500


@pytest.mark.parametrize("start", [[], [(7.0, 7.0)] * 3])
def test_handles_empty_input_and_coincident_points_without_edges(spark, start):
    positions, losses = run_layout(spark, start, [], 3)
    assert (
        len(np.unique(positions, axis=0)) == len(start)
        and (np.abs(positions) < 0.02).all()
        and losses == []
    )


def test_separates_clusters_that_overlap_in_pca_projection(spark, tmp_path):
    rng = np.random.default_rng(0)
    labels = np.repeat(np.arange(20), 20)
    vectors = rng.normal(size=(20, 32))[labels] + rng.normal(0, 0.7, (400, 32))
    rows = [
        {"vec_id": n, "label": int(labels[n]), "embedding": vectors[n].tolist()}
        for n in range(400)
    ]
    write_table(
        tmp_path,
        "embeddings",
        [*rows, {"vec_id": 400}, {"vec_id": 401, "embedding": [0.0] * 32}],
    )
    out_dir = str(tmp_path / "out")
    layout_rows = collect_rows(
        embedding_neighbour_map(
            spark, str(tmp_path), out_dir, size=32, n_steps=12
        ).orderBy("vec_id")
    )

    centred = vectors - vectors.mean(axis=0)
    assert [row["label"] for row in layout_rows] == labels.tolist()
    assert (
        compute_knn_purity(
            centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T, labels
        )
        < 0.6
    )
    assert compute_knn_purity(extract_coordinates(layout_rows), labels) > 0.95
    losses = [
        row["loss"]
        for row in collect_rows(
            Workspace(spark, out_dir).read("reports/map_fit").orderBy("step_no")
        )
    ]
    assert len(losses) == 12 and losses[-1] < losses[0] - 1


def test_word_map_clusters_words_by_topic(spark, tmp_path):
    rng = np.random.default_rng(0)
    topics = [[prefix + suffix for suffix in "aeioulmn"] for prefix in "bdfgkprstv"]
    texts = [" ".join(rng.choice(words, 60)) for words in topics * 10]
    write_table(
        tmp_path,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    layout_rows = collect_rows(
        word_neighbour_map(spark, str(tmp_path), k=5, n_steps=10)
    )
    assert sorted(row["word"] for row in layout_rows) == sorted(
        word for words in topics for word in words
    )
    assert (
        compute_knn_purity(
            extract_coordinates(layout_rows),
            np.array([row["word"][0] for row in layout_rows]),
        )
        > 0.9
    )


def test_classifier_scoring_works_after_fit_layout_in_same_session(spark):
    fit_layout(
        create_local_table(spark, [(0, 0.0, 0.0), (1, 1.0, 2.0)], POINTS),
        create_local_table(spark, [(0, 1)], EDGES),
        n_steps=1,
    )
    train_df = create_local_table(
        spark, [([0.0], 0), ([1.0], 1)], "features array<double>, label int"
    )
    assert all(
        abs(row["score"] - row["label"]) < 0.5
        for row in collect_rows(fit_classifier(train_df, width=1).score(train_df))
    )


def test_attraction_row_count_scales_with_points_not_edges(spark, monkeypatch):
    initial_positions = np.random.default_rng(0).normal(size=(30, 2)).tolist()
    row_counts = []
    edges = [(src, dst) for src in range(30) for dst in range(src)]

    def spy_pulls(*args, original_pulls=neighbour_map._pulls):
        row_counts.append(original_pulls(*args).count())
        return original_pulls(*args)

    monkeypatch.setattr(neighbour_map, "_pulls", spy_pulls)
    positions, _ = run_layout(spark, initial_positions, edges, 1)
    assert row_counts == [3 * 30]
    monkeypatch.setattr(neighbour_map, "_MIN_BANDS", 70)
    assert np.array_equal(run_layout(spark, initial_positions, edges, 1)[0], positions)
