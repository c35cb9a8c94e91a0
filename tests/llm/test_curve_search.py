import itertools
import logging
import math

import numpy as np
import pytest

from chartloom.llm import curve_search
from chartloom.llm.curve_search import nearest_neighbours
from chartloom.llm.hilbert import hilbert_keys
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import reference_nearest_neighbours, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("n_axes, bits", [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


def test_full_window_is_exact_with_ties_duplicates_and_invalid_rows(
    crowded, monkeypatch
):
    monkeypatch.setattr(curve_search, "_BLOCK", 16)
    monkeypatch.setattr(curve_search, "_STRETCH_QUERIES", 4)
    grid = np.random.default_rng(0).integers(1, 6, (300, 3)).astype(float).tolist()
    vectors = {
        vec_id: grid[0] if vec_id % 3 == 0 else grid[vec_id] for vec_id in range(300)
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, math.inf, 1.0],
        [1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (None, grid[0]),
        *((-10 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = add_conflicting_columns(
        create_local_table(crowded, rows, VECTOR_SCHEMA)
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=5, n_curves=2, window=1_000
    )
    expected = [
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": distance}
        for query_id in range(0, 300, 10)
        for rank, (distance, vec_id) in enumerate(
            reference_nearest_neighbours(vectors, query_id, 5), start=1
        )
    ]
    assert_same_rows(result_df, expected)


def test_narrow_window_meets_recall_on_clustered_vectors_including_unsampled_queries(
    spark, caplog
):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(100, 24)), 30, axis=0) + rng.normal(
        0, 0.1, (3_000, 24)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_local_table(spark, list(vectors.items()), VECTOR_SCHEMA)
    with caplog.at_level(logging.INFO, curve_search.__name__):
        actual = collect_rows(
            nearest_neighbours(
                vectors_df,
                vectors_df.filter("vec_id % 20 = 0"),
                n_curves=6,
                sample_size=40,
            )
        )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3_000, 20)
        for _, vec_id in reference_nearest_neighbours(vectors, query_id, 10)
    }
    assert len(
        expected & {(row["query_id"], row["vec_id"]) for row in actual}
    ) >= 0.9 * len(expected)
    assert caplog.records[-1].args[0] <= 30


def test_narrow_window_results_are_independent_of_pass_block_and_segment_sizes(
    spark, monkeypatch
):
    vectors_df = create_local_table(
        spark,
        list(enumerate(np.random.default_rng(2).normal(size=(400, 20)).tolist())),
        VECTOR_SCHEMA,
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    single_pass_rows = collect_rows(
        nearest_neighbours(
            vectors_df, queries_df, n_curves=3, window=15, curves_per_pass=3
        )
    )
    monkeypatch.setattr(curve_search, "_BLOCK", 16)
    monkeypatch.setattr(curve_search, "_STRETCH_QUERIES", 4)
    assert len(single_pass_rows) == 200
    assert_same_rows(
        nearest_neighbours(
            vectors_df.repartition(5), queries_df, n_curves=3, window=15
        ),
        single_pass_rows,
    )


@pytest.mark.parametrize(
    "asked, places",
    [("id % 64 = 0", 256), ("id < 5", 4), ("id < 4", 1_024), ("false", 1_024)],
)
def test_max_segment_length_is_limited_by_peak_query_density(
    spark, monkeypatch, asked, places
):
    monkeypatch.setattr(curve_search, "_STRETCH_QUERIES", 4)
    index_df = spark.range(1_000).selectExpr(
        f"{asked} AS asked", "array(id, 999 - id) AS places"
    )
    assert curve_search._max_segment_length(index_df, 1_000) == places


def test_batches_cover_query_windows_with_few_extra_comparisons():
    query_positions = np.arange(-2_000, 22_000, 50)
    row_positions = np.arange(20_000)
    compared = np.zeros((len(query_positions), len(row_positions)), bool)
    for query_batch, row_batch in curve_search._steps(
        query_positions, row_positions, 100
    ):
        compared[query_batch, row_batch] = True
    assert (
        compared[np.abs(np.subtract.outer(query_positions, row_positions)) <= 100].all()
        and compared.mean() < 0.04
    )


def test_finds_nearest_neighbours_within_narrow_window():
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(300, 4))
    rows = rng.normal(size=(900, 4))
    query_positions = np.sort(rng.integers(0, 9_000, 300))
    row_positions = np.sort(rng.integers(2_000, 6_000, 900))
    batches = curve_search._closest(
        queries, rows, 3, (query_positions, row_positions, 10)
    )
    distances = np.linalg.norm(queries[:, None] - rows, axis=2)
    distances[np.abs(np.subtract.outer(query_positions, row_positions)) > 10] = np.inf
    expected = {
        (query, row)
        for query, dists in enumerate(distances)
        for row in dists.argsort()[:3]
        if dists[row] < np.inf
    }
    assert {
        pair
        for query_indices, row_indices, _ in batches
        for pair in zip(query_indices, row_indices)
    } == expected


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    vectors_df = create_local_table(
        spark, [(0, [1.0, 0.0]), (1, [4.0, 4.0])], VECTOR_SCHEMA
    )
    assert nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), n_curves=1
    ).collect() == [(0, 1, 1, 5.0)]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), n_curves=1).isEmpty()
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
