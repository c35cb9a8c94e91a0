import re

import numpy as np
import pytest
from pytest import approx

from chartloom.models import factorization
from chartloom.models.factorization import factorize
from chartloom.models.word_vectors import (
    count_pairs,
    fit_from_counts,
    fit_word2vec,
    index_pairs,
    accumulate_token_counts,
)
from chartloom.operators import cooccurrence
from chartloom.session import map_concurrently
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table
from tests.support import assert_same_rows, collect_rows

ENTRY_SCHEMA = "row bigint, column bigint, value double"


def test_factors_match_numpy_svd(spark, monkeypatch):
    monkeypatch.setattr(factorization, "MAX_BLOCK_ROWS", 16)
    rng = np.random.default_rng(0)
    matrix = (rng.random((70, 3)) < 0.3) * [6.0, 3.0, 2.0] @ (rng.random((3, 45)) < 0.4)
    matrix += (rng.random(matrix.shape) < 0.05) * 0.2
    matrix[::5] = 0
    entries_df = create_local_table(
        spark,
        [(*index, matrix[index]) for index in zip(*np.nonzero(matrix))],
        ENTRY_SCHEMA,
    )
    fit = factorize(entries_df, matrix.shape, rank=3, penalty=1e-6)

    left_vectors, singular_values, _ = np.linalg.svd(matrix)
    vectors = np.array(
        [row["vector"] for row in collect_rows(fit.vectors.orderBy("row"))]
    )
    assert fit.singular_values == approx(singular_values[:3], rel=1e-4)
    assert np.allclose(
        np.abs(vectors),
        np.abs(left_vectors[:, :3]) * np.sqrt(singular_values[:3]),
        atol=1e-3,
    )
    assert (
        fit.losses[0]
        >= fit.losses[-1]
        == approx(np.sum(singular_values[3:] ** 2), rel=0.01)
    )


def test_reports_non_convergence_at_sweep_limit_and_converges_without_limit(spark):
    matrix = np.random.default_rng(0).normal(size=(30, 20)) * 0.8 ** np.arange(20)
    entries_df = create_local_table(
        spark,
        [(*index, value) for index, value in np.ndenumerate(matrix)],
        ENTRY_SCHEMA,
    )
    capped_fit, full_fit = map_concurrently(
        spark,
        lambda n_sweeps: factorize(entries_df, matrix.shape, 2, n_sweeps, penalty=1e-6),
        [2, None],
    )
    assert (
        not capped_fit.converged
        and full_fit.converged
        and capped_fit.losses == full_fit.losses[:2]
    )
    assert full_fit.losses[-1] == approx(
        np.sum(np.linalg.svd(matrix)[1][2:] ** 2), rel=0.005
    )


def test_rejects_non_finite_entries(spark):
    with pytest.raises(ValueError, match="finite"):
        factorize(
            create_local_table(spark, [(0, 0, float("nan"))], ENTRY_SCHEMA),
            (1, 1),
            rank=1,
            n_sweeps=None,
        )


@pytest.mark.parametrize("window, n_pairs", [(5, 85), (None, 190)])
def test_distant_tokens_cooccur_only_with_unbounded_window(spark, window, n_pairs):
    corpus_df = create_local_table(
        spark, [(list(range(20)),), ([7],), ([],), (None,)], "tokens array<int>"
    )
    counts = {
        (left, right): n for left, right, n in count_pairs(corpus_df, window).collect()
    }
    assert (
        len(counts) == n_pairs
        and set(counts.values()) == {1}
        and ((0, 19) in counts) == (window is None)
    )


def test_pairs_are_aggregated_before_vocabulary_join(crowded, capsys):
    corpus_df = create_local_table(crowded, [(["a", "b"],)], "tokens array<string>")
    vocabulary_df = create_local_table(
        crowded, [("a", 0, 1)], "token string, row bigint, n_occurrences bigint"
    )
    index_pairs(count_pairs(corpus_df, 5), vocabulary_df).explain()
    plan_operators = re.findall(
        r"SortMergeJoin|partial_count|Generate inline", capsys.readouterr().out
    )
    assert plan_operators == [
        "SortMergeJoin",
        "SortMergeJoin",
        "partial_count",
        "Generate inline",
    ]


def test_synonyms_that_never_cooccur_are_mutual_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    context_word_ids = [rng.choice(150, 8, replace=False) for _ in range(30)]

    def make_sentence(concept_id: int, prefix: str) -> list[str]:
        before, after = (
            [f"w{n}" for n in rng.choice(context_word_ids[concept_id], 2)]
            for _ in range(2)
        )
        return [*before, f"{prefix}{concept_id}", *after]

    texts = [
        (make_sentence(concept_id, prefix),)
        for concept_id in range(30)
        for prefix in "xy" * 40
    ]
    embeddings = collect_rows(
        fit_word2vec(
            create_local_table(spark, texts, "words array<string>"), "words", size=100
        )
    )
    tokens = [row["token"] for row in embeddings]
    vectors = np.array([row["vector"] for row in embeddings])
    nearest = dict(
        zip(
            tokens,
            np.take(
                tokens, (vectors @ vectors.T - 2 * np.eye(len(tokens))).argmax(axis=1)
            ),
        )
    )
    assert all(
        nearest[f"x{n}"] == f"y{n}" and nearest[f"y{n}"] == f"x{n}" for n in range(30)
    )


def test_banded_factorization_shuffles_matrix_once_and_matches_unbanded(
    spark, monkeypatch
):
    monkeypatch.setattr(factorization, "MAX_BLOCK_ROWS", 11)
    matrix = np.random.default_rng(2).normal(size=(31, 20)) * 0.7 ** np.arange(20)
    entries_df = create_local_table(
        spark,
        [(*index, value) for index, value in np.ndenumerate(matrix) if value > 0],
        ENTRY_SCHEMA,
    )
    unbanded = factorize(entries_df, matrix.shape, 2, n_sweeps=2)
    shuffles = []

    def spy_products(partitioned_rdd, *args, original_products=factorization._products):
        shuffles.append((partitioned_rdd.id(), partitioned_rdd.getNumPartitions()))
        return original_products(partitioned_rdd, *args)

    monkeypatch.setattr(factorization, "MAX_BAND_ROWS", 16)
    monkeypatch.setattr(factorization, "_products", spy_products)
    banded = factorize(entries_df, matrix.shape, 2, n_sweeps=2)
    assert shuffles == [(shuffles[0][0], 4)] * 3 and banded.losses == approx(
        unbanded.losses, rel=1e-5
    )
    vectors = [
        fit.vectors.toArrow().sort_by("row")["vector"].to_pylist()
        for fit in (unbanded, banded)
    ]
    assert np.allclose(*vectors, atol=1e-5)


def test_incremental_counts_avoid_per_pair_rows_and_match_full_fit(spark):
    token_lists = np.random.default_rng(3).integers(0, 30, (400, 4)).tolist()
    first_batch_df, second_batch_df = (
        create_local_table(spark, list(zip(batch)), "tokens array<int>")
        for batch in (token_lists[:100], token_lists[100:])
    )
    initial_counts_df = snapshot(
        accumulate_token_counts(first_batch_df, "tokens", window=None)
    )
    merged_counts_df = snapshot(
        accumulate_token_counts(
            second_batch_df.coalesce(1), "tokens", earlier=initial_counts_df
        )
    )
    assert merged_counts_df.count() - initial_counts_df.count() == 31
    assert_same_rows(
        fit_from_counts(merged_counts_df, 4, n_sweeps=1),
        fit_word2vec(first_batch_df.union(second_batch_df), "tokens", 4, n_sweeps=1),
    )


def test_banding_splits_cooccurrence_tiles_only_by_pair_direction(spark, monkeypatch):
    token_lists = (
        (41 * np.random.default_rng(4).random((300, 4)) ** 2).astype(int).tolist()
    )
    corpus_df = create_local_table(spark, list(zip(token_lists)), "tokens array<int>")
    block_counts = []
    monkeypatch.setattr(factorization, "MAX_BLOCK_ROWS", 9)
    unbanded_df = fit_word2vec(corpus_df, "tokens", 3, min_count=1, n_sweeps=1)

    def spy_products(partitioned_rdd, *args, original_products=factorization._products):
        block_counts.append(partitioned_rdd.count())
        return original_products(partitioned_rdd, *args)

    monkeypatch.setattr(cooccurrence, "MAX_TILE_SIDE", 14)
    monkeypatch.setattr(factorization, "MAX_BAND_ROWS", 14)
    monkeypatch.setattr(factorization, "_products", spy_products)
    banded_df = fit_word2vec(corpus_df, "tokens", 3, min_count=1, n_sweeps=1)
    assert block_counts == [3 * 3]
    assert np.allclose(
        *(
            df.toArrow().sort_by("token")["vector"].to_pylist()
            for df in (unbanded_df, banded_df)
        ),
        atol=1e-5,
    )
