import numpy as np
import pytest
from pytest import approx

from chartloom.models import power_iteration
from chartloom.models.linear import fit_principal_axes
from chartloom.models.power_iteration import compute_leading_axes
from chartloom.sources.tables import create_local_table
from tests.support import collect_rows


def test_matches_exact_pca_for_dense_vectors_with_large_mean(spark):
    matrix = (
        np.random.default_rng(0).normal(size=(300, 40)) * np.linspace(3, 1, 40) + 1e4
    )
    vectors_df = create_local_table(
        spark, [(row,) for row in matrix], "v array<double>"
    )
    result = compute_leading_axes(vectors_df, "v", 40, 3, tolerance=1e-6)
    exact = fit_principal_axes(vectors_df, "v", 40, 3)
    assert np.allclose(result.axes, exact.axes, atol=1e-4) and np.allclose(
        result.mean, exact.mean
    )
    assert result.variances == approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1][:3]
    )


def test_handles_large_vocabulary_without_covariance_matrix(spark):
    rng = np.random.default_rng(1)
    token_sets = [
        np.unique(rng.zipf(1.2, rng.integers(0, 120)) % 50_000) for _ in range(250)
    ]
    tokens_df = create_local_table(
        spark,
        list(enumerate([*token_sets, token_sets[5]])),
        "id int, tokens array<int>",
    )
    result = compute_leading_axes(tokens_df, "tokens", 50_000, 2)

    distinct_tokens = np.unique(np.concatenate(token_sets))
    multi_hot = np.array(
        [np.isin(distinct_tokens, tokens) for tokens in [*token_sets, token_sets[5]]]
    )
    variances = np.linalg.svd(multi_hot - multi_hot.mean(axis=0), compute_uv=False)[
        :2
    ] ** 2 / len(multi_hot)
    points = np.array(
        [
            row["coordinates"]
            for row in collect_rows(result.project(tokens_df, "tokens").orderBy("id"))
        ]
    )
    assert np.allclose(result.axes @ result.axes.T, np.eye(2)) and np.allclose(
        points.mean(axis=0), 0
    )
    assert np.cov(points.T, bias=True) == approx(np.diag(variances), rel=1e-4, abs=1e-9)
    assert result.n_passes < 20 and (points[5] == points[-1]).all()


@pytest.mark.parametrize("sets, size", [([[0, 3]] * 4, 9), ([[0], []], 1), ([], 5)])
def test_handles_rank_deficient_and_empty_input(spark, sets, size):
    result = compute_leading_axes(
        create_local_table(spark, [(tokens,) for tokens in sets], "tokens array<int>"),
        "tokens",
        size,
        2,
    )
    assert (
        result.axes.shape == (2, size)
        and result.variances == approx([0.25 * (size == 1), 0])
        and result.n_passes < 2
    )


def test_rejects_axes_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many to broadcast"):
        compute_leading_axes(
            spark.range(0), "id", power_iteration.MAX_BLOCK_ELEMENTS, 2
        )
