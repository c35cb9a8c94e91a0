import numpy as np
import pytest
from pytest import approx

from chartloom.operators.metrics import (
    average_precision,
    binary_metrics,
    cross_entropy,
    estimate_roc_auc,
    regression_errors,
    roc_auc,
)
from chartloom.sources.tables import create_local_table
from tests.support import compute_pairwise_auc, collect_rows

PREDICTION_SCHEMA = "score double, label int"


def test_roc_auc_and_average_precision_match_known_values(spark):
    predictions_df = create_local_table(
        spark, [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], PREDICTION_SCHEMA
    )
    assert roc_auc(predictions_df, "score", "label").first()[0] == 0.75
    assert average_precision(predictions_df, "score", "label").first()[0] == approx(
        5 / 6
    )


def test_binary_metrics_match_brute_force_on_skewed_group(crowded):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400) * 0.7 + labels * 0.3, 2)
    metrics = binary_metrics(
        create_local_table(crowded, list(zip(scores, labels)), PREDICTION_SCHEMA)
    ).first()
    assert metrics["roc_auc"] == approx(compute_pairwise_auc(scores, labels))
    assert metrics["average_precision"] == approx(
        np.mean([labels[scores >= s].mean() for s in scores[labels == 1]])
    )
    assert metrics["accuracy"] == approx(np.mean((scores > 0.5) == labels))
    assert metrics["brier"] == approx(np.mean((scores - labels) ** 2))


def test_estimated_auc_is_accurate_for_tied_and_clustered_scores(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(12_000) < 0.2).astype(int)
    base_scores = (rng.random(12_000) + labels * 0.4) / 1.4
    distributions = {
        "spread": base_scores,
        "tied": np.round(base_scores * 2) / 2,
        "near 0": base_scores**90,
        "near 1": 1 - (1 - base_scores) * 1e-9,
    }
    rows = [
        (name, score, label)
        for name, scores in distributions.items()
        for score, label in zip(scores, labels)
    ]
    predictions_df = create_local_table(
        spark, [*rows, ("one class", 0.5, 1)], f"shape string, {PREDICTION_SCHEMA}"
    )
    actual = {
        row.pop("shape"): row
        for row in collect_rows(
            estimate_roc_auc(predictions_df, "score", "label", ["shape"])
        )
    }
    assert actual.pop("one class") == {"n": 1, "n_positive": 1, "approx_auc": None}
    for name, scores in distributions.items():
        expected_auc = approx(compute_pairwise_auc(scores, labels), abs=0.002)
        assert actual[name] == {
            "n": 12_000,
            "n_positive": labels.sum(),
            "approx_auc": expected_auc,
        }


@pytest.mark.parametrize(
    "schema, rows, expected",
    [
        (
            "p double, y int",
            [(0.1, 0), (0.2, 1), (0.9, 0)],
            -np.log([0.9, 0.2, 0.1]).mean(),
        ),
        (
            "p array<double>, y int",
            [([0.1, 0.9], 0), ([0.5, 0.5], 1)],
            -np.log([0.1, 0.5]).mean(),
        ),
        (
            "p array<double>, y array<int>",
            [([0.1, 0.8], [0, 1])],
            -np.log([0.9, 0.8]).sum(),
        ),
    ],
)
def test_binary_multiclass_and_multilabel_cross_entropy(spark, schema, rows, expected):
    assert cross_entropy(create_local_table(spark, rows, schema), "p", "y").first()[
        "log_loss"
    ] == approx(expected)


def test_regression_errors_of_scalars_and_vectors(spark):
    scalars_df = create_local_table(
        spark, [(0.0, 1.0), (1.0, 1.0), (0.5, 1.0)], "p double, y double"
    )
    vectors_df = create_local_table(
        spark,
        [([0.0, 1.0], [1.0, 1.0]), ([0.5], [1.0])],
        "p array<double>, y array<double>",
    )
    for df in (scalars_df, vectors_df):
        assert tuple(regression_errors(df, "p", "y").first()) == approx(
            (5 / 12, 5 / 24, 0.5)
        )
