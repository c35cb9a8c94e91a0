import math

import pytest
from pytest import approx

from chartloom.functions.numeric import predict_label, clipped_neg_log
from chartloom.functions.signals import pool_series, standardize
from chartloom.functions.vectors import (
    apply_activation,
    all_finite,
    predict_class,
    score_linear,
    softmax_loss,
)
from tests.support import evaluate_expression


def evaluate_on_vectors(spark, expression, *vectors):
    return evaluate_expression(
        spark, expression, "v array<double>", *((vector,) for vector in vectors)
    )


def test_activations(spark):
    assert evaluate_on_vectors(
        spark, apply_activation("v", "sigmoid"), [0.0, 1.5, -900.0]
    ) == [approx([0.5, 0.8176, 0.0], abs=1e-4)]
    assert evaluate_on_vectors(spark, apply_activation("v", "relu"), [-1.0, 2.0]) == [
        [0.0, 2.0]
    ]
    assert evaluate_on_vectors(spark, apply_activation("v", "tanh"), [0.5]) == [
        approx([math.tanh(0.5)])
    ]
    with pytest.raises(ValueError, match="swish"):
        apply_activation("v", "swish")


def test_softmax_is_numerically_stable_for_large_logits(spark):
    logits = [0.0, math.log(3)]
    assert (
        evaluate_on_vectors(
            spark, apply_activation("v", "softmax"), logits, [z + 5000 for z in logits]
        )
        == [approx([0.25, 0.75])] * 2
    )
    rows = [([5000.0, 0.0], label) for label in (0, 1, 2, -1, None)]
    assert evaluate_expression(
        spark, softmax_loss("v", "y"), "v array<double>, y int", *rows
    ) == [0.0, 5000.0, None, None, None]


def test_linear_layer(spark):
    layer = score_linear("v", [[0.1, 1.0], [0.2, 0.0], [0.3, -1e-7]], [-0.5, 2.0])
    assert evaluate_on_vectors(spark, layer, [0.1, 0.2, 0.3]) == [
        approx([-0.36, 2.1 - 3e-8], abs=1e-12)
    ]
    assert evaluate_on_vectors(
        spark, score_linear("v", [[1.0, -1.0]], [0.0, 0.0], link="relu"), [2.0]
    ) == [[2.0, 0.0]]


def test_prediction_ties_resolve_to_lowest_class(spark):
    assert evaluate_expression(
        spark, predict_label("p"), "p double", (0.5,), (0.5001,)
    ) == [0, 1]
    assert evaluate_on_vectors(spark, predict_class("v"), [1.0, 3.0, 3.0]) == [1]


def test_clipped_neg_log_is_capped(spark):
    assert evaluate_expression(
        spark, clipped_neg_log("p"), "p double", (1.0,), (0.0,), (1e-300,), (None,)
    ) == [0.0, 100.0, 100.0, None]


def test_all_finite(spark):
    vectors = [[1.0], [1.0, math.nan], [-math.inf], [1.0, None], [], None]
    assert (
        list(map(bool, evaluate_on_vectors(spark, all_finite("v"), *vectors)))
        == [True] + [False] * 5
    )


def test_standardize_is_shift_and_scale_invariant(spark):
    signals = [[1.0, 2.0, 3.0], [1e9, 1e9 + 8, 1e9 + 16], [4.0, 4.0]]
    assert evaluate_on_vectors(spark, standardize("v"), *signals) == [
        [-1.0, 0.0, 1.0],
        [-1.0, 0.0, 1.0],
        [None, None],
    ]


def test_pooling_drops_incomplete_windows(spark):
    signals = [[1.0, 5.0, 3.0, 2.0, 4.0, 9.0], [1.0]]
    assert evaluate_on_vectors(spark, pool_series("v", "max", 3, 2), *signals) == [
        [5.0, 4.0],
        [],
    ]
    assert evaluate_on_vectors(spark, pool_series("v", "mean", 3), *signals) == [
        [3.0, 5.0],
        [],
    ]
    assert evaluate_on_vectors(spark, pool_series("v", "sum"), *signals) == [24.0, 1.0]
