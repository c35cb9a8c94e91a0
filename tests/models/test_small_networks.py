"""Numerical tests for the perceptron, attention model and frozen convolution layers. These run without Spark."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from chartloom.models import attention, perceptron
from chartloom.models.convolution import (
    load_convolution_stack,
    untrained_convolution_weights,
)
from chartloom.models.network import weights_to_bytes

SET_BATCH = pa.record_batch(
    {
        "inputs": [[0, 2], [], [1, 3, 4], [3]],
        "label": [1, 0, 0, 1],
        "draw": [5, -6, 7, 2**62],
    }
)
SEQUENCE_BATCH = pa.record_batch(
    {"inputs": [[[0, 2], [1], [0, 3, 4]], [[4]], [[1, 2], [3]]], "label": [1, 0, 0]}
)
MODELS = {
    "perceptron": (
        partial(perceptron.add_gradient, batch=SET_BATCH, epoch=3, dropout=0.5),
        {"embedding": (5, 6), "hidden_bias": 6, "output": (6, 1), "output_bias": 1},
    ),
    "attention": (
        partial(attention.add_gradient, batch=SEQUENCE_BATCH),
        {"effect": 5, "pull": 5, "attention": 3, "gate": 3, "bias": 1},
    ),
}


@pytest.mark.parametrize("model", MODELS)
def test_gradient_matches_finite_differences(model):
    def compute_loss_and_gradient(weights):
        gradient = {name: np.zeros_like(array) for name, array in weights.items()}
        return add_gradient(gradient, weights), gradient

    (add_gradient, shapes), rng = MODELS[model], np.random.default_rng(0)
    base_weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    gradient = compute_loss_and_gradient(base_weights)[1]
    for name, array in base_weights.items():
        delta = rng.normal(size=array.shape) * 1e-6
        loss_plus, loss_minus = (
            compute_loss_and_gradient({**base_weights, name: array + sign * delta})[0]
            for sign in (1, -1)
        )
        assert gradient[name].any() and np.sum(gradient[name] * delta) == approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_dropout_is_independent_across_rows_units_and_epochs():
    first_mask, second_mask = (
        perceptron.make_dropout_mask(np.arange(20_000), epoch, 4, 0.25)
        for epoch in (1, 2)
    )
    masks = np.hstack([first_mask, second_mask])
    assert masks.mean(axis=0) == approx([0.75] * 8, abs=0.015)
    assert np.abs(np.corrcoef(masks.T) - np.eye(8)).max() < 0.03
    assert (
        perceptron.make_dropout_mask(np.arange(5, 9), 1, 4, 0.25) == first_mask[5:9]
    ).all()


def extract_patches(image, patch_size, stride):
    """Return square image patches, indexed by [output row, output column, channel, patch row, patch column]."""
    row_offsets, col_offsets = (
        range(0, size - patch_size + 1, stride) for size in image.shape[1:]
    )
    return np.array(
        [
            [
                image[:, top : top + patch_size, left : left + patch_size]
                for left in col_offsets
            ]
            for top in row_offsets
        ]
    )


def reference_conv_layer(image, filters, stride, pool_size, biases=0):
    pre_activations = (
        np.einsum(
            "ijcuv,fcuv->ijf",
            extract_patches(image, filters.shape[-1], stride),
            filters,
        )
        + biases
    )
    return (
        extract_patches(
            np.maximum(pre_activations, 0).transpose(2, 0, 1), pool_size, pool_size
        )
        .max(axis=(3, 4))
        .transpose(2, 0, 1)
    )


def test_baseline_network_extracts_288_features_from_large_image():
    image = expected = np.random.default_rng(1).random((3, 224, 224))
    for shape, pool_size in [
        ((32, 3, 4, 4), 2),
        ((16, 32, 2, 2), 2),
        ((8, 16, 2, 2), 1),
    ]:
        filters = np.reshape(
            [np.sin(k * k) / 4 for k in range(1, np.prod(shape) + 1)], shape
        )
        expected = reference_conv_layer(expected, filters, 2, pool_size)
    features = load_convolution_stack(
        weights_to_bytes(untrained_convolution_weights())
    )(image)
    assert (
        features.shape == (288,)
        and features.any()
        and np.allclose(features, expected.ravel())
    )


def test_loaded_network_uses_saved_strides_pool_sizes_and_biases():
    rng = np.random.default_rng(2)
    image = rng.random((3, 12, 15))
    filters = rng.normal(size=(2, 3, 3, 3))
    biases = np.array([1.0, -1.0])
    weight_bytes = weights_to_bytes(
        {"filters_0": filters, "biases_0": biases, "strides": [1], "pools": [3]}
    )
    assert np.allclose(
        load_convolution_stack(weight_bytes)(image),
        reference_conv_layer(image, filters, 1, 3, biases).ravel(),
    )
