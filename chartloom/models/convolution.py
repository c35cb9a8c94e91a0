"""Image feature extraction with a frozen convolutional network, run in the tasks that read the files.

Decoding, resizing and inference happen in one step of one task, so pixel data is never stored, shuffled or passed to
the JVM. At 224x224 it is hundreds of times larger than the features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from chartloom.models.network import Weights, weights_from_bytes
from chartloom.models.scoring import Predictor, SavedModel, score_batches
from chartloom.operators.batches import Columns
from chartloom.operators.images import crop_and_resize
from chartloom.sources.png import decode_png

# Maps an image of shape [channel, row, column], with values from 0 to 1, to its feature vector.
ImageNetwork = Callable[[np.ndarray], np.ndarray]

# Baseline layers as (number of filters, kernel size, pool size).
_BASELINE_LAYERS = ((32, 4, 2), (16, 2, 2), (8, 2, 1))


def untrained_convolution_weights() -> Weights:
    """Return fixed weights for ``load_convolution_stack``: three stride-2 layers with ``k``-th weight sin(k * k) / 4.

    These pseudo-random filters respond to edges and textures without any training, so they serve as a baseline.
    """
    layers, n_channels = {}, 3
    for layer, (n_filters, kernel_size, _) in enumerate(_BASELINE_LAYERS):
        indices = np.arange(1.0, n_filters * n_channels * kernel_size * kernel_size + 1)
        layers[f"filters_{layer}"], n_channels = (
            np.sin(indices**2).reshape(n_filters, -1, kernel_size, kernel_size) / 4,
            n_filters,
        )
    return layers | {
        "strides": np.full(len(layers), 2),
        "pools": np.array([pool for *_, pool in _BASELINE_LAYERS]),
    }


def load_convolution_stack(content: bytes) -> ImageNetwork:
    """Load a network of unpadded convolution, ReLU and non-overlapping max pooling layers from ``.npz`` bytes.

    Layer ``n`` has ``filters_n`` of shape [filter, channel, row, column], optional ``biases_n``, and one entry in each
    of ``strides`` and ``pools``. Incomplete pooling windows are dropped. Features are flattened in channel, row,
    column order.
    """
    weights = weights_from_bytes(content)

    def extract_features(image: np.ndarray) -> np.ndarray:
        for layer, (stride, pool) in enumerate(
            zip(weights["strides"], weights["pools"])
        ):
            filters = weights[f"filters_{layer}"]
            patches = sliding_window_view(image, filters.shape[2:], axis=(1, 2))[
                :, ::stride, ::stride
            ]
            feature_maps = np.tensordot(filters, patches, axes=([1, 2, 3], [0, 3, 4]))
            height, width = (size - size % pool for size in feature_maps.shape[1:])
            pool_slices = [
                feature_maps[:, dy:height:pool, dx:width:pool]
                for dy, dx in np.ndindex(pool, pool)
            ]
            image = (
                np.max(pool_slices, axis=0)
                + np.reshape(weights.get(f"biases_{layer}", 0), (-1, 1, 1))
            ).clip(0)
        return image.ravel()

    return extract_features


@dataclass(frozen=True)
class FrozenNetwork:
    """The path to a weights file, and the function that loads its content as an ``ImageNetwork``."""

    path: str
    load: Callable[[bytes], ImageNetwork] = load_convolution_stack


def embed_images(
    files: DataFrame, network: FrozenNetwork, image_size: int
) -> DataFrame:
    """Replace each file's ``content`` with its image ``features``, or an ``error`` if decoding fails.

    Images are first resized to ``image_size`` by ``image_size``.
    """
    load_network = network.load

    def load_predictor(weights: bytes) -> Predictor:
        extract_features = load_network(weights)

        def embed_image(content: bytes) -> tuple[np.ndarray | None, str | None]:
            try:
                image = decode_png(content)
            except ValueError as error:
                return None, str(error)
            return (
                extract_features(
                    crop_and_resize(image, 0, 0, *image.shape[:2], image_size).reshape(
                        3, image_size, image_size
                    )
                    / 255
                ),
                None,
            )

        def predict(contents: pa.Array) -> Columns:
            return dict(
                zip(
                    ("features", "error"),
                    zip(*(embed_image(content.as_py()) for content in contents)),
                )
            )

        return predict

    return score_batches(
        files,
        SavedModel(
            network.path, load_predictor, "features array<double>, error string"
        ),
        ["content"],
    )
