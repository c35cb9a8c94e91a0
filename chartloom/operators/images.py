"""Decode image files into fixed-size pixel vectors and apply augmentations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.randomness import random_bits
from chartloom.operators.batches import Columns, map_batches, to_matrix
from chartloom.sources.png import decode_png

IMAGE_SIDE = 24
MIN_CROP_AREA = 0.08
MAX_CROP_STRETCH = 4 / 3
CROP_COLUMNS = ("crop_top", "crop_left", "crop_height", "crop_width")

_IMAGES_PER_BATCH = 256


def extract_image_features(
    files: DataFrame, side: int = IMAGE_SIDE, crop_seed: int | None = None
) -> DataFrame:
    """Replace each file's ``content`` with its ``height``, ``width`` and ``pixels``, or with a decoding ``error``.

    ``pixels`` is the image resized to ``side`` by ``side`` with nearest-neighbour sampling, scaled to 0..1 and
    flattened in channel-first RGB order. If ``crop_seed`` is set, a random crop is applied first. The crop box is
    determined by the seed and ``file_path``, and is returned in the ``crop_`` columns.
    """
    return scale_pixels(decode_images(files, side, crop_seed))


def scale_pixels(images: DataFrame) -> DataFrame:
    """Scale the ``pixels`` from ``decode_images`` to the range 0..1."""
    return images.withColumn(
        "pixels", F.transform("pixels", lambda intensity: intensity / 255)
    )


def decode_images(
    files: DataFrame, side: int = IMAGE_SIDE, crop_seed: int | None = None
) -> DataFrame:
    """Decode as in ``extract_image_features``, but keep ``pixels`` as 0..255 integers, which are cheaper to store."""
    size_columns = ("height", "width", *CROP_COLUMNS)

    def decode_image(content: bytes, row_seed: int) -> dict:
        try:
            image = decode_png(content)
        except ValueError as error:
            return {"error": str(error)}
        shape = image.shape[:2]
        box = (
            (0, 0, *shape)
            if crop_seed is None
            else _random_crop_box(*shape, _make_rng(row_seed))
        )
        return {
            **dict(zip(size_columns, (*shape, *box))),
            "pixels": crop_and_resize(image, *box, side),
        }

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        images = [
            decode_image(*file)
            for file in zip(batch["content"].to_pylist(), batch["_draw"].to_pylist())
        ]
        yield {
            name: [image.get(name) for image in images]
            for name in (*size_columns, "pixels", "error")
        }

    schema = ", ".join(
        [
            *(f"{name} int" for name in size_columns),
            "pixels array<smallint>",
            "error string",
        ]
    )
    seeded = files.withColumn("_draw", random_bits(crop_seed or 0, "file_path"))
    return map_batches(
        seeded, ["content", "_draw"], decode_batch, schema, _IMAGES_PER_BATCH
    )


def add_noise(
    df: DataFrame,
    key: str,
    vector: str,
    output_col: str,
    std: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Add ``output_col`` as ``vector`` plus Gaussian noise seeded by ``seed`` and ``key``. Vector lengths must match."""

    def perturb(batch: pa.RecordBatch) -> Iterator[Columns]:
        clean = to_matrix(batch[vector])
        yield {
            output_col: clean
            + [
                _make_rng(row_seed).normal(0, std, clean.shape[1])
                for row_seed in batch["_draw"].to_pylist()
            ]
        }

    seeded = df.withColumn("_draw", random_bits(seed, key, F.lit("noise")))
    return map_batches(
        seeded, ["_draw"], perturb, f"{output_col} array<double>", _IMAGES_PER_BATCH
    )


def _make_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed % 2**64)


def _random_crop_box(
    height: int, width: int, rng: np.random.Generator
) -> tuple[int, int, int, int]:
    area = rng.uniform(MIN_CROP_AREA, 1)
    height_fraction = min(
        max(math.sqrt(area * MAX_CROP_STRETCH ** rng.uniform(-1, 1)), area), 1
    )
    box_height = math.ceil(height * height_fraction)
    box_width = math.ceil(width * (area / height_fraction))
    top, left = rng.integers([height - box_height + 1, width - box_width + 1])
    return int(top), int(left), box_height, box_width


def crop_and_resize(
    image: np.ndarray, top: int, left: int, height: int, width: int, side: int
) -> np.ndarray:
    """Crop an image, resize it to ``side`` by ``side`` (nearest neighbour), and flatten it in channel-first RGB order."""
    indices = np.arange(side)
    resized = image[
        np.ix_(top + indices * height // side, left + indices * width // side)
    ]
    return (
        np.broadcast_to(resized.transpose(2, 0, 1), (3, side, side))
        .ravel()
        .astype(np.int16)
    )
