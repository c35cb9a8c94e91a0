import numpy as np
import pytest

from chartloom.sources.png import decode_png
from tests.support import encode_png

IMAGE = np.random.default_rng(9).integers(0, 256, (19, 23, 3), np.uint8)


@pytest.mark.parametrize("filters", [[0], [1], [2], [3], [4], [4, 0, 3, 2, 1]])
@pytest.mark.parametrize("interlaced", [False, True])
def test_every_filter_round_trips(filters, interlaced):
    for image in (
        IMAGE,
        IMAGE // 64,
        IMAGE[:, :5, :1],
        IMAGE[:1],
        IMAGE[:, :1],
        IMAGE[:1, :1, :1],
    ):
        assert np.array_equal(decode_png(encode_png(image, filters, interlaced)), image)


def test_detects_truncation_and_corruption_at_any_offset():
    # Deliberately truncate or corrupt a synthetic file at every byte offset.
    encoded = encode_png(IMAGE[:4, :4], [4])
    for offset in range(len(encoded)):
        for corrupted in (
            encoded[:offset],
            encoded[:offset] + bytes([encoded[offset] ^ 1]) + encoded[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                decode_png(corrupted)


def test_rejects_unsupported_pixel_formats():
    for content in (
        encode_png(np.zeros((2, 2, 4), np.uint8)),
        encode_png(IMAGE, depth=16),
    ):
        with pytest.raises(ValueError, match="8-bit grey or RGB"):
            decode_png(content)
