"""Decode the 8-bit greyscale and RGB PNG files used in radiology exports."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3}

# Start row, start column, row step and column step of each pass, for non-interlaced and Adam7 files.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}


def decode_png(content: bytes) -> np.ndarray:
    """Return raw pixel values as ``[row, column, channel]``. Raise ``ValueError`` for unsupported or corrupt files."""
    header, compressed = _read_chunks(content)
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", header
    )
    if (
        depth != 8
        or colour_type not in _CHANNELS_BY_COLOUR_TYPE
        or interlace not in _INTERLACE_PASSES
        or not width * height
    ):
        raise ValueError("not an 8-bit grey or RGB image")
    channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
    try:
        data = np.frombuffer(zlib.decompress(compressed), np.uint8)
    except zlib.error as error:
        raise ValueError("damaged pixel data") from error
    if len(data) < height * width * channels:
        raise ValueError("too few pixels")

    image = np.empty((height, width, channels), np.uint8)
    for top, left, row_step, column_step in _INTERLACE_PASSES[interlace]:
        subimage = image[top::row_step, left::column_step]
        if subimage.size:
            scanlines, data = np.split(data, [subimage.size + len(subimage)])
            scanlines = scanlines.reshape(len(subimage), subimage[0].size + 1)
            subimage[...] = _undo_filters(
                scanlines[:, 0], scanlines[:, 1:].reshape(subimage.shape)
            )
    return image


def _read_chunks(content: bytes) -> tuple[bytes, bytes]:
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a PNG file")
    chunks: dict[bytes, list[bytes]] = {b"IHDR": [], b"IDAT": []}
    start = len(_SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(content[start : start + 4])
        if end + 4 > len(content):
            raise ValueError("the file is cut off")
        if zlib.crc32(content[start + 4 : end]) != int.from_bytes(
            content[end : end + 4]
        ):
            raise ValueError("a checksum does not match")
        chunks.setdefault(content[start + 4 : start + 8], []).append(
            content[start + 8 : end]
        )
        start = end + 4
    if list(map(len, chunks[b"IHDR"])) != [13]:
        raise ValueError("no valid header")
    return chunks[b"IHDR"][0], b"".join(chunks[b"IDAT"])


def _undo_filters(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters by adding back their predictions from the pixels to the left and above."""
    if filters.max() > 4:
        raise ValueError("unknown row filter")
    if filters.min() == filters.max() <= 2:
        return (
            residuals
            if filters[0] == 0
            else residuals.cumsum(axis=2 - int(filters[0]), dtype=np.uint8)
        )

    # Pixels on the same anti-diagonal are independent. Shear the array so that each diagonal is a single slice.
    height, width, channels = residuals.shape
    rows, columns = np.ogrid[1 : height + 1, 1 : width + 1]
    sheared = np.zeros((height + width + 1, height + 1, channels), np.int16)
    sheared[rows + columns, rows] = residuals
    predictors = [
        (predict, (filters == kind)[:, None])
        for kind, predict in _PREDICTORS.items()
        if kind in filters
    ]
    for diagonal in range(2, height + width + 1):
        start = max(1, diagonal - width)
        end = min(height + 1, diagonal)
        current = slice(start, end)
        above = slice(start - 1, end - 1)
        left = sheared[diagonal - 1, current]
        up = sheared[diagonal - 1, above]
        corner = sheared[diagonal - 2, above]
        pixels = sheared[diagonal, current]
        for predict, row_mask in predictors:
            np.add(pixels, predict(left, up, corner), out=pixels, where=row_mask[above])
        pixels &= 0xFF
    return sheared[rows + columns, rows]


def _paeth(left: np.ndarray, up: np.ndarray, corner: np.ndarray) -> np.ndarray:
    grad_y, grad_x = left - corner, up - corner
    dist_left = abs(grad_x)
    dist_up = abs(grad_y)
    dist_corner = abs(grad_y + grad_x)
    return np.where(
        dist_left <= np.minimum(dist_up, dist_corner),
        left,
        np.where(dist_up <= dist_corner, up, corner),
    )


_PREDICTORS = {
    1: lambda left, up, corner: left,
    2: lambda left, up, corner: up,
    3: lambda left, up, corner: (left + up) >> 1,
    4: _paeth,
}
