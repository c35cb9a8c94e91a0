"""Binary serialization of integer arrays, for workloads where per-row overhead would dominate the computation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_int_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays, grouping bytes by significance so that small values compress well."""
    widths = [(int(array.max(initial=1)).bit_length() + 7) // 8 for array in arrays]
    byte_views = [np.ascontiguousarray(array, "<i8").view(np.uint8) for array in arrays]
    planes = np.concatenate(
        [
            view[offset::8]
            for view, width in zip(byte_views, widths)
            for offset in range(width)
        ]
    )
    header = np.array([len(arrays), *map(len, arrays), *widths], "<i4")
    return header.tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpack_int_arrays(payload: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_int_arrays`` into 64-bit integer arrays."""
    n_arrays = int.from_bytes(payload[:4], "little")
    lengths, widths = (
        np.frombuffer(payload, "<i4", 2 * n_arrays, 4).astype(np.int64).reshape(2, -1)
    )
    planes = np.frombuffer(
        pa.decompress(payload[4 + 8 * n_arrays :], int(lengths @ widths), "zstd"),
        np.uint8,
    )
    arrays = [np.zeros(length, "<i8") for length in lengths]
    for array, width in zip(arrays, widths):
        for offset in range(width):
            array.view(np.uint8)[offset::8], planes = (
                planes[: len(array)],
                planes[len(array) :],
            )
    return arrays
