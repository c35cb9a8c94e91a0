"""Sort keys for vectors along randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

AXES = 16
BITS_PER_AXIS = 8


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of grid coordinates as a byte key that sorts in Hilbert curve order (Skilling, 2004)."""
    axes = np.array(cells.T, np.int32, order="C")
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            # If this axis's bit is set, invert the first axis's lower bits; otherwise swap the two axes' lower bits.
            invert_mask = (axis >> level & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )


class Curve(NamedTuple):
    """Parameters of one curve: projection directions, the data's median and scale along them, and a grid shift."""

    directions: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sort key of each vector. The data spans half the grid on each axis, offset by ``shift``."""
        normalized = (
            1
            + np.tanh(
                np.nan_to_num((vectors @ self.directions - self.middle) / self.spread)
            )
        ) / 2
        cells = (normalized + self.shift) / 2 * 2**BITS_PER_AXIS
        return hilbert_keys(cells.astype(np.int32), BITS_PER_AXIS)


def sample_curves(sample: np.ndarray, n_curves: int, seed: int) -> list[Curve]:
    """Generate independent curves scaled to ``sample``. Neighbours far apart on one curve can be close on another."""
    rng = np.random.default_rng(seed)
    n_dims = sample.shape[1]
    curves = []
    for _ in range(n_curves):
        directions = np.linalg.qr(rng.normal(size=(n_dims, min(AXES, n_dims))))[0]
        q1, median, q3 = np.quantile(sample @ directions, [0.25, 0.5, 0.75], axis=0)
        curves.append(
            Curve(
                directions,
                median,
                np.where(q3 > q1, q3 - q1, 1.0),
                rng.random(len(median)),
            )
        )
    return curves
