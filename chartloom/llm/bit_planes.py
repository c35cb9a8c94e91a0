"""Bit-sliced Hamming distance computation over 64 fingerprints at a time."""

from __future__ import annotations

import numpy as np

from chartloom.llm.texts import concat_ranges

LANES = 64

_LOW_LANE_MASKS = np.array([2**n - 1 for n in range(LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 fingerprints so ``planes[p, b]`` holds bit ``p`` of each fingerprint in block ``b``."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all row pairs ``i < j < ends[i]`` whose fingerprints are within Hamming distance ``radius``.

    Each fingerprint is compared with a whole block at once. The block's 64 distances are bit-sliced counters, one
    word per binary digit, updated two planes at a time by a carry-save adder. The counters are biased to overflow as
    soon as the distance exceeds the radius, and a block is pruned once all of its counters have overflowed.
    """
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_blocks = (rows + 1) // LANES
    n_blocks = (ends[rows] - 1) // LANES - first_blocks + 1
    row, block = np.repeat(rows, n_blocks), concat_ranges(first_blocks, n_blocks)
    end_mask, start_mask = (
        _LOW_LANE_MASKS[np.clip(bound - LANES * block, 0, LANES)]
        for bound in (ends[row], row + 1)
    )
    candidate_mask = end_mask & ~start_mask

    n_digits = max(1, radius.bit_length())
    counter_bias = 2**n_digits - 1 - radius
    digits = [
        np.full(len(row), _LOW_LANE_MASKS[LANES * (counter_bias >> bit & 1)])
        for bit in range(n_digits)
    ]
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        queries = fingerprints[row]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[p][block] ^ -(queries >> p & 1) for p in (plane, plane + 1)
            )
            carry = diff_a & diff_b | (diff_a ^ diff_b) & digits[0]
            digits[0] ^= diff_a ^ diff_b
            for bit in range(1, n_digits):
                digits[bit], carry = digits[bit] ^ carry, digits[bit] & carry
            candidate_mask &= ~carry
        active = np.flatnonzero(candidate_mask)
        row, block, candidate_mask, *digits = (
            values[active] for values in (row, block, candidate_mask, *digits)
        )
    hit, lane = np.nonzero(_bits(candidate_mask))
    return row[hit], LANES * block[hit] + lane
