"""Vectorized hashing of short sequences, and a hash table for batch lookups."""

from __future__ import annotations

import numpy as np

# 2**64 divided by the golden ratio (Fibonacci hashing). Multiplying by it spreads any key change over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The two multipliers of the SplitMix64 generator's output function.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit keys."""
    keys = (keys ^ (keys >> 30)) * _MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _MIX_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` values by combining half-width window hashes. The high bits are the best mixed."""
    hashes = values.astype(np.uint64) * HASH_MULTIPLIER
    current_width = 1
    while current_width < width:
        offset = min(current_width, width - current_width)
        combined = hashes[:-offset] * (
            mix64(np.array([current_width], np.uint64))[0] | 1
        )
        combined += hashes[offset:]
        hashes = combined
        current_width = current_width + offset
    return hashes


def sliding_uint64(data: np.ndarray, byte_order: str, padding: int = 0) -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding the end and including ``padding`` extra offsets."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


class KeyIndex:
    """An open-addressing hash table from distinct 64-bit keys to their positions."""

    def __init__(self, keys: np.ndarray):
        bits = (4 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._keys = np.append(keys.astype(np.uint64), np.uint64(0))
        home_slots = self._homes(self._keys[:-1])
        order = np.argsort(home_slots, kind="stable")
        ranks = np.arange(len(keys))
        # Linear probing: in home slot order, each key takes its home slot or the next free one.
        assigned_slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        self._slots = np.full(
            max(2**bits, assigned_slots.max(initial=0) + 2), -1, np.int32
        )
        self._slots[assigned_slots] = order

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys * HASH_MULTIPLIER >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not in the table."""
        slots = self._homes(keys)
        positions = self._slots.take(slots).astype(np.int64)
        pending_idx = np.flatnonzero(
            (positions >= 0) & (self._keys.take(positions) != keys)
        )
        while len(pending_idx):
            slots[pending_idx] += 1
            positions[pending_idx] = entries = self._slots[slots[pending_idx]]
            pending_idx = pending_idx[
                (entries >= 0) & (self._keys[entries] != keys[pending_idx])
            ]
        return positions
