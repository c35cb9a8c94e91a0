"""Prediction by partial matching (PPM) with static counts: escape method C, with exclusion (Moffat, 1990).

A string of up to seven bytes is packed into one integer: a sentinel 1 followed by its bytes. A packed n-gram holds a
byte and its preceding context, so shifting it right by one byte gives that context.
"""

from __future__ import annotations

import numpy as np

from chartloom.llm.hashing import KeyIndex, sliding_uint64
from chartloom.llm.texts import RaggedArray

MAX_ORDER = 6

_LEADING_ONES = np.array([256**length for length in range(MAX_ORDER + 2)], np.uint64)


def longest_grams(texts: RaggedArray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte, with up to ``order`` bytes of context from the same text."""
    data, bounds = texts
    trailing_windows = sliding_uint64(
        np.concatenate([np.zeros(7, np.uint8), data]), ">"
    )[: len(data)]
    grams = _last_bytes(trailing_windows, _LEADING_ONES[order + 1])
    for offset in range(order):
        positions = bounds[:-1][np.diff(bounds) > offset] + offset
        grams[positions] = _last_bytes(grams[positions], _LEADING_ONES[offset + 1])
    return grams


def _last_bytes(packed: np.ndarray, leading_one: np.ndarray) -> np.ndarray:
    return packed & (leading_one - 1) | leading_one


def _drop_oldest_byte(packed: np.ndarray) -> np.ndarray:
    return _last_bytes(
        packed, _LEADING_ONES[np.searchsorted(_LEADING_ONES, packed, "right") - 2]
    )


class ContextTree:
    """PPM model of one language, with the bit cost of each byte and escape precomputed per context.

    The counts must include every suffix of every n-gram.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        contexts, context_idx, n_distinct = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        self._grams = KeyIndex(grams)
        self._contexts = KeyIndex(contexts)
        mass = np.bincount(context_idx, counts) + n_distinct
        self._byte_bits = -np.log2(counts / mass[context_idx])

        # After an escape, the lower-order context excludes the bytes that this context would have predicted. With
        # static counts that is a constant factor, so it is included in the escape cost. The empty context is at
        # index 0 and escapes to a uniform distribution over unseen bytes.
        has_context = context_idx > 0
        suffix_counts = counts[self._grams.find(_drop_oldest_byte(grams[has_context]))]
        excluded_mass = np.bincount(
            context_idx[has_context], suffix_counts, len(contexts)
        )[1:]
        backoff_mass = mass[self._contexts.find(_drop_oldest_byte(contexts[1:]))]
        backoff_factor = np.append(
            1 / max(256 - n_distinct[0], 1),
            backoff_mass / (backoff_mass - excluded_mass),
        )
        self._escape_bits = np.append(-np.log2(n_distinct / mass * backoff_factor), 0.0)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. Unseen contexts are skipped at no cost."""
        bits = np.zeros(len(grams))
        pending_idx = np.arange(len(grams))
        while len(grams):
            gram_idx = self._grams.find(grams)
            bits[pending_idx[gram_idx >= 0]] += self._byte_bits[gram_idx[gram_idx >= 0]]
            pending_idx = pending_idx[gram_idx < 0]
            grams = grams[gram_idx < 0]
            bits[pending_idx] += self._escape_bits[self._contexts.find(grams >> 8)]
            has_context = grams >= _LEADING_ONES[2]
            pending_idx = pending_idx[has_context]
            grams = _drop_oldest_byte(grams[has_context])
        return bits
