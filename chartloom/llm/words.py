"""Word tokenization with character offsets and hashed features for sequence tagging."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartloom.llm.hashing import HASH_MULTIPLIER, mix64
from chartloom.llm.texts import (
    STEP_BYTES,
    RaggedArray,
    alone,
    iter_code_point_chunks,
    code_points,
    lead_values,
    is_oversized_text,
    sequence_indexes,
    lag_values,
    translate,
)

# Prefixes of these lengths are used as features alongside the full word, to generalize to unseen word forms.
STEM_LENGTHS = (5, 3)
N_FEATURES = 1 + len(STEM_LENGTHS)

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    """Return whether the character is a word character: a Unicode letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


class Words(NamedTuple):
    """The flattened words of a batch of texts. ``features`` has one column per word; row 0 is the full-word hash."""

    features: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def only(self, mask: np.ndarray) -> Words:
        """Filter the words of a single text by a boolean mask."""
        starts, bounds = alone(self.starts[mask])
        return Words(
            self.features[:, mask], bounds, starts, self.ends[mask], self.text_bounds
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and text-relative start and end character offsets of each run of selected words."""
        first = np.flatnonzero(mask & ~lag_values(mask, self.bounds))
        last = np.flatnonzero(mask & ~lead_values(mask, self.bounds))
        text_indices = sequence_indexes(first, self.bounds)
        return (
            text_indices,
            self.starts[first] - self.text_bounds[text_indices],
            self.ends[last] - self.text_bounds[text_indices],
        )

    def echoes(self, indices: np.ndarray) -> np.ndarray:
        """Return the entries of ``indices`` that duplicate an earlier entry's text, word and neighbouring words."""
        word_hashes = self.features[0]
        context_hashes = sequence_indexes(indices, self.bounds).astype(np.uint64)
        for hashes in (
            lag_values(word_hashes, self.bounds),
            word_hashes,
            lead_values(word_hashes, self.bounds),
        ):
            context_hashes = mix64(context_hashes) + hashes[indices]
        return np.delete(indices, np.unique(context_hashes, return_index=True)[1])

    def overlapping(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that overlap any span in their text."""
        text_indices = np.repeat(
            np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
        )
        offsets = self.text_bounds[text_indices]
        lengths = np.diff(self.text_bounds)[text_indices]
        endpoints = (
            spans.flatten().field(name).fill_null(0).to_numpy()
            for name in ("start", "end")
        )
        starts, ends = (
            offsets + np.clip(endpoint, 0, lengths) for endpoint in endpoints
        )
        starts, ends = starts[starts < ends], ends[starts < ends]
        return np.searchsorted(np.sort(starts), self.ends) > np.searchsorted(
            np.sort(ends), self.starts, "right"
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into case-insensitive words, defined as runs of letters and digits."""
    if is_oversized_text(texts, STEP_BYTES):
        return concat_word_chunks(list(iter_word_chunks(texts, STEP_BYTES)))
    points, text_bounds = code_points(texts)
    return _hash_words(RaggedArray(_normalize_code_points(points), text_bounds))


def iter_word_chunks(text: pa.Array, chunk_bytes: int) -> Iterator[Words]:
    """Yield the words of a single text in chunks of about ``chunk_bytes`` bytes.

    Words are never split across chunks, and offsets are relative to the full text.
    """

    def tokenize_chunk(normalized: np.ndarray, offset: int) -> Words:
        features, bounds, starts, ends, _ = _hash_words(alone(normalized))
        return Words(
            features,
            bounds,
            starts + offset,
            ends + offset,
            np.array([0, offset + len(normalized)]),
        )

    pending, offset = [np.zeros(0, "<u4")], 0
    for normalized in map(
        _normalize_code_points, iter_code_point_chunks(text, chunk_bytes)
    ):
        if len(separators := np.flatnonzero(normalized == 0)):
            chunk = np.concatenate([*pending, normalized[: separators[-1]]])
            yield tokenize_chunk(chunk, offset)
            pending, normalized, offset = (
                [],
                normalized[separators[-1] :],
                offset + len(chunk),
            )
        pending.append(normalized)
    yield tokenize_chunk(np.concatenate(pending), offset)


def concat_word_chunks(chunks: list[Words]) -> Words:
    """Concatenate the words from consecutive chunks of a single text."""
    features, _, starts, ends, text_bounds = zip(*chunks)
    starts, bounds = alone(np.concatenate(starts))
    return Words(
        np.hstack(features), bounds, starts, np.concatenate(ends), text_bounds[-1]
    )


def _normalize_code_points(points: np.ndarray) -> np.ndarray:
    return translate(
        points,
        lambda character: (
            ord(character.lower()[0]) if is_letter_or_digit(character) else 0
        ),
    )


def _hash_words(characters: RaggedArray) -> Words:
    """Extract word offsets and hashed features from lowercased code points, with zeros as separators."""
    normalized, text_bounds = characters
    is_word_char = normalized > 0
    starts = np.flatnonzero(is_word_char & ~lag_values(is_word_char, text_bounds))
    ends = np.flatnonzero(is_word_char & ~lead_values(is_word_char, text_bounds)) + 1

    # A substring's polynomial hash is the difference of two prefix sums, rescaled to be position-independent.
    prefix_sums = np.zeros(len(normalized) + 1, np.uint64)
    np.cumsum(
        normalized * np.cumprod(np.full(len(normalized), HASH_MULTIPLIER)),
        out=prefix_sums[1:],
    )
    start_sums = prefix_sums[starts]
    inverse_powers = np.cumprod(np.full(len(normalized), _HASH_MULTIPLIER_INVERSE))[
        starts
    ]
    stops = [ends, *(np.minimum(ends, starts + length) for length in STEM_LENGTHS)]
    features = np.stack(
        [
            mix64((prefix_sums[stop] - start_sums) * inverse_powers) + np.uint64(i)
            for i, stop in enumerate(stops)
        ]
    )
    return Words(
        features, np.searchsorted(starts, text_bounds), starts, ends, text_bounds
    )
