"""Columns of text as NumPy arrays, inside tasks.

Texts are worked on in steps of a bounded number of bytes. A longer text is a step of its own, which
``character_parts`` and ``fold_in_parts`` read a part at a time, so that only its bytes are ever held whole.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column

STEP_BYTES = 2**19
SPACE = ord(" ")
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_ASCII_LIMIT = 128
_SPACE_AFTER_WORD = re.compile(rb"[!-~] ")


class RaggedArray(NamedTuple):
    """Sequences laid end to end: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


class NormalizedChunk(NamedTuple):
    """Characters and their origins as ``fold`` gives them. The first ``n_repeated`` also ended the part before."""

    words: RaggedArray
    origins: np.ndarray
    n_repeated: int


def alone(values: np.ndarray) -> RaggedArray:
    """The values as one sequence."""
    return RaggedArray(values, np.array([0, len(values)]))


def sanitize_text(text: ColumnOrName) -> Column:
    """The text with null as empty, and with U+FFFD in place of bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def text_bytes(text: ColumnOrName) -> Column:
    """The text's UTF-8 bytes as they are stored, with null as empty."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def map_texts(
    text: Column,
    compute: Callable[[pa.Array], pa.Array],
    kind: str,
    step_bytes: int = STEP_BYTES,
) -> Column:
    """One value of type ``kind`` for each text, from a function of a step's texts. No other column leaves the JVM."""

    def each_step(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in steps(texts, step_bytes)]
        )

    return F.arrow_udf(each_step, kind)(text)


def steps(texts: pa.Array, size: int = STEP_BYTES) -> Iterator[slice]:
    """Consecutive rows with at most ``size`` bytes, or a single row with more."""
    return bounded_slices(to_utf8(texts).bounds, size)


def bounded_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive sequences with at most ``size`` elements together, or a single sequence with more."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_at_word_boundaries(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Strings in parts of about ``size`` bytes, and where each one's parts begin. Nothing is copied.

    A cut lies between a visible ASCII character and a space, so a text without those stays whole.
    """
    data, bounds = to_utf8(texts)
    rows, cuts = [], []
    for row in np.flatnonzero(np.diff(bounds) > size):
        at = bounds[row]
        while found := _SPACE_AFTER_WORD.search(data, at + size, bounds[row + 1]):
            rows.append(row + 1)
            cuts.append(at := found.end() - 1)
    parts = from_utf8(RaggedArray(data, np.insert(bounds, rows, cuts))).view(
        pa.string()
    )
    return parts, np.arange(len(bounds)) + np.searchsorted(
        rows, np.arange(len(bounds)), "right"
    )


def to_utf8(texts: pa.Array) -> RaggedArray:
    """The bytes of strings or binary values, without copying them."""
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    bounds = np.frombuffer(
        offsets, np.int64 if wide else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds.astype(np.int64) - bounds[0],
    )


def from_utf8(texts: RaggedArray) -> pa.Array:
    """The inverse of ``utf8``, as binary values."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.bounds) - 1, buffers)


def code_points(texts: pa.Array) -> RaggedArray:
    """The characters of strings, as numbers."""
    points = np.frombuffer(
        str(to_utf8(texts).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    return RaggedArray(points, lengths_to_bounds(pc.utf8_length(texts).to_numpy()))


def is_oversized_text(texts: pa.Array, size: int) -> bool:
    """Whether a step is a single text of more than ``size`` bytes."""
    return len(texts) == 1 and len(to_utf8(texts).values) > size


def iter_code_point_chunks(text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The characters of a single string as numbers, about ``size`` bytes at a time. No part is empty."""
    data = to_utf8(text).values
    chunks = (
        data[start : start + size].tobytes() for start in range(0, len(data), size)
    )
    return (
        np.frombuffer(part.encode("utf-32-le"), "<u4")
        for part in codecs.iterdecode(chunks, "utf-8")
    )


def encode(characters: RaggedArray) -> RaggedArray:
    """Code points as UTF-8 bytes."""
    data = np.frombuffer(str(characters.values, "utf-32-le").encode(), np.uint8)
    return RaggedArray(data, character_starts(data)[characters.bounds])


def character_starts(data: np.ndarray) -> np.ndarray:
    """Where each character of UTF-8 bytes starts, and where the last one ends."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def byte_offsets(
    data: np.ndarray, characters: np.ndarray, size: int = STEP_BYTES
) -> np.ndarray:
    """Offsets in the characters of UTF-8 bytes as offsets in the bytes, which are read ``size`` at a time."""
    offsets = np.full(characters.shape, len(data))
    n_before = 0
    for start in range(0, len(data) if characters.size else 0, size):
        starts = character_starts(data[start : start + size])[:-1]
        here = (characters >= n_before) & (characters < n_before + len(starts))
        offsets[here] = start + starts[characters[here] - n_before]
        n_before += len(starts)
    return offsets


def translate(
    points: np.ndarray, rule: Callable[[str], int], dtype: str = "<u4"
) -> np.ndarray:
    """``rule`` of every character. It is asked once for each distinct one."""
    present = np.bincount(points[points >= _ASCII_LIMIT], minlength=_ASCII_LIMIT)
    present[:_ASCII_LIMIT] = 1
    table = np.zeros(len(present), dtype)
    table[present > 0] = [
        rule(chr(point)) for point in np.flatnonzero(present).tolist()
    ]
    return table.take(points)


def normalize_words(
    characters: RaggedArray, in_word: Callable[[str], bool]
) -> tuple[RaggedArray, np.ndarray]:
    """Each text's words in lower case, with one space for whatever follows a word; and each character's origin."""
    lowered = translate(
        characters.values,
        lambda character: ord(character.lower()[0]) if in_word(character) else SPACE,
    )
    inside = lowered != SPACE
    origins = np.flatnonzero(inside | lag_values(inside, characters.bounds))
    return (
        RaggedArray(lowered[origins], np.searchsorted(origins, characters.bounds)),
        origins,
    )


def normalize_in_chunks(
    texts: pa.Array, in_word: Callable[[str], bool], overlap: int, size: int
) -> Iterator[NormalizedChunk]:
    """The ``fold`` of a step. A long text comes in parts that overlap by so many characters after folding."""
    if not is_oversized_text(texts, size):
        yield NormalizedChunk(*normalize_words(code_points(texts), in_word), 0)
        return
    values = np.zeros(0, "<u4")
    origins = np.zeros(0, np.int64)
    last, n_before = np.array([SPACE], "<u4"), 0
    for points in iter_code_point_chunks(texts, size):
        # The character before the part decides whether a gap at its start follows a word.
        words, places = normalize_words(alone(np.concatenate([last, points])), in_word)
        repeated = np.arange(max(0, len(values) - overlap), len(values))
        values = np.concatenate([values[repeated], words.values[places > 0]])
        origins = np.concatenate([origins[repeated], places[places > 0] + n_before - 1])
        yield NormalizedChunk(alone(values), origins, len(repeated))
        last = points[-1:]
        n_before = n_before + len(points)


def lag_values(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The element before each one, or zero at the start of a sequence."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[bounds] = 0
    return shifted[:-1]


def lead_values(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The element after each one, or zero at the end of a sequence."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[:-1] = values
    shifted[bounds] = 0
    return shifted[1:]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of sequences with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indexes(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sequence that each position lies in."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each sequence, 0 for an empty one."""
    filled = np.diff(bounds) > 0
    sums = np.zeros(len(filled), np.result_type(values, np.int64))
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def list_values(lists: pa.ListArray) -> RaggedArray:
    """A column of lists of numbers."""
    return RaggedArray(
        lists.flatten().to_numpy(),
        lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy()),
    )


def build_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Spans, in order of their ``rows``, as one list for each row."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), spans
    )
