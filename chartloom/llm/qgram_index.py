"""Approximate matching of short passages in texts within an edit budget, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of ``m`` characters shares at least ``m + 1 - (k + 1) * q`` q-grams with any string
within edit distance ``k``, and they lie on ``k + 1`` adjacent diagonals. Counting shared q-grams in overlapping
bands of diagonals therefore gives no false negatives (Rasmussen, Stoye and Myers, 2006).

The same holds for an excerpt, a sliding window over a passage. Its q-gram threshold is so low that many bands pass by
chance, so the lemma is applied again to each window, with shorter grams, before the window is aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chartloom.llm.hashing import KeyIndex, gram_hashes
from chartloom.llm.texts import (
    RaggedArray,
    bounded_slices,
    lengths_to_bounds,
    sequence_indexes,
    concat_ranges,
)

_HITS_PER_STEP = 2**20
_BANDS_PER_STEP = 2**11
_STRIP_BITS = 36


class Matches(NamedTuple):
    """Each match's text index, passage index, edit distance, and start and end offsets in the concatenated texts."""

    text: np.ndarray
    passage: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    end: np.ndarray


_NO_MATCHES = np.zeros((len(Matches._fields), 0), np.int64)


def edit_budgets(lengths: np.ndarray, error_rate: float, q: int) -> np.ndarray:
    """Return the edits allowed at ``error_rate`` for each passage length, capped so that one q-gram stays intact."""
    return np.minimum(
        np.floor(lengths * error_rate + 1e-9).astype(np.int64), lengths // q - 1
    )


class Excerpts(NamedTuple):
    """Each excerpt's character offset in the concatenated passages, its length and its edit budget."""

    start: np.ndarray
    length: np.ndarray
    budget: np.ndarray


class QgramIndex:
    """An inverted index of q-gram positions in passages. Passages and ``excerpts`` need at least ``q`` characters."""

    def __init__(
        self,
        passages: RaggedArray,
        error_rate: float,
        q: int,
        excerpts: Excerpts | None = None,
    ):
        self._passages = passages
        self._q = q
        self._lengths = np.diff(passages.bounds)
        self._budgets = edit_budgets(self._lengths, error_rate, q)
        self._needed = _min_intact_grams(self._lengths, self._budgets, q)
        self._longest = int(self._lengths.max())
        # A band is two adjacent strips of this many diagonals, so bands overlap by half.
        self._strip = int(self._budgets.max()) + 1

        positions = concat_ranges(passages.bounds[:-1], self._lengths - q + 1)
        hashes = gram_hashes(passages.values, q)[positions]
        positions = positions[np.argsort(hashes, kind="stable")]
        grams, counts = np.unique(hashes, return_counts=True)
        self._grams = KeyIndex(grams)
        self._entries = lengths_to_bounds(counts)
        self._passage_of = sequence_indexes(positions, passages.bounds)
        self._offset_of = (positions - passages.bounds[self._passage_of]).astype(
            np.int32
        )

        excerpt_array = np.array(excerpts or ([], [], []), np.int32)
        self._excerpts = excerpts = Excerpts(
            *excerpt_array[:, np.argsort(excerpt_array[0], kind="stable")]
        )
        self._excerpt_bounds = np.searchsorted(excerpts.start, passages.bounds)
        self._least_needed = self._needed.copy()
        excerpt_thresholds = _min_intact_grams(excerpts.length, excerpts.budget, q)
        np.minimum.at(
            self._least_needed,
            sequence_indexes(excerpts.start, passages.bounds),
            excerpt_thresholds,
        )

    @property
    def reach(self) -> int:
        """An upper bound on match length, in characters."""
        return self._longest + self._strip

    def search(self, texts: RaggedArray) -> Matches:
        """Return the lowest-edit-distance match for each (text, passage) pair that matches within the edit budget."""
        return self.search_with_excerpts(texts)[0]

    def search_with_excerpts(self, texts: RaggedArray) -> tuple[Matches, Matches]:
        """Return the ``search`` matches, and the best excerpt match within budget for each other (text, passage) pair."""
        # Pad texts apart by whole strips, so that no band spans two texts and results do not depend on adjacent texts.
        origins = (
            lengths_to_bounds(
                (np.diff(texts.bounds) + self._longest) // self._strip + 2
            )
            * self._strip
        )
        passage_matches = [_NO_MATCHES]
        excerpt_matches = [_NO_MATCHES]
        for band_keys, counts in self._full_bands(texts, origins):
            passage, strip = np.divmod(band_keys, 2**_STRIP_BITS)
            text = sequence_indexes(strip * self._strip, origins)
            bands = np.stack(
                [
                    text,
                    passage,
                    strip * self._strip
                    - origins[text]
                    - self._longest
                    + texts.bounds[text],
                ]
            )
            candidates = bands[:, counts >= self._needed[passage]]
            patterns = Excerpts(
                self._passages.bounds[candidates[1]],
                self._lengths[candidates[1]],
                self._budgets[candidates[1]],
            )
            passage_matches.append(self._matches(texts, candidates, patterns))
            bands = self._without(bands, passage_matches[-1])
            for start in range(0, bands.shape[1], _BANDS_PER_STEP):
                excerpt_matches.append(
                    self._matches(
                        texts,
                        *self._slide(texts, bands[:, start : start + _BANDS_PER_STEP]),
                    )
                )
        best_passages, best_excerpts = (
            _best(np.concatenate(batches, axis=1))
            for batches in (passage_matches, excerpt_matches)
        )
        return Matches(*best_passages), Matches(
            *self._without(best_excerpts, best_passages)
        )

    def _without(self, columns: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Anti-join ``columns`` against ``matches`` on (text, passage)."""
        keys, matched_keys = (
            array[0] * len(self._lengths) + array[1] for array in (columns, matches)
        )
        return columns[:, ~np.isin(keys, matched_keys)]

    def _full_bands(
        self, texts: RaggedArray, origins: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield packed (passage, first strip) keys and hit counts for bands with enough shared q-grams for any match."""
        gram_ids = self._grams.find(gram_hashes(texts.values, self._q))
        positions = np.flatnonzero(gram_ids >= 0)
        posting_starts = self._entries[gram_ids[positions]]
        n_hits = self._entries[gram_ids[positions] + 1] - posting_starts
        padding_offsets = np.repeat(
            origins[:-1] - texts.bounds[:-1],
            np.diff(np.searchsorted(positions, texts.bounds)),
        )
        positions += padding_offsets + self._longest
        for batch in bounded_slices(lengths_to_bounds(n_hits), _HITS_PER_STEP):
            # Extend the batch to fully cover any match that starts in it.
            batch = slice(
                batch.start,
                np.searchsorted(
                    positions, positions[batch.stop - 1] + self._longest + self._strip
                ),
            )
            postings = concat_ranges(posting_starts[batch], n_hits[batch])
            strips = (
                np.repeat(positions[batch], n_hits[batch]) - self._offset_of[postings]
            ) // self._strip
            band_keys, counts = np.unique(
                (self._passage_of[postings] << _STRIP_BITS) + strips, return_counts=True
            )
            counts[:-1] += counts[1:] * (np.diff(band_keys) == 1)
            is_candidate = counts >= self._least_needed[band_keys >> _STRIP_BITS]
            yield band_keys[is_candidate], counts[is_candidate]

    def _slide(
        self, texts: RaggedArray, bands: np.ndarray
    ) -> tuple[np.ndarray, Excerpts]:
        """Pair each band with the excerpts of its passage that meet the q-gram lemma threshold for shorter grams."""
        (_, passage, diagonal), q, width = bands, (self._q + 1) // 2, 4 * self._strip
        passage_starts = self._passages.bounds[passage]
        passage_hashes = _short_gram_hashes(
            self._passages.values, passage_starts, self._longest, q
        )
        text_hashes = _short_gram_hashes(
            texts.values, diagonal - self._strip, self._longest + width, q
        )
        is_shared = np.zeros((len(passage_hashes) + 1, len(passage)), bool)
        for shift in range(width):
            is_shared[1:] |= (
                passage_hashes == text_hashes[shift : shift + len(passage_hashes)]
            )
        prefix_sums = np.cumsum(is_shared, axis=0, dtype=np.int32)

        n_excerpts = self._excerpt_bounds[passage + 1] - self._excerpt_bounds[passage]
        band = np.repeat(np.arange(len(passage)), n_excerpts)
        excerpt_ids = concat_ranges(self._excerpt_bounds[passage], n_excerpts)
        start, length, budget = (field[excerpt_ids] for field in self._excerpts)
        offset = start - passage_starts[band]
        is_candidate = prefix_sums[offset + length - q + 1, band] - prefix_sums[
            offset, band
        ] >= _min_intact_grams(length, budget, q)
        return bands[:, band[is_candidate]], Excerpts(
            start[is_candidate], length[is_candidate], budget[is_candidate]
        )

    def _matches(
        self, texts: RaggedArray, bands: np.ndarray, patterns: Excerpts
    ) -> np.ndarray:
        """Align each pattern in its band, a (text, passage, first diagonal) column, and return the best matches."""
        matches = [_NO_MATCHES]
        for batch_start in range(0, bands.shape[1], _BANDS_PER_STEP):
            batch = slice(batch_start, batch_start + _BANDS_PER_STEP)
            text, passage, diagonal, start, length, budget = (
                field[batch] for field in (*bands, *patterns)
            )
            edits, *span = self._align(
                texts,
                text,
                start,
                length,
                diagonal + start - self._passages.bounds[passage],
            )
            matches.append(
                _best(np.stack([text, passage, edits, *span])[:, edits <= budget])
            )
        return _best(np.concatenate(matches, axis=1))

    def _align(
        self,
        texts: RaggedArray,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edit distance, start and end of each excerpt's best alignment in its band, widened a strip each side.

        Each DP cell stores ``edits * width + start_diagonal``, so taking the minimum also propagates the start position.
        """
        width = 4 * self._strip
        min_diagonal = diagonal - self._strip
        text_start = texts.bounds[text]
        text_end = texts.bounds[text + 1]
        positions = min_diagonal[:, None] + np.arange(lengths.max() + width)
        in_text = (positions >= text_start[:, None]) & (positions < text_end[:, None])
        window = np.where(in_text, texts.values.take(positions, mode="clip"), 0)
        pattern_chars = self._passages.values.take(
            starts[:, None] + np.arange(lengths.max()), mode="clip"
        )

        diagonals = np.arange(width, dtype=np.int32)
        cells = np.tile(diagonals, (len(text), 1))
        edit_cost = np.int32(width)
        gap_costs = diagonals * width
        for row in range(lengths.max()):
            next_cells = cells + edit_cost * (
                window[:, row : row + width] != pattern_chars[:, row, None]
            )
            next_cells[:, :-1] = np.minimum(
                next_cells[:, :-1], cells[:, 1:] + edit_cost
            )
            next_cells = (
                np.minimum.accumulate(next_cells - gap_costs, axis=1) + gap_costs
            )
            cells = np.where(row < lengths[:, None], next_cells, cells)
        edits, start_diagonal = np.divmod(cells.min(axis=1), width)
        match_end = min_diagonal + lengths + cells.argmin(axis=1)
        return (
            edits,
            np.clip(min_diagonal + start_diagonal, text_start, text_end),
            np.clip(match_end, text_start, text_end),
        )


def _min_intact_grams(lengths: np.ndarray, edits: np.ndarray, q: int) -> np.ndarray:
    """Return the minimum number of q-grams left intact after the given number of edits."""
    return lengths + 1 - (edits + 1) * q


def _short_gram_hashes(
    values: np.ndarray, starts: np.ndarray, length: int, q: int
) -> np.ndarray:
    """Return one column per start offset, holding 16-bit hashes of the q-grams in the next ``length`` values."""
    return (
        gram_hashes(values.take(np.arange(length)[:, None] + starts, mode="clip"), q)
        >> 48
    ).astype(np.uint16)


def _best(matches: np.ndarray) -> np.ndarray:
    """Deduplicate matches by (text, passage), keeping the lowest edit distance and breaking ties by earliest position."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]
