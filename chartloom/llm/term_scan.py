"""Counting given terms straight from texts with an Aho-Corasick automaton, inside tasks.

A term is a longest run of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case. The scan sees
every other character as a space, and each keyword has a space on either side, so it matches only a whole term.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName
from chartloom.llm.texts import SPACE, to_utf8, sanitize_text

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_BYTES = 2**20

# An automaton is freed recursively, so it must stay shallow. Longer terms are found by their ends, and then looked up.
_MAX_KEYWORD_BYTES = 256
_UNRESOLVED = -1
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def extract_terms(text: ColumnOrName) -> Column:
    """The terms of a text, with repeats. A null text has none."""
    lowered = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), 0)


class TermCounts(NamedTuple):
    """Text ``rows[i]`` has keyword ``terms[i]`` ``counts[i]`` times, in order of rows. ``lengths`` counts all terms."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class TermScanner:
    """Finds some distinct terms, which it numbers in the order given. Each process builds the automaton once."""

    def __init__(self, terms: Sequence[str]):
        self.n_terms = len(terms)
        self._terms = " ".join(terms).encode()
        spelled = self._terms.split(b" ")
        self._longest = max(map(len, spelled))
        self._long_terms = {
            term: number
            for number, term in enumerate(spelled)
            if len(term) > _MAX_KEYWORD_BYTES
        }

    @cached_property
    def _automaton(self) -> Automaton:
        automaton = Automaton()
        for number, term in enumerate(self._terms.decode("latin-1").split(" ")):
            if len(term) > _MAX_KEYWORD_BYTES:
                automaton.add_word(f"{term[-_MAX_KEYWORD_BYTES:]} ", _UNRESOLVED)
            else:
                automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array, window: int = WINDOW_BYTES) -> TermCounts:
        """Count in some texts, a ``window`` of bytes at a time. A term that a window cuts is read again by the next."""
        data, bounds = to_utf8(
            pc.binary_join_element_wise(
                texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
            )
        )
        lengths = np.zeros(len(texts), np.int64)
        cells = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        unfinished = b" "
        for start in range(0, len(data), window):
            folded = unfinished + data[start : start + window].tobytes().translate(
                _NORMALIZATION_TABLE
            )
            inside = np.frombuffer(folded, np.uint8) != SPACE
            edges = np.maximum(bounds - start, 0) + len(unfinished)
            lengths += np.diff(
                np.searchsorted(np.flatnonzero(inside[1:] > inside[:-1]), edges - 1)
            )
            # Of a term that is already longer than every keyword, the end is enough.
            unfinished = folded[
                max(folded.rfind(b" "), len(folded) - self._longest - 1, 0) :
            ]

            ends, terms = self._matches(folded)
            rows = np.repeat(
                np.arange(len(texts)), np.diff(np.searchsorted(ends, edges))
            )
            cells, counts = _added(
                cells,
                counts,
                *np.unique(rows * self.n_terms + terms, return_counts=True),
            )
        return TermCounts(*np.divmod(cells, self.n_terms), counts, lengths)

    def _matches(self, folded: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The position of the space after each term found, and the term's number."""
        found = chain.from_iterable(self._automaton.iter(folded.decode("latin-1")))
        ends, terms = np.fromiter(found, np.int64).reshape(-1, 2).T
        for at in np.flatnonzero(terms == _UNRESOLVED):
            terms[at] = self._long_terms.get(
                folded[folded.rfind(b" ", 0, ends[at]) + 1 : ends[at]], _UNRESOLVED
            )
        return ends[terms != _UNRESOLVED], terms[terms != _UNRESOLVED]


def _added(
    cells: np.ndarray,
    counts: np.ndarray,
    more_cells: np.ndarray,
    more_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    if not len(cells):
        return more_cells, more_counts
    united, places = np.unique(np.append(cells, more_cells), return_inverse=True)
    return united, np.bincount(places, np.append(counts, more_counts)).astype(np.int64)
