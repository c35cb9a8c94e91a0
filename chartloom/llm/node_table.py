"""The nodes of a forest in flat arrays, addressed by a minimal perfect hash of their digests, inside tasks.

A digest is a row of two 64-bit words.
"""

from __future__ import annotations

import numpy as np

from chartloom.llm.hashing import mix64

NO_SLOT = -1

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


def distinct_digests(digests: np.ndarray) -> np.ndarray:
    """Each digest once."""
    ordered = digests[np.lexsort(digests.T)]
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    return ordered[is_new]


class PerfectHash:
    """Gives ``n`` distinct digests the slots 0 to ``n - 1``, by levels of bit arrays (Limasset and others, 2017).

    A digest that is alone in its cell of a level sets that bit, and the others try the next level. A digest's slot is
    the number of set bits before its own. ``digests`` holds each slot's digest, against which every answer is verified.
    """

    def __init__(self, digests: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = digests
        while len(waiting):
            if len(self._levels) == _MAX_LEVELS:
                raise ValueError("the digests are not distinct")
            n_bits = 64 * (1 + _BITS_PER_KEY * len(waiting) // 64)
            cells = _hash_to_cells(waiting, len(self._levels), n_bits)
            alone = np.bincount(cells, minlength=n_bits) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            n_set = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (words, len(digests) - len(waiting) + np.cumsum(n_set) - n_set)
            )
            waiting = waiting[~alone[cells]]

        slots = self._claimed(digests)
        if (np.bincount(slots, minlength=len(digests)) != 1).any():
            raise ValueError("two digests collide in one slot")
        self.digests = np.empty_like(digests)
        self.digests[slots] = digests

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or ``NO_SLOT`` for a stranger."""
        slots = self._claimed(digests)
        claimed = np.flatnonzero(slots != NO_SLOT)
        slots[
            claimed[(self.digests[slots[claimed]] != digests[claimed]).any(axis=1)]
        ] = NO_SLOT
        return slots

    def _claimed(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), NO_SLOT)
        waiting = np.arange(len(digests))
        for level, (words, set_before) in enumerate(self._levels):
            word, bit = np.divmod(
                _hash_to_cells(digests[waiting], level, 64 * len(words)), 64
            )
            up_to_bit = words[word] << (63 - bit).astype(np.uint64)
            is_set = up_to_bit >> 63 == 1
            slots[waiting[is_set]] = (
                set_before[word] + np.bitwise_count(up_to_bit) - 1
            )[is_set]
            waiting = waiting[~is_set]
        return slots


def _hash_to_cells(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    high, low = digests.view(np.uint64).T
    return (mix64(mix64(high + np.uint64(level)) ^ low) % np.uint64(n_bits)).astype(
        np.int64
    )


class NodeTable:
    """The distinct nodes among rows of a digest, its parent's digest and a depth. Nodes of depth 0 are roots."""

    def __init__(self, digests: np.ndarray, parents: np.ndarray, depths: np.ndarray):
        index = PerfectHash(distinct_digests(digests))
        self.digests = index.digests
        self._slots = index.find(digests)
        self._depths = self.per_node(depths)
        self.parent_slots = np.where(
            self._depths > 0, index.find(self.per_node(parents)), NO_SLOT
        )
        parent_depths = np.where(
            self.parent_slots == NO_SLOT, -1, self._depths[self.parent_slots]
        )
        if (parent_depths != self._depths - 1).any():
            raise ValueError("a node has no parent one level above it")

    def per_node(self, values: np.ndarray) -> np.ndarray:
        """The value that all rows of each node have. Rows that disagree are different nodes with one digest."""
        result = np.empty((len(self.digests), *values.shape[1:]), values.dtype)
        result[self._slots] = values
        if (result[self._slots] != values).any():
            raise ValueError("different nodes collide in one digest")
        return result

    def scatter(self, counts: np.ndarray | int) -> np.ndarray:
        """The sum of the rows' counts for each node."""
        sums = np.zeros(len(self.digests), np.int64)
        np.add.at(sums, self._slots, np.asarray(counts, np.int64))
        return sums

    def from_children(self, values: np.ndarray) -> np.ndarray:
        """For each node, the sum of its children's values."""
        sums = np.zeros(len(values), np.int64)
        is_child = self.parent_slots != NO_SLOT
        np.add.at(sums, self.parent_slots[is_child], values[is_child])
        return sums

    def accumulate(self, *columns: np.ndarray) -> list[np.ndarray]:
        """For each node, each column's sum over its subtree. The deepest nodes add to their parents first."""
        by_depth = np.argsort(self._depths, kind="stable")
        sums = [column.copy() for column in columns]
        for level in np.split(by_depth, np.cumsum(np.bincount(self._depths)))[:0:-1]:
            for column in sums:
                np.add.at(column, self.parent_slots[level], column[level])
        return sums
