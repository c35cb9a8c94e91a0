"""Split texts into runs of fixed-length windows that share an anchor (minimizer): their lowest-hash substring."""

from __future__ import annotations

import numpy as np

from chartloom.llm.hashing import gram_hashes
from chartloom.llm.texts import RaggedArray, sequence_indexes

# A run packed into 64 bits: the anchor's offset from the run start, the window count and the first window's start.
RUN_DTYPE = np.dtype([("lead", "<u2"), ("windows", "<u2"), ("start", "<i4")])

_WINDOWS_PER_STEP = 2**15
_POSITION_MASK = np.uint64(2**17 - 1)


def anchor_length(window: int) -> int:
    """Return a third of the window size. Shorter anchors match by chance more often; longer ones create more runs."""
    return max(1, window // 3)


def pack_runs(
    starts: np.ndarray, window_counts: np.ndarray, anchor_offsets: np.ndarray | int = 0
) -> np.ndarray:
    """Pack runs into int64 values. Use ``view(RUN_DTYPE)`` to unpack them."""
    runs = np.empty(len(starts), RUN_DTYPE)
    runs["start"], runs["windows"], runs["lead"] = starts, window_counts, anchor_offsets
    return runs.view(np.int64)


def find_anchored_runs(
    texts: RaggedArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, packed run and anchor hash of each run. Every window belongs to exactly one run."""
    data, bounds = texts
    batches = [np.zeros((3, 0), np.int64)]
    # Windows that cross a text boundary form separate runs, which are filtered out.
    splits = np.sort(np.concatenate([bounds, bounds - window + 1]))
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = gram_hashes(
            data[offset : offset + _WINDOWS_PER_STEP + window - 1],
            anchor_length(window),
        )
        minima = _sliding_minima(hashes, window - anchor_length(window) + 1)
        is_start = np.append(True, minima[1:] != minima[:-1])
        is_start[
            splits[slice(*np.searchsorted(splits, [offset, offset + len(is_start)]))]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        anchors = (minima[starts] & _POSITION_MASK).astype(np.int64)
        rows = sequence_indexes(offset + starts, bounds)
        runs = pack_runs(
            offset + starts - bounds[rows],
            np.diff(starts, append=len(is_start)),
            anchors - starts,
        )
        in_bounds = offset + starts + window <= bounds[rows + 1]
        batches.append(
            np.stack([rows, runs, hashes[anchors].view(np.int64)])[:, in_bounds]
        )
    return tuple(np.ascontiguousarray(np.concatenate(batches, axis=1)))


def _sliding_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` hashes, with its index in the low bits (leftmost on ties)."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return minima
