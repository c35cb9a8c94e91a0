"""Depth-limited suffix array construction using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

import numpy as np

from chartloom.llm.hashing import sliding_uint64
from chartloom.llm.texts import lengths_to_bounds

_BYTE_LIMITS = np.array([256**n for n in range(8)], np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by their first ``depth`` bytes. The data is treated as zero-padded.

    Only S-type suffixes (those smaller than their successor) are sorted directly. The L-type order is induced from them.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = _s_type_mask(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type positions. A whole run of equal bytes is S-type if a larger byte follows it."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only those that are still tied."""
    words = sliding_uint64(data, ">", depth).astype(np.uint64)
    tied = np.arange(len(suffixes))
    groups = np.zeros(len(suffixes), np.int64)
    for offset in range(0, depth, 8):
        keys = words[suffixes[tied] + offset]
        order = np.lexsort((keys, groups)) if offset else np.argsort(keys)
        suffixes[tied], keys = suffixes[tied[order]], keys[order]
        is_boundary = np.concatenate(
            [[True], (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1]), [True]]
        )
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        groups = np.cumsum(is_boundary)[still_tied]
        if not len(tied):
            break
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Scan the first-byte buckets in ascending order, inserting each suffix's predecessor if it is L-type.

    Within a bucket, L-type suffixes come first and are inserted in their final order.
    """
    bucket_bounds = lengths_to_bounds(np.bincount(data, minlength=256))
    first_bytes = data[sorted_s_type]
    s_type_offsets = bucket_bounds[1:] - np.cumsum(
        np.bincount(first_bytes, minlength=256)
    )
    order = np.empty(len(data), np.int64)
    order[np.arange(len(sorted_s_type)) + s_type_offsets[first_bytes]] = sorted_s_type
    bucket_heads = bucket_bounds[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def insert_predecessors(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[follows_l_type[suffixes]] - 1
        bucket_ids = data[l_suffixes]
        counts = np.bincount(bucket_ids, minlength=256)
        positions = np.arange(len(l_suffixes)) + np.repeat(
            bucket_heads + counts - np.cumsum(counts), counts
        )
        order[positions] = l_suffixes[np.argsort(bucket_ids, kind="stable")]
        bucket_heads[:] += counts

    insert_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        scan_start = bucket_bounds[byte]
        # Runs of this byte insert more suffixes into the bucket currently being scanned.
        while scan_start < (scan_end := bucket_heads[byte]):
            insert_predecessors(order[scan_start:scan_end])
            scan_start = scan_end
        insert_predecessors(order[scan_start : bucket_bounds[byte + 1]])
    return order


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: the prefix length each suffix in ``order`` shares with the previous one, up to ``depth``."""
    words = sliding_uint64(data, ">", depth).astype(np.uint64)
    lcp = np.zeros(len(order), np.int64)
    matching_idx = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        difference = (
            words[order[matching_idx] + offset]
            ^ words[order[matching_idx - 1] + offset]
        )
        lcp[matching_idx] += 8 - np.searchsorted(_BYTE_LIMITS, difference, "right")
        matching_idx = matching_idx[difference == 0]
    min_suffix_lengths = len(data) - np.maximum(order, np.roll(order, 1))
    return np.minimum(lcp, np.minimum(min_suffix_lengths, depth))
