"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

A *window* is a substring of the minimum length, and every occurrence of a window after the first is removed. No task
could sort the suffixes of a whole corpus, so windows are partitioned into bounded shards that co-locate equal windows:

1. A window's *anchor* is its substring with the smallest hash (Schleimer, Wilkerson and Aiken, 2003). Equal windows
   have equal anchors, and adjacent windows usually share an anchor, so they are grouped into a *run*.
2. A run with a unique anchor cannot be a duplicate. Only the bytes of the remaining runs, their *segments*, are
   shuffled, and identical segments are deduplicated along the way.
3. Each shard's suffix array and longest common prefix (LCP) array group equal windows and identify the first occurrence.

Hashes are only used for partitioning. Equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName
from chartloom.functions.numeric import int_div
from chartloom.llm.anchors import (
    RUN_DTYPE,
    anchor_length,
    find_anchored_runs,
    pack_runs,
)
from chartloom.llm.distribution import (
    IDENTITY_COLUMNS,
    unnest_columns,
    nest_columns,
    row_identity,
    map_shards,
)
from chartloom.llm.suffix_array import common_prefix_lengths, sort_suffixes
from chartloom.llm.texts import (
    SPANS_SCHEMA,
    RaggedArray,
    lengths_to_bounds,
    from_utf8,
    list_values,
    sequence_indexes,
    concat_ranges,
    build_span_lists,
    steps,
    text_bytes,
    to_utf8,
)
from chartloom.operators.shaping import union_all
from chartloom.sources.scratch import (
    Snapshot,
    passing_snapshots,
    prompt_shuffle_cleanup,
    snapshot,
)

MIN_LENGTH = 100

# Windows of a skewed anchor are split into runs of the first size, then into single windows if still skewed.
_FINER_RUN_SIZES = (8, 1)
_SEGMENTS_PER_STEP = 2**13
_COMBINED_BYTES = 2**23
_ROW_BITS = 32
_RUNS_SCHEMA = "id bigint, variant bigint, run bigint"


def find_repeats(
    docs: DataFrame,
    length: int = MIN_LENGTH,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 2**19,
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges covered by substrings of ``length`` bytes that also occur earlier.

    Earlier means in a document with a smaller integer key, or at a lower offset in the same text. Matches may overlap
    but never cross documents. Spans are zero-based and end-exclusive. A task sorts about ``shard_bytes`` at a time.

    Null, empty and short texts have no spans, and long texts are never truncated. Null keys sort last. Rows with the
    same key and text count as one document and all get its spans; different texts with the same key are ordered
    deterministically. Other columns are preserved, and an existing ``spans`` column is replaced. The input may be empty.
    """
    if not 1 <= length < 2**16:
        raise ValueError(f"the length must be from 1 to 65535, got {length}")
    spark = docs.sparkSession
    texts = docs.select(*row_identity(key, text), text_bytes(text).alias("bytes"))
    with passing_snapshots(spark) as materialize, prompt_shuffle_cleanup(spark):
        candidates = materialize(_find_candidate_runs(texts, length))
        # Overlapping segments compress well when stored together, and the text shuffle can be freed before the segment shuffle.
        segments = materialize(
            _extract_segments(texts.join(candidates, IDENTITY_COLUMNS), length)
        )
        segments, n_bytes = _split_skewed_keys(
            materialize(_deduplicate_segments(_with_anchor_key(segments, length))),
            length,
            shard_bytes,
            materialize,
        )
        first_runs = map_shards(
            segments,
            ["key"],
            n_bytes / shard_bytes,
            lambda shard: _find_first_windows(shard, length),
            _RUNS_SCHEMA,
        )
        doc_runs = candidates.join(
            first_runs.groupBy(IDENTITY_COLUMNS).agg(
                F.collect_list("run").alias("firsts")
            ),
            IDENTITY_COLUMNS,
            "left",
        )
        spans = snapshot(
            doc_runs.select(
                *IDENTITY_COLUMNS,
                _covered_spans("runs", "firsts", length).alias("spans"),
            )
        )
    with_spans = nest_columns(docs, *row_identity(key, text)).join(
        spans, IDENTITY_COLUMNS, "left"
    )
    return unnest_columns(
        with_spans, spans=F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    )


def remove_spans(
    text: ColumnOrName, spans: str = "spans", whole_characters: bool = False
) -> Column:
    """Return the text's bytes with its spans removed. ``whole_characters`` also drops partial UTF-8 characters."""

    def strip_spans(data: bytes, row_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in row_spans for bound in (span["start"], span["end"])),
            len(data),
        ]
        retained_parts = (
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in retained_parts
        )

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_column: pa.Array) -> pa.Array:
        rows = zip(texts, span_column)
        return pa.array(
            (
                strip_spans(t.as_py(), row_spans.as_py()) if t.is_valid else None
                for t, row_spans in rows
            ),
            pa.binary(),
        )

    # Texts without spans stay in the JVM.
    return F.coalesce(
        strip_spans_udf(F.when(F.size(spans) > 0, text_bytes(text)), spans),
        text_bytes(text),
    )


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ``runs`` whose anchor occurs more than once in the corpus."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in steps(batch["bytes"], _COMBINED_BYTES):
                row_idx, runs, anchors = find_anchored_runs(
                    to_utf8(batch["bytes"][rows]), length
                )
                _, first_idx, inverse, counts = np.unique(
                    anchors, return_index=True, return_inverse=True, return_counts=True
                )
                # If an anchor repeats locally, only one of its runs needs to be shuffled by anchor for other tasks to see it.
                seen_before = np.ones(len(runs), bool)
                seen_before[first_idx] = False
                run_columns = {
                    "run": runs,
                    "anchor": anchors,
                    "repeats": counts[inverse] > 1,
                    "seen_before": seen_before,
                }
                yield pa.record_batch(
                    {name: batch[name][rows].take(row_idx) for name in IDENTITY_COLUMNS}
                    | run_columns
                )

    # A run's partition depends on the preceding rows, so sort them to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(IDENTITY_COLUMNS)
    runs = sorted_texts.mapInArrow(
        extract_runs,
        f"{_RUNS_SCHEMA}, anchor bigint, repeats boolean, seen_before boolean",
    )
    salted_anchor = F.when(
        F.col("seen_before"), F.xxhash64(*IDENTITY_COLUMNS, "run")
    ).otherwise(F.col("anchor"))
    salted_runs = runs.select(
        *IDENTITY_COLUMNS, "run", "repeats", salted_anchor.alias("anchor")
    )
    with_counts = salted_runs.withColumn(
        "n", F.count("*").over(Window.partitionBy("anchor"))
    )
    return (
        with_counts.filter("repeats OR n > 1")
        .groupBy(IDENTITY_COLUMNS)
        .agg(F.collect_set("run").alias("runs"))
    )


def _extract_segments(candidates: DataFrame, length: int) -> DataFrame:
    """Extract each run's ``bytes``, its ``start`` offset and its ``lead``, the number of bytes before its anchor."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, text_bounds), (all_runs, run_bounds) = to_utf8(
                batch["bytes"]
            ), list_values(batch["runs"])
            for offset in range(0, len(all_runs), _SEGMENTS_PER_STEP):
                runs = all_runs[offset : offset + _SEGMENTS_PER_STEP].view(RUN_DTYPE)
                row_idx, sizes = (
                    sequence_indexes(offset + np.arange(len(runs)), run_bounds),
                    runs["windows"].astype(int) + length - 1,
                )
                segments = from_utf8(
                    RaggedArray(
                        data[
                            concat_ranges(text_bounds[row_idx] + runs["start"], sizes)
                        ],
                        lengths_to_bounds(sizes),
                    )
                )
                positions = {
                    name: runs[name].astype(np.int32) for name in ("start", "lead")
                }
                yield pa.record_batch(
                    {name: batch[name].take(row_idx) for name in IDENTITY_COLUMNS}
                    | positions
                    | {"bytes": segments}
                )

    return candidates.mapInArrow(
        extract, "id bigint, variant bigint, start int, lead int, bytes binary"
    )


def _with_anchor_key(segments: DataFrame, length: int) -> DataFrame:
    """Add the hash of each segment's anchor as its ``key``."""
    return segments.withColumn(
        "key",
        F.xxhash64(F.substring("bytes", F.col("lead") + 1, anchor_length(length))),
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment, as only it can contain a first occurrence. Uses map-side aggregation."""
    earliest = segments.groupBy("key", "lead", "bytes").agg(
        F.min(F.struct(*IDENTITY_COLUMNS, "start")).alias("place")
    )
    return earliest.select("key", "lead", "bytes", "place.*")


def _split_skewed_keys(
    segments: DataFrame, length: int, shard_bytes: int, materialize: Snapshot
) -> tuple[DataFrame, int]:
    """Rekey the segments so that every key fits in a shard, and return them with their total size in bytes.

    A common line produces one anchor in many different contexts. Its runs are split into shorter ones, each keyed by
    all the bytes that its windows share.
    """
    balanced_dfs, n_bytes = [], 0
    for run_size in (*_FINER_RUN_SIZES, None):
        key_sizes = materialize(
            segments.groupBy("key").agg(
                F.sum(F.length("bytes")).alias("load"), F.count("*").alias("n")
            )
        )
        is_skewed = (
            (F.col("load") > shard_bytes)
            & (F.col("n") > 1)
            & F.lit(run_size is not None)
        )
        n_skewed, balanced_bytes = key_sizes.agg(
            F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("load")))
        ).first()
        n_bytes += balanced_bytes or 0
        if not n_skewed:
            break
        skewed_keys = materialize(key_sizes.filter(is_skewed).select("key"))
        balanced_dfs.append(segments.join(skewed_keys, "key", "left_anti"))
        split_segments = _split_runs(
            segments.join(skewed_keys, "key", "left_semi"),
            length,
            min(run_size, length),
        )
        segments = materialize(_deduplicate_segments(split_segments))
    return union_all([*balanced_dfs, segments]), n_bytes


def _split_runs(segments: DataFrame, length: int, run_size: int) -> DataFrame:
    """Split runs by each window's distance to the anchor. This depends only on its bytes, so equal windows share a key."""
    lead = F.col("lead")
    last_window = F.length("bytes") - length
    groups = F.sequence(int_div(lead - last_window, run_size), int_div(lead, run_size))
    shared_start = (lead - F.col("group") * run_size).cast("int")
    first = F.greatest(shared_start - run_size + 1, F.lit(0))
    last = F.least(shared_start, last_window)
    return segments.withColumn("group", F.explode(groups)).select(
        *IDENTITY_COLUMNS,
        (F.col("start") + first).alias("start"),
        (lead - first).alias("lead"),
        F.substring("bytes", first + 1, last - first + length).alias("bytes"),
        F.xxhash64(F.substring("bytes", shared_start + 1, length - run_size + 1)).alias(
            "key"
        ),
    )


def _find_first_windows(shard: pa.Table, length: int) -> pa.Table:
    """Return the first occurrence of each distinct window in a shard, packed into runs."""
    shard = shard.sort_by(
        [(name, "ascending") for name in (*IDENTITY_COLUMNS, "start")]
    )
    data, bounds = to_utf8(shard["bytes"].combine_chunks())
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)] = True

    suffixes = sort_suffixes(data, length)
    windows = suffixes[is_window[suffixes]]
    group_starts = np.flatnonzero(common_prefix_lengths(data, windows, length) < length)
    first_offsets = np.sort(np.minimum.reduceat(windows, group_starts))

    segment_idx = sequence_indexes(first_offsets, bounds)
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(first_offsets) > 1) | (np.diff(segment_idx) > 0))
    )
    segment_idx = segment_idx[run_starts]
    n_windows = np.diff(run_starts, append=len(first_offsets))
    runs = pack_runs(
        shard["start"].to_numpy()[segment_idx]
        + first_offsets[run_starts]
        - bounds[segment_idx],
        n_windows,
    )
    return shard.select(IDENTITY_COLUMNS).take(segment_idx).append_column("run", [runs])


def _covered_spans(candidate_runs_col: str, first_runs_col: str, length: int) -> Column:
    """Return the byte spans covered by windows that are in ``candidate_runs_col`` but not in ``first_runs_col``."""

    def to_intervals(run_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        runs, bounds = list_values(run_lists)
        starts = (
            sequence_indexes(np.arange(len(runs)), bounds) << _ROW_BITS
        ) + runs.view(RUN_DTYPE)["start"]
        return np.sort(starts), np.sort(starts + runs.view(RUN_DTYPE)["windows"])

    def is_covered(
        positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(starts, positions, "right") > np.searchsorted(
            ends, positions, "right"
        )

    @F.arrow_udf(SPANS_SCHEMA)
    def compute_spans_udf(candidate_runs: pa.Array, first_runs: pa.Array) -> pa.Array:
        candidate_intervals = to_intervals(candidate_runs)
        first_intervals = to_intervals(first_runs)
        endpoints = np.sort(np.concatenate([*candidate_intervals, *first_intervals]))
        duplicate_idx = np.flatnonzero(
            (
                is_covered(endpoints, *candidate_intervals)
                & ~is_covered(endpoints, *first_intervals)
            )[:-1]
            & (np.diff(endpoints) > 0)
        )
        starts = endpoints[duplicate_idx]
        ends = endpoints[duplicate_idx + 1] + length - 1
        gap_idx = np.flatnonzero(starts[1:] > ends[:-1])
        starts = np.append(starts[:1], starts[gap_idx + 1])
        ends = np.append(ends[gap_idx], ends[-1:])
        return build_span_lists(
            starts >> _ROW_BITS,
            starts % 2**_ROW_BITS,
            ends % 2**_ROW_BITS,
            len(candidate_runs),
        )

    return compute_spans_udf(candidate_runs_col, first_runs_col)
