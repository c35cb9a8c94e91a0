"""Detect benchmark contamination in documents, including edited or reformatted quotations.

Both sides are normalized to lowercase words. Benchmark items are split into passages with enough overlap that every
excerpt of an item is fully contained in one, and a sliding window over each passage generates those excerpts. Only the
passage text is broadcast. Tasks index one bounded chunk of it at a time, so documents are matched map-side, in a
single pass with no shuffle. A benchmark too large for one broadcast takes additional passes, whose matches are joined
to the documents for the final pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.distribution import (
    IDENTITY_COLUMNS,
    ManagedBroadcast,
    unnest_columns,
    nest_columns,
    row_identity,
)
from chartloom.llm.qgram_index import Excerpts, QgramIndex, edit_budgets
from chartloom.llm.texts import (
    SPACE,
    STEP_BYTES,
    RaggedArray,
    bounded_slices,
    lengths_to_bounds,
    byte_offsets,
    code_points,
    encode,
    normalize_words,
    normalize_in_chunks,
    lead_values,
    from_utf8,
    sequence_indexes,
    map_texts,
    lag_values,
    concat_ranges,
    steps,
    text_bytes,
    to_utf8,
    sanitize_text,
)
from chartloom.llm.words import is_letter_or_digit
from chartloom.operators.shaping import union_all
from chartloom.sources.scratch import passing_snapshots, snapshot

LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: bigint, start: bigint, end: bigint, n_bytes: bigint, share: double>>"

# Matches shorter than this, about three words or five Chinese characters, may be coincidental.
MIN_LEAK_BYTES = 16

# Running state per document and item: the best matching span, and how many of the item's passages matched.
_BEST_MATCH_FIELDS = ["edits", "start", "end", "n_bytes"]
_MATCH_FIELDS = ["item_id", *_BEST_MATCH_FIELDS, "n_found", "n_passages"]
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
)
# Per-passage overhead in bytes: two integer columns and the string offset.
_NUMBER_BYTES = 20


class _MatchConfig(NamedTuple):
    """Match thresholds and the maximum q-gram length used for lookups."""

    error_rate: float
    q: int
    excerpt_chars: int
    excerpt_words: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    error_rate: float = 0.1,
    q: int = 8,
    passage_chars: int = 128,
    max_index_chars: int = 2**21,
    excerpt_chars: int = 64,
    excerpt_words: int = 13,
    max_shared_bytes: int = 2**27,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) that each document quotes.

    An item matches if a span of the document is within ``error_rate`` edits per character of any ``excerpt_chars``
    consecutive characters of the item, or of one of its passages, or repeats any ``excerpt_words`` consecutive words.
    Passages have ``passage_chars`` characters and overlap by at least half; any shorter item is a single passage.
    Each leak holds the ``edits``, ``start`` and ``end`` of the span that best matches a passage, in characters of the
    original text, its ``n_bytes``, and ``share``, the fraction of the item's passages that matched in full. If none
    did, ``share`` is 0 and the span is the best match to an excerpt. Leaks are sorted by ``item_id``, and ties go to
    the earlier span. Each index holds about ``max_index_chars`` and each pass over the corpus broadcasts about
    ``max_shared_bytes`` of passages; neither affects the result.

    Null and empty documents have no matches, and documents are never truncated. An item with no letters or digits
    never matches. All rows and columns are preserved, including duplicate rows, except that an existing ``leaks``
    column is replaced. Either table may be empty.
    """
    if not 1 <= q <= passage_chars or not 0 <= error_rate * q < 1:
        raise ValueError("needs 1 <= q <= passage_chars and 0 <= error_rate < 1 / q")
    if q > min(excerpt_chars, 2 * excerpt_words - 1):
        raise ValueError("needs q <= excerpt_chars and q < 2 * excerpt_words")
    config = _MatchConfig(
        error_rate, q, min(excerpt_chars, passage_chars), excerpt_words
    )
    rows, text_col, prior_matches = (
        nest_columns(docs, *row_identity(key, text)),
        sanitize_text(f"row.{text}"),
        F.lit(None).cast(_MATCHES_SCHEMA),
    )

    def broadcast_passages(shard: DataFrame) -> ManagedBroadcast[_Passages]:
        return ManagedBroadcast(
            shard.sparkSession, _Passages(shard.toArrow(), config, max_index_chars)
        )

    def materialize_matches(shard: DataFrame) -> DataFrame:
        with broadcast_passages(shard) as passages:
            return temp_snapshot(
                rows.select(
                    *IDENTITY_COLUMNS,
                    F.inline(_match_passages(text_col, prior_matches, passages)),
                ).distinct()
            )

    with passing_snapshots(docs.sparkSession) as temp_snapshot:
        shards = _parts(
            temp_snapshot(_passages(benchmark, passage_chars, config.excerpt_chars)),
            max_shared_bytes,
        )
        if not shards:
            return unnest_columns(rows, leaks=F.array().cast(LEAKS_SCHEMA))
        if len(shards) > 1:
            matches = union_all([materialize_matches(shard) for shard in shards[:-1]])
            matches_by_doc = snapshot(
                matches.groupBy(IDENTITY_COLUMNS).agg(
                    F.collect_list(F.struct(_MATCH_FIELDS)).alias("earlier")
                )
            )
            rows, prior_matches = rows.join(
                matches_by_doc, IDENTITY_COLUMNS, "left"
            ), F.col("earlier")
        return unnest_columns(
            rows,
            leaks=F.transform(
                _match_passages(
                    text_col, prior_matches, broadcast_passages(shards[-1])
                ),
                _match_to_leak,
            ),
        )


def is_contaminated(text: str = "text", min_bytes: int = MIN_LEAK_BYTES) -> Column:
    """Return whether any entry in ``leaks`` is significant: at least ``min_bytes`` long, or over half of the text."""
    n_bytes = F.octet_length(text_bytes(text))
    return F.exists(
        "leaks",
        lambda leak: (leak["n_bytes"] >= min_bytes) | (2 * leak["n_bytes"] > n_bytes),
    )


def _passages(
    benchmark: DataFrame, passage_chars: int, excerpt_chars: int
) -> DataFrame:
    """Return one row per item and distinct ``passage``, with the item's ``n_passages``."""
    stride = max(1, min(passage_chars // 2, passage_chars - excerpt_chars + 1))

    def split_item(text: str) -> list[str]:
        starts = [
            *range(0, len(text) - passage_chars, stride),
            max(0, len(text) - passage_chars),
        ]
        return (
            sorted({text[start : start + passage_chars] for start in starts})
            if text
            else []
        )

    def split_batch(texts: pa.Array) -> pa.Array:
        normalized = from_utf8(
            encode(normalize_words(code_points(texts), is_letter_or_digit)[0])
        )
        return pa.array(
            [split_item(text.decode().rstrip(" ")) for text in normalized.to_pylist()],
            pa.list_(pa.string()),
        )

    passages = map_texts(sanitize_text("text"), split_batch, "array<string>").alias(
        "passages"
    )
    items = benchmark.select(F.col("item_id").cast("long"), passages)
    exploded = items.select(
        "item_id",
        F.size("passages").cast("long").alias("n"),
        F.explode("passages").alias("passage"),
    )
    return exploded.groupBy("item_id", "passage").agg(F.max("n").alias("n_passages"))


def _parts(passages: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split passages into non-empty shards of about ``max_bytes``, hashing on both item and passage to avoid skew."""
    row_bytes = F.octet_length("passage") + _NUMBER_BYTES
    n_shards = math.ceil((passages.agg(F.sum(row_bytes)).first()[0] or 1) / max_bytes)
    shard = F.pmod(F.xxhash64("item_id", "passage"), F.lit(n_shards))
    return [
        passages.filter(shard == shard_id)
        for (shard_id,) in sorted(passages.select(shard).distinct().collect())
    ]


def _excerpts(
    passages: RaggedArray, error_rate: float, q: int, n_chars: int, n_words: int
) -> Excerpts:
    """Return all ``n_chars``-character windows, plus any shorter ``n_words``-word windows, which must match exactly."""
    starts = concat_ranges(
        passages.bounds[:-1], np.maximum(np.diff(passages.bounds) - n_chars + 1, 0)
    )
    lengths = np.full(len(starts), n_chars)
    char_windows = np.stack([starts, lengths, edit_budgets(lengths, error_rate, q)])

    is_word_char = passages.values != SPACE
    last = np.flatnonzero(is_word_char & ~lead_values(is_word_char, passages.bounds))[
        n_words - 1 :
    ]
    first = np.flatnonzero(is_word_char & ~lag_values(is_word_char, passages.bounds))[
        : len(last)
    ]
    is_valid = (last + 1 - first < n_chars) & (
        sequence_indexes(first, passages.bounds)
        == sequence_indexes(last, passages.bounds)
    )
    word_windows = np.stack([first, last + 1 - first, np.zeros_like(first)])[
        :, is_valid
    ]
    return Excerpts(*np.concatenate([char_windows, word_windows], axis=1))


class _Passages:
    """Broadcast payload of passages. Their indexes need far more memory, so tasks build them one at a time."""

    def __init__(
        self, passages: pa.Table, tolerance: _MatchConfig, max_index_chars: int
    ):
        self._passages = passages.sort_by("passage").combine_chunks()
        self._tolerance = tolerance
        lengths = pc.utf8_length(self._passages["passage"]).to_numpy()
        self._parts = list(bounded_slices(lengths_to_bounds(lengths), max_index_chars))

    def indexes(self) -> Iterator[_ItemIndex]:
        """Yield indexes that cover each passage exactly once. Each worker caches the first chunk's indexes."""
        yield from self._first_indexes
        for chunk in self._parts[1:]:
            yield from self._index(chunk)

    @cached_property
    def _first_indexes(self) -> list[_ItemIndex]:
        return list(self._index(self._parts[0]))

    def _index(self, chunk: slice) -> Iterator[_ItemIndex]:
        """Yield a chunk's indexes, repeatedly halving q for passages so short that edits could alter every q-gram."""
        passages, q = self._passages[chunk], self._tolerance.q
        while len(passages):
            lengths = pc.utf8_length(passages["passage"]).to_numpy()
            budgets = [
                edit_budgets(lengths, self._tolerance.error_rate, width)
                for width in (q, 1)
            ]
            if (is_indexable := np.equal(*budgets)).any():
                yield _ItemIndex(
                    passages.filter(is_indexable), *self._tolerance._replace(q=q)
                )
            passages, q = passages.filter(~is_indexable), q // 2


class _ItemIndex:
    """A q-gram index over deduplicated passage texts, mapping each one to the items that contain it."""

    def __init__(
        self,
        passages: pa.Table,
        error_rate: float,
        q: int,
        excerpt_chars: int,
        excerpt_words: int,
    ):
        passages = passages.sort_by("passage").combine_chunks()
        distinct_passages, n_items = passages["passage"].value_counts().flatten()
        characters = code_points(distinct_passages)
        excerpts = _excerpts(characters, error_rate, q, excerpt_chars, excerpt_words)
        self._wordings = QgramIndex(characters, error_rate, q, excerpts)
        self._items = passages.drop_columns("passage")
        self._bounds = lengths_to_bounds(n_items.to_numpy())

    def search(self, texts: pa.Array, chunk_bytes: int = STEP_BYTES) -> pa.Table:
        """Return one record per item passage that matches fully or partially, with the text's ``row`` index."""
        text_idx, passage_idx, is_partial, edits, *span = self._closest(
            texts, chunk_bytes
        )
        start, end = (
            np.stack(span)
            - lengths_to_bounds(pc.utf8_length(texts).to_numpy())[text_idx]
        )
        start_byte, end_byte = byte_offsets(
            to_utf8(texts).values, np.stack(span), chunk_bytes
        )
        n_items = self._bounds[passage_idx + 1] - self._bounds[passage_idx]
        items = self._items.take(concat_ranges(self._bounds[passage_idx], n_items))
        row_idx, *match_cols = np.stack(
            [text_idx, edits, start, end, end_byte - start_byte, 1 - is_partial]
        ).repeat(n_items, axis=1)
        return pa.table(
            [items["item_id"], *match_cols, items["n_passages"], row_idx],
            [*_MATCH_FIELDS, "row"],
        )

    def _closest(self, texts: pa.Array, chunk_bytes: int) -> np.ndarray:
        """Return each text-passage pair's best match as a column: both indexes, excerpt-only flag, edits, start, end.

        Long texts are split into chunks with enough overlap that every match is fully contained in one of them.
        """
        best = np.zeros((6, 0), np.int64)
        for words, source_offsets, _ in normalize_in_chunks(
            texts, is_letter_or_digit, self._wordings.reach, chunk_bytes
        ):
            for is_partial, (text_idx, passage_idx, edits, start, end) in enumerate(
                self._wordings.search_with_excerpts(words)
            ):
                matches = [
                    text_idx,
                    passage_idx,
                    np.full_like(text_idx, is_partial),
                    edits,
                    source_offsets[start],
                    source_offsets[end - 1] + 1,
                ]
                best = np.concatenate([best, matches], axis=1)
            best = best[:, np.lexsort(best[::-1])]
            best = best[:, np.diff(best[:2], prepend=-1).any(axis=0)]
        return best


def _match_passages(
    text: Column, prior_matches: Column, passages: ManagedBroadcast[_Passages]
) -> Column:
    """Match ``text`` against one broadcast shard of passages and merge the results with ``prior_matches``."""

    def search_and_merge(
        index: _ItemIndex, texts: pa.Array, matches: pa.Array
    ) -> pa.Array:
        new_matches = index.search(texts)
        row_idx = np.repeat(
            np.arange(len(matches)), matches.value_lengths().fill_null(0).to_numpy()
        )
        existing_matches = pa.table(
            [*matches.flatten().flatten(), row_idx], schema=new_matches.schema
        )
        return _merge_matches_by_item(
            pa.concat_tables([existing_matches, new_matches]), len(texts)
        )

    @F.arrow_udf(_MATCHES_SCHEMA)
    def match_items(texts: pa.Array, matches: pa.Array) -> pa.Array:
        for index in passages.value.indexes():
            matches = pa.concat_arrays(
                [
                    search_and_merge(index, texts[rows], matches[rows])
                    for rows in steps(texts)
                ]
            )
        return matches

    return match_items(text, prior_matches)


def _merge_matches_by_item(matches: pa.Table, n_rows: int) -> pa.ListArray:
    """Aggregate matches into a list per ``row`` with one entry per item, preferring full passages over excerpts."""
    group_keys = ["row", "item_id"]
    aggregations = dict.fromkeys(_BEST_MATCH_FIELDS, "first") | {
        "n_found": "sum",
        "n_passages": "max",
    }
    matches = matches.append_column("partial", pc.equal(matches["n_found"], 0))
    sorted_matches = matches.sort_by(
        [(name, "ascending") for name in ("partial", *_BEST_MATCH_FIELDS)]
    )
    items = sorted_matches.group_by(group_keys, use_threads=False).aggregate(
        list(aggregations.items())
    )
    items = items.sort_by(
        [(name, "ascending") for name in group_keys], null_placement="at_start"
    )
    fields = [
        items[name].combine_chunks()
        for name in ("item_id", *map("_".join, aggregations.items()))
    ]
    bounds = np.searchsorted(items["row"].to_numpy(), np.arange(n_rows + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
    )


def _match_to_leak(find: Column) -> Column:
    matched_fraction = F.least(find["n_found"] / find["n_passages"], F.lit(1.0))
    return find.withField("share", matched_fraction).dropFields("n_found", "n_passages")
