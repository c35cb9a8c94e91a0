"""Token co-occurrence counting that avoids materializing one row per pair.

Token lists are split into chunks, and each chunk is dictionary-encoded independently. Only those small dictionaries are
joined with the vocabulary. A chunk's pairs are counted by sorting and shuffled as one packed fragment per tile of the
co-occurrence matrix. The fragments from all chunks are then summed per tile.

A chunk table has two row types: dictionary rows hold a token (``one``) with its ``code`` and ``count`` in a ``chunk``,
and content rows hold a null token and the packed ``content`` of a ``chunk``.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.functions.arrays import collect_in_order
from chartloom.operators.packing import pack_int_arrays, unpack_int_arrays

TOKENS_PER_CHUNK = 2**20
# An n by n tile grid is sized for n * n times this many token occurrences.
OCCURRENCES_PER_TILE = 2**20
MAX_TILE_SIDE = 2**16

_PAIRS_PER_MERGE = 2**22
_CODE_BITS = 31
_OUT_OF_VOCABULARY = -(2**62)
_FRAGMENT_SCHEMA = "tile bigint, content binary"

Counts = tuple[np.ndarray, np.ndarray]
# Counts the pairs in a chunk's content, given each code's contribution to the pair key as the first and second token.
# Out-of-range codes are clipped to the last entry.
PairCounter = Callable[[bytes, np.ndarray, np.ndarray], Counts]


class TileGrid(NamedTuple):
    """Block partitioning of matrix rows. A pair key packs a tile and two offsets, in the token order that minimizes it."""

    n_blocks: int
    place_bits: int

    @classmethod
    def of(cls, n_tokens: int, n_occurrences: int, n_bands: int = 1) -> TileGrid:
        """Build the grid for a vocabulary, independently of how the corpus was chunked.

        All row indices in a block are congruent modulo ``n_bands``.
        """
        n_blocks = n_bands * math.ceil(
            max(
                1,
                n_tokens / MAX_TILE_SIDE,
                math.sqrt(n_occurrences / OCCURRENCES_PER_TILE),
            )
            / n_bands
        )
        return cls(n_blocks, (n_tokens // n_blocks).bit_length())

    def key_parts(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's contribution to a pair key as the first token and as the second."""
        (offsets, blocks), bits = np.divmod(rows, self.n_blocks), self.place_bits
        return np.array(
            [
                (blocks * self.n_blocks << 2 * bits) + (offsets << bits),
                (blocks << 2 * bits) + offsets,
            ]
        )

    def pieces(self, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack sorted keys and their counts into one fragment row per tile."""
        tiles = keys >> 2 * self.place_bits
        local_keys = keys & (4**self.place_bits - 1)
        bounds = np.flatnonzero(np.diff(tiles, prepend=-1, append=-1))
        content = [
            pack_int_arrays(
                np.diff(local_keys[start:end], prepend=0), counts[start:end]
            )
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.table(
            {"tile": tiles[bounds[:-1]], "content": pa.array(content, pa.binary())}
        )

    def read(
        self, tile: pa.StructScalar
    ) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Decode a ``merge_fragments`` row into each pair's row indices, token frequencies and co-occurrence count."""
        keys, counts = _unpack_counts(tile["content"].as_py())
        offsets = keys >> self.place_bits, keys & (2**self.place_bits - 1)
        rows = [
            offset * self.n_blocks + block
            for offset, block in zip(
                offsets, divmod(tile["tile"].as_py(), self.n_blocks)
            )
        ]
        return (
            rows,
            [
                frequencies[offset]
                for offset, frequencies in zip(
                    offsets, unpack_int_arrays(tile["uses"].as_py())
                )
            ],
            counts,
        )


def build_chunks(texts: DataFrame, counted_within: int | None = None) -> DataFrame:
    """Split the ``tokens`` lists into dictionary-encoded chunks. The result must be materialized before use.

    By default the content holds the encoded lists, for ``count_in_lists``. If ``counted_within`` is set, it holds the
    pair counts within that window instead, for ``recode_counts``.
    """
    schema = StructType.fromDDL("chunk bigint, code int, count bigint, content binary")
    schema.add("one", texts.schema["tokens"].dataType.elementType)
    arrow_schema = to_arrow_schema(schema)
    size = TOKENS_PER_CHUNK

    def build_batch(n_rows: int, chunk_id: int, **columns: Iterable) -> pa.RecordBatch:
        columns["chunk"] = np.full(n_rows, chunk_id)
        return pa.record_batch(
            {
                f.name: columns.get(f.name, pa.nulls(n_rows, f.type))
                for f in arrow_schema
            }
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token_lists in _batch_token_lists(batches, size):
            # Chunks from different loads share one table, so their IDs must not collide.
            chunk_id = secrets.randbits(63)
            encoded = token_lists.flatten().dictionary_encode()
            codes = encoded.indices.fill_null(-1).to_numpy() + 1
            n_codes = len(encoded.dictionary) + 1
            content = pack_int_arrays(token_lists.value_lengths().to_numpy(), codes)
            if counted_within is not None:
                key_parts = np.arange(n_codes) << np.array([[_CODE_BITS], [0]])
                key_parts[:, 0] = _OUT_OF_VOCABULARY
                keys, counts = count_in_lists(counted_within, content, *key_parts)
                content = pack_int_arrays(np.diff(keys, prepend=0), counts)
            frequencies = np.bincount(codes, minlength=n_codes)[1:]
            yield build_batch(
                n_codes - 1,
                chunk_id,
                one=encoded.dictionary,
                code=np.arange(1, n_codes, dtype=np.int32),
                count=frequencies,
            )
            yield build_batch(1, chunk_id, content=[content])

    return texts.select(F.coalesce("tokens", F.array())).mapInArrow(encode, schema)


def _batch_token_lists(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.ListArray]:
    """Batch token lists without splitting any, flushing each batch once it reaches ``size`` tokens."""
    buffered, remaining = [], size
    for batch in batches:
        lists = batch[0]
        while len(lists):
            totals = np.cumsum(lists.value_lengths().to_numpy() + 1)
            n_taken = min(np.searchsorted(totals, remaining) + 1, len(lists))
            buffered = [*buffered, lists[:n_taken]]
            remaining = remaining - totals[n_taken - 1]
            lists = lists[n_taken:]
            if remaining <= 0:
                yield pa.concat_arrays(buffered)
                buffered, remaining = [], size
    if buffered:
        yield pa.concat_arrays(buffered)


def count_in_lists(
    window: int, content: bytes, as_first: np.ndarray, as_second: np.ndarray
) -> Counts:
    """Return sorted keys and counts for token pairs at most ``window`` positions apart in encoded lists."""
    lengths, codes = unpack_int_arrays(content)
    first = as_first.take(codes, mode="clip")
    second = as_second.take(codes, mode="clip")
    n_following = np.repeat(np.cumsum(lengths), lengths) - 1 - np.arange(len(codes))

    def get_pair_keys(gap: int) -> np.ndarray:
        keys = np.minimum(first[:-gap] + second[gap:], first[gap:] + second[:-gap])
        return keys[(keys >= 0) & (n_following[:-gap] >= gap)]

    gaps = range(1, min(window + 1, lengths.max()))
    step = 1 + 3 * _PAIRS_PER_MERGE // (len(codes) + 1)
    key_batches = (
        np.concatenate([get_pair_keys(gap) for gap in gaps[start : start + step]])
        for start in range(0, len(gaps), step)
    )
    return _merge_sorted_counts(
        np.unique(keys, return_counts=True) for keys in key_batches
    )


def recode_counts(
    content: bytes, as_first: np.ndarray, as_second: np.ndarray
) -> Counts:
    """Re-key pair counts that were computed on chunk-local codes, returning sorted keys and counts."""
    keys, counts = _unpack_counts(content)
    left, right = (
        codes.clip(max=len(as_first) - 1)
        for codes in (keys >> _CODE_BITS, keys & (2**_CODE_BITS - 1))
    )
    keys = np.minimum(
        as_first[left] + as_second[right], as_first[right] + as_second[left]
    )
    return _sum_by_key(keys[keys >= 0], counts[keys >= 0])


def chunk_pieces(
    chunks: DataFrame, vocabulary: DataFrame, grid: TileGrid, count: PairCounter
) -> DataFrame:
    """Convert materialized chunks to tile fragments, counting only tokens that have a ``row`` in ``vocabulary``."""

    def build_fragments(chunk: pa.Table, code_mapping: pa.Table) -> pa.Table:
        codes = code_mapping["code"].to_numpy()
        key_parts = np.full((2, codes.max(initial=0) + 2), _OUT_OF_VOCABULARY)
        key_parts[:, codes] = grid.key_parts(code_mapping["row"].to_numpy())
        return grid.pieces(*count(chunk["content"][0].as_py(), *key_parts))

    contents = chunks.where(F.col("one").isNull()).select("chunk", "content")
    tokens = chunks.dropna(subset="code").select(
        "chunk", "code", F.col("one").alias("token")
    )
    code_mappings = tokens.join(vocabulary, "token").select("chunk", "code", "row")
    n_tasks = 1 + 2 * contents.count()
    return (
        _group_by_first_column(contents, n_tasks)
        .cogroup(_group_by_first_column(code_mappings, n_tasks))
        .applyInArrow(build_fragments, _FRAGMENT_SCHEMA)
    )


def pairs_to_fragments(pairs: DataFrame, grid: TileGrid) -> DataFrame:
    """Convert a table of ``one_row``, ``other_row`` and ``count`` to tile fragments."""

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                grid.key_parts(batch[column].to_numpy())
                for column in ("one_row", "other_row")
            )
            keys = (left + right[::-1]).min(axis=0)
            yield from grid.pieces(
                *_sum_by_key(keys, batch["count"].to_numpy())
            ).to_batches()

    return pairs.select("one_row", "other_row", "count").mapInArrow(
        build_fragments, _FRAGMENT_SCHEMA
    )


def merge_fragments(
    fragments: DataFrame, vocabulary: DataFrame, grid: TileGrid
) -> DataFrame:
    """Merge fragments into one row per non-empty tile, for ``TileGrid.read``. ``n_meetings`` is its total pair count."""

    def merge_tile(tile_fragments: pa.Table, tile_marginals: pa.Table) -> pa.Table:
        if not tile_fragments.num_rows:
            return arrow_schema.empty_table()
        keys, counts = _merge_sorted_counts(
            _unpack_counts(content.as_py()) for content in tile_fragments["content"]
        )
        frequencies = pack_int_arrays(
            *(side.values.to_numpy() for side in tile_marginals.sort_by("side")["uses"])
        )
        row = [
            tile_fragments["tile"][0].as_py(),
            int(counts.sum()),
            pack_int_arrays(np.diff(keys, prepend=0), counts),
            frequencies,
        ]
        return pa.table([[value] for value in row], schema=arrow_schema)

    schema = StructType.fromDDL(
        "tile bigint, n_meetings bigint, content binary, uses binary"
    )
    arrow_schema = to_arrow_schema(schema)
    n = grid.n_blocks
    block = F.col("block")
    peer = F.col("peer")
    ordered_frequencies = collect_in_order("n_occurrences", "row").alias("uses")
    blocks = vocabulary.groupBy((F.col("row") % n).alias("block")).agg(
        ordered_frequencies
    )
    block_pairs = blocks.withColumn(
        "peer", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    )
    sides = block_pairs.select(
        "uses",
        F.posexplode(F.array(block * n + peer, peer * n + block)).alias("side", "tile"),
    )
    marginals = _group_by_first_column(sides.select("tile", "side", "uses"), n * n)
    return (
        _group_by_first_column(fragments, n * n)
        .cogroup(marginals)
        .applyInArrow(merge_tile, schema)
    )


def _group_by_first_column(df: DataFrame, n_tasks: int) -> GroupedData:
    return (
        df.toDF(*df.columns).repartition(n_tasks, df.columns[0]).groupBy(df.columns[0])
    )


def _unpack_counts(content: bytes) -> Counts:
    deltas, counts = unpack_int_arrays(content)
    return np.cumsum(deltas, out=deltas), counts


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> Counts:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _merge_sorted_counts(partial_counts: Iterable[Counts]) -> Counts:
    """Sum sorted partial counts by key, merging incrementally to bound the buffer."""
    buffered, n_pending = [], 0
    for part in partial_counts:
        if n_pending > _PAIRS_PER_MERGE:
            buffered = [_sum_by_key(*map(np.concatenate, zip(*buffered)))]
            n_pending = 0
        buffered.append(part)
        n_pending += len(part[0])
    if len(buffered) > 1:
        return _sum_by_key(*map(np.concatenate, zip(*buffered)))
    return buffered[0] if buffered else (np.empty(0, np.int64), np.empty(0, np.int64))
