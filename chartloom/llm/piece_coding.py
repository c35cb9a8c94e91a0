"""Encode text to SentencePiece token ids and decode it back, without a shuffle.

A BPE merge can only join characters that are adjacent in some vocabulary piece. Each task splits its texts at all other
positions in one vectorised pass, encodes each distinct segment with ``backtracking``, and keeps short segments in a
bounded cache for reuse. A user-defined piece, such as a chat marker, forms its own segment and is never merged.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chartloom.functions import ColumnOrName
from chartloom.llm.backtracking import BacktrackingTokenizer
from chartloom.llm.distribution import ManagedBroadcast
from chartloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
    read_piece_model,
)
from chartloom.llm.texts import (
    SPACE,
    RaggedArray,
    bounded_slices,
    lengths_to_bounds,
    from_utf8,
    map_texts,
    lag_values,
    concat_ranges,
    to_utf8,
    sanitize_text,
)
from chartloom.llm.tokenizer_files import read_tokenizer_file, resolve_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"

_STEP_BYTES = 2**21
_STEP_IDS = 2**18
_MAX_CACHED_BYTES = 64
_ID_BYTES = 4


class PieceCodec:
    """Column expressions that encode and decode exactly as the ``sentencepiece`` library does with a BPE model.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``. Each Python worker caches the token ids of
    up to ``cache_size`` text segments. The cache size affects only performance, not the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_file: str | None = None,
        cache_size: int = 2**19,
    ):
        content = read_tokenizer_file(
            spark, resolve_tokenizer_path(model_file, DEFAULT_MODEL)
        )
        model = read_piece_model(content)
        self._encoder = ManagedBroadcast(spark, Encoder(model, content, cache_size))
        self._decoder = ManagedBroadcast(spark, Decoder(model))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text to token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
        encoder = self._encoder
        return map_texts(
            sanitize_text(text),
            lambda texts: encoder.value.encode(texts),
            "array<int>",
            _STEP_BYTES,
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text. Null arrays and null ids produce no text; out-of-range ids raise an error."""
        decoder = self._decoder
        # Without an expression in between, Spark would chain this UDF to ``encode`` and re-encode for any other use.
        return F.arrow_udf(lambda id_lists: decoder.value.decode(id_lists), "string")(
            F.coalesce(ids, F.array())
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            sanitize_text(text),
            encode_and_decode,
            "struct<ids: array<int>, decoded: string>",
            _STEP_BYTES,
        )


def encode_texts(docs: DataFrame, codec: PieceCodec, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text.

    Null or empty text yields an empty array, and invalid UTF-8 bytes are treated as U+FFFD. Long texts are encoded a
    few megabytes at a time, without truncation. Merges with equal scores are applied left to right. All rows (including
    duplicates) and other columns are preserved; an existing ``ids`` column is replaced. The input may be empty.
    """
    return docs.withColumn("ids", codec.encode(text))


def decode_ids(encoded: DataFrame, codec: PieceCodec, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each token id array, regardless of its length.

    Null or empty arrays yield an empty string, and null and control ids are skipped. Byte tokens that are not valid
    UTF-8 decode to U+FFFD. All rows and other columns are preserved; an existing ``decoded`` column is replaced.
    """
    return encoded.withColumn("decoded", codec.decode(ids))


def _parse_byte_piece(piece: Piece) -> int:
    return int(piece.text[1:-1], 16)


class Encoder:
    """Encodes batches of texts inside a Spark task."""

    def __init__(self, model: PieceModel, content: bytes, cache_size: int):
        vocab = list(enumerate(model.pieces))
        self._ids = {
            piece.text: piece_id for piece_id, piece in vocab if piece.kind == NORMAL
        }
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): piece_id
            for piece_id, piece in vocab
            if piece.kind == BYTE
        }
        self._whole_ids = {
            piece.text.encode(): piece_id
            for piece_id, piece in vocab
            if piece.kind == USER_DEFINED
        }
        self._whole_pieces = re.compile(
            b"|".join(map(re.escape, sorted(self._whole_ids, key=len, reverse=True)))
        )
        self._unknown = next(
            piece_id for piece_id, piece in vocab if piece.kind == UNKNOWN
        )
        self._adds_space = model.adds_space
        self._rewriting_model = (
            content if model.maps_characters or model.trims_spaces else None
        )
        self._cache: dict[bytes, bytes] = {}
        self._cache_size = cache_size

        piece_bytes, bounds = to_utf8(pa.array(list(self._ids), pa.string()))
        inner_offsets = np.setdiff1d(
            np.arange(len(piece_bytes)), bounds, assume_unique=True
        )
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[
            piece_bytes[inner_offsets - 1], piece_bytes[inner_offsets]
        ] = False
        self._never_joined[:, 0x80:0xC0] = False

    @cached_property
    def _backtracker(self) -> BacktrackingTokenizer:
        return BacktrackingTokenizer(self._scores)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._rewriting_model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to a list of token ids."""
        data, bounds = to_utf8(self._normalized(texts))
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._never_joined[data[:-1], data[1:]]
        is_split[bounds] = True
        for start, end in self._user_defined_spans(data, bounds):
            is_split[start + 1 : end] = False
            is_split[start] = is_split[end] = True
        split_points = np.flatnonzero(is_split)
        segments = from_utf8(RaggedArray(data, split_points))
        batches = [
            self._packed_ids(segments[rows])
            for rows in bounded_slices(split_points, _STEP_BYTES)
        ]
        packed = to_utf8(pa.concat_arrays(batches or [segments]))
        ids = packed.values.view(np.int32)
        offsets = packed.bounds[np.searchsorted(split_points, bounds)] // _ID_BYTES
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into one unknown token.
            keep_indices = np.flatnonzero(
                (ids != self._unknown) | ~lag_values(ids == self._unknown, offsets)
            )
            ids = ids[keep_indices]
            offsets = np.searchsorted(keep_indices, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _user_defined_spans(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Where the texts have user-defined pieces. Of two that overlap, the left one counts, and then the longer."""
        for start, end in pairwise(bounds.tolist() if self._whole_ids else ()):
            yield from (
                match.span()
                for match in self._whole_pieces.finditer(data.data, start, end)
            )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for BPE. Only models with normalisation rules need the ``sentencepiece`` library for this."""
        if self._rewriting_model:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        distinct = segments.dictionary_encode()
        cache_get = self._cache.get
        packed = [
            cache_get(seg) or self._pack(seg)
            for seg in distinct.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(packed, pa.large_binary()).take(distinct.indices)

    def _pack(self, segment: bytes) -> bytes:
        if segment in self._whole_ids:
            return array("i", [self._whole_ids[segment]]).tobytes()
        ids = array("i")
        for token in self._backtracker.split(segment.decode()):
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(
                    self._byte_ids.get(byte, self._unknown) for byte in token.encode()
                )
        if len(self._cache) >= self._cache_size:
            self._cache.clear()
        if len(segment) <= _MAX_CACHED_BYTES:
            self._cache[segment] = ids.tobytes()
        return ids.tobytes()


class Decoder:
    """Decodes batches of token id lists inside a Spark task.

    The lookup table holds each token's surface form, then each token's form at the start of a text, and finally U+FFFD.
    """

    def __init__(self, model: PieceModel):
        # Append a control piece as a placeholder for null ids.
        pieces = [*model.pieces, Piece("", 0.0, CONTROL)]
        special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
        dummy_prefix = " " if model.adds_space or model.trims_spaces else ""

        def get_surface(piece: Piece, strip_prefix: str) -> bytes:
            if piece.kind == BYTE:
                return bytes([_parse_byte_piece(piece)])
            return special_surfaces.get(
                piece.kind, piece.text.removeprefix(strip_prefix)
            ).encode()

        surfaces = [
            get_surface(piece, strip_prefix)
            for strip_prefix in ("", dummy_prefix)
            for piece in pieces
        ]
        self._n_ids = len(pieces)
        self._spellings = pa.array([*surfaces, "\ufffd".encode()], pa.binary())
        self._bytes = np.array(
            [
                _parse_byte_piece(piece) if piece.kind == BYTE else SPACE
                for piece in pieces
            ],
            np.uint8,
        )
        self._opens = np.array(
            [
                p.kind != CONTROL and not (model.trims_spaces and p.text == " ")
                for p in pieces
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        bounds = lengths_to_bounds(id_lists.value_lengths().to_numpy())
        batches = [
            self._decode(id_lists[rows]) for rows in bounded_slices(bounds, _STEP_IDS)
        ]
        return pa.chunked_array(batches, pa.string()).combine_chunks()

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        null_id = self._n_ids - 1
        min_id, max_id = (bound.as_py() or 0 for bound in pc.min_max(flat_ids).values())
        if min_id < 0 or max_id >= null_id:
            raise ValueError(
                f"ids must lie from 0 to {null_id - 1}, but range from {min_id} to {max_id}"
            )
        ids = flat_ids.fill_null(null_id).to_numpy()
        bounds = lengths_to_bounds(id_lists.value_lengths().to_numpy())
        lookup_indices = ids.astype(np.int32)
        starts = bounds[:-1]

        content_positions = np.append(np.flatnonzero(self._opens[ids]), len(ids))
        prefix_ends = np.minimum(
            content_positions[np.searchsorted(content_positions, starts)] + 1,
            bounds[1:],
        )
        lookup_indices[concat_ranges(starts, prefix_ends - starts)] += self._n_ids
        lookup_indices[self._stray_bytes(ids, starts)] = 2 * self._n_ids

        surfaces = to_utf8(self._spellings.take(lookup_indices))
        return from_utf8(RaggedArray(surfaces.values, surfaces.bounds[bounds])).view(
            pa.string()
        )

    def _stray_bytes(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the byte tokens that do not form valid UTF-8 with adjacent byte tokens."""
        delimited = np.insert(self._bytes[ids], starts, SPACE)
        sanitized = np.frombuffer(
            str(delimited, "utf-8", "surrogateescape").encode("utf-8", "replace"),
            np.uint8,
        )
        return np.delete(sanitized != delimited, starts + np.arange(len(starts)))
