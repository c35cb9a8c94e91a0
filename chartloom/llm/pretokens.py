"""Pre-tokenization and token counts per pre-token.

A tokenizer first splits a text into words, or into runs of letters, digits, symbols and whitespace, and never merges
across those boundaries. A text's token count is therefore the sum over its pre-tokens.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm.hashing import HASH_MULTIPLIER, KeyIndex, sliding_uint64
from chartloom.llm.piece_model import SPACE_MARK
from chartloom.llm.texts import (
    SPACE,
    RaggedArray,
    lengths_to_bounds,
    character_starts,
    code_points,
    lead_values,
    sequence_indexes,
    lag_values,
    translate,
    to_utf8,
)

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
MAX_TABLE_BYTES = 15

_LETTER, _NUMBER, _SIGN, _BLANK = range(4)
_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class PreTokens(NamedTuple):
    """The pre-tokens of a batch of texts, with each text's offset into them and its added-token count."""

    pieces: RaggedArray
    bounds: np.ndarray
    n_added: np.ndarray


class TwoStageTokenizer(Protocol):
    """A tokenizer that exposes pre-tokenization and encoding as separate stages.

    ``adds_up_between_words`` is true if a text can be split before a space and its parts counted independently.
    """

    adds_up_between_words: bool

    def vocabulary(self) -> list[str]:
        """Return each token's text in id order, which approximates frequency order."""

    def cut(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens."""

    def n_tokens(self, piece: bytes) -> int:
        """Return the token count of one pre-token."""


def load_two_stage_tokenizer(file_name: str, content: bytes) -> TwoStageTokenizer:
    """Load a tokenizer from a SentencePiece ``.model`` file or a ``tokenizers`` JSON file.

    Raises ``ValueError`` if its token counts are not additive over pre-tokens.
    """
    if file_name.endswith(".model"):
        return SentencePieceTokenizer(content)
    config_json = content.decode()
    return (
        ByteLevelBpe(config_json)
        if _is_plain_byte_level(json.loads(config_json))
        else NormalizingTokenizer(config_json)
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    modifies_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not modifies_text
    )


class _JsonTokenizer:
    adds_up_between_words = False

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        added_tokens = config.get("added_tokens") or []
        has_normalizer = bool(config.get("normalizer"))
        if config["model"].get("dropout"):
            raise ValueError(
                "a tokenizer that skips merges at random has no fixed counts"
            )
        if any(
            t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            or (t["normalized"] and has_normalizer)
            for t in added_tokens
        ):
            raise ValueError(
                "added tokens must match as they are written, whatever surrounds them"
            )
        self._tokenizer = Tokenizer.from_str(config_json)
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = "|".join(map(re.escape, longest_first))

    def vocabulary(self) -> list[str]:
        """Return each token's text in id order."""
        return [
            self._tokenizer.decode([token_id])
            for token_id in range(self._tokenizer.get_vocab_size())
        ]

    def _between_added(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts on added tokens, such as end-of-text. Return the flattened parts and the part count per text."""
        if not self._added:
            return texts, np.ones(len(texts), np.int64)
        parts = pc.split_pattern_regex(texts, self._added)
        return parts.flatten(), parts.value_lengths().to_numpy()


class ByteLevelBpe(_JsonTokenizer):
    """A byte-level tokenizer with no normaliser or prefix space. Pre-tokenization is vectorised across texts."""

    def __init__(self, config_json: str):
        if not _is_plain_byte_level(json.loads(config_json)):
            raise ValueError("not a byte-level tokenizer that leaves texts as they are")
        super().__init__(config_json)
        self.adds_up_between_words = " " not in self._added
        self._kinds: dict[str, int] = {}
        # The vocabulary maps whitespace and unprintable bytes to code points starting at U+0100.
        unprintable = [
            byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
        ]
        self._spelling = [
            256 + unprintable.index(byte) if byte in unprintable else byte
            for byte in range(256)
        ]

    def n_tokens(self, piece: bytes) -> int:
        """Return the token count of one pre-token."""
        return len(
            self._tokenizer.model.tokenize(
                piece.decode("latin-1").translate(self._spelling)
            )
        )

    def cut(self, texts: pa.Array) -> PreTokens:
        """Split texts as the tokenizer would: on added tokens, then by character class."""
        texts, n_parts = self._between_added(texts)
        characters = code_points(texts)
        utf8_bytes = to_utf8(texts).values
        starts = self._starts(characters)
        bounds = np.searchsorted(starts, characters.bounds[lengths_to_bounds(n_parts)])
        return PreTokens(
            RaggedArray(utf8_bytes, character_starts(utf8_bytes)[starts]),
            bounds,
            n_parts - 1,
        )

    def _starts(self, characters: RaggedArray) -> np.ndarray:
        """Return the character offset of each pre-token, followed by the end offset of the last one."""
        char_codes, bounds = characters
        char_classes = translate(char_codes, self._kind, "u1")
        is_non_whitespace = char_classes != _BLANK
        # A space attaches to the non-whitespace after it, and the last whitespace character is split from its run.
        has_leading_space = is_non_whitespace & lag_values(char_codes == SPACE, bounds)
        is_last_whitespace = ~is_non_whitespace & lead_values(is_non_whitespace, bounds)
        is_start = np.append(
            (char_classes != lag_values(char_classes, bounds)) & ~has_leading_space
            | is_last_whitespace,
            True,
        )
        is_start[bounds] = True

        apostrophes = np.flatnonzero((char_codes == ord("'")) & is_start[:-1])
        remaining_chars = (
            bounds[sequence_indexes(apostrophes, bounds) + 1] - apostrophes - 1
        )
        for suffix in CONTRACTIONS:
            positions = apostrophes[remaining_chars >= len(suffix)]
            for offset, letter in enumerate(suffix, start=1):
                positions = positions[char_codes[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_start)

    def _kind(self, character: str) -> int:
        """Classify a character by probing the tokenizer, whose Unicode tables may be older or newer than Python's."""
        if character not in self._kinds:
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            samples = {"a": _LETTER, "1": _NUMBER, "!": _SIGN}
            matching_classes = (
                char_class
                for sample, char_class in samples.items()
                if len(pre_tokenize(sample + character)) == 1
            )
            self._kinds[character] = next(matching_classes, _BLANK)
        return self._kinds[character]


class NormalizingTokenizer(_JsonTokenizer):
    """A slower fallback for other JSON tokenizers that runs their own normaliser and pre-tokenizer on each text."""

    def __init__(self, config_json: str):
        pre_tokenizer = json.loads(config_json).get("pre_tokenizer")
        if not pre_tokenizer or any(
            step.get("prepend_scheme") == "first"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        ):
            raise ValueError(
                "the tokenizer must cut every part of a text into pre-tokens in the same way"
            )
        super().__init__(config_json)

    def n_tokens(self, piece: bytes) -> int:
        """Return the token count of one pre-token."""
        return len(self._tokenizer.model.tokenize(piece.decode()))

    def cut(self, texts: pa.Array) -> PreTokens:
        """Split texts on added tokens, then normalise and pre-tokenize each part."""
        parts, n_parts = self._between_added(texts)
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            normalizer.normalize_str(part) if normalizer else part
            for part in parts.to_pylist()
        )
        pieces_per_part = (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(part)] if part else []
            for part in normalized
        )
        pieces = pa.array(pieces_per_part, pa.list_(pa.string()))
        return PreTokens(
            to_utf8(pieces.flatten()),
            pieces.offsets.to_numpy()[lengths_to_bounds(n_parts)],
            n_parts - 1,
        )


class SentencePieceTokenizer:
    """A SentencePiece model. Its pre-tokens are the words of the normalised text, including their leading spaces."""

    adds_up_between_words = False

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        if any(" " in token.lstrip(" ") for token in self.vocabulary()):
            raise ValueError("the model has tokens that reach across words")
        self._lead_tokens = len(self._model.encode("a"))

    def vocabulary(self) -> list[str]:
        """Return each token's text in id order."""
        return [
            self._model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(self._model.vocab_size())
        ]

    def n_tokens(self, piece: bytes) -> int:
        """Return the token count of one pre-token. A dummy prefix stops the model adding or dropping leading spaces."""
        word = piece.decode().replace(SPACE_MARK, " ")
        if not word.startswith(" "):
            return len(self._model.encode(word))
        return len(self._model.encode(f"a{word}")) - self._lead_tokens

    def cut(self, texts: pa.Array) -> PreTokens:
        """Normalise texts and split them before each run of spaces."""
        normalized = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        (char_codes, bounds), utf8_bytes = (
            code_points(normalized),
            to_utf8(normalized).values,
        )
        is_space = char_codes == ord(SPACE_MARK)
        starts = np.union1d(
            np.flatnonzero(is_space & ~lag_values(is_space, bounds)), bounds
        )
        pieces = RaggedArray(utf8_bytes, character_starts(utf8_bytes)[starts])
        return PreTokens(
            pieces, np.searchsorted(starts, bounds), np.zeros(len(texts), np.int64)
        )


class TokenCountTable:
    """A hash table from pre-tokens of up to 15 bytes to token counts. Each key is stored losslessly in two uint64s."""

    def __init__(self, pieces: RaggedArray, n_tokens: np.ndarray):
        keys, heads = self._keys(pieces)
        self._index = KeyIndex(keys)
        self._heads = np.append(heads, np.uint64(0))
        self._n_tokens = np.append(n_tokens, 0).astype(np.uint8)

    def look_up(self, pieces: RaggedArray) -> np.ndarray:
        """Return each pre-token's token count, or 0 if it is not in the table."""
        keys, heads = self._keys(pieces)
        indexes = self._index.find(keys)
        return (self._n_tokens[indexes] * (self._heads[indexes] == heads)).astype(
            np.int64
        )

    @staticmethod
    def _keys(pieces: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        words = sliding_uint64(pieces.values, "<", 8)
        starts = pieces.bounds[:-1]
        sizes = np.diff(pieces.bounds)
        heads = words[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
        tails = words[starts + 8] & _BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        return (
            heads * HASH_MULTIPLIER
            + (tails << 8 | np.minimum(sizes, MAX_TABLE_BYTES + 1).astype(np.uint64)),
            heads,
        )
