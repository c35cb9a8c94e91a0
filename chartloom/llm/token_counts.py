"""Exact token counting in a single pass, with no shuffle and without encoding most of the text.

A small set of pre-tokens covers most of any corpus, and the tokenizer vocabulary lists them by descending frequency.
Their token counts, and those of their common variants, are broadcast as a compact hash table. All other pre-tokens are
encoded on demand and cached by each Python worker across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartloom.llm.distribution import ManagedBroadcast
from chartloom.llm.pretokens import (
    MAX_TABLE_BYTES,
    TokenCountTable,
    TwoStageTokenizer,
    load_two_stage_tokenizer,
)
from chartloom.llm.texts import (
    STEP_BYTES,
    split_at_word_boundaries,
    from_utf8,
    map_texts,
    steps,
    totals,
    to_utf8,
    sanitize_text,
)
from chartloom.llm.tokenizer_files import read_tokenizer_file, resolve_tokenizer_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_BYTES = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    text: str = "text",
    table_size: int = 2**16,
    cache_size: int = 2**19,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without added special tokens such as BOS or EOS.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file. It defaults to
    ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable. Special-token strings in
    the text count as that token with ``tokenizers`` and as plain text with ``sentencepiece``. ``table_size`` and
    ``cache_size`` limit the pre-tokens in the lookup table and in each worker's cache; both affect only performance.

    Null or empty text has 0 tokens. Long texts are not truncated; byte-level tokenizers process them in chunks split
    at word boundaries. All rows, including duplicates, and all other columns are preserved. An existing ``n_tokens``
    column is overwritten. The input may be empty.
    """
    spark = docs.sparkSession
    path = resolve_tokenizer_path(tokenizer_file, DEFAULT_TOKENIZER)
    tokenizer = load_two_stage_tokenizer(path, read_tokenizer_file(spark, path))
    counter = ManagedBroadcast(
        spark,
        _CachedTokenCounter(
            tokenizer, build_token_length_table(tokenizer, table_size), cache_size
        ),
    )
    return docs.withColumn(
        "n_tokens",
        map_texts(
            sanitize_text(text), lambda texts: counter.value.count(texts), "bigint"
        ),
    )


def build_token_length_table(
    tokenizer: TwoStageTokenizer, table_size: int
) -> TokenCountTable:
    """Build a token count lookup from the first vocabulary entries and their left-stripped and title-case variants."""
    words = tokenizer.vocabulary()[:table_size]
    variants = pa.array(
        [
            variant
            for word in words
            for variant in (word, word.lstrip(" "), word.title())
        ],
        pa.string(),
    )
    pretokens = from_utf8(tokenizer.cut(variants).pieces).unique()
    table_keys = pretokens.filter(
        pc.less_equal(pc.binary_length(pretokens), MAX_TABLE_BYTES)
    )[:table_size]
    return TokenCountTable(
        to_utf8(table_keys),
        np.array([tokenizer.n_tokens(pretoken) for pretoken in table_keys.to_pylist()]),
    )


class _CachedTokenCounter:
    def __init__(
        self, tokenizer: TwoStageTokenizer, table: TokenCountTable, cache_size: int
    ):
        self._tokenizer = tokenizer
        self._table = table
        self._cache_size = cache_size
        self._cache: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        if not self._tokenizer.adds_up_between_words:
            return pa.array(self._count(texts))
        chunks, bounds = split_at_word_boundaries(texts, STEP_BYTES)
        return pa.array(
            totals(
                np.concatenate([self._count(chunks[rows]) for rows in steps(chunks)]),
                bounds,
            )
        )

    def _count(self, texts: pa.Array) -> np.ndarray:
        pretokens, bounds, n_added = self._tokenizer.cut(texts)
        n_tokens = self._table.look_up(pretokens)
        miss_indices = np.flatnonzero(n_tokens == 0)
        get_cached = self._cache.get
        misses = from_utf8(pretokens).take(miss_indices).dictionary_encode()
        counts = [
            get_cached(pretoken) or self._encode(pretoken)
            for pretoken in misses.dictionary.to_numpy(zero_copy_only=False)
        ]
        n_tokens[miss_indices] = np.array(counts, np.int64)[misses.indices.to_numpy()]
        return totals(n_tokens, bounds) + n_added

    def _encode(self, pretoken: bytes) -> int:
        n_tokens = self._tokenizer.n_tokens(pretoken)
        if len(self._cache) >= self._cache_size:
            self._cache.clear()
        if len(pretoken) <= _MAX_CACHED_BYTES:
            self._cache[pretoken] = n_tokens
        return n_tokens
