"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a byte-level context tree, built from counts that Spark aggregates over all its labelled texts. Texts
are first normalized to lowercase words, so digits, punctuation and casing do not affect the prediction.

Trees within a size limit are broadcast. For larger models, only the frequent terms are broadcast, and the rare terms
are joined to the texts that need them. Both strategies use every count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName
from chartloom.llm.context_table import compute_code_length_terms, term_keys
from chartloom.llm.context_tree import MAX_ORDER, ContextTree, longest_grams
from chartloom.llm.distribution import ManagedBroadcast, unnest_columns, nest_columns
from chartloom.llm.hashing import KeyIndex
from chartloom.llm.texts import (
    RaggedArray,
    encode,
    normalize_in_chunks,
    sequence_indexes,
    map_texts,
    steps,
    totals,
    sanitize_text,
)
from chartloom.llm.words import is_letter
from chartloom.sources.scratch import Snapshot, passing_snapshots, snapshot

UNDETERMINED = "und"

_STEP_BYTES = 2**20
_TERM_COUNTS_SCHEMA = "array<struct<key: bigint, n: bigint>>"
_PREDICTION_SCHEMA = "struct<lang: string, score: double, bits: double>"
# Decimal sums are order-independent, so languages with equal counts tie exactly.
_BITS_DECIMAL_TYPE = "decimal(17, 14)"


@dataclass(frozen=True)
class LanguageModels:
    """Broadcast context trees, one per language, in alphabetical order of language."""

    trees: ManagedBroadcast[dict[str, ContextTree]]
    order: int

    def identify(self, text: ColumnOrName) -> dict[str, Column]:
        """Return columns for the language (``lang_pred``), its probability (``score``) and code length (``bits``)."""
        prediction = map_texts(
            sanitize_text(text), self._guess, _PREDICTION_SCHEMA, _STEP_BYTES
        )
        return {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "bits": prediction["bits"],
        }

    def _guess(self, texts: pa.Array) -> pa.Array:
        trees = self.trees.value
        code_lengths = np.zeros((max(len(trees), 1), len(texts)))
        for grams, bounds in _iter_gram_chunks(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            for lang_lengths, tree in zip(code_lengths, trees.values()):
                lang_lengths += totals(tree.code_lengths(unique_grams)[inverse], bounds)
        return _predict_from_code_lengths(texts, list(trees), code_lengths)

    def add_guesses(self, docs: DataFrame, text: str) -> DataFrame:
        """Add the prediction columns from ``identify`` to the documents."""
        return docs.withColumns(self.identify(text))


class _FrequentTerms:
    """Per-language lookup of code length terms for the most frequent keys."""

    def __init__(self, terms: pa.Table, languages: list[str], order: int):
        self._order = order
        self._keys = KeyIndex(np.unique(terms["key"].to_numpy()))
        by_language = (
            terms.filter(pc.equal(terms["lang"], language)) for language in languages
        )
        self._bits = [
            (
                KeyIndex(table["key"].to_numpy()),
                np.append(table["bits"].to_numpy(), 0.0),
            )
            for table in by_language
        ]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the partial code length for each language and text, summing only the frequent terms."""
        code_lengths = np.zeros((len(self._bits), len(texts)))
        for grams, bounds in _iter_gram_chunks(texts, self._order):
            unique_grams, inverse = np.unique(grams, return_inverse=True)
            lookups = list(term_keys(unique_grams, self._order))
            for lang_lengths, (index, bits) in zip(code_lengths, self._bits):
                gram_bits = np.zeros(len(unique_grams))
                for positions, keys in lookups:
                    gram_bits[positions] += bits[index.find(keys.view(np.uint64))]
                lang_lengths += totals(gram_bits[inverse], bounds)
        return code_lengths

    def missed(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return every ``key`` missing from this lookup and its occurrence count ``n``."""
        column_names, key_counts = ["row", "key", "n"], []
        for grams, bounds in _iter_gram_chunks(texts, self._order):
            for positions, keys in term_keys(grams, self._order):
                is_rare = self._keys.find(keys.view(np.uint64)) < 0
                key_counts.append(
                    pa.table(
                        [
                            sequence_indexes(positions[is_rare], bounds),
                            keys[is_rare],
                            np.ones_like(keys[is_rare]),
                        ],
                        column_names,
                    )
                )
            aggregated = (
                pa.concat_tables(key_counts)
                .group_by(["row", "key"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            key_counts = [
                aggregated.rename_columns({"n_sum": "n"}).select(column_names)
            ]
        row_indexes, *fields = (
            column.to_numpy() for column in key_counts[0].sort_by("row").columns
        )
        bounds = np.searchsorted(row_indexes, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(fields, ["key", "n"])
        )


@dataclass(frozen=True)
class LanguageTables:
    """Models too large to broadcast in full: ``frequent`` code length terms are broadcast, ``rare`` ones are joined."""

    languages: list[str]
    frequent: ManagedBroadcast[_FrequentTerms]
    rare: DataFrame

    def add_guesses(self, docs: DataFrame, text: str) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits``. Rare term lookups are deduplicated across identical texts."""
        languages = self.languages
        frequent = self.frequent

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array, rare_lengths: pa.Array) -> pa.Array:
            code_lengths = np.hstack(
                [
                    frequent.value.lengths(texts[rows])
                    for rows in steps(texts, _STEP_BYTES)
                ]
            )
            lang_names, bits = rare_lengths.flatten().flatten()
            row_indexes = np.repeat(
                np.arange(len(texts)),
                rare_lengths.value_lengths().fill_null(0).to_numpy(),
            )
            code_lengths[
                pc.index_in(lang_names, pa.array(languages)).to_numpy(), row_indexes
            ] += bits.to_numpy()
            return _predict_from_code_lengths(texts, languages, code_lengths)

        digest = F.unhex(F.sha2(sanitize_text(text), 256)).alias("digest")
        rare_keys = map_texts(
            sanitize_text(text),
            lambda texts: frequent.value.missed(texts),
            _TERM_COUNTS_SCHEMA,
        )
        key_counts = (
            docs.select(digest, F.inline_outer(rare_keys))
            .filter("key IS NOT NULL")
            .distinct()
        )
        total_bits = (
            F.sum(F.col("n") * F.col("bits").cast(_BITS_DECIMAL_TYPE))
            .cast("double")
            .alias("bits")
        )
        rare_bits = (
            key_counts.join(self.rare, "key").groupBy("digest", "lang").agg(total_bits)
        )
        bits_by_text = snapshot(
            rare_bits.groupBy("digest").agg(
                F.collect_list(F.struct("lang", "bits")).alias("joined")
            )
        )
        prediction = predict_language(sanitize_text(f"row.{text}"), "joined")
        joined = nest_columns(docs, digest).join(bits_by_text, "digest", "left")
        return unnest_columns(
            joined,
            lang_pred=prediction["lang"],
            score=prediction["score"],
            bits=prediction["bits"],
        )


def identify_languages(
    docs: DataFrame, models: LanguageModels | LanguageTables, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits``, computed from each document's full text independently of other rows.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Very long texts are processed in chunks without truncation. Ties go to the language that sorts first.
    All rows, including duplicates, and all other columns are preserved; existing columns with the output names are
    overwritten. Empty input is supported.
    """
    return models.add_guesses(docs, text)


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    max_grams: int = 2_000_000,
) -> LanguageModels | LanguageTables:
    """Fit language models by counting every byte of the labelled texts in contexts of up to ``order`` bytes.

    At most ``max_grams`` entries are broadcast. The rest stay in a table, which is slower but gives the same results.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}, got {order}")
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    with passing_snapshots(docs.sparkSession) as materialize:
        counts = materialize(_count_grams(labelled.filter("lang IS NOT NULL"), order))
        if counts.count() > max_grams:
            return _build_language_tables(counts, order, max_grams, materialize)
        local_counts = counts.toArrow().sort_by("gram")
    trees = {}
    for language in sorted(local_counts["lang"].unique().to_pylist()):
        lang_counts = local_counts.filter(pc.equal(local_counts["lang"], language))
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy().view(np.uint64), lang_counts["n"].to_numpy()
        )
    return LanguageModels(ManagedBroadcast(docs.sparkSession, trees), order)


def _iter_gram_chunks(
    texts: pa.Array, order: int, chunk_size: int = _STEP_BYTES
) -> Iterator[RaggedArray]:
    """Yield the longest n-gram at each byte of the normalized texts, preserving context across chunk boundaries."""
    for words, _, n_overlap in normalize_in_chunks(texts, is_letter, order, chunk_size):
        encoded = encode(words)
        overlap_bytes = len(str(words.values[:n_overlap], "utf-32-le").encode())
        yield RaggedArray(
            longest_grams(encoded, order)[overlap_bytes:],
            np.maximum(encoded.bounds - overlap_bytes, 0),
        )


def _predict_from_code_lengths(
    texts: pa.Array, languages: list[str], code_lengths: np.ndarray
) -> pa.Array:
    """Predict each text's language from a code length matrix with one row per language."""
    is_identifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    ) & bool(languages)
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(is_identifiable, code_lengths.argmin(axis=0), len(languages))
    )
    min_lengths = code_lengths.min(axis=0)
    probabilities = 1 / np.exp2(min_lengths - code_lengths).sum(axis=0)
    return pa.StructArray.from_arrays(
        [labels, probabilities * is_identifiable, min_lengths * is_identifiable],
        ["lang", "score", "bits"],
    )


def _count_grams(labelled: DataFrame, order: int) -> DataFrame:
    """Return the count ``n`` per ``lang`` and ``gram``. Tasks count the longest n-grams; shorter ones are derived."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in (
                    chunk
                    for rows in steps(texts, _STEP_BYTES)
                    for chunk in _iter_gram_chunks(texts[rows], order)
                ):
                    grams, counts = np.unique(chunk.values, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": grams.view(np.int64),
                            "n": counts,
                        }
                    )

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram bigint, n bigint"
    )
    longest_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    length_sentinels = F.lit([256**length for length in range(1, order + 2)]).cast(
        "array<bigint>"
    )
    suffixes = longest_counts.withColumn("one", F.explode(length_sentinels)).filter(
        "gram >= one"
    )
    return suffixes.groupBy(
        "lang", (F.col("gram") % F.col("one") + F.col("one")).alias("gram")
    ).agg(F.sum("n").alias("n"))


def _build_language_tables(
    counts: DataFrame, order: int, max_terms: int, materialize: Snapshot
) -> LanguageTables:
    """Broadcast terms for the most frequent keys and materialize the rest, keeping each key's languages together."""
    languages = sorted(
        language for (language,) in counts.select("lang").distinct().collect()
    )
    frequency_band = F.floor(8 * F.log2(F.sum("n").over(Window.partitionBy("key"))))
    terms = materialize(
        compute_code_length_terms(counts, materialize).select(
            "lang", "key", "bits", frequency_band.alias("band")
        )
    )
    bands, band_sizes = np.array(
        sorted(terms.groupBy("band").count().collect(), reverse=True)
    ).T
    is_frequent = F.col("band").isin(bands[np.cumsum(band_sizes) <= max_terms].tolist())
    frequent = _FrequentTerms(
        terms.filter(is_frequent).drop("band").toArrow(), languages, order
    )
    return LanguageTables(
        languages,
        ManagedBroadcast(counts.sparkSession, frequent),
        snapshot(terms.filter(~is_frequent).drop("band")),
    )
