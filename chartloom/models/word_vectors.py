"""Word or code embeddings learned from token co-occurrence.

Spark counts co-occurrences, then the positive pointwise mutual information (PMI) matrix is factorised. This is the
matrix that skip-gram factorises implicitly (Levy and Goldberg, 2014). The texts are needed only for the counts,
no task holds the vocabulary, and the vectors are the same for any cluster and any row order. Counts are additive,
so a corpus can also be counted incrementally and yield the same vectors.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind_once
from chartloom.functions.randomness import random_uniform
from chartloom.functions.vectors import is_nonzero, unit_vector
from chartloom.models.factorization import (
    N_SWEEPS,
    SparseEntries,
    Factorization,
    choose_band_count,
    factorize_tiles,
)
from chartloom.operators.cooccurrence import (
    TileGrid,
    merge_fragments,
    chunk_pieces,
    count_in_lists,
    build_chunks,
    pairs_to_fragments,
    recode_counts,
)
from chartloom.operators.ordering import number_rows
from chartloom.operators.vocabulary import get_frequent_tokens
from chartloom.sources.scratch import passing_snapshots, snapshot

log = logging.getLogger(__name__)

# Context frequencies are raised to this power, as in skip-gram (Levy, Goldberg and Dagan, 2015).
CONTEXT_SMOOTHING = 0.75


def fit_word2vec(
    df: DataFrame,
    column: str,
    size: int = 100,
    min_count: int = 20,
    window: int | None = 5,
    seed: int = 0,
    n_sweeps: int | None = N_SWEEPS,
    after_fit: Callable[[Factorization], None] | None = None,
) -> DataFrame:
    """Return ``token``, ``n_occurrences`` and a unit ``vector`` for each token seen at least ``min_count`` times.

    Tokens co-occur if they are at most ``window`` positions apart or, without a window, in the same list. A token with
    no positive PMI entry gets a random direction. If ``n_sweeps`` is None, the fit runs until convergence.
    ``after_fit`` is called with the resulting ``Factorization``.
    """
    texts = df.select(F.col(column).alias("tokens"))
    with passing_snapshots(df.sparkSession) as materialise:
        if window is None:
            texts = materialise(texts)
            frequent_tokens = get_frequent_tokens(texts, "tokens", min_count)
            build_fragments = partial(
                _build_vocabulary_fragments, count_pairs(texts, window)
            )
        else:
            chunks = materialise(build_chunks(texts))
            frequent_tokens = _filter_frequent_tokens(chunks, min_count)
            build_fragments = partial(
                chunk_pieces, chunks, count=partial(count_in_lists, window)
            )
        return _fit_vectors(
            frequent_tokens, build_fragments, size, seed, n_sweeps, after_fit
        )


def accumulate_token_counts(
    df: DataFrame, column: str, window: int | None = 5, earlier: DataFrame | None = None
) -> DataFrame:
    """Count tokens and co-occurrences, and append the result to any ``earlier`` counts.

    Rare tokens are kept because they may become frequent later. Where ``other`` is null, ``count`` is the number of
    occurrences of token ``one``. Pairs within a window are counted and packed per chunk, with no shuffle. Without a
    window a single list may have too many pairs for that, so each (``one``, ``other``) pair gets its own row.
    """
    texts = df.select(F.col(column).alias("tokens"))
    if window is None:
        texts = snapshot(texts)
        token_counts = get_frequent_tokens(texts, "tokens", 1).toDF("one", "count")
        counts = count_pairs(texts, window).unionByName(
            token_counts, allowMissingColumns=True
        )
    else:
        chunks = build_chunks(texts, counted_within=window)
        counts = chunks.withColumn(
            "other", F.lit(None).cast(chunks.schema["one"].dataType)
        )
    return (
        counts
        if earlier is None
        else counts.unionByName(earlier, allowMissingColumns=True)
    )


def fit_from_counts(
    counts: DataFrame,
    size: int = 100,
    min_count: int = 20,
    seed: int = 0,
    n_sweeps: int | None = N_SWEEPS,
) -> DataFrame:
    """Fit the same vectors as ``fit_word2vec`` from a materialised result of ``accumulate_token_counts``."""

    def build_fragments(vocabulary: DataFrame, grid: TileGrid) -> DataFrame:
        fragments = _build_vocabulary_fragments(
            counts.select("one", "other", "count").dropna(subset="other"),
            vocabulary,
            grid,
        )
        if "chunk" not in counts.columns:
            return fragments
        return fragments.union(chunk_pieces(counts, vocabulary, grid, recode_counts))

    return _fit_vectors(
        _filter_frequent_tokens(counts.filter(F.col("other").isNull()), min_count),
        build_fragments,
        size,
        seed,
        n_sweeps,
    )


def _filter_frequent_tokens(counts: DataFrame, min_count: int) -> DataFrame:
    totals = (
        counts.dropna(subset="one")
        .groupBy(F.col("one").alias("token"))
        .agg(F.sum("count").alias("n_occurrences"))
    )
    return totals.filter(F.col("n_occurrences") >= min_count)


def _build_vocabulary_fragments(
    pairs: DataFrame, vocabulary: DataFrame, grid: TileGrid
) -> DataFrame:
    return pairs_to_fragments(index_pairs(pairs, vocabulary), grid)


def _fit_vectors(
    frequent_tokens: DataFrame,
    build_fragments: Callable[[DataFrame, TileGrid], DataFrame],
    size: int,
    seed: int,
    n_sweeps: int | None,
    after_fit: Callable[[Factorization], None] | None = None,
) -> DataFrame:
    with passing_snapshots(frequent_tokens.sparkSession) as materialise:
        vocabulary, n_tokens = number_rows(
            materialise(frequent_tokens), [F.desc("n_occurrences"), "token"], "row"
        )
        count_cols = F.col("n_occurrences"), F.floor(
            F.pow("n_occurrences", CONTEXT_SMOOTHING)
        )
        n_occurrences, smoothed_total = vocabulary.agg(
            *(F.zeroifnull(F.sum(col)) for col in count_cols)
        ).first()
        # The matrix is not built yet, so estimate its number of entries from the total token occurrences.
        n_bands = choose_band_count(n_tokens, min(n_occurrences, n_tokens**2))
        grid = TileGrid.of(n_tokens, n_occurrences, n_bands)
        tiles = materialise(
            merge_fragments(build_fragments(vocabulary, grid), vocabulary, grid)
        )
        [n_cooccurrences] = tiles.agg(F.sum("n_meetings")).first()
        read_entries = partial(
            _compute_pmi_entries,
            grid,
            n_occurrences / (2 * (n_cooccurrences or 1)) * smoothed_total,
        )
        model = factorize_tiles(
            tiles,
            read_entries,
            (n_tokens, n_tokens),
            n_bands,
            size,
            n_sweeps,
            seed=seed,
        )
    log.info(
        "factorised the associations of %d tokens, with losses %s",
        n_tokens,
        model.losses,
    )
    if after_fit:
        after_fit(model)

    dimensions = F.sequence(F.lit(1), F.lit(size))
    random_vector = F.transform(
        dimensions, lambda dim: random_uniform(seed, "token", dim) - 0.5
    )
    vector = bind_once(
        F.when(is_nonzero("vector"), F.col("vector")).otherwise(random_vector),
        unit_vector,
    )
    return vocabulary.join(model.vectors, "row").select(
        "token", "n_occurrences", vector.alias("vector")
    )


def count_pairs(texts: DataFrame, window: int | None) -> DataFrame:
    """Count co-occurrences of each (``one``, ``other``) pair by zipping ``tokens`` with shifted copies of itself.

    Pairs are unordered, so one count covers both directions. Counts are aggregated map-side before the shuffle.
    """
    tokens, gap = F.col("tokens"), F.col("gap")
    overlap = F.size(tokens) - gap
    max_gap = F.least(F.size(tokens) - 1, F.lit(window))
    shifts = texts.filter(F.size(tokens) > 1).withColumn(
        "gap", F.explode(F.sequence(F.lit(1), max_gap))
    )
    zipped_tokens = F.arrays_zip(
        F.slice(tokens, 1, overlap), F.slice(tokens, gap + 1, overlap)
    )
    pairs = shifts.select(F.inline(zipped_tokens).alias("token", "later")).dropna()
    return pairs.groupBy(
        F.least("token", "later").alias("one"),
        F.greatest("token", "later").alias("other"),
    ).count()


def index_pairs(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each token of a pair with its row index and occurrence count, dropping out-of-vocabulary pairs."""
    for side in ("one", "other"):
        lookup = vocabulary.select("token", "row", "n_occurrences").toDF(
            side, f"{side}_row", f"{side}_uses"
        )
        pairs = pairs.join(lookup, side).drop(side)
    return pairs


def _compute_pmi_entries(
    grid: TileGrid, scale: float, tile: pa.StructScalar
) -> SparseEntries:
    """Return a tile's count-weighted positive PMI entries, with tokens as rows and contexts as columns."""
    rows, occurrences, counts = grid.read(tile)
    is_diagonal = rows[0] == rows[1]
    counts = np.where(is_diagonal, 2.0, 1.0) * counts
    # PMI overestimates pairs that co-occur only once or twice, so give frequent pairs more weight.
    confidence = np.log1p(counts)

    def compute_directed_entries(
        token: int, context: int, mask: np.ndarray | bool
    ) -> SparseEntries:
        values = (
            np.log(
                counts
                / (
                    occurrences[token]
                    * occurrences[context] ** CONTEXT_SMOOTHING
                    / scale
                )
            )
            * confidence
        )
        indices = np.flatnonzero((values > 0) & mask)
        return rows[token][indices], rows[context][indices], values[indices]

    return tuple(
        map(
            np.concatenate,
            zip(
                compute_directed_entries(0, 1, True),
                compute_directed_entries(1, 0, ~is_diagonal),
            ),
        )
    )
