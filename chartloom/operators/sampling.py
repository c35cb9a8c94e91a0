"""Dataset splitting, batching and resampling with exact sizes.

Random values are hashes of the seed and a key, so results are reproducible for any row order and on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import class_margin, int_div
from chartloom.functions.randomness import random_bits, random_uniform
from chartloom.operators.joins import join_null_safe
from chartloom.operators.ordering import number_rows
from chartloom.sources.scratch import snapshot

TRAIN, VAL, TEST = "train", "val", "test"
TRAIN_VAL_TEST = {TRAIN: 0.8, VAL: 0.1, TEST: 0.1}
TRAIN_TEST = {TRAIN: 0.8, TEST: 0.2}
DEFAULT_SEED = 42
MARGIN_SCALE = 0.01
MAX_CLASSES = 1_000


def split_rows(
    df: DataFrame,
    key: str,
    ratios: Mapping[str, float],
    seed: int = DEFAULT_SEED,
    position: str | None = None,
) -> DataFrame:
    """Add a ``split`` column, randomly assigning ``floor(n * ratio)`` rows to each split and the remainder to the last.

    ``key`` must be unique. ``position`` names an optional column for the shuffled row index within each split.
    Only the keys are sorted. ``df`` is read more than once, so it should be materialized.
    """
    if not position:
        return df.withColumn("split", _build_split_column(df.select(key), ratios, seed))
    (ranks, starts_desc), rank = _shuffle_keys(df.select(key), ratios, seed), F.col(
        "_rank"
    )
    split = F.coalesce(*(F.when(rank >= start, name) for name, start in starts_desc))
    index_in_split = F.coalesce(
        *(F.when(rank >= start, rank - start) for _, start in starts_desc)
    )
    return (
        join_null_safe(df, ranks, [key])
        .withColumns({"split": split, position: index_in_split})
        .drop("_rank")
    )


def split_by_patient(
    df: DataFrame,
    patient_key: str,
    ratios: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column assigned per distinct ``patient_key``, so no patient appears in multiple splits."""
    valid_df = df.filter(F.col(patient_key).isNotNull())
    return valid_df.withColumn(
        "split",
        _build_split_column(valid_df.select(patient_key).distinct(), ratios, seed),
    )


def _shuffle_keys(
    keys: DataFrame, ratios: Mapping[str, float], seed: int
) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Return the keys with a random ``_rank``, and each split's starting rank in reverse split order."""
    if any(ratio < 0 for ratio in ratios.values()) or not math.isclose(
        sum(ratios.values()), 1.0
    ):
        raise ValueError(
            f"ratios must be non-negative and sum to 1, got {dict(ratios)}"
        )
    ranks, total = number_rows(
        keys, [random_bits(seed, *keys.columns), F.col(*keys.columns)], "_rank"
    )
    sizes = [
        math.floor(total * Fraction(ratio).limit_denominator())
        for ratio in ratios.values()
    ]
    return ranks, list(zip(ratios, accumulate(sizes, initial=0)))[::-1]


def _build_split_column(
    keys: DataFrame, ratios: Mapping[str, float], seed: int
) -> Column:
    """Build an expression that assigns splits by comparing each sort key with the split boundaries, avoiding a join."""
    (ranks, starts_desc), [key] = _shuffle_keys(keys, ratios, seed), keys.schema
    sort_key = F.struct(random_bits(seed, key.name), key.name)
    rows = (
        ranks.filter(F.col("_rank").isin([start for _, start in starts_desc]))
        .select("_rank", sort_key)
        .collect()
    )
    bounds = {
        rank: F.struct(F.lit(bits).cast("long"), F.lit(value).cast(key.dataType))
        for rank, (bits, value) in rows
    }
    split_cases = [
        F.when(sort_key >= bounds[start], name)
        for name, start in starts_desc
        if start in bounds
    ]
    return F.coalesce(*split_cases, F.lit(starts_desc[-1][0]))


def assign_batches(
    df: DataFrame, key: str, size: int, seed: int | None = None
) -> DataFrame:
    """Add ``batch_no``, in ``key`` order or shuffled by ``seed``. Only the last batch may be incomplete.

    ``key`` must be unique. Only the keys are sorted.
    """
    if size < 1:
        raise ValueError(f"the batch size must be positive, got {size}")
    order = [key] if seed is None else [random_bits(seed, key), key]
    assignments = number_rows(df.select(key), order, "batch_no").rows.withColumn(
        "batch_no", int_div("batch_no", size)
    )
    return join_null_safe(df, assignments, [key])


def sample_at_most(
    df: DataFrame, key: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample up to ``n`` rows, returned in shuffled order. ``key`` must be unique."""
    random_value = random_uniform(seed, *key)
    # Pre-filter with a generous safety margin so that each task does not emit n rows.
    fraction = (n + 6 * math.sqrt(n) + 10) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value, *key).limit(n)


class _ClassRange(NamedTuple):
    label: Any
    start: int
    size: int


def _shuffle_within_classes(
    df: DataFrame, key: str, label: str, seed: int
) -> tuple[DataFrame, list[_ClassRange]]:
    """Add ``_rank`` to the labelled rows so that each class occupies a contiguous, randomly ordered range."""
    labelled_df = df.filter(F.col(label).isNotNull())
    ranked_df = number_rows(
        labelled_df, [label, random_bits(seed, key), key], "_rank"
    ).rows
    ranges = (
        ranked_df.groupBy(label)
        .agg(F.min("_rank"), F.count("*"))
        .orderBy(label)
        .take(MAX_CLASSES + 1)
    )
    if len(ranges) > MAX_CLASSES:
        raise ValueError(
            f"{label!r} has more than {MAX_CLASSES} values, so it is not a class label"
        )
    return ranked_df, [_ClassRange(*row) for row in ranges]


def _select_sampled_rows(
    ranked_df: DataFrame, n_draws: int, draw_no: Column, rank_cases: list[Column]
) -> DataFrame:
    """For each draw ``id``, select the row whose rank equals the first non-null value in ``rank_cases``."""
    rank = F.coalesce(*rank_cases, F.lit(None).cast("long"))
    draws = ranked_df.sparkSession.range(n_draws).select(
        draw_no.alias("draw_no"), rank.alias("_rank")
    )
    return draws.join(ranked_df, "_rank").drop("_rank")


def balanced_sample(
    df: DataFrame,
    key: str,
    label: str,
    per_class: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``per_class`` rows from each class, numbered by ``draw_no``. Defaults to the mean class size.

    Classes with enough rows are sampled without replacement. Smaller ones are oversampled by cycling through them.
    """
    ranked_df, classes = _shuffle_within_classes(df, key, label, seed)
    if per_class is None:
        per_class = sum(c.size for c in classes) // max(len(classes), 1)
    draw_no = int_div("id", len(classes))
    class_index = F.col("id") % len(classes)
    rank_cases = [
        F.when(class_index == i, c.start + draw_no % c.size)
        for i, c in enumerate(classes)
    ]
    return _select_sampled_rows(
        ranked_df, per_class * len(classes), draw_no, rank_cases
    )


def bootstrap_sample(
    df: DataFrame,
    key: str,
    label: str,
    n: int | None = None,
    class_probs: Mapping[Any, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n`` rows with replacement, numbered by ``draw_no``. Each draw picks a class, then a row within it.

    By default, ``n`` is the row count and classes are weighted by frequency. ``class_probs`` overrides
    these probabilities and is normalized over the classes present in the data.
    """
    ranked_df, classes = _shuffle_within_classes(df, key, label, seed)
    if n is None:
        n = sum(c.size for c in classes)
    weights = [
        c.size if class_probs is None else class_probs.get(c.label, 0.0)
        for c in classes
    ]
    if classes and sum(weights) <= 0:
        raise ValueError("class_probs gives no chance to any class that occurs")
    cum_weights = list(accumulate(weights))
    class_draw = random_uniform(seed, "id", F.lit("class"))
    row_draw = random_bits(seed, "id", F.lit("row"))
    rank_cases = [
        F.when(
            class_draw < cum_weight / cum_weights[-1],
            c.start + F.pmod(row_draw, F.lit(c.size)),
        )
        for c, cum_weight in zip(classes, cum_weights)
    ]
    return _select_sampled_rows(ranked_df, n, F.col("id"), rank_cases)


def class_margins(df: DataFrame, label: str, k: float = MARGIN_SCALE) -> DataFrame:
    """Compute ``n_rows`` and ``share`` per class, along with the density-aware margin derived from each."""
    counts = snapshot(df.groupBy(label).agg(F.count("*").alias("n_rows")))
    shares = counts.withColumn(
        "share", F.col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )
    return shares.withColumns(
        {
            "margin_by_count": class_margin("n_rows", k),
            "margin_by_share": class_margin("share", k),
        }
    )
