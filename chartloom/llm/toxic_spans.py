"""Infer toxic spans from examples that have only document-level labels."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.distribution import ManagedBroadcast
from chartloom.llm.hashing import KeyIndex, mix64
from chartloom.llm.texts import (
    SPANS_SCHEMA,
    map_texts,
    lag_values,
    build_span_lists,
    steps,
    sanitize_text,
)
from chartloom.llm.words import N_FEATURES, split_words
from chartloom.sources.scratch import Snapshot, passing_snapshots

# Cue feature thresholds: minimum number of toxic examples, and minimum toxic-to-clean frequency ratio.
MIN_CUE_EXAMPLES = 3
MIN_CUE_RATIO = 8.0

_MAX_COUNTED_REPEATS = 3
_N_MINHASHES = 4


def drop_near_duplicates(examples: DataFrame, materialize: Snapshot) -> DataFrame:
    """Deduplicate a bounded sample, keeping texts that contain words and rank first in all their MinHash buckets.

    Otherwise, a heavily duplicated toxic text would make all of its words look toxic.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        shingles = word_hashes = words.features[0]
        for _ in range(2):
            shingles = mix64(lag_values(shingles, words.bounds)) + word_hashes
        has_words = np.diff(words.bounds) > 0
        minhashes = np.zeros((len(texts), _N_MINHASHES), np.uint64)
        for i in range(_N_MINHASHES):
            minhashes[has_words, i] = np.minimum.reduceat(
                mix64(shingles + np.uint64(i)), words.bounds[:-1][has_words]
            )
        return pa.array(minhashes.view(np.int64).tolist(), pa.list_(pa.int64()))

    keyed_examples = examples.withColumn("example", F.xxhash64("text"))
    signatures = keyed_examples.select(
        "example",
        map_texts(sanitize_text("text"), compute_minhashes, "array<bigint>").alias(
            "sketches"
        ),
    )
    buckets = materialize(signatures).select(
        "example", F.explode("sketches").alias("sketch")
    )
    representatives = buckets.groupBy("sketch").agg(F.min("example").alias("example"))
    retained_ids = (
        representatives.groupBy("example")
        .count()
        .filter(F.col("count") == _N_MINHASHES)
    )
    return materialize(
        keyed_examples.join(retained_ids, "example", "left_semi").drop("example")
    )


def infer_spans(examples: DataFrame) -> DataFrame:
    """Add ``spans`` covering the words in toxic examples that match a cue feature.

    ``examples`` must be a bounded sample with ``text`` and ``label`` columns. A cue is a word or stem that is much
    more frequent in toxic examples, according to a likelihood-ratio test corrected for multiple comparisons.
    """
    with passing_snapshots(examples.sparkSession) as materialize:
        cues = ManagedBroadcast(
            examples.sparkSession,
            KeyIndex(_select_cue_features(materialize(_count_features(examples)))),
        )

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        has_cue = np.any(
            [cues.value.find(keys) >= 0 for keys in words.features], axis=0
        )
        return build_span_lists(*words.runs(has_cue), len(texts))

    toxic_text = sanitize_text(F.when(F.col("label") == 1, F.col("text")))
    return examples.withColumn(
        "spans", map_texts(toxic_text, find_cue_spans, SPANS_SCHEMA)
    )


def _count_features(examples: DataFrame) -> DataFrame:
    """Count each feature's ``toxic`` and ``clean`` occurrences, and the toxic ``examples`` that contain it."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in steps(batch["text"], 2**20):
                words = split_words(batch["text"][rows])
                occurrences = pa.table(
                    {
                        "row": np.tile(words.texts(), N_FEATURES),
                        "feature": words.features.ravel(),
                    }
                )
                occurrences = occurrences.group_by(
                    ["row", "feature"], use_threads=False
                ).aggregate([([], "count_all")])
                features, feature_indices = np.unique(
                    occurrences["feature"].to_numpy(), return_inverse=True
                )
                is_toxic = batch["label"][rows].to_numpy()[
                    occurrences["row"].to_numpy()
                ]
                counts = np.minimum(
                    occurrences["count_all"].to_numpy(), _MAX_COUNTED_REPEATS
                )
                sums = (
                    np.bincount(feature_indices, weights).astype(np.int64)
                    for weights in (
                        counts * is_toxic,
                        counts * (1 - is_toxic),
                        is_toxic,
                    )
                )
                yield pa.record_batch(
                    [features.view(np.int64), *sums],
                    ["feature", "toxic", "clean", "examples"],
                )

    texts = examples.filter(F.col("label").isin(0, 1)).select(
        sanitize_text("text").alias("text"), "label"
    )
    partial_counts = texts.mapInArrow(
        count_partition, "feature bigint, toxic bigint, clean bigint, examples bigint"
    )
    return partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def _select_cue_features(counts: DataFrame) -> np.ndarray:
    n_features, total_toxic, total_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return np.zeros(0, np.uint64)
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_ratio = toxic * F.log(toxic / total_toxic / pooled_rate) + F.zeroifnull(
        clean * F.log(clean / total_clean / pooled_rate)
    )
    cues = counts.filter(
        (F.col("examples") >= MIN_CUE_EXAMPLES)
        & (toxic / total_toxic >= MIN_CUE_RATIO * clean / total_clean)
        & (log_ratio >= math.log(n_features))
    )
    return cues.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
