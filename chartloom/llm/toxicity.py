"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on texts annotated with toxic spans; if only document-level labels are available, the spans are
inferred first. Forward-backward marginals give the toxic offsets in a text, and a logistic model converts their
sum and the text length into a score. Training uses bounded samples. Scoring processes every word of every
text and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName
from chartloom.functions.numeric import sigmoid
from chartloom.llm.chain import ChainCrf, fit_chain_crf, chunked_marginals
from chartloom.llm.distribution import ManagedBroadcast
from chartloom.llm.texts import (
    SPANS_SCHEMA,
    is_oversized_text,
    list_values,
    map_texts,
    build_span_lists,
    steps,
    totals,
    sanitize_text,
)
from chartloom.llm.toxic_spans import infer_spans, drop_near_duplicates
from chartloom.llm.words import (
    N_FEATURES,
    Words,
    concat_word_chunks,
    split_words,
    iter_word_chunks,
)
from chartloom.models.descent import minimise
from chartloom.operators.sampling import sample_at_most
from chartloom.operators.shaping import union_all
from chartloom.sources.scratch import Snapshot, passing_snapshots

THRESHOLD = 0.7

_BATCH_BYTES = 2**17
_TAG_SCHEMA = f"struct<toxic_words: double, n_words: bigint, spans: {SPANS_SCHEMA}>"
_SEQUENCE_WORDS = 16
_MIN_WORD_PROBABILITY = 0.05
_CRF_PENALTY = 0.3
_SCORE_PENALTY = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF and the document scorer's coefficients: bias, toxic word weight and word count weight."""

    chain: ManagedBroadcast[ChainCrf]
    score_weights: tuple[float, float, float]

    def assess(self, text: ColumnOrName) -> dict[str, Column]:
        """Return columns for the ``score`` (0 to 1) and toxic ``spans`` (0-based, end-exclusive character offsets)."""
        tagged, (bias, toxic_weight, length_weight) = (
            _tag_text(text, self.chain),
            self.score_weights,
        )
        logit = (
            bias
            + toxic_weight * F.log1p(tagged["toxic_words"])
            + length_weight * F.log1p(tagged["n_words"])
        )
        return {
            "score": F.when(tagged["n_words"] > 0, sigmoid(logit)).otherwise(0.0),
            "spans": tagged["spans"],
        }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` and ``spans`` columns, computed independently from each document's full text.

    Text that is null, empty or has no words scores 0 and has no spans. Very long texts are processed in chunks but
    treated as a single sequence. All rows, including duplicates, and all other columns are preserved. Existing
    ``score`` and ``spans`` columns are overwritten. The input may be empty.
    """
    return docs.withColumns(model.assess(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_per_class: int = 3_000,
    max_sequences: int = 12_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on documents labelled 1 or 0 in ``labels``, sampling at most ``max_per_class`` of each.

    Null and other labels are ignored, and a text with both labels is treated as toxic. Near-duplicates are removed
    before training. If there are no toxic examples, the model scores every text 0.
    """
    spark = docs.sparkSession
    doc_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    sampled_labels = union_all(
        sample_at_most(
            doc_labels.filter(F.col("label") == value), ["key"], max_per_class, seed
        )
        for value in (0, 1)
    )
    labelled_docs = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text")
    ).join(F.broadcast(sampled_labels), "key")
    repartitioned = labelled_docs.repartition(
        spark.sparkContext.defaultParallelism, "text"
    )
    with passing_snapshots(spark) as materialize:
        examples = materialize(
            repartitioned.groupBy("text").agg(F.max("label").alias("label"))
        )
        return fit_from_spans(
            infer_spans(drop_near_duplicates(examples, materialize)),
            max_sequences,
            seed,
        )


def fit_from_spans(
    examples: DataFrame, max_sequences: int = 12_000, seed: int = 0
) -> ToxicityModel:
    """Fit a model on examples with ``text``, toxic ``spans`` and ``label`` columns.

    The CRF is trained on at most ``max_sequences`` 16-word sequences, with half of that limit reserved for sequences
    containing a toxic word. The document scorer is trained on at most ``max_sequences`` examples.
    """
    spark = examples.sparkSession
    text = sanitize_text("text")
    with passing_snapshots(spark) as materialize:
        examples = materialize(
            examples.select(
                F.xxhash64(text).alias("example"), text.alias("text"), "spans", "label"
            )
        )
        crf = ManagedBroadcast(
            spark,
            fit_chain_crf(
                *_sample_training_sequences(examples, max_sequences, seed, materialize),
                _CRF_PENALTY,
            ),
        )
        tagged = materialize(
            examples.dropna(subset="label").select(
                "example", "label", _tag_text("text", crf).alias("tagged")
            )
        )
        doc_features = tagged.select(
            "example", "label", "tagged.toxic_words", "tagged.n_words"
        ).filter("n_words > 0")
        return ToxicityModel(
            crf,
            _fit_document_scorer(
                sample_at_most(doc_features, ["example"], max_sequences, seed).toArrow()
            ),
        )


def _sample_training_sequences(
    examples: DataFrame, max_sequences: int, seed: int, materialize: Snapshot
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, word labels and bounds for a bounded sample of short word sequences."""

    def split_into_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in steps(batch["text"]):
                words = split_words(batch["text"][rows])
                is_toxic = words.overlapping(batch["spans"][rows])
                text_indices = words.texts()
                positions = np.arange(len(text_indices)) - words.bounds[text_indices]
                sequence_starts = np.flatnonzero(positions % _SEQUENCE_WORDS == 0)
                bounds = np.append(sequence_starts, len(text_indices)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "example": batch["example"][rows].take(
                            text_indices[sequence_starts]
                        ),
                        "place": positions[sequence_starts],
                        "keys": pa.ListArray.from_arrays(
                            bounds * N_FEATURES, words.features.T.ravel().view(np.int64)
                        ),
                        "marks": pa.ListArray.from_arrays(
                            bounds, is_toxic.astype(np.int8)
                        ),
                    }
                )

    sequences = materialize(
        examples.mapInArrow(
            split_into_sequences,
            "example long, place long, keys array<long>, marks array<tinyint>",
        )
    )
    strata = (sequences.filter(F.array_max("marks") == label) for label in (0, 1))
    samples = [
        sample_at_most(
            stratum, ["example", "place"], max_sequences // 2, seed
        ).toArrow()
        for stratum in strata
    ]
    features, labels = (
        list_values(pa.concat_tables(samples)[name].combine_chunks())
        for name in ("keys", "marks")
    )
    return (
        features.values.view(np.uint64).reshape(-1, N_FEATURES).T,
        labels.values > 0,
        labels.bounds,
    )


def _tag_text(text: ColumnOrName, crf: ManagedBroadcast[ChainCrf]) -> Column:
    return map_texts(
        sanitize_text(text),
        lambda texts: _tag_batch(texts, crf.value),
        _TAG_SCHEMA,
        _BATCH_BYTES,
    )


def _tag_batch(
    texts: pa.Array, crf: ChainCrf, chunk_bytes: int = _BATCH_BYTES
) -> pa.Array:
    if is_oversized_text(texts, chunk_bytes):
        words, probs, pruned_evidence, n_pruned = _find_candidate_words(
            texts, crf, chunk_bytes
        )
    else:
        words = split_words(texts)
        pruned_evidence = 0.0
        n_pruned = 0
        probs = crf.marginals(words.features, words.bounds)
    # Square the probabilities so that many small values in a long clean text do not add up to a toxic word.
    # A word repeated with the same neighbours, as in a duplicated line, is counted only once.
    evidence = np.square(probs)
    evidence[words.echoes(np.flatnonzero(probs > _MIN_WORD_PROBABILITY))] = 0
    counts = (totals(evidence, words.bounds) + pruned_evidence).round(9), np.diff(
        words.bounds
    ) + n_pruned
    spans = build_span_lists(*words.runs(probs > 0.5), len(texts))
    return pa.StructArray.from_arrays(
        [*counts, spans], ["toxic_words", "n_words", "spans"]
    )


def _find_candidate_words(
    text: pa.Array, crf: ChainCrf, chunk_bytes: int
) -> tuple[Words, np.ndarray, float, int]:
    """Prune a long text to the words above ``_MIN_WORD_PROBABILITY`` and their neighbours.

    Return the retained words and their probabilities, then the pruned words' sum of squared probabilities and count.
    """
    scores = [
        crf.scores(words.features)
        for words in iter_word_chunks(text, chunk_bytes)
        if len(words.starts)
    ]
    marginals = chunked_marginals(scores, crf.coupling)
    candidates = []
    candidate_probs = []
    pruned_evidence = 0.0
    n_pruned = 0
    for words in iter_word_chunks(text, chunk_bytes):
        probs = next(marginals) if len(words.starts) else np.zeros(0)
        # Pad with True because words in the adjacent chunks may also exceed the threshold.
        above_threshold = np.pad(probs > _MIN_WORD_PROBABILITY, 1, constant_values=True)
        keep_mask = above_threshold[:-2] | above_threshold[1:-1] | above_threshold[2:]
        candidates.append(words.only(keep_mask))
        candidate_probs.append(probs[keep_mask])
        pruned_evidence += np.square(probs[~keep_mask]).sum()
        n_pruned += np.count_nonzero(~keep_mask)
    return (
        concat_word_chunks(candidates),
        np.concatenate(candidate_probs),
        pruned_evidence,
        n_pruned,
    )


def _fit_document_scorer(doc_features: pa.Table) -> tuple[float, float, float]:
    """Fit a logistic regression of the label on the log-transformed toxic and total word counts."""
    labels = doc_features["label"].to_numpy()
    if not labels.any():
        return -math.inf, 0.0, 0.0
    inputs = np.stack(
        [
            np.ones(len(labels)),
            np.log1p(doc_features["toxic_words"]),
            np.log1p(doc_features["n_words"]),
        ]
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = weights @ inputs
        log_loss = np.logaddexp(0, logits).sum() - logits @ labels
        residuals = (1 + np.tanh(logits / 2)) / 2 - labels
        return (
            log_loss + _SCORE_PENALTY / 2 * weights @ weights,
            inputs @ residuals + _SCORE_PENALTY * weights,
        )

    return tuple(minimise(objective, np.zeros(3), 1e-9, 1 / len(labels)).point.tolist())
