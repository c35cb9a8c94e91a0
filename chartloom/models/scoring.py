"""Batch inference over a DataFrame with an externally trained model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.models.network import Weights, weights_from_bytes
from chartloom.operators.batches import Columns, map_batches
from chartloom.sources import filesystem

MAX_WEIGHT_FILE_BYTES = 2**30

Predictor = Callable[..., Columns]


@dataclass(frozen=True)
class SavedModel:
    """The path of a weights file, a loader that builds a predictor from its bytes, and the predictor's output schema.

    The predictor is called with one Arrow array per input column and returns each output column by name,
    as a list, an Arrow array or a NumPy array.
    """

    path: str
    load: Callable[[bytes], Predictor]
    schema: str


def score_batches(
    df: DataFrame, model: SavedModel, input_cols: Sequence[str]
) -> DataFrame:
    """Replace ``input_cols`` with the model's outputs. The weights are broadcast, and loaded once per task."""
    spark = df.sparkSession
    if filesystem.get_size_bytes(spark, model.path) > MAX_WEIGHT_FILE_BYTES:
        raise ValueError(
            f"{model.path} is too large to broadcast; let the loader read it from shared storage instead"
        )
    bc_weights = spark.sparkContext.broadcast(filesystem.read_bytes(spark, model.path))
    load, predictor_cache = model.load, []

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        if not predictor_cache:
            predictor_cache.append(load(bc_weights.value))
        yield predictor_cache[0](*(batch[name] for name in input_cols))

    return map_batches(df, input_cols, score_batch, model.schema)


RECURRENT_OUTPUTS = "embedding array<double>, score double"


def untrained_recurrent_weights(width: int = 8) -> Weights:
    """Return fixed weights for ``load_recurrent_model`` that decay and cyclically shift the hidden state each step.

    They need no training and work with any vocabulary, so they serve as a baseline and as a way to smoke-test a
    deployment before a trained model exists.
    """
    return {
        "frequencies": np.arange(1.0, width + 1),
        "input": np.eye(width) / 10,
        "recurrence": np.roll(np.eye(width), 1, axis=0) / 2,
        "readout": np.ones(width),
    }


def load_recurrent_model(content: bytes) -> Predictor:
    """Load a simple RNN over sequences of index lists. Index i is encoded as ``sin((i + 1) * f)`` per frequency f."""
    weights = weights_from_bytes(content)

    def predict(sequences: pa.ListArray) -> Columns:
        steps = sequences.flatten()
        step_ids = np.repeat(np.arange(len(steps)), np.diff(steps.offsets))
        indices = steps.flatten().to_numpy() + 1.0
        encodings = [
            np.bincount(step_ids, np.sin(indices * f), len(steps))
            for f in weights["frequencies"]
        ]
        step_inputs = np.column_stack(encodings) @ weights["input"]

        lengths = np.diff(sequences.offsets)
        start_offsets = np.cumsum(lengths) - lengths
        state = np.zeros((len(sequences), len(weights["readout"])))
        for step in range(lengths.max()):
            active = lengths > step
            state[active] = np.tanh(
                step_inputs[start_offsets[active] + step]
                + state[active] @ weights["recurrence"]
            )
        return {
            "embedding": state,
            "score": 1 / (1 + np.exp(-state @ weights["readout"])),
        }

    return predict
