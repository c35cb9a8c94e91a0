"""A multilayer perceptron over code sets, with one ReLU hidden layer and dropout, trained with Adam.

Each epoch is one full-batch step on the gradient that Spark sums over all rows. A row's dropout mask is derived from
its key and the epoch, so training is deterministic across clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.functions.randomness import random_bits
from chartloom.models.network import Weights, initial_weights, sigmoid
from chartloom.models.training import cached_shards, sum_gradients
from chartloom.operators.batches import Columns, map_batches

# Adam's decay rates for the first and second moments (Kingma and Ba, 2015). Epsilon prevents division by zero.
_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX64_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class EpochResult(NamedTuple):
    """An epoch's 1-based number, its mean training log loss with dropout applied, and the updated weights."""

    number: int
    loss: float
    weights: Weights


def train_perceptron(
    samples: DataFrame,
    key: str,
    n_inputs: int,
    width: int = 16,
    epochs: int = 60,
    dropout: float = 0.5,
    learning_rate: float = 0.01,
    penalty: float = 20.0,
    seed: int = 0,
) -> Iterator[EpochResult]:
    """Train a network to predict ``label`` from ``inputs``, yielding the result of each epoch as it completes.

    ``inputs`` holds lists of distinct indices below ``n_inputs``. ``penalty`` is an L2 penalty on the input weights.
    It is relative to the summed loss, so its effect shrinks as the data grow.
    """
    if epochs < 1 or not 0 <= dropout < 1:
        raise ValueError("needs at least one epoch, and a dropout from 0 to below 1")
    n_rows, n_positive = samples.selectExpr("count(*)", "count_if(label = 1)").first()
    weights = initial_weights(
        n_inputs, width, np.array([(n_positive + 0.5) / (n_rows + 1)]), seed
    )
    del weights["log_cost"]
    moments = {name: np.zeros((2, *array.shape)) for name, array in weights.items()}

    train_df = samples.select("inputs", "label", random_bits(seed, key).alias("draw"))
    with cached_shards(train_df, n_inputs * width) as shards:
        for epoch in range(1, epochs + 1):
            loss, gradient = sum_gradients(
                shards, weights, partial(add_gradient, epoch=epoch, dropout=dropout)
            )
            gradient["embedding"] += penalty * weights["embedding"]
            updates = {
                name: _adam_step(moments[name], gradient[name] / max(n_rows, 1), epoch)
                for name in weights
            }
            weights = {
                name: array - learning_rate * updates[name]
                for name, array in weights.items()
            }
            yield EpochResult(epoch, loss / max(n_rows, 1), weights)


def _adam_step(moments: np.ndarray, gradient: np.ndarray, timestep: int) -> np.ndarray:
    for i, beta in enumerate(_ADAM_BETAS):
        moments[i] = beta * moments[i] + (1 - beta) * gradient ** (i + 1)
    first_moment, second_moment = (
        moment / (1 - beta**timestep) for moment, beta in zip(moments, _ADAM_BETAS)
    )
    return first_moment / (np.sqrt(second_moment) + _ADAM_EPSILON)


def make_dropout_mask(
    row_seeds: np.ndarray, epoch: int, width: int, dropout: float
) -> np.ndarray:
    """Build an epoch's deterministic dropout mask from per-row seeds. True marks the units that are kept."""
    counters = np.arange(epoch * width, (epoch + 1) * width, dtype=np.uint64)
    bits = row_seeds.view(np.uint64)[:, None] + counters * _SPLITMIX64_CONSTANTS[0]
    for shift, multiplier in zip((30, 27), _SPLITMIX64_CONSTANTS[1:]):
        bits = (bits ^ (bits >> shift)) * multiplier
    return bits / 2.0**64 >= dropout


def _hidden(
    weights: Weights, inputs: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden pre-activations (before ReLU), and the row index and code index of each input."""
    rows = np.repeat(np.arange(len(inputs)), inputs.value_lengths().to_numpy())
    codes = inputs.flatten().to_numpy()
    sums = [
        np.bincount(rows, unit_weights, len(inputs))
        for unit_weights in weights["embedding"][codes].T
    ]
    return np.column_stack(sums) + weights["hidden_bias"], rows, codes


def add_gradient(
    gradient: Weights,
    weights: Weights,
    batch: pa.RecordBatch,
    epoch: int,
    dropout: float,
) -> float:
    """Add a batch's gradient to ``gradient`` and return its summed log loss, both with dropout applied.

    Uses inverted dropout: the kept units are scaled up during training, so inference needs no rescaling.
    """
    (hidden, rows, codes), labels = (
        _hidden(weights, batch["inputs"]),
        batch["label"].to_numpy()[:, None],
    )
    mask = (
        (hidden > 0)
        * make_dropout_mask(batch["draw"].to_numpy(), epoch, hidden.shape[1], dropout)
        / (1 - dropout)
    )
    logits = (hidden * mask) @ weights["output"] + weights["output_bias"]
    grad_logits = sigmoid(logits) - labels
    grad_hidden = grad_logits * weights["output"].T * mask
    np.add.at(gradient["embedding"], codes, grad_hidden[rows])
    gradient["hidden_bias"] += grad_hidden.sum(axis=0)
    gradient["output"] += (hidden * mask).T @ grad_logits
    gradient["output_bias"] += grad_logits.sum()
    return float(np.sum(np.logaddexp(0, logits) - labels * logits))


def apply_perceptrons(samples: DataFrame, networks: Sequence[Weights]) -> DataFrame:
    """Score the samples without dropout, returning one row per sample and network.

    The ``inputs`` column is replaced with ``candidate``, ``hidden`` and ``score``.
    """
    bc_networks = samples.sparkSession.sparkContext.broadcast(list(networks))

    def forward(batch: pa.RecordBatch) -> Iterator[Columns]:
        for candidate, weights in enumerate(bc_networks.value):
            hidden = _hidden(weights, batch["inputs"])[0]
            score = sigmoid(
                hidden.clip(0) @ weights["output"] + weights["output_bias"]
            )[:, 0]
            yield {
                "candidate": [candidate] * batch.num_rows,
                "hidden": hidden,
                "score": score,
            }

    return map_batches(
        samples,
        ["inputs"],
        forward,
        "candidate int, hidden array<double>, score double",
    )
