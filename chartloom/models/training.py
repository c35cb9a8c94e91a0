"""Train ``network`` models with full-batch gradients aggregated by Spark.

Every step uses the whole table, so the result depends neither on the number of cores nor on how the rows are
partitioned, and the number of steps does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.models.blocked_descent import minimise_in_blocks
from chartloom.models.descent import FitHistory, minimise
from chartloom.models.network import (
    MAX_WEIGHTS,
    TrainingConfig,
    Weights,
    accumulate_gradient,
    flatten,
    estimate_inverse_curvatures,
    predict,
    encode_steps,
    encode_targets,
    unflatten,
)
from chartloom.operators.batches import (
    ROWS_PER_BATCH,
    Columns,
    map_batches,
    slices,
    sum_over_partitions,
)
from chartloom.session import rows_per_task

TOLERANCE = 1e-3
# If the gradients of all shards total more than this many elements, the weights stay on the executors.
MAX_GATHERED_NUMBERS = 2**20

# Each task returns a full gradient, so it needs enough rows to amortise that cost. Larger networks need more.
MIN_TASK_ROWS = 250
_WEIGHTS_PER_ROW = 200
_WEIGHTS_PER_PASS = 2**23
_ROWS_PER_BATCH = 64


class TrainedNetwork(NamedTuple):
    """A network's fitted weights and training history."""

    weights: Weights
    progress: FitHistory


def binary_targets(label: str) -> Column:
    """Convert a 0/1 label to the target list of a single-output network."""
    return F.array_repeat(F.lit(0), F.col(label))


def compute_base_rates(samples: DataFrame, n_outputs: int) -> np.ndarray:
    """Return, for each output, the smoothed fraction of samples whose ``targets`` contain it."""
    if n_outputs > MAX_WEIGHTS:
        raise ValueError(f"{n_outputs} outputs are more than a network may have")
    targets_with_sentinel = F.array_append("targets", n_outputs)
    count_table = (
        samples.select(F.explode(targets_with_sentinel).alias("output"))
        .groupBy("output")
        .count()
        .toArrow()
    )
    counts = np.zeros(n_outputs + 1)
    counts[count_table["output"].to_numpy()] = count_table["count"].to_numpy()
    return (counts[:-1] + 0.5) / (counts[-1] + 1)


@dataclass(frozen=True)
class Trainer:
    """Trains any number of networks with the same inputs on one set of cached samples."""

    shards: DataFrame
    input_mass: np.ndarray

    def train(
        self,
        prior: Weights,
        config: TrainingConfig,
        start: Weights | None = None,
        n_steps: int | None = None,
        after_step: Callable[[Weights], None] | None = None,
    ) -> TrainedNetwork:
        """Minimise the loss, regularised toward ``prior``, from the initial weights ``start`` (default: ``prior``).

        Runs until convergence, or for ``n_steps`` if given. Large fits use ``minimise_in_blocks`` unless ``start``,
        ``n_steps`` or ``after_step`` is set, since those need the weights on the driver anyway.
        """
        l2_strengths = {
            "embedding": config.penalty,
            "output": config.output_penalty,
            "log_cost": config.output_penalty,
        }
        penalties = {name: l2_strengths.get(name, 1.0) for name in prior}
        scales = estimate_inverse_curvatures(prior, penalties, self.input_mass)

        def gradient_fn(
            gradient: Weights, weights: Weights, batch: pa.RecordBatch
        ) -> float:
            return accumulate_gradient(
                gradient, weights, config, batch["inputs"], batch["targets"]
            )

        is_large = (
            self.shards.rdd.getNumPartitions() * prior["embedding"].size
            > MAX_GATHERED_NUMBERS
        )
        if is_large and not (start or n_steps or after_step):
            options = TOLERANCE, config.learning_rate, _ROWS_PER_BATCH
            return TrainedNetwork(
                *minimise_in_blocks(
                    self.shards, prior, penalties, scales, gradient_fn, *options
                )
            )

        flat_prior, flat_penalties, scales = (
            flatten(
                {
                    name: np.broadcast_to(values[name], array.shape)
                    for name, array in prior.items()
                }
            )
            for values in (prior, penalties, scales)
        )

        def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = sum_gradients(
                self.shards, unflatten(point, prior), gradient_fn, _ROWS_PER_BATCH
            )
            delta = point - flat_prior
            return (
                loss + delta @ (flat_penalties * delta) / 2,
                flatten(gradient) + flat_penalties * delta,
            )

        callback = after_step and (lambda point: after_step(unflatten(point, prior)))
        fit = minimise(
            objective,
            flatten(start or prior),
            TOLERANCE,
            scales,
            config.learning_rate,
            n_steps,
            callback,
        )
        return TrainedNetwork(unflatten(fit.point, prior), fit.progress)


def sum_gradients(
    shards: DataFrame,
    weights: Weights,
    gradient_fn: Callable[[Weights, Weights, pa.RecordBatch], float],
    rows_per_step: int = ROWS_PER_BATCH,
) -> tuple[float, Weights]:
    """Sum the loss and gradient over all rows.

    ``gradient_fn(gradient, weights, batch)`` accumulates a batch's gradient in place and returns its loss.
    """
    broadcast_weights = shards.sparkSession.sparkContext.broadcast(weights)
    size = sum(array.size for array in weights.values()) + 1

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(size)
        gradient = unflatten(sums, broadcast_weights.value)
        for batch in slices(batches, rows_per_step):
            sums[-1] += gradient_fn(gradient, broadcast_weights.value, batch)
        return sums

    try:
        totals = sum_over_partitions(shards, aggregate_partition, size)
    finally:
        broadcast_weights.destroy()
    return float(totals[-1]), unflatten(totals, weights)


@contextmanager
def cached_shards(samples: DataFrame, n_weights: int) -> Iterator[DataFrame]:
    """Cache the samples within the context, in partitions sized to amortise a gradient of ``n_weights`` each."""
    spark = samples.sparkSession
    n_rows = samples.count()
    task_rows = max(MIN_TASK_ROWS, n_weights // _WEIGHTS_PER_ROW)
    parallelism = min(n_rows // task_rows, spark.sparkContext.defaultParallelism)
    shards = samples.repartition(
        max(1, parallelism, math.ceil(n_rows / max(rows_per_task(spark), task_rows)))
    ).persist()
    try:
        yield shards
    finally:
        shards.unpersist()


def max_networks_per_pass(like: Weights) -> int:
    """Return how many networks the size of ``like`` can be held and broadcast together for one inference pass."""
    return max(1, _WEIGHTS_PER_PASS // sum(array.size for array in like.values()))


@contextmanager
def trainer_for(samples: DataFrame, like: Weights) -> Iterator[Trainer]:
    """Yield a ``Trainer`` for networks of roughly the same shape as ``like``.

    The array columns ``inputs`` and ``targets`` stay cached until the context exits.
    """
    n_inputs = len(like["embedding"])

    def sum_squared_inputs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(n_inputs)
        for batch in slices(batches, _ROWS_PER_BATCH):
            steps = encode_steps(batch["inputs"])
            sums[steps.used] += np.square(steps.bags).sum(axis=0)
        return sums

    with cached_shards(
        samples.select("inputs", "targets"), like["embedding"].size
    ) as shards:
        yield Trainer(shards, sum_over_partitions(shards, sum_squared_inputs, n_inputs))


def apply_networks(samples: DataFrame, networks: Sequence[Weights]) -> DataFrame:
    """Run inference, returning one row per sample and network.

    Replaces ``inputs`` with ``candidate`` (the network's index), ``embedding`` and ``probabilities``.
    """
    broadcast_networks = samples.sparkSession.sparkContext.broadcast(list(networks))

    def forward(batch: pa.RecordBatch) -> Iterator[Columns]:
        for index, weights in enumerate(broadcast_networks.value):
            hidden, probabilities = predict(weights, batch["inputs"])
            yield {
                "candidate": [index] * batch.num_rows,
                "embedding": hidden,
                "probabilities": probabilities,
            }

    schema = "candidate int, embedding array<double>, probabilities array<double>"
    return map_batches(samples, ["inputs"], forward, schema, _ROWS_PER_BATCH)


def reconstruct(samples: DataFrame, autoencoder: Weights) -> DataFrame:
    """Replace each ``inputs`` sequence with its ``embedding`` and reconstruction metrics.

    ``reconstruction_loss`` is the summed log loss. ``steps`` holds, for each step, the counts of true positive,
    false positive and false negative codes.
    """
    broadcast_weights = samples.sparkSession.sparkContext.broadcast(autoencoder)

    def forward(batch: pa.RecordBatch) -> Iterator[Columns]:
        hidden, probs = predict(broadcast_weights.value, batch["inputs"])
        steps = encode_steps(batch["inputs"])
        y_true = encode_targets(batch["inputs"], probs.shape[1])
        y_pred = probs > 0.5
        log_loss = -np.log(np.maximum(np.where(y_true, probs, 1 - probs), 1e-12)).sum(
            axis=1, keepdims=True
        )
        counts = [
            mask.sum(axis=1)
            for mask in (y_pred & y_true, y_pred & ~y_true, ~y_pred & y_true)
        ]
        offsets = np.append(0, np.cumsum(steps.lengths)).astype(np.int32)
        per_step = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(counts, ["tp", "fp", "fn"])
        )
        yield {
            "embedding": hidden,
            "reconstruction_loss": steps.totals(log_loss)[:, 0],
            "steps": per_step,
        }

    schema = "embedding array<double>, reconstruction_loss double, steps array<struct<tp: long, fp: long, fn: long>>"
    return map_batches(samples, ["inputs"], forward, schema, _ROWS_PER_BATCH)
