"""A Bernoulli mixture model for generating code sets. Each component is a patient type with per-code probabilities."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.models.descent import MAX_ITERATIONS, FitHistory
from chartloom.models.network import MAX_WEIGHTS, encode_targets
from chartloom.operators.batches import slices, sum_over_partitions

TOLERANCE = 1e-3

_ROWS_PER_BATCH = 256
_MIN_PROBABILITY = 1e-9


class Mixture(NamedTuple):
    """The mixing weights (``shares``) and code probabilities (``chances``, one row per component) of a mixture."""

    shares: np.ndarray
    chances: np.ndarray

    def draw(self, seed: int) -> np.ndarray:
        """Sample the code indices of one synthetic patient, in ascending order."""
        rng = np.random.default_rng(seed % 2**64)
        probs = self.chances[rng.choice(len(self.shares), p=self.shares)]
        return np.flatnonzero(rng.random(len(probs)) < probs)


def fit_mixture(
    samples: DataFrame, n_codes: int, n_types: int, seed: int
) -> tuple[Mixture, FitHistory]:
    """Fit a mixture by expectation maximisation to the index sets in the ``codes`` column of a materialised table.

    Each component is smoothed with one average pseudo-observation, so that none collapses onto a real patient.
    """
    if n_codes * n_types > MAX_WEIGHTS:
        raise ValueError(f"{n_types} types of {n_codes} codes are too many weights")
    counts, sizes, _ = _expected_counts(
        samples, Mixture(np.ones(1), np.full((1, n_codes), 0.5))
    )
    base_rates = counts[0] / max(sizes[0], 1)
    # Break symmetry: initialise the components with different code probabilities and expected numbers of codes.
    scales = (
        np.random.default_rng(seed).uniform(0.5, 1.5, (n_types, n_codes))
        * np.linspace(0.5, 2, n_types)[:, None]
    )
    mixture = Mixture(np.full(n_types, 1 / n_types), base_rates * scales)
    losses = []
    for iteration in itertools.count():
        counts, sizes, loss = _expected_counts(samples, mixture)
        mixture = Mixture(
            (sizes + 1) / (sizes + 1).sum(),
            (counts + base_rates) / (sizes[:, None] + 1),
        )
        converged = (
            bool(losses)
            and abs(losses[-1] - loss) <= TOLERANCE * abs(loss) + _MIN_PROBABILITY
        )
        losses.append(loss)
        if converged or iteration == MAX_ITERATIONS:
            return mixture, FitHistory(losses, converged)


def _expected_counts(
    samples: DataFrame, mixture: Mixture
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the E-step. Return each component's expected code and patient counts, and the negative log-likelihood."""
    bc_model, (n_types, n_codes) = (
        samples.sparkSession.sparkContext.broadcast(tuple(mixture)),
        mixture.chances.shape,
    )

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        priors = bc_model.value[0]
        probs = np.clip(bc_model.value[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
        log_odds = np.log(probs / (1 - probs)).T
        log_joint_empty = np.log1p(-probs).sum(axis=1) + np.log(priors)
        counts = np.zeros(probs.shape)
        sizes = np.zeros(n_types)
        loss = 0.0
        for batch in slices(batches, _ROWS_PER_BATCH):
            multi_hot = encode_targets(batch["codes"], n_codes).astype(float)
            log_joint = multi_hot @ log_odds + log_joint_empty
            log_prob = np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
            posterior = np.exp(log_joint - log_prob)
            counts = counts + posterior.T @ multi_hot
            sizes = sizes + posterior.sum(axis=0)
            loss = loss - log_prob.sum()
        return np.concatenate([counts.ravel(), sizes, [loss]])

    sums = sum_over_partitions(
        samples.select("codes"), aggregate_partition, n_types * (n_codes + 1) + 1
    )
    bc_model.destroy()
    return (
        sums[: n_types * n_codes].reshape(n_types, n_codes),
        sums[n_types * n_codes : -1],
        float(sums[-1]),
    )
