"""An attention-based risk model over visit histories whose logit decomposes exactly into per-visit code contributions.

Each code has a risk weight (``effect``) and a weight on its visit's attention logit (``pull``). Attention is a softmax
over a patient's visits, and a gate scales the code effects within each visit. Both also use visit recency, code count
and history length as features. All weights are trained jointly, with gradients aggregated by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.models.descent import minimise
from chartloom.models.network import MAX_WEIGHTS, Weights, flatten, sigmoid, unflatten
from chartloom.models.training import (
    TOLERANCE,
    TrainedNetwork,
    cached_shards,
    sum_gradients,
)
from chartloom.operators.batches import Columns, map_batches

_N_VISIT_FEATURES = 3
# The gate ranges from 0 to twice this value and is initialized to 1.
_GATE_MIDPOINT = 8


class _ForwardPass:
    """Forward pass over a batch of histories, each a non-empty list of per-visit code lists, most recent first."""

    def __init__(self, weights: Weights, histories: pa.ListArray):
        visits = histories.flatten()
        self.n_visits, self.n_codes = (
            lists.value_lengths().to_numpy() for lists in (histories, visits)
        )
        self.codes = visits.flatten().to_numpy()
        self.patient = np.repeat(np.arange(len(histories)), self.n_visits)
        self.visit = np.repeat(np.arange(len(visits)), self.n_codes)
        history_starts = np.cumsum(self.n_visits) - self.n_visits
        visits_ago = np.arange(len(visits)) - history_starts[self.patient]
        self.traits = np.log(
            [1 + visits_ago, (1 + self.n_codes) / 10, self.n_visits[self.patient]]
        ).T

        attention_scores = (
            self._per_visit(weights["pull"][self.codes])
            + self.traits @ weights["attention"]
        )
        attention_scores = np.exp(
            attention_scores
            - np.maximum.reduceat(attention_scores, history_starts)[self.patient]
        )
        self.attention = (
            attention_scores / self.per_patient(attention_scores)[self.patient]
        )
        self.openness = sigmoid(
            self.traits @ weights["gate"] - np.log(2 * _GATE_MIDPOINT - 1)
        )
        self.scales = self.attention * 2 * _GATE_MIDPOINT * self.openness
        self.contributions = self.scales[self.visit] * weights["effect"][self.codes]
        self.visit_sums = self._per_visit(self.contributions)
        self.logits = weights["bias"] + self.per_patient(self.visit_sums)

    def _per_visit(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.visit, values, len(self.n_codes))

    def per_patient(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.patient, values, len(self.n_visits))


def add_gradient(gradient: Weights, weights: Weights, batch: pa.RecordBatch) -> float:
    """Add the gradient for a batch of ``inputs`` and ``label`` to ``gradient`` and return the summed log loss."""
    forward = _ForwardPass(weights, batch["inputs"])
    labels = batch["label"].to_numpy()
    errors = sigmoid(forward.logits) - labels
    visit_errors = errors[forward.patient]
    attention_score_grad = visit_errors * (
        forward.visit_sums
        - forward.attention * forward.per_patient(forward.visit_sums)[forward.patient]
    )
    np.add.at(
        gradient["effect"],
        forward.codes,
        (visit_errors * forward.scales)[forward.visit],
    )
    np.add.at(gradient["pull"], forward.codes, attention_score_grad[forward.visit])
    gradient["attention"] += attention_score_grad @ forward.traits
    gradient["gate"] += (
        visit_errors * forward.visit_sums * (1 - forward.openness)
    ) @ forward.traits
    gradient["bias"] += errors.sum()
    return float(np.sum(np.logaddexp(0, forward.logits) - labels * forward.logits))


def fit_attention(
    samples: DataFrame, n_codes: int, penalty: float = 20.0
) -> TrainedNetwork:
    """Fit the attention model to predict ``label`` from ``inputs``.

    ``inputs`` holds each patient's visits, most recent first, as lists of distinct codes below ``n_codes``.
    ``penalty`` is the L2 regularization strength for the code weights. The loss is summed rather than averaged,
    so the penalty has less effect on larger datasets.
    """
    if 2 * n_codes > MAX_WEIGHTS:
        raise ValueError(f"{n_codes} codes are too many weights")
    sizes = {
        "effect": n_codes,
        "pull": n_codes,
        "attention": _N_VISIT_FEATURES,
        "gate": _N_VISIT_FEATURES,
        "bias": 1,
    }
    initial_weights = {name: np.zeros(size) for name, size in sizes.items()}
    l2_penalties = np.append(
        np.full(2 * n_codes, penalty), np.ones(2 * _N_VISIT_FEATURES + 1)
    )

    with cached_shards(samples.select("inputs", "label"), len(l2_penalties)) as shards:

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = sum_gradients(
                shards, unflatten(params, initial_weights), add_gradient
            )
            return (
                loss + params @ (l2_penalties * params) / 2,
                flatten(gradient) + l2_penalties * params,
            )

        code_counts = (
            shards.select(F.explode(F.array_distinct(F.flatten("inputs"))))
            .groupBy("col")
            .count()
            .toArrow()
        )
        patients_per_code = np.bincount(
            code_counts["col"].to_numpy(), code_counts["count"].to_numpy(), n_codes
        )
        curvatures = (
            np.concatenate(
                [
                    patients_per_code,
                    patients_per_code / 8,
                    np.full(2 * _N_VISIT_FEATURES + 1, shards.count()),
                ]
            )
            / 8
        )
        result = minimise(
            objective,
            flatten(initial_weights),
            TOLERANCE,
            1 / (curvatures + l2_penalties),
        )
    return TrainedNetwork(unflatten(result.point, initial_weights), result.progress)


def explain(samples: DataFrame, weights: Weights) -> DataFrame:
    """Replace ``inputs`` with per-visit ``attention``, per-code ``contributions`` and the risk ``score``."""
    broadcast_weights = samples.sparkSession.sparkContext.broadcast(weights)

    def to_list_array(
        values: np.ndarray | pa.Array, lengths: np.ndarray
    ) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), values
        )

    def explain_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        forward = _ForwardPass(broadcast_weights.value, batch["inputs"])
        yield {
            "attention": to_list_array(forward.attention, forward.n_visits),
            "contributions": to_list_array(
                to_list_array(forward.contributions, forward.n_codes), forward.n_visits
            ),
            "score": sigmoid(forward.logits),
        }

    schema = "attention array<double>, contributions array<array<double>>, score double"
    return map_batches(samples, ["inputs"], explain_batch, schema)
