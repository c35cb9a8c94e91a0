"""Forward and backward passes of a small bag-of-codes network: summed embeddings, one tanh layer, sigmoid outputs.

It covers cases that MLlib has no estimator for: multi-label outputs, class margins, learned misclassification costs,
and a hidden layer that can be used as an embedding. The ``training`` module distributes it over a cluster.

A sample is one bag, or a sequence of bags with outputs for each. A sinusoidal positional encoding is applied to each
step on its way into and out of the hidden layer, so sequences of any length share the same weights.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum number of weights in a network, because they are broadcast to every task.
MAX_WEIGHTS = 2**24

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for a network.

    ``penalty`` and ``output_penalty`` are L2 penalties on the change in the two layers' weights. They are relative to
    the summed loss, so their effect shrinks as the data grow. Setting ``learning_rate`` selects plain gradient descent
    with at most that step size.

    ``margins`` shift the logits of negative and positive rows away from their label before the log loss is computed.
    If ``miss_ratio`` is set, each logit is also multiplied by its row's misclassification cost: a learned cost for
    false positives, and ``miss_ratio`` times that plus ``miss_offset`` for false negatives.
    """

    learning_rate: float | None = None
    margins: tuple[float, float] = (0.0, 0.0)
    miss_ratio: float | None = None
    miss_offset: float = 0.0
    freeze_hidden: bool = False
    penalty: float = 1.0
    output_penalty: float = 100.0

    def costs(self, weights: Weights) -> tuple[float, float]:
        """Return the current false positive and false negative costs."""
        if self.miss_ratio is None:
            return 1.0, 1.0
        fp_cost = float(np.exp(weights["log_cost"][0]))
        return fp_cost, self.miss_ratio * fp_cost + self.miss_offset


def initial_weights(
    n_inputs: int, width: int, base_rates: np.ndarray, seed: int
) -> Weights:
    """Initialise a network with one output per element of ``base_rates`` and initial predictions near those rates."""
    if (n_inputs + len(base_rates)) * width > MAX_WEIGHTS:
        raise ValueError(
            f"{n_inputs} inputs and {len(base_rates)} outputs of width {width} are too many weights"
        )
    rng = np.random.default_rng(seed)
    rates = np.clip(base_rates, 1e-6, 1 - 1e-6)
    return {
        "embedding": rng.normal(0, 0.01, (n_inputs, width)),
        "hidden_bias": np.zeros(width),
        "output": rng.normal(0, width**-0.5, (width, len(rates))),
        "output_bias": np.log(rates / (1 - rates)),
        "log_cost": np.zeros(1),
    }


class StepBatch(NamedTuple):
    """An encoded batch: one L2-normalised bag per step over the ``used`` inputs, and each sample's sequence length."""

    used: np.ndarray
    bags: np.ndarray
    lengths: np.ndarray

    def waves(self, width: int) -> np.ndarray:
        """Return each step's positional encoding, based on its distance from the end of its sequence.

        Half of the dimensions are constant, to carry order-independent information.
        """
        steps_from_end = (
            np.repeat(np.cumsum(self.lengths), self.lengths)
            - 1
            - np.arange(len(self.bags))
        )
        return np.cos(
            np.outer(steps_from_end, np.maximum(np.linspace(-3, 3, width), 0))
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-step rows of ``values`` by sample."""
        sums = np.zeros((len(self.lengths), values.shape[1]))
        np.add.at(sums, np.repeat(np.arange(len(sums)), self.lengths), values)
        return sums


def _flatten_steps(samples: pa.ListArray) -> pa.ListArray:
    return samples.flatten() if pa.types.is_list(samples.type.value_type) else samples


def _rows_and_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(np.arange(len(lists)), np.diff(lists.offsets)),
        lists.flatten().to_numpy(),
    )


def encode_steps(inputs: pa.ListArray) -> StepBatch:
    """Encode lists of input indices, or sequences of such lists, as a normalised count matrix."""
    lists = _flatten_steps(inputs)
    rows, values = _rows_and_values(lists)
    used, columns = np.unique(values, return_inverse=True)
    counts = np.bincount(
        rows * len(used) + columns, minlength=len(lists) * len(used)
    ).reshape(len(lists), len(used))
    norms = np.sqrt(np.bincount(rows, counts[rows, columns], len(lists)))
    lengths = np.ones(len(inputs), int) if lists is inputs else np.diff(inputs.offsets)
    return StepBatch(used, counts / np.maximum(norms, 1)[:, None], lengths)


def encode_targets(targets: pa.ListArray, n_outputs: int) -> np.ndarray:
    """Encode target indices as a boolean multi-hot matrix with one row per step."""
    lists = _flatten_steps(targets)
    labels = np.zeros((len(lists), n_outputs), bool)
    labels[_rows_and_values(lists)] = True
    return labels


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def _forward(
    weights: Weights, steps: StepBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pos_enc = steps.waves(len(weights["hidden_bias"]))
    hidden = np.tanh(
        steps.totals(pos_enc * (steps.bags @ weights["embedding"][steps.used]))
        + weights["hidden_bias"]
    )
    step_hidden = pos_enc * np.repeat(hidden, steps.lengths, axis=0)
    return hidden, step_hidden, step_hidden @ weights["output"] + weights["output_bias"]


def predict(weights: Weights, inputs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations of each sample and the output probabilities of each step."""
    hidden, _, logits = _forward(weights, encode_steps(inputs))
    return hidden, sigmoid(logits)


def accumulate_gradient(
    gradient: Weights,
    weights: Weights,
    config: TrainingConfig,
    inputs: pa.Array,
    targets: pa.Array,
) -> float:
    """Add a batch's gradient to ``gradient`` and return its summed loss. ``targets`` lists the positive outputs."""
    steps = encode_steps(inputs)
    hidden, step_hidden, logits = _forward(weights, steps)
    labels = encode_targets(targets, logits.shape[1])

    fp_cost, fn_cost = config.costs(weights)
    signed_costs = np.where(labels, -fn_cost, fp_cost)
    error_logits = signed_costs * (
        logits + np.where(labels, -config.margins[1], config.margins[0])
    )
    odds = np.exp(-np.abs(error_logits))
    error_prob = np.where(error_logits > 0, 1, odds) / (1 + odds)
    if config.miss_ratio is not None:
        gradient["log_cost"] += np.sum(
            error_prob
            * error_logits
            * np.where(labels, 1 - config.miss_offset / fn_cost, 1)
        )

    grad_logits = error_prob * signed_costs
    if not config.freeze_hidden:
        pos_enc = steps.waves(hidden.shape[1])
        grad_hidden = steps.totals(pos_enc * (grad_logits @ weights["output"].T)) * (
            1 - hidden**2
        )
        gradient["embedding"][steps.used] += steps.bags.T @ (
            pos_enc * np.repeat(grad_hidden, steps.lengths, axis=0)
        )
        gradient["hidden_bias"] += grad_hidden.sum(axis=0)
    gradient["output"] += step_hidden.T @ grad_logits
    gradient["output_bias"] += grad_logits.sum(axis=0)
    return float(np.maximum(error_logits, 0).sum() + np.log1p(odds).sum())


def estimate_inverse_curvatures(
    weights: Weights, penalties: dict[str, float], input_sq_sums: np.ndarray
) -> Weights:
    """Estimate each weight's inverse curvature, its step per unit of gradient. Rare inputs and outputs step further.

    ``input_sq_sums`` holds each input's squared bag entries, summed over all steps.
    """
    rates = sigmoid(weights["output_bias"])
    variances = rates * (1 - rates)
    n_steps = input_sq_sums.sum()
    hidden_curvature = (
        np.square(weights["output"]).sum(axis=0)
        @ variances
        / max(min(weights["output"].shape), 1)
    )
    curvatures = {
        "embedding": input_sq_sums[:, None] * hidden_curvature,
        "hidden_bias": n_steps * hidden_curvature,
        "output": n_steps * variances / 4,
        "output_bias": n_steps * variances,
        "log_cost": n_steps * variances.sum(),
    }
    return {name: 1 / (curvatures[name] + penalties[name]) for name in weights}


def flatten(weights: Weights) -> np.ndarray:
    """Concatenate all weights into one vector."""
    return np.concatenate([array.ravel() for array in weights.values()])


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Split ``vector`` into weights shaped like ``template``. The returned arrays are views of ``vector``."""
    parts = np.split(vector, np.cumsum([array.size for array in template.values()]))
    return {
        name: part.reshape(array.shape)
        for (name, array), part in zip(template.items(), parts)
    }


def weights_to_bytes(weights: Weights) -> bytes:
    """Serialise named arrays to NumPy's ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **weights)
    return buffer.getvalue()


def weights_from_bytes(content: bytes) -> Weights:
    """Deserialise weights written by ``weights_to_bytes``."""
    return dict(np.load(io.BytesIO(content)))
