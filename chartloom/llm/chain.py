"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, 2001).

A label sequence is scored by summing the feature weights of its positive tokens, plus ``coupling`` for each adjacent
pair of positive tokens. With binary labels, the coupling and a bias are equivalent to a full transition matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chartloom.llm.hashing import KeyIndex
from chartloom.llm.texts import alone, lead_values, lag_values
from chartloom.models.descent import minimise

_MAX_SCORE = 30.0
_TOLERANCE = 1e-4


class Posterior(NamedTuple):
    """Marginals of each token being positive, alone and jointly with its predecessor, and the log partition sum."""

    marked: np.ndarray
    marked_with_previous: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray,
    coupling: float,
    bounds: np.ndarray,
    left: float = 0.0,
    right: float = 0.0,
) -> Posterior:
    """Compute exact marginals for concatenated sequences from each token's positive-label score.

    For a chunk of a longer chain, ``left`` and ``right`` are the incoming messages: the positive-label probabilities
    of the tokens adjacent to the chunk, each conditioned only on its own side of the chain.
    """
    odds = np.exp(_clip_scores(scores))
    ones = np.ones(len(scores))
    gain = np.expm1(_clip_scores(coupling))
    odds[:1] *= 1 + gain * left
    odds[-1:] *= 1 + gain * right
    prev_factor = 1 + gain * lag_values(ones, bounds)
    next_factor = 1 + gain * lead_values(ones, bounds)
    forward = _solve_odds_recurrence(odds * prev_factor, odds, ones)
    backward = _solve_odds_recurrence((odds * next_factor)[::-1], odds[::-1], ones)[
        ::-1
    ]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = prev_factor * lag_values(forward, bounds)
    return Posterior(
        marginals,
        marginals * prev_odds / (1 + prev_odds),
        float(np.log1p(forward).sum()),
    )


def chunked_marginals(
    chunks: list[np.ndarray], coupling: float
) -> Iterator[np.ndarray]:
    """Yield exact marginals for each chunk of one chain's scores.

    Chunks must be non-empty. Adjacent chunks exchange one scalar message in each direction.
    """
    right_messages = [0.0]
    for scores in chunks[:0:-1]:
        right_messages.append(
            forward_backward(
                scores, coupling, alone(scores).bounds, right=right_messages[-1]
            ).marked[0]
        )
    left = 0.0
    for (scores, bounds), right in zip(map(alone, chunks), reversed(right_messages)):
        yield forward_backward(scores, coupling, bounds, left, right).marked
        left = forward_backward(scores, coupling, bounds, left).marked[-1]


def _clip_scores(scores: np.ndarray | float) -> np.ndarray | float:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every value of the positive-label odds recurrence ``x = (a * x + b) / (c * x + 1)`` from ``x = 0``.

    Two steps compose into one of the same form, so a recursive prefix scan needs only O(log n) array operations.
    """
    if len(b) < 2:
        return b
    even = slice(0, len(b) // 2 * 2, 2)
    odd = slice(1, None, 2)
    (a1, b1, c1), (a2, b2, c2) = (a[even], b[even], c[even]), (a[odd], b[odd], c[odd])
    scale, x = 1 / (c2 * b1 + 1), b.copy()
    x[odd] = _solve_odds_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


class ChainCrf(NamedTuple):
    """A fitted CRF. The last entry of ``weights`` is zero and is used for unknown features."""

    features: KeyIndex
    weights: np.ndarray
    bias: float
    coupling: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each token's positive-label score. ``features`` has one column of 64-bit keys per token."""
        return self.bias + sum(
            self.weights[self.features.find(keys)] for keys in features
        )

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of being positive."""
        return forward_backward(self.scores(features), self.coupling, bounds).marked


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, l2_penalty: float
) -> ChainCrf:
    """Fit a CRF by maximising the log-likelihood of ``labels`` minus ``l2_penalty / 2`` times the squared L2 norm."""
    keys, columns, counts = np.unique(features, return_inverse=True, return_counts=True)
    columns, n_pairs = columns.reshape(features.shape), np.sum(
        labels & lag_values(labels, bounds)
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[:-2], params[-2:]
        scores = bias + weights[columns].sum(axis=0)
        posterior = forward_backward(scores, coupling, bounds)
        residuals = posterior.marked - labels
        weight_gradient = sum(np.bincount(row, residuals, len(keys)) for row in columns)
        gradient = np.append(
            weight_gradient,
            [residuals.sum(), posterior.marked_with_previous.sum() - n_pairs],
        )
        nll = (
            posterior.log_partition
            - _clip_scores(scores[labels]).sum()
            - _clip_scores(coupling) * n_pairs
        )
        return nll + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    curvature = l2_penalty + np.append(counts, [len(labels), len(labels)]) / 100
    params = minimise(
        loss_and_gradient, np.zeros(len(keys) + 2), _TOLERANCE, 1 / curvature
    ).point
    return ChainCrf(KeyIndex(keys), np.append(params[:-2], 0.0), *params[-2:])
