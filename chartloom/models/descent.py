"""L-BFGS minimisation of a smooth loss, for models that have no MLlib estimator."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Safety limit only: a fit normally stops on its tolerance, and reports it if it hits this limit instead.
MAX_ITERATIONS = 1_000

_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 3
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


class FitHistory(NamedTuple):
    """The initial and per-iteration losses of a fit, and whether it converged."""

    losses: list[float]
    converged: bool


class OptimisationResult(NamedTuple):
    """The final point of an optimisation run and its fit history."""

    point: np.ndarray
    progress: FitHistory


def minimise(
    objective: Objective,
    start: np.ndarray,
    tolerance: float,
    scales: np.ndarray | float = 1.0,
    learning_rate: float | None = None,
    n_iterations: int | None = None,
    after_iteration: Callable[[np.ndarray], None] | None = None,
) -> OptimisationResult:
    """Minimise ``objective`` until the relative loss decrease per iteration is within ``tolerance``.

    This must hold both for the last three iterations and for the decrease predicted from the gradient.

    ``objective`` returns the loss and its gradient. ``scales`` is a diagonal preconditioner that estimates each
    coordinate's inverse curvature; a good estimate speeds up convergence but does not change the minimum. Setting
    ``learning_rate`` switches to preconditioned gradient descent, backtracking only when a step would overshoot. Those
    steps depend only on the current point, so the run can be stopped and resumed. ``n_iterations`` requests a fixed
    number of steps, stopping early only if no step lowers the loss.

    Whatever the reason for stopping, convergence is reported only if the predicted decrease is within tolerance. Small
    steps alone do not imply convergence.
    """
    point, (loss, gradient) = start, objective(start)
    losses = [loss]
    history = deque(maxlen=0 if learning_rate else _LBFGS_HISTORY_SIZE)
    step_size = 1.0
    while True:
        direction = -_apply_inverse_hessian(gradient, history, scales)
        slope = gradient @ direction
        threshold = _CONVERGENCE_WINDOW * tolerance * abs(loss)
        result = OptimisationResult(
            point, FitHistory(losses, bool(-slope / 2 <= threshold))
        )
        has_plateaued = (
            len(losses) > _CONVERGENCE_WINDOW
            and losses[-1 - _CONVERGENCE_WINDOW] - loss <= threshold
        )
        if not slope or (
            has_plateaued and result.progress.converged and not n_iterations
        ):
            return result
        if len(losses) > (n_iterations or MAX_ITERATIONS):
            if not n_iterations:
                log.warning(
                    "the loss was still falling after %d iterations", MAX_ITERATIONS
                )
            return result

        step_size = learning_rate or (1.0 if history else min(2 * step_size, 1.0))
        while (
            not (trial := objective(point + step_size * direction))[0]
            <= loss + _SUFFICIENT_DECREASE * step_size * slope
        ):
            step_size /= 4
            if step_size < _MIN_STEP_SIZE:
                return result
        step = step_size * direction
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        point, (loss, gradient) = point + step, trial
        losses.append(loss)
        if after_iteration:
            after_iteration(point)


def _apply_inverse_hessian(
    gradient: np.ndarray,
    history: Iterable[tuple[np.ndarray, np.ndarray]],
    scales: np.ndarray | float,
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``gradient``, using the stored (step, gradient delta) pairs."""
    newest_first = list(history)[::-1]
    result = gradient.copy()
    alphas = []
    for step, gradient_delta in newest_first:
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    result *= scales
    for step, gradient_delta in newest_first[:1]:
        result *= step @ gradient_delta / (gradient_delta @ (scales * gradient_delta))
    for (step, gradient_delta), alpha in zip(newest_first[::-1], alphas[::-1]):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result
