"""Hyperparameter search by successive halving (Jamieson and Talwalkar, 2016).

All settings start with the same small training budget. After each rung, the better half resumes from its last state, so
most of the budget goes to the most promising settings, and settings are always compared after equal training.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import SparkSession

from chartloom.session import map_concurrently

Setting = TypeVar("Setting")
State = TypeVar("State")


class Rung(NamedTuple):
    """A training round: its 1-based number, the epochs it adds, and the cumulative epoch count at its end."""

    number: int
    added_epochs: int
    n_epochs: int


class TrialResult(NamedTuple, Generic[Setting, State]):
    """The training state and score (``merit``) of one setting at the end of a rung."""

    rung: Rung
    setting: Setting
    state: State
    merit: float | None


def successive_halving(
    spark: SparkSession,
    settings: Sequence[Setting],
    budgets: Sequence[int],
    train: Callable[[Rung, Setting, State | None], State],
    evaluate: Callable[[Rung, Mapping[Setting, State]], Mapping[Setting, float | None]],
) -> list[list[TrialResult[Setting, State]]]:
    """Return each rung's results, best first. The overall winner is the first result of the last rung.

    ``budgets`` are cumulative epoch counts. ``train`` runs one rung for a setting, resuming from its previous state;
    the settings of a rung train concurrently. ``evaluate`` scores them all in one call. Higher scores are better,
    missing scores rank last, and ties go to the earlier setting.
    """
    epoch_ranges = list(pairwise([0, *budgets]))
    if (
        not settings
        or not epoch_ranges
        or any(end <= start for start, end in epoch_ranges)
    ):
        raise ValueError(
            f"needs at least one setting, and budgets that rise from above 0, got {list(budgets)}"
        )
    states, history = dict.fromkeys(settings), []
    for rung_number, (start, end) in enumerate(epoch_ranges, start=1):
        rung = Rung(rung_number, end - start, end)
        states = dict(
            zip(
                states,
                map_concurrently(
                    spark, lambda entry: train(rung, *entry), states.items()
                ),
            )
        )
        scores = evaluate(rung, states)
        results = [
            TrialResult(rung, setting, state, scores.get(setting))
            for setting, state in states.items()
        ]
        results.sort(
            key=lambda trial: (
                trial.merit is None,
                -(trial.merit or 0),
                settings.index(trial.setting),
            )
        )
        history.append(results)
        states = {
            trial.setting: trial.state
            for trial in results[: math.ceil(len(results) / 2)]
        }
    return history
