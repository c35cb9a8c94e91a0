"""Successive halving hyperparameter search for the heart failure classifier, checkpointed after each rung."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.models.halving import Rung, successive_halving
from chartloom.models.network import TrainingConfig, initial_weights
from chartloom.models.training import apply_networks, compute_base_rates, trainer_for
from chartloom.operators.metrics import roc_auc
from chartloom.operators.sampling import DEFAULT_SEED, TRAIN, VAL
from chartloom.operators.shaping import union_all
from chartloom.plans.diagnoses.epochs import checkpoint_weights, next_checkpoint
from chartloom.plans.diagnoses.heart_failure import (
    LEARNING_RATES,
    WIDTHS,
    build_network_samples,
)
from chartloom.plans.experiments import filter_split, save_network
from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Stage, Workspace

_LEADERBOARD_SCHEMA = "rung int, learning_rate double, width int, n_epochs int, val_auc double, place int, is_winner boolean"


class _Hyperparameters(NamedTuple):
    """Hyperparameters of one candidate. Field order determines tie-breaking."""

    width: int
    learning_rate: float


def halving_model_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learning_rates: Sequence[float] = LEARNING_RATES,
    widths: Sequence[int] = WIDTHS,
    rung_epochs: Sequence[int] = (1, 3, 5),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the heart failure classifier by successive halving and return each rung's validation scores.

    Every candidate in a rung trains to that rung's cumulative epoch count in ``rung_epochs``. The top half by
    validation ROC AUC advances, with ties broken by smaller width, then smaller learning rate. Promoted candidates
    and reruns in the same ``out_dir`` resume from ``checkpoints``, with the same result as uninterrupted training.
    Reports the leaderboard as ``heart_failure_halving`` and saves the best model under that name in ``models``.
    """
    workspace = Workspace(spark, out_dir)
    samples, n_inputs = build_network_samples(spark, data_dir, workspace, seed)
    base_rate = compute_base_rates(filter_split(samples, TRAIN), 1)
    priors = {
        width: initial_weights(n_inputs, width, base_rate, seed) for width in widths
    }
    scores = []

    def train_candidate(
        rung: Rung, params: _Hyperparameters, previous: Stage | None
    ) -> Stage:
        width, rate = params
        train_fn = partial(
            next_checkpoint,
            trainer,
            priors[width],
            TrainingConfig(rate),
            previous,
            rung.added_epochs,
        )
        name = f"checkpoints/heart_failure_width_{width}_rate_{rate}_rung_{rung.number}"
        settings = {"data_dir": data_dir, "seed": seed, "n_epochs": rung.n_epochs}
        return workspace.materialize(
            name, train_fn, settings, after=[previous] if previous else []
        )

    def evaluate_rung(
        rung: Rung, checkpoints: Mapping[_Hyperparameters, Stage]
    ) -> dict[_Hyperparameters, float | None]:
        width, rate = (
            F.lit(list(values))[F.col("candidate")] for values in zip(*checkpoints)
        )
        scored = apply_networks(
            filter_split(samples, VAL), [*map(checkpoint_weights, checkpoints.values())]
        ).select(
            F.lit(rung.number).alias("rung"),
            rate.alias("learning_rate"),
            width.alias("width"),
            "subject_id",
            F.lit(rung.n_epochs).alias("n_epochs"),
            "label",
            F.col("probabilities")[0].alias("score"),
        )
        scores.append(
            workspace.write(f"scores/heart_failure_rung_{rung.number}", scored)
        )
        auc_rows = roc_auc(
            scores[-1], "score", "label", _Hyperparameters._fields
        ).collect()
        return {_Hyperparameters(*params): auc for *params, auc in auc_rows}

    param_grid = sorted(
        {
            _Hyperparameters(width, float(rate))
            for width, rate in product(widths, learning_rates)
        }
    )
    with trainer_for(filter_split(samples, TRAIN), priors[max(widths)]) as trainer:
        history = successive_halving(
            spark, param_grid, rung_epochs, train_candidate, evaluate_rung
        )

    best_trial = history[-1][0]
    save_network(
        workspace, "heart_failure_halving", checkpoint_weights(best_trial.state)
    )
    rows = [
        (
            trial.rung.number,
            *trial.setting[::-1],
            trial.rung.n_epochs,
            trial.merit,
            rank,
            trial is best_trial,
        )
        for ranked_trials in history
        for rank, trial in enumerate(ranked_trials, start=1)
    ]
    report = workspace.report(
        "heart_failure_halving",
        create_local_table(spark, rows, _LEADERBOARD_SCHEMA).coalesce(1),
    )
    join_keys = ["rung", "learning_rate", "width"]
    return union_all(scores).join(report.select(*join_keys, "val_auc"), join_keys)
