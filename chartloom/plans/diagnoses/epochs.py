"""Train the heart failure classifier with per-epoch checkpointing and metric logging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.models.network import (
    TrainingConfig,
    Weights,
    initial_weights,
    weights_from_bytes,
    weights_to_bytes,
)
from chartloom.models.training import (
    Trainer,
    apply_networks,
    compute_base_rates,
    trainer_for,
)
from chartloom.operators.metrics import binary_metrics
from chartloom.operators.sampling import DEFAULT_SEED, TRAIN, VAL
from chartloom.operators.shaping import union_all
from chartloom.plans.diagnoses.heart_failure import build_network_samples
from chartloom.plans.experiments import filter_split, save_network
from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Stage, Workspace

METRICS = ("log_loss", "roc_auc", "precision", "recall", "f1")
NETWORK_WIDTH = 16


def epoch_training_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = 5,
    monitor: str = "roc_auc",
    learning_rate: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a heart failure classifier and return patient scores and metrics for each epoch.

    An epoch is one full-batch gradient step. After each epoch, weights are saved to ``checkpoints`` and metrics are
    reported. Rerunning with the same ``out_dir`` resumes from the last checkpoint. The epoch with the best validation
    ``monitor`` metric (the earliest on ties) is flagged and saved as ``models/heart_failure_best_epoch``.
    """
    if monitor not in METRICS or epochs < 1:
        raise ValueError(
            f"needs at least one epoch, and one of {', '.join(METRICS)} to monitor"
        )
    workspace = Workspace(spark, out_dir)
    samples, n_inputs = build_network_samples(spark, data_dir, workspace, seed)
    prior = initial_weights(
        n_inputs,
        NETWORK_WIDTH,
        compute_base_rates(filter_split(samples, TRAIN), 1),
        seed,
    )
    settings = {"data_dir": data_dir, "seed": seed, "learning_rate": learning_rate}
    config = TrainingConfig(learning_rate)

    checkpoints, scores, metrics = [], [], []
    with trainer_for(filter_split(samples, TRAIN), prior) as trainer:
        for epoch_no in range(1, epochs + 1):
            name, upstream = f"heart_failure_epoch_{epoch_no}", checkpoints[-1:]
            train_epoch = partial(next_checkpoint, trainer, prior, config, *upstream)
            checkpoints.append(
                workspace.materialize(
                    f"checkpoints/{name}", train_epoch, settings, after=upstream
                )
            )
            scored = _score_epoch(
                samples, checkpoint_weights(checkpoints[-1]), epoch_no
            )
            scores.append(workspace.write(f"scores/{name}", scored))
            metrics.append(
                workspace.report(
                    name, binary_metrics(scores[-1], by=["epoch_no", "split"])
                )
            )

    metrics_log = union_all(metrics).select("epoch_no", "split", *METRICS)
    metric_order = (
        F.asc_nulls_last(monitor)
        if monitor == "log_loss"
        else F.desc_nulls_last(monitor)
    )
    best_epoch = (
        filter_split(metrics_log, VAL).orderBy(metric_order, "epoch_no").first() or [1]
    )[0]
    save_network(
        workspace,
        "heart_failure_best_epoch",
        checkpoint_weights(checkpoints[best_epoch - 1]),
    )
    results = union_all(scores).join(metrics_log, ["epoch_no", "split"])
    return results.select(
        *scores[0].columns, *METRICS, (F.col("epoch_no") == best_epoch).alias("is_best")
    )


def checkpoint_weights(checkpoint: Stage) -> Weights:
    """Load the weights from a saved checkpoint."""
    return weights_from_bytes(checkpoint.rows.first()["weights"])


def next_checkpoint(
    trainer: Trainer,
    prior: Weights,
    recipe: TrainingConfig,
    last: Stage | None = None,
    epochs: int = 1,
) -> DataFrame:
    """Train for ``epochs`` epochs, resuming from the ``last`` checkpoint if given, and return the new checkpoint."""
    fit = trainer.train(
        prior, recipe, start=last and checkpoint_weights(last), n_steps=epochs
    )
    return create_local_table(
        trainer.shards.sparkSession, [[weights_to_bytes(fit.weights)]], "weights binary"
    )


def _score_epoch(samples: DataFrame, weights: Weights, epoch_no: int) -> DataFrame:
    score = F.col("probabilities")[0].alias("score")
    scored = apply_networks(samples, [weights])
    return scored.select(
        F.lit(epoch_no).alias("epoch_no"), "subject_id", "label", "split", score
    )
