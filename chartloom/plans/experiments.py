"""Shared steps for model training and evaluation jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.models.classifiers import Classifier, fit_classifier
from chartloom.models.descent import FitHistory
from chartloom.models.network import Weights, weights_to_bytes
from chartloom.operators.metrics import binary_metrics
from chartloom.operators.sampling import TRAIN
from chartloom.session import run_concurrently
from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Workspace


def filter_split(samples: DataFrame, split: str) -> DataFrame:
    """Return the samples that belong to the given split."""
    return samples.filter(F.col("split") == split)


def run_experiment(
    workspace: Workspace, name: str, samples: DataFrame, **options: Any
) -> DataFrame:
    """Fit a classifier on the training split of materialized ``samples`` and pass it to ``publish_classifier``."""
    return publish_classifier(
        workspace,
        name,
        fit_classifier(filter_split(samples, TRAIN), **options),
        samples,
    )


def publish_classifier(
    workspace: Workspace, name: str, classifier: Classifier, samples: DataFrame
) -> DataFrame:
    """Save the model to ``models/<name>``, report its training history, and publish scores for all samples."""
    *_, scores = run_concurrently(
        workspace.spark,
        lambda: report_fits(workspace, name, {name: classifier.progress}),
        lambda: classifier.save(workspace.new_path(f"models/{name}")),
        lambda: publish_scores(workspace, name, classifier.score(samples)),
    )
    return scores


def publish_scores(
    workspace: Workspace,
    name: str,
    scored_df: DataFrame,
    by: Sequence[str] = ("split",),
) -> DataFrame:
    """Write scored samples to ``scores/<name>`` and their metrics, grouped by ``by``, to ``reports/<name>``."""
    scores = workspace.write(f"scores/{name}", scored_df)
    workspace.report(name, binary_metrics(scores, by=list(by)))
    return scores


def report_fits(
    workspace: Workspace, name: str, histories: Mapping[str, FitHistory]
) -> DataFrame:
    """Write each model's per-iteration training loss and convergence status to the ``<name>_fit`` report."""
    rows = [
        (model_name, iteration, float(loss), bool(history.converged))
        for model_name, history in histories.items()
        for iteration, loss in enumerate(history.losses)
    ]
    loss_df = create_local_table(
        workspace.spark,
        rows,
        "model string, iteration int, loss double, converged boolean",
    )
    return workspace.report(f"{name}_fit", loss_df.coalesce(1))


def save_network(workspace: Workspace, name: str, weights: Weights) -> str:
    """Save network weights under ``models/<name>`` and return the file path."""
    return workspace.write_file(
        f"models/{name}", "weights.npz", weights_to_bytes(weights)
    )
