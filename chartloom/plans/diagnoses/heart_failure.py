"""Predict heart failure from a patient's other diagnoses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order
from chartloom.functions.codes import icd9_category
from chartloom.models.classifiers import fit_classifier
from chartloom.models.network import TrainingConfig, initial_weights
from chartloom.models.training import (
    apply_networks,
    binary_targets,
    compute_base_rates,
    trainer_for,
)
from chartloom.operators.joins import attach_summary, row_count
from chartloom.operators.metrics import binary_metrics, roc_auc
from chartloom.operators.ordering import get_top_rows
from chartloom.operators.sampling import DEFAULT_SEED, TRAIN, VAL, split_rows
from chartloom.operators.shaping import drop_incomplete
from chartloom.operators.vocabulary import build_vocabulary, encode_tokens
from chartloom.plans.experiments import filter_split, report_fits, run_experiment
from chartloom.session import run_concurrently
from chartloom.sources.coded_tables import DIAGNOSES, load_stacked_events
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_parquet, create_local_table
from chartloom.sources.workspace import Workspace

HEART_FAILURE = "428"
TRAIN_VAL = {TRAIN: 0.8, VAL: 0.2}
LEARNING_RATES = (1.0, 0.001)
WIDTHS = (4, 128)


def heart_failure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagnosed patient's heart failure ``label``, other ``categories`` and per-category ``n_rows``."""
    diagnoses = load_stacked_events(
        scan_parquet(spark, data_dir, "visit_codes"), [DIAGNOSES]
    )
    grouped = drop_incomplete(diagnoses, ["subject_id"]).groupBy(
        "subject_id", icd9_category("code").alias("category")
    )
    is_other_category = F.col("category") != HEART_FAILURE
    category_counts = collect_in_order(
        F.struct("category", "count"), where=is_other_category
    )
    return (
        grouped.count()
        .groupBy("subject_id")
        .agg(
            F.bool_or(~is_other_category).cast("int").alias("label"),
            category_counts["category"].alias("categories"),
            category_counts["count"].alias("n_rows"),
        )
    )


def _split_records(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    records = heart_failure_records(spark, data_dir).select(
        "subject_id",
        "label",
        F.size("categories").alias("n_categories"),
        F.col("categories").alias("features"),
    )
    return split_rows(snapshot(records), "subject_id", TRAIN_VAL, seed)


def build_network_samples(
    spark: SparkSession, data_dir: str, workspace: Workspace, seed: int
) -> tuple[DataFrame, int]:
    """Return the train/validation samples with categories encoded as ``inputs``, and the vocabulary size.

    The vocabulary has one index per category in the training split and is saved as ``heart_failure_categories``.
    """
    records = _split_records(spark, data_dir, seed)
    key_cols = ["subject_id", "label", "split"]
    vocabulary = workspace.materialize(
        "heart_failure_categories",
        lambda: build_vocabulary(filter_split(records, TRAIN), "features"),
        settings={"data_dir": data_dir, "seed": seed},
    )
    samples = snapshot(
        encode_tokens(records, vocabulary.rows, "features", "inputs", key=key_cols)
    )
    return samples.withColumn("targets", binary_targets("label")), vocabulary.n_rows


def heart_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate a heart failure classifier, excluding the heart failure diagnosis from the features."""
    samples = _split_records(spark, data_dir, seed)
    return run_experiment(Workspace(spark, out_dir), "heart_failure", samples)


def heart_failure_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learning_rates: Sequence[float] = LEARNING_RATES,
    widths: Sequence[int] = WIDTHS,
    epochs: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search learning rates and widths on a single split and flag the candidate with the best validation ROC AUC.

    Each candidate trains for ``epochs`` full-batch gradient steps. Ties are broken by smaller width, then smaller
    learning rate. Validation scores for all candidates are saved as ``scores/heart_failure_grid``.
    """
    workspace = Workspace(spark, out_dir)
    grid = list(product(learning_rates, widths))
    samples, n_inputs = build_network_samples(spark, data_dir, workspace, seed)
    base_rate = compute_base_rates(filter_split(samples, TRAIN), 1)
    priors = {
        width: initial_weights(n_inputs, width, base_rate, seed) for width in widths
    }
    with trainer_for(filter_split(samples, TRAIN), priors[max(widths)]) as trainer:
        tasks = (
            partial(trainer.train, priors[width], TrainingConfig(rate), n_steps=epochs)
            for rate, width in grid
        )
        fits = run_concurrently(spark, *tasks)
    names = (f"rate {rate}, width {width}" for rate, width in grid)
    report_fits(
        workspace,
        "heart_failure_grid",
        {name: fit.progress for name, fit in zip(names, fits)},
    )

    networks = [fit.weights for fit in fits]
    candidate_rows = [(index, *params) for index, params in enumerate(grid)]
    candidates = create_local_table(
        spark, candidate_rows, "candidate int, learning_rate double, width int"
    )
    scored = apply_networks(filter_split(samples, VAL), networks).withColumn(
        "score", F.col("probabilities")[0]
    )
    candidate_scores = scored.join(candidates, "candidate").select(
        *candidates.columns, "subject_id", "label", "score"
    )
    scores = workspace.write("scores/heart_failure_grid", candidate_scores)

    aucs = candidates.join(
        roc_auc(scores, "score", "label", ["candidate"]), "candidate", "left"
    )
    return get_top_rows(
        aucs, [F.desc_nulls_last("roc_auc"), "width", "learning_rate"], len(grid)
    ).select(
        "learning_rate",
        "width",
        *(
            row_count(filter_split(samples, split)).alias(f"n_{split}")
            for split in (TRAIN, VAL)
        ),
        F.col("roc_auc").alias("val_auc"),
        (F.col("rank") == 1).alias("is_best"),
    )


def score_synthetic_records(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Evaluate how well synthetic patients match their intended labels.

    Train a classifier to predict ``label`` from ``categories`` on all ``real`` records, then add a ``score`` to each
    ``synthetic`` record. Every row also includes the overall ``roc_auc`` and ``accuracy`` against ``intended_label``.
    """
    classifier = fit_classifier(real.withColumn("features", F.col("categories")))
    scores = snapshot(
        classifier.score(synthetic.withColumn("features", F.col("categories")))
    )
    return attach_summary(
        scores,
        binary_metrics(scores, label="intended_label").select("roc_auc", "accuracy"),
        [],
    )
