"""Predict in-hospital mortality from the diagnosis categories of a patient's visits."""

from __future__ import annotations

from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import flatten_by_recency
from chartloom.functions.numeric import predict_label
from chartloom.functions.vectors import vector_literal
from chartloom.models.perceptron import EpochResult, apply_perceptrons, train_perceptron
from chartloom.models.training import max_networks_per_pass
from chartloom.operators.metrics import binary_metrics
from chartloom.operators.sampling import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    TRAIN_TEST,
    split_rows,
)
from chartloom.operators.shaping import union_all
from chartloom.operators.visits import get_visit_at
from chartloom.plans.diagnoses.visits import (
    DiagnosisCohort,
    collect_multi_visit_patients,
)
from chartloom.plans.experiments import (
    filter_split,
    publish_scores,
    run_experiment,
    save_network,
)
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Workspace

TEST_METRICS = ("accuracy", "roc_auc", "precision", "recall", "f1")


def _split_last_visits(cohort: DiagnosisCohort, seed: int) -> DataFrame:
    last_visits = get_visit_at(cohort.visits, -1)
    samples = last_visits.select(
        "subject_id",
        F.col("mortality").alias("label"),
        F.col("codes").alias("features"),
    )
    return split_rows(snapshot(samples), "subject_id", TRAIN_TEST, seed)


def last_visit_mortality_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict in-hospital mortality from the diagnosis categories of each patient's last visit."""
    samples = _split_last_visits(DiagnosisCohort(spark, data_dir), seed)
    scores = run_experiment(Workspace(spark, out_dir), "last_visit_mortality", samples)
    return scores.withColumn("predicted", predict_label("score"))


def mortality_perceptron(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    width: int = 16,
    epochs: int = 60,
    dropout: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict in-hospital mortality from each patient's last visit with a two-layer perceptron.

    Each row includes the hidden activations and output layer parameters, so its score can be recomputed from that row
    alone. Per-epoch training loss and test metrics are reported as ``mortality_perceptron_epochs``; test metrics never
    affect training. The final network is saved, along with its input vocabulary as ``perceptron_categories``.
    """
    workspace = Workspace(spark, out_dir)
    cohort = DiagnosisCohort(spark, data_dir)
    samples = _split_last_visits(cohort, seed).withColumnRenamed("features", "inputs")
    n_inputs = workspace.write("perceptron_categories", cohort.vocabulary).count()
    epoch_results = train_perceptron(
        filter_split(samples, TRAIN),
        "subject_id",
        n_inputs,
        width,
        epochs,
        dropout,
        seed=seed,
    )
    reports = []
    for first_epoch in epoch_results:
        epoch_batch = list(
            islice(
                chain([first_epoch], epoch_results),
                max_networks_per_pass(first_epoch.weights),
            )
        )
        reports.append(_evaluate_epochs(filter_split(samples, TEST), epoch_batch))
    workspace.report("mortality_perceptron_epochs", union_all(reports))

    weights = epoch_batch[-1].weights
    save_network(workspace, "mortality_perceptron", weights)
    scored = apply_perceptrons(samples, [weights]).select(
        "subject_id",
        "label",
        "split",
        "hidden",
        vector_literal(weights["output"][:, 0]).alias("output_weights"),
        F.lit(float(weights["output_bias"][0])).alias("output_bias"),
        "score",
        predict_label("score").alias("predicted"),
    )
    return publish_scores(workspace, "mortality_perceptron", scored)


def _evaluate_epochs(test_samples: DataFrame, epochs: list[EpochResult]) -> DataFrame:
    losses = create_local_table(
        test_samples.sparkSession,
        [epoch[:2] for epoch in epochs],
        "epoch_no int, train_loss double",
    )
    scored = apply_perceptrons(
        test_samples.select("inputs", "label"), [epoch.weights for epoch in epochs]
    )
    epoch_scores = scored.withColumn("epoch_no", F.col("candidate") + epochs[0].number)
    return losses.join(
        binary_metrics(epoch_scores, by=["epoch_no"]).select("epoch_no", *TEST_METRICS),
        "epoch_no",
        "left",
    )


def visit_history_mortality_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict in-hospital mortality from the full visit history of patients with multiple visits.

    Each category yields two features: the category alone and the category tagged with its recency in visits.
    This captures both the full history and its order.
    """
    recency_features = flatten_by_recency(
        "visits", lambda code, visits_ago: F.concat_ws("@", code, visits_ago)
    )
    features = F.concat(
        F.flatten("visits").cast("array<string>"), recency_features
    ).alias("features")
    histories = collect_multi_visit_patients(DiagnosisCohort(spark, data_dir).visits)
    samples = histories.select(
        "subject_id", "n_visits", F.col("mortality").alias("label"), features
    )
    split_samples = split_rows(
        snapshot(samples), "subject_id", {TRAIN: 0.7, TEST: 0.3}, seed
    )
    return run_experiment(
        Workspace(spark, out_dir), "visit_history_mortality", split_samples
    )
