"""Streaming metrics for training runs, computed from the inference log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.metrics import (
    to_class_counts,
    confusion_aggregates,
    probability_aggregates,
)
from chartloom.plans.evaluation.predictions import RUN_KEYS, clean_binary_predictions
from chartloom.sources.workspace import Workspace
from chartloom.streaming.runner import (
    FILES_PER_BATCH,
    upsert_streaming_aggregate,
    stream_table,
)

METRICS = ("tp", "fp", "tn", "fn", "f1", "brier")


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``run_metrics`` with confusion matrix counts, F1 and Brier score per run, epoch and split.

    Predictions are deduplicated regardless of how late a duplicate arrives.
    """
    predictions_df = clean_binary_predictions(
        stream_table(spark, data_dir, "inference_log", files_per_batch)
    )
    aggregates = confusion_aggregates() | probability_aggregates()
    metric_exprs = [aggregates[name].alias(name) for name in METRICS]
    metrics_df = (
        to_class_counts(predictions_df, "y_prob", "y_true", RUN_KEYS)
        .groupBy(*RUN_KEYS)
        .agg(*metric_exprs)
    )
    return upsert_streaming_aggregate(
        metrics_df, RUN_KEYS, Workspace(spark, out_dir), "run_metrics"
    )
