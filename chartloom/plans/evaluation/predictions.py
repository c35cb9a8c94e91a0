"""Validation and deduplication of the inference log by task type. The filters also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import multi_hot
from chartloom.functions.vectors import all_finite

RUN_KEYS = ("run_name", "epoch_no", "split_name")


def _deduplicate_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate predictions. Duplicates are exact copies, so they can be combined before the shuffle."""
    return predictions.select("prediction_id", *RUN_KEYS, *columns).distinct()


def clean_binary_predictions(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated binary predictions with a label of 0 or 1 and a probability in [0, 1]."""
    is_valid = (
        (F.col("task") == "binary")
        & F.col("y_true").isin(0, 1)
        & F.col("y_prob").between(0, 1)
    )
    return _deduplicate_predictions(
        log.filter(is_valid), "y_true", "y_prob", *extra_cols
    )


def clean_multiclass_predictions(log: DataFrame) -> DataFrame:
    """Return deduplicated multiclass predictions whose logits are all finite."""
    return _deduplicate_predictions(
        log.filter((F.col("task") == "multiclass") & all_finite("logits")),
        "y_true",
        "logits",
    )


def clean_multilabel_predictions(log: DataFrame) -> DataFrame:
    """Return deduplicated multilabel predictions with probabilities in [0, 1] and labels as multi-hot ``targets``."""
    in_range = (
        all_finite("label_probs")
        & (F.array_min("label_probs") >= 0)
        & (F.array_max("label_probs") <= 1)
    )
    valid_predictions = log.filter(
        (F.col("task") == "multilabel") & F.col("true_labels").isNotNull() & in_range
    )
    deduplicated = _deduplicate_predictions(
        valid_predictions, "person_id", "true_labels", "label_probs"
    )
    return deduplicated.withColumn(
        "targets", multi_hot("true_labels", F.size("label_probs"))
    ).drop("true_labels")
