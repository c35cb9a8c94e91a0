"""Model evaluation reports from the inference log, per run, epoch and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.vectors import apply_activation, predict_class, softmax_loss
from chartloom.operators.metrics import (
    brier_skill,
    calibration_bins,
    confusion_metrics,
    cross_entropy,
    curve_areas,
    density_aware_batch_loss,
    estimate_roc_auc,
    regression_errors,
)
from chartloom.operators.multilabel import multilabel_scores
from chartloom.operators.sampling import MARGIN_SCALE, TEST, VAL
from chartloom.plans.evaluation.predictions import (
    RUN_KEYS,
    clean_binary_predictions,
    clean_multiclass_predictions,
    clean_multilabel_predictions,
)
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_parquet

# Epochs whose average precision agrees to this many decimals count as tied.
_EPOCH_TIE_DECIMALS = 9


def _read_inference_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_parquet(spark, data_dir, "inference_log")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for binary runs."""
    return confusion_metrics(
        clean_binary_predictions(_read_inference_log(spark, data_dir)),
        "y_prob",
        "y_true",
        RUN_KEYS,
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for binary runs."""
    return curve_areas(
        clean_binary_predictions(_read_inference_log(spark, data_dir)),
        "y_prob",
        "y_true",
        RUN_KEYS,
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for monitoring, without sorting the log."""
    return estimate_roc_auc(
        clean_binary_predictions(_read_inference_log(spark, data_dir)),
        "y_prob",
        "y_true",
        RUN_KEYS,
    )


def probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score, Brier skill score and log loss of the predicted probabilities."""
    return brier_skill(
        clean_binary_predictions(_read_inference_log(spark, data_dir)),
        "y_prob",
        "y_true",
        RUN_KEYS,
    )


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare predicted risk with the observed positive rate in equal-width score bins."""
    return calibration_bins(
        clean_binary_predictions(_read_inference_log(spark, data_dir)),
        "y_prob",
        "y_true",
        RUN_KEYS,
        bins,
    )


def density_aware_loss(
    spark: SparkSession, data_dir: str, k: float = MARGIN_SCALE
) -> DataFrame:
    """Evaluate the density-aware loss of every logged batch."""
    predictions = clean_binary_predictions(
        _read_inference_log(spark, data_dir), "batch_no"
    )
    return density_aware_batch_loss(
        predictions, "y_prob", "y_true", "batch_no", RUN_KEYS, k
    )


def best_epoch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for each run's best epoch by validation average precision, taking the earliest on ties."""
    predictions = clean_binary_predictions(_read_inference_log(spark, data_dir)).filter(
        F.col("split_name").isin(VAL, TEST)
    )
    metrics = curve_areas(predictions, "y_prob", "y_true", RUN_KEYS)

    def get_split_metric(split: str, metric: str):
        return F.max(F.when(F.col("split_name") == split, F.col(metric)))

    epochs = metrics.groupBy("run_name", F.col("epoch_no").alias("best_epoch")).agg(
        get_split_metric(VAL, "average_precision").alias("val_ap"),
        F.coalesce(get_split_metric(TEST, "n"), F.lit(0)).alias("n_test"),
        get_split_metric(TEST, "average_precision").alias("test_ap"),
        get_split_metric(TEST, "roc_auc").alias("test_auc"),
    )
    sort_key = F.struct(-F.round("val_ap", _EPOCH_TIE_DECIMALS), "best_epoch")
    best = F.min_by(F.struct(epochs.columns[1:]), sort_key).alias("best")
    return (
        epochs.filter(F.col("val_ap").isNotNull())
        .groupBy("run_name")
        .agg(best)
        .select("run_name", "best.*")
    )


def softmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute softmax probabilities, the predicted class and cross-entropy from each multiclass sample's logits."""
    return clean_multiclass_predictions(_read_inference_log(spark, data_dir)).select(
        "prediction_id",
        "run_name",
        "y_true",
        apply_activation("logits", "softmax").alias("probabilities"),
        predict_class("logits").alias("predicted"),
        softmax_loss("logits", "y_true").alias("loss"),
    )


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean cross-entropy for multiclass runs, over samples with a valid class label."""
    labelled = clean_multiclass_predictions(
        _read_inference_log(spark, data_dir)
    ).filter(F.col("y_true").between(0, F.size("logits") - 1))
    return labelled.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("n"),
        F.avg((predict_class("logits") == F.col("y_true")).cast("int")).alias(
            "accuracy"
        ),
        F.avg(softmax_loss("logits", "y_true")).alias("cross_entropy"),
    )


def multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the multilabel runs with micro, macro, weighted and per-sample metrics."""
    predictions = snapshot(
        clean_multilabel_predictions(_read_inference_log(spark, data_dir))
    )
    return multilabel_scores(predictions, "label_probs", "targets", RUN_KEYS)


def reconstruction_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reconstruction error of per-visit code probabilities: log loss per person, MSE and MAE."""
    predictions = snapshot(
        clean_multilabel_predictions(_read_inference_log(spark, data_dir))
    )
    losses = cross_entropy(
        predictions, "label_probs", "targets", RUN_KEYS, per="person_id"
    )
    errors = regression_errors(predictions, "label_probs", "targets", RUN_KEYS)
    renamed = losses.withColumnsRenamed(
        {"n": "n_visits", "n_units": "n_persons", "log_loss": "loss_per_person"}
    )
    return renamed.join(errors.drop("half_mse"), list(RUN_KEYS))
