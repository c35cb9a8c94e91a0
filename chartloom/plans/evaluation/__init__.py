"""Evaluation metrics for predictions logged by external models."""

from chartloom.plans.evaluation.reports import (
    approx_roc_auc,
    best_epoch_report,
    calibration_table,
    classification_metrics,
    density_aware_loss,
    multiclass_metrics,
    multilabel_metrics,
    probability_scores,
    ranking_metrics,
    reconstruction_losses,
    softmax_predictions,
)

__all__ = [
    "approx_roc_auc",
    "best_epoch_report",
    "calibration_table",
    "classification_metrics",
    "density_aware_loss",
    "multiclass_metrics",
    "multilabel_metrics",
    "probability_scores",
    "ranking_metrics",
    "reconstruction_losses",
    "softmax_predictions",
]
