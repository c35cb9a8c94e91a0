"""Dataset splitting and resampling for training and evaluation."""

from chartloom.plans.splits.draws import (
    balanced_sample,
    bootstrap_sample,
    class_margins,
    split_by_patient,
    split_rows,
)

__all__ = [
    "balanced_sample",
    "bootstrap_sample",
    "class_margins",
    "split_by_patient",
    "split_rows",
]
