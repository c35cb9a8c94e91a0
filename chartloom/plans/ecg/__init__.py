"""ECG signal processing and rhythm classification."""

from chartloom.plans.ecg.recordings import (
    ecg_conv_pooling,
    ecg_rhythm_model,
    ecg_segments,
    ecg_training_set,
)

__all__ = ["ecg_conv_pooling", "ecg_rhythm_model", "ecg_segments", "ecg_training_set"]
