"""Jobs for chest X-ray images."""

from chartloom.plans.xray.images import (
    count_image_files,
    xray_augmentation,
    xray_compression,
    xray_denoising,
    xray_features,
    xray_pneumonia_model,
    xray_transfer_model,
)

__all__ = [
    "count_image_files",
    "xray_augmentation",
    "xray_compression",
    "xray_denoising",
    "xray_features",
    "xray_pneumonia_model",
    "xray_transfer_model",
]
