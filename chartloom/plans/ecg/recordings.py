"""Segmentation, filtering, feature extraction and arrhythmia detection for single-lead ECG recordings."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.signals import pool_series, standardize
from chartloom.functions.vectors import has_no_nulls
from chartloom.operators.sampling import DEFAULT_SEED, TRAIN_VAL_TEST, split_rows
from chartloom.operators.shaping import require_min_length, spread
from chartloom.operators.signals import (
    N_RHYTHM_FEATURES,
    convolve_series,
    extract_rhythm_features,
    segment_signal,
    extract_signal_features,
)
from chartloom.plans.experiments import run_experiment
from chartloom.session import temporary_settings
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_parquet
from chartloom.sources.workspace import Workspace

SAMPLING_RATE = 300
SEGMENT_LENGTH = 10 * SAMPLING_RATE

# Irregular rhythms are the minority class, so oversample them 10x with a shorter stride.
NORMAL_STRIDE, IRREGULAR_STRIDE = 500, 50

# Four 33-tap cosine filters: a moving average and three bands of increasing frequency.
COSINE_BANK = tuple(
    tuple(math.cos(2 * math.pi * band * j / 33) / 33 for j in range(-16, 17))
    for band in range(4)
)
SHAPE_KERNELS = {"smooth": (1 / 32,) * 32, "edge": (-1 / 32,) * 16 + (1 / 32,) * 16}

# Overlapping segments share most of their values, 24 kB apart. Zstandard deduplicates these repeats within a
# plain-encoded page. Keep page and row group sizes modest: each task buffers a row group and its open pages per split.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size": str(2**21),
    "parquet.block.size": str(2**25),
}

# By default Parquet wraps every array element in a group. The legacy format stores arrays without nulls as plain
# repeated values, which is much cheaper to write. Spark only accepts this as a session config, not a write option.
_LEGACY_PARQUET_SETTINGS = {"spark.sql.parquet.writeLegacyFormat": "true"}


def _read_complete_recordings(
    spark: SparkSession, data_dir: str, min_samples: int
) -> DataFrame:
    recordings = require_min_length(
        scan_parquet(spark, data_dir, "ecg_records"), ["samples"], min_samples
    )
    return recordings.filter(has_no_nulls("samples"))


def _read_trainable_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    has_variance = F.array_min("samples") < F.array_max("samples")
    return _read_complete_recordings(spark, data_dir, SEGMENT_LENGTH).filter(
        F.col("label").isin(0, 1) & has_variance
    )


def _segment_recordings(recordings: DataFrame) -> DataFrame:
    standardized = recordings.withColumn("signal", standardize("samples")).drop(
        "samples"
    )
    stride = F.when(F.col("label") == 1, IRREGULAR_STRIDE).otherwise(NORMAL_STRIDE)
    return segment_signal(standardized, "signal", SEGMENT_LENGTH, stride)


def _split_segments(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Split by recording before segmenting, so overlapping segments cannot leak test data into training."""
    recordings = _read_trainable_recordings(spark, data_dir)
    return _segment_recordings(
        spread(split_rows(recordings, "record_id", TRAIN_VAL_TEST, seed))
    )


def ecg_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each labelled recording and segment it into overlapping ten-second windows."""
    return _segment_recordings(
        spread(_read_trainable_recordings(spark, data_dir))
    ).select("record_id", "start_pos", "label", "signal")


def ecg_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    taps: Sequence[Sequence[float]] = COSINE_BANK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Filter each segment into one channel per row of ``taps`` and extract beat, rhythm and frequency features.

    Writes ``ecg_training_set`` with the full signals, partitioned by split. The result omits the large array columns.
    """
    features = extract_signal_features(
        _split_segments(spark, data_dir, seed), "signal", taps
    )
    with temporary_settings(spark, _LEGACY_PARQUET_SETTINGS):
        training_set = Workspace(spark, out_dir).write(
            "ecg_training_set", features, "split", _SEGMENT_WRITE_OPTIONS
        )
    return training_set.select(
        "record_id",
        "start_pos",
        "channel",
        "label",
        "split",
        "beat_mean_abs",
        "k_rhythm",
        "k_freq",
    )


def ecg_conv_pooling(
    spark: SparkSession,
    data_dir: str,
    kernels: Mapping[str, Sequence[float]] = SHAPE_KERNELS,
    stride: int = 2,
    pool_size: int = 50,
    pool_stride: int = 25,
) -> DataFrame:
    """Convolve every raw recording with each named kernel, then apply windowed and global pooling."""
    recordings = _read_complete_recordings(
        spark, data_dir, max(map(len, kernels.values()))
    ).select("record_id", "samples")
    return convolve_series(
        spread(recordings), "samples", list(kernels.values()), stride
    ).select(
        "record_id",
        F.lit(list(kernels))[F.col("kernel_no")].alias("kernel"),
        F.size("response").alias("n_responses"),
        pool_series("response", "max", pool_size, pool_stride).alias("max_pooled"),
        pool_series("response", "mean", pool_size, pool_stride).alias("mean_pooled"),
        pool_series("response", "max").alias("global_max"),
        pool_series("response", "sum").alias("global_sum"),
    )


def ecg_rhythm_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate an arrhythmia classifier on each segment's beat interval variability."""
    samples = snapshot(
        extract_rhythm_features(
            _split_segments(spark, data_dir, seed), "signal", SAMPLING_RATE
        )
    )
    scores = run_experiment(
        Workspace(spark, out_dir), "ecg_rhythm", samples, width=N_RHYTHM_FEATURES
    )
    return scores.select("record_id", "start_pos", "label", "split", "score")
