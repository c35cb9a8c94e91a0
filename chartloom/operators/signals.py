"""Signal segmentation, filtering and feature extraction. Each recording is one row, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from chartloom.functions.signals import window_starts
from chartloom.operators.batches import Columns, map_batches, to_matrix

# Frequency band edges in Hz. Resolution is finest at 4-9 Hz, the range of atrial fibrillation waves.
BAND_EDGES = (0.1, 0.5, 2, 4, 5, 6, 7, 9, 15, 25, 40, 150)
N_INTERVAL_FEATURES = 4
N_RHYTHM_FEATURES = N_INTERVAL_FEATURES + len(BAND_EDGES) - 1

_SIGNALS_PER_BATCH = 64

# NumPy output has no nulls. Declaring this skips Spark's per-value null check and lets Parquet store the lists flat.
_SERIES_TYPE = ArrayType(DoubleType(), containsNull=False)
_FEATURE_SCHEMA = (
    StructType()
    .add("channel", "integer")
    .add("signal", _SERIES_TYPE)
    .add("k_beat", _SERIES_TYPE)
    .add("beat_mean_abs", "double")
    .add("k_rhythm", _SERIES_TYPE)
    .add("k_freq", "double")
)

# A QRS complex lasts about 0.1 seconds, and beats are at least 0.2 seconds apart.
_DEFLECTION_SECONDS = 0.1
_REFRACTORY_SECONDS = 0.2
_BEAT_THRESHOLD = 0.3


def segment_signal(
    df: DataFrame, column: str, length: int, stride: Column | int
) -> DataFrame:
    """Return one row per complete segment, with its ``start_pos``. ``stride`` may vary by row to oversample a class."""
    exploded_df = df.withColumn(
        "start_pos", F.explode(window_starts(column, length, stride))
    )
    return exploded_df.withColumn(
        column, F.slice(column, F.col("start_pos") + 1, length)
    )


def convolve_series(
    df: DataFrame,
    column: str,
    kernels: Sequence[Sequence[float]],
    stride: int = 1,
    padding: int = 0,
) -> DataFrame:
    """Return one row per signal and kernel, with ``kernel_no`` and their cross-correlation as ``response``.

    Signals are padded with ``padding`` zeros at each end. If still shorter than the kernel, the response is empty.
    """
    filter_bank = [np.asarray(taps, dtype=np.float64) for taps in kernels]

    def convolve_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        signals = [
            np.pad(np.asarray(row.values, dtype=np.float64), padding)
            for row in batch[column]
        ]
        for kernel_no, taps in enumerate(filter_bank):
            responses = [
                np.correlate(x, taps)[::stride] if len(x) >= len(taps) else x[:0]
                for x in signals
            ]
            yield {"kernel_no": [kernel_no] * len(signals), "response": responses}

    valid_df = df.filter(F.col(column).isNotNull())
    return map_batches(
        valid_df,
        [column],
        convolve_batch,
        "kernel_no int, response array<double>",
        _SIGNALS_PER_BATCH,
    )


def extract_signal_features(
    df: DataFrame,
    column: str,
    filters: Sequence[Sequence[float]] = ((1.0,),),
    block_len: int = 50,
) -> DataFrame:
    """Apply each filter to equal-length segments and extract features for each ``channel`` at three time scales.

    * Beat: ``k_beat``, the first differences with a leading 0, and ``beat_mean_abs``, their mean absolute value.
    * Rhythm: ``k_rhythm``, the population standard deviation of each complete block of ``block_len`` samples.
    * Frequency: ``k_freq``, the mean power.

    Filters are centred on each sample, with zero padding at the segment boundaries.
    """
    if any(len(taps) % 2 == 0 for taps in filters):
        raise ValueError("a centred filter needs an odd number of taps")

    def compute_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        segments = to_matrix(batch[column])
        n_blocks = segments.shape[1] // block_len
        for channel, taps in enumerate(filters):
            padded_segments = np.pad(segments, [(0, 0), (len(taps) // 2,) * 2])
            signals = np.array(
                [np.correlate(segment, taps) for segment in padded_segments]
            )
            diffs = np.diff(signals, prepend=signals[:, :1])
            yield {
                "channel": [channel] * len(signals),
                "signal": signals,
                "k_beat": diffs,
                "beat_mean_abs": np.abs(diffs).mean(axis=1),
                "k_rhythm": signals[:, : n_blocks * block_len]
                .reshape(len(signals), n_blocks, block_len)
                .std(axis=2),
                "k_freq": np.square(signals).mean(axis=1),
            }

    return map_batches(
        df, [column], compute_features, _FEATURE_SCHEMA, _SIGNALS_PER_BATCH
    )


def extract_rhythm_features(
    df: DataFrame, column: str, sampling_rate: int
) -> DataFrame:
    """Replace each ECG signal with ``features``: mean RR interval, RR variability and log relative band power.

    Features are invariant to gain, offset and polarity. Interval features are 0 with fewer than three beats.
    """

    def compute_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        signals = to_matrix(batch[column])
        rr_stats = [
            _compute_interval_statistics(
                np.diff(_find_beats(x, sampling_rate)) / sampling_rate
            )
            for x in signals
        ]
        yield {
            "features": np.hstack(
                [rr_stats, _compute_log_band_fractions(signals, sampling_rate)]
            )
        }

    return map_batches(
        df, [column], compute_features, "features array<double>", _SIGNALS_PER_BATCH
    )


def _find_beats(signal: np.ndarray, sampling_rate: int) -> np.ndarray:
    """Find beat onset indices by thresholding the smoothed squared slope, as in the Pan-Tompkins detector."""
    width = max(int(_DEFLECTION_SECONDS * sampling_rate), 6)
    slope = np.correlate(signal, np.repeat([-1.0, 1.0], width // 6))
    energy = np.convolve(slope**2, np.hanning(width), "same")
    candidates = np.flatnonzero(energy > _BEAT_THRESHOLD * np.quantile(energy, 0.98))
    return candidates[
        np.diff(candidates, prepend=0) > _REFRACTORY_SECONDS * sampling_rate - width
    ]


def _compute_interval_statistics(intervals: np.ndarray) -> list[float]:
    if len(intervals) < 2:
        return [0.0] * N_INTERVAL_FEATURES
    rel_diffs = np.abs(np.diff(intervals)) / intervals.mean()
    return [
        intervals.mean(),
        *np.sqrt(
            [intervals.std() / intervals.mean(), rel_diffs.mean(), np.median(rel_diffs)]
        ),
    ]


def _compute_log_band_fractions(signals: np.ndarray, sampling_rate: int) -> np.ndarray:
    power = np.abs(np.fft.rfft(signals)) ** 2 + 1e-9
    band_indices = np.digitize(
        np.fft.rfftfreq(signals.shape[1], 1 / sampling_rate), BAND_EDGES
    )
    band_power = np.column_stack(
        [power[:, band_indices == i].sum(axis=1) for i in range(1, len(BAND_EDGES))]
    )
    return np.log(band_power / band_power.sum(axis=1, keepdims=True) + 1e-6)
