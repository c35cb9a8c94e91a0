"""Training, validation and test splits, and resampling to address class imbalance in mortality labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.numeric import int_div
from chartloom.operators import sampling
from chartloom.operators.sampling import MARGIN_SCALE, TRAIN_VAL_TEST
from chartloom.operators.shaping import union_events
from chartloom.sources.tables import scan_parquet
from chartloom.sources.workspace import Workspace


def _read_labelled_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    outcome = F.col("hospital_expire_flag")
    labelled = scan_parquet(spark, data_dir, "admissions").filter(outcome.isin(0, 1))
    return labelled.select("row_id", "hadm_id", outcome.cast("int").alias("label"))


def split_rows(
    spark: SparkSession,
    data_dir: str,
    ratios: Mapping[str, float] = TRAIN_VAL_TEST,
    batch_size: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Randomly assign admissions to exact-size splits and to shuffled batches within each split."""
    admissions = scan_parquet(spark, data_dir, "admissions").select(
        "row_id", "hadm_id", "subject_id"
    )
    split_df = sampling.split_rows(
        admissions, "row_id", ratios, seed, position="position"
    )
    return split_df.drop("row_id").withColumn(
        "batch_no", int_div("position", batch_size)
    )


def split_by_patient(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ratios: Mapping[str, float] = TRAIN_VAL_TEST,
    seed: int = 1234,
) -> DataFrame:
    """Split chart events so that no patient appears in more than one split, and return each row's assignment.

    The full rows are written to ``chart_splits``, partitioned by split.
    """
    split_df = sampling.split_by_patient(
        scan_parquet(spark, data_dir, "chartevents"), "subject_id", ratios, seed
    )
    chart_splits = Workspace(spark, out_dir).write(
        "chart_splits", split_df, partition_by="split"
    )
    return chart_splits.select("row_id", "subject_id", "split")


def balanced_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sample a training set with equal numbers of survivors and deaths, oversampling the minority class."""
    samples = _read_labelled_admissions(spark, data_dir)
    balanced = sampling.balanced_sample(
        samples, "row_id", "label", per_class=samples.count() // 2, seed=seed
    )
    return balanced.select("label", "draw_no", "hadm_id")


def bootstrap_sample(
    spark: SparkSession, data_dir: str, seed: int = 12345
) -> DataFrame:
    """Bootstrap the admissions twice, with observed (``share``) and uniform (``even``) class probabilities."""
    samples = _read_labelled_admissions(spark, data_dir)
    probs_by_mode = {"share": None, "even": {0: 0.5, 1: 0.5}}
    samples_by_mode = {
        mode: sampling.bootstrap_sample(
            samples, "row_id", "label", class_probs=class_probs, seed=seed + seed_offset
        )
        for seed_offset, (mode, class_probs) in enumerate(probs_by_mode.items())
    }
    return union_events(samples_by_mode, tag="mode").select(
        "mode", "draw_no", "hadm_id", "label"
    )


def class_margins(
    spark: SparkSession, data_dir: str, k: float = MARGIN_SCALE
) -> DataFrame:
    """Compute the density-aware loss margin for each mortality class; the minority class gets the larger margin."""
    return sampling.class_margins(
        _read_labelled_admissions(spark, data_dir), "label", k
    )
