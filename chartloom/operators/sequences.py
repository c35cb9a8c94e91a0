"""Aggregate rows into ordered, nested sequences and pad them into uniformly shaped batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import (
    collect_in_order,
    pad_sequences,
    padding_mask,
    reverse_sequences,
)
from chartloom.operators.sampling import assign_batches
from chartloom.operators.shaping import repartition_before_expansion


def build_hourly_sequences(
    df: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Build one row per group, with its sorted non-empty ``hours`` and each hour's sorted distinct values as ``name``.

    Values are deduplicated per hour before the shuffle, so row size is bounded by hours times
    vocabulary size, regardless of the number of readings.
    """
    hourly_values = df.groupBy(*by, "hour").agg(
        F.sort_array(F.collect_set(value)).alias(name)
    )
    steps = F.sort_array(F.collect_list(F.struct("hour", name)))
    return hourly_values.groupBy(*by).agg(
        steps["hour"].alias("hours"), steps[name].alias(name)
    )


def collect_patient_visits(
    visits: DataFrame,
    list_columns: Mapping[str, str],
    order: str = "visit_no",
    first: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per patient, with ``n_visits`` and a visit-ordered array per entry in ``list_columns``.

    The columns in ``first`` are taken from the earliest visit.
    """
    return visits.groupBy("subject_id").agg(
        *(
            collect_in_order(column, order).alias(name)
            for name, column in list_columns.items()
        ),
        F.count("*").cast("int").alias("n_visits"),
        *(F.min_by(column, order).alias(column) for column in first),
    )


def pad_batches(
    df: DataFrame, key: str, column: str, batch_size: int, seed: int | None = None
) -> DataFrame:
    """Batch ragged sequences and pad each to its batch's maximum sequence length and codes per step.

    Adds ``batch_no``, ``n_steps``, the padded ``x`` and its ``mask``. Also adds ``rev_x`` and ``rev_mask``,
    with the non-padding steps reversed, for the backward direction of a bidirectional model.
    """
    max_codes_per_step = F.array_max(F.transform(column, F.size))
    shapes = df.select(
        key, F.size(column).alias("n_steps"), max_codes_per_step.alias("_codes")
    )
    batch_window = Window.partitionBy("batch_no")
    batches = assign_batches(shapes, key, batch_size, seed).select(
        key,
        "batch_no",
        "n_steps",
        F.max("n_steps").over(batch_window).alias("_steps"),
        F.zeroifnull(F.max("_codes").over(batch_window)).alias("_codes"),
    )
    batched_df = (
        repartition_before_expansion(df, key)
        .join(batches, key)
        .select(*df.columns, *batches.columns[1:])
    )
    padded_df = batched_df.withColumns(
        {
            "x": pad_sequences(column, "_steps", "_codes"),
            "mask": padding_mask(column, "_steps", "_codes"),
        }
    )
    bidirectional_df = padded_df.withColumns(
        {
            "rev_x": reverse_sequences("x", "n_steps"),
            "rev_mask": reverse_sequences("mask", "n_steps"),
        }
    )
    return bidirectional_df.drop("_steps", "_codes")
