"""2D PCA projection of ICU patients, in which patients with similar tokens are close together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.models.power_iteration import compute_leading_axes
from chartloom.plans.icu.build import DEFAULT_HOURS
from chartloom.plans.icu.episodes import open_build
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table

AXES = ("x", "y")


def episode_patient_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    seed: int = 0,
) -> DataFrame:
    """Project each patient's token set onto the top two principal components, to compare survivors and non-survivors.

    Each patient's tokens from all hours are multi-hot encoded over the full vocabulary; the label is not a feature.
    Writes each token's mean and loadings to ``patient_map_tokens`` and reports each component's explained variance.
    """
    build = open_build(spark, data_dir, out_dir, time_h)
    tokens = F.sort_array(F.array_distinct(F.flatten("itemidx"))).alias("tokens")
    patients = snapshot(
        build.sequences.rows.select("subject_id", "mortality_tf", tokens)
    )
    pca = compute_leading_axes(
        patients, "tokens", build.vocabulary.n_rows, len(AXES), seed=seed
    )

    columns = {"token_idx": np.arange(len(pca.mean), dtype=np.int32), "mean": pca.mean}
    weights = pa.table(
        columns | {f"{name}_weight": axis for name, axis in zip(AXES, pca.axes)}
    )
    build.workspace.write(
        "patient_map_tokens",
        build.vocabulary.rows.join(spark.createDataFrame(weights), "token_idx"),
    )
    variances = [
        (name, variance, pca.n_passes) for name, variance in zip(AXES, pca.variances)
    ]
    build.workspace.report(
        "patient_map",
        create_local_table(
            spark, variances, "axis string, variance double, n_passes int"
        ),
    )

    projected_df = pca.project(
        patients.withColumn("n_tokens", F.size("tokens")), "tokens"
    )
    return projected_df.withColumns(
        {name: F.col("coordinates")[i] for i, name in enumerate(AXES)}
    ).drop("coordinates")
