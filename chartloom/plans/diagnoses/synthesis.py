"""Synthetic patient records, with and without heart failure, modelled on real diagnoses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.randomness import random_bits
from chartloom.models.mixture import Mixture, fit_mixture
from chartloom.models.network import Weights, weights_from_bytes
from chartloom.operators.batches import Columns, map_batches
from chartloom.operators.vocabulary import build_vocabulary, encode_tokens
from chartloom.plans.diagnoses.heart_failure import (
    heart_failure_records,
    score_synthetic_records,
)
from chartloom.plans.experiments import report_fits, save_network
from chartloom.session import map_concurrently
from chartloom.sources import filesystem
from chartloom.sources.scratch import snapshot
from chartloom.sources.workspace import Workspace

PATIENT_TYPES = 16
SEED = 123


def synthetic_patient_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_label: int | None = None,
    n_types: int = PATIENT_TYPES,
    seed: int = SEED,
) -> DataFrame:
    """Generate diagnosis category sets per heart failure label and score them with a model trained on real records.

    Generates ``per_label`` records for each observed label, by default half the number of real patients. Saves the
    generator to ``models/patient_generator`` and reports ROC AUC and accuracy as ``synthetic_records``.
    """
    workspace = Workspace(spark, out_dir)
    real_records = snapshot(heart_failure_records(spark, data_dir))
    path = save_network(
        workspace,
        "patient_generator",
        _fit_generator(workspace, real_records, n_types, seed),
    )
    generated = generate_records(
        spark, path, real_records.count() // 2 if per_label is None else per_label, seed
    )
    scored = score_synthetic_records(real_records, generated)
    workspace.report("synthetic_records", scored.select("roc_auc", "accuracy").limit(1))
    return scored.drop("roc_auc", "accuracy")


def _fit_generator(
    workspace: Workspace, records: DataFrame, n_types: int, seed: int
) -> Weights:
    """Fit one mixture model per label and return the parameters, labels and category names as arrays."""
    vocabulary, labels = build_vocabulary(records, "categories"), records.select(
        "label"
    ).distinct().orderBy("label")
    n_categories, labels = vocabulary.count(), [
        row["label"] for row in labels.collect()
    ]
    encoded = snapshot(
        encode_tokens(
            records, vocabulary, "categories", "codes", key=["subject_id", "label"]
        )
    )
    label_dfs = [encoded.filter(F.col("label") == label) for label in labels]
    fits = map_concurrently(
        workspace.spark,
        lambda df: fit_mixture(df, n_categories, n_types, seed),
        label_dfs,
    )
    report_fits(
        workspace,
        "patient_generator",
        {f"label {n}": progress for n, (_, progress) in zip(labels, fits)},
    )
    # Safe to collect to the driver: the vocabulary is smaller than the weights, whose size was checked during fitting.
    category_names = vocabulary.toArrow().sort_by("token_idx")["token"].to_pylist()
    params = {
        field: np.array([getattr(mixture, field) for mixture, _ in fits])
        for field in Mixture._fields
    }
    return {
        "labels": np.array(labels, int),
        "categories": np.array(category_names, str),
        **params,
    }


def generate_records(
    spark: SparkSession, generator_file: str, per_label: int, seed: int = SEED
) -> DataFrame:
    """Sample ``per_label`` records for each label from a saved generator, without reading any real records."""
    generator = weights_from_bytes(filesystem.read_bytes(spark, generator_file))
    generator_bc = spark.sparkContext.broadcast(generator)
    labels = generator["labels"].tolist()

    def sample_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        mixtures = dict(
            zip(
                labels,
                map(
                    Mixture, generator_bc.value["shares"], generator_bc.value["chances"]
                ),
            )
        )
        rows = zip(batch["intended_label"].to_pylist(), batch["seed"].to_pylist())
        yield {
            "categories": [
                generator_bc.value["categories"][
                    mixtures[label].draw(row_seed)
                ].tolist()
                for label, row_seed in rows
            ]
        }

    label_col = F.explode(F.lit(labels).cast("array<int>")).alias("intended_label")
    record_keys = spark.range(per_label).select(
        label_col, F.col("id").alias("record_no")
    )
    seeded = record_keys.withColumn(
        "seed", random_bits(seed, "intended_label", "record_no")
    )
    return map_batches(seeded, ["seed"], sample_batch, "categories array<string>")
