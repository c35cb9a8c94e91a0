"""Aggregation of diagnosis code embeddings into visit and patient embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.cohort import VISIT_KEYS, restrict_to_cohort
from chartloom.operators.embeddings import attention_pool, sum_embeddings
from chartloom.sources.coded_tables import DIAGNOSES, load_stacked_events
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_tables


def read_admission_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read diagnoses as coded events, keeping those whose patient and visit keys match an admission."""
    admissions, visit_codes = scan_tables(spark, data_dir, "admissions", "visit_codes")
    return restrict_to_cohort(
        load_stacked_events(visit_codes, [DIAGNOSES]), admissions, VISIT_KEYS
    )


def embed_visits(diagnoses: DataFrame, code_vectors: DataFrame, size: int) -> DataFrame:
    """Embed each visit by looking up its distinct codes in ``code_vectors`` and summing the matching vectors."""
    return sum_embeddings(
        diagnoses,
        snapshot(code_vectors.select("code", "vector")),
        ["hadm_id", "subject_id"],
        size,
    )


def pool_visits(visits: DataFrame, admissions: DataFrame, size: int) -> DataFrame:
    """Pool each patient's visit ``vector`` rows into one ``context`` using a model's attention ``score`` and ``gate``.

    ``hadm_ids`` and ``alphas`` list the visits and their attention weights, most recent first.
    """
    steps = snapshot(
        visits.join(admissions.select(*VISIT_KEYS, "admittime"), VISIT_KEYS)
    )
    pooled = attention_pool(
        steps, "subject_id", "hadm_id", ["admittime", "hadm_id"], size, gate="gate"
    )
    return pooled.withColumnRenamed("steps", "hadm_ids")
