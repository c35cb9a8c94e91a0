"""ICU cohort selection, attrition counts and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.cohort import (
    attach_labels,
    class_balance,
    count_attrition,
    join_stays,
    patient_labels,
    select_cohort,
)
from chartloom.sources.tables import scan_tables
from chartloom.sources.workspace import Workspace

STAY_TABLES = ("icustays", "admissions", "patients")


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cohort from the raw tables without materializing it."""
    return select_cohort(join_stays(*scan_tables(spark, data_dir, *STAY_TABLES)))


def icu_cohort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Select the eligible ICU stays, with age and mortality flags.

    A stay is eligible if it had no transfer, is the only such stay in its admission and belongs to an
    adult. Materializes ``joined_stays`` and ``cohort``, and reuses them unless ``refresh`` is set.
    """
    workspace = Workspace(spark, out_dir, refresh)
    settings = {"data_dir": data_dir}
    joined_stays = workspace.materialize(
        "joined_stays",
        lambda: join_stays(*scan_tables(spark, data_dir, *STAY_TABLES)),
        settings,
    )
    return workspace.materialize(
        "cohort", lambda: select_cohort(joined_stays.rows), settings
    ).rows


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays and patients remaining after each inclusion criterion, for the study flow diagram."""
    icustays, admissions, patients = scan_tables(spark, data_dir, *STAY_TABLES)
    return count_attrition(icustays, join_stays(icustays, admissions, patients))


def cohort_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort patients by gender and mortality label to measure class imbalance."""
    cohort = read_cohort(spark, data_dir)
    labelled_df = attach_labels(
        cohort.select("subject_id", "gender").distinct(), patient_labels(cohort)
    )
    return class_balance(labelled_df, "subject_id", "mortality_tf", within="gender")
