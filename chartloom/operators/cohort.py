"""Select the intensive care study cohort and label its patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.times import age_years
from chartloom.operators.joins import attach_summary, row_count
from chartloom.sources.scratch import snapshot

ADULT_AGE = 18
VISIT_KEYS = ["subject_id", "hadm_id"]
COHORT_STEPS = ("joined", "no_transfer", "single_stay", "adult")


def join_stays(
    icustays: DataFrame | None, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Join each ICU stay to its admission and patient. Without ``icustays``, join each admission to its patient."""
    visits = admissions.drop("row_id")
    if icustays is not None:
        visits = icustays.drop("row_id").join(visits, VISIT_KEYS)
    return visits.join(patients.drop("row_id"), "subject_id")


def _has_no_transfer() -> Column:
    return (F.col("first_wardid") == F.col("last_wardid")) & (
        F.col("first_careunit") == F.col("last_careunit")
    )


def drop_transfers(stays: DataFrame) -> DataFrame:
    """Keep the stays known to have ended in the ward and care unit where they began."""
    return stays.filter(_has_no_transfer())


def keep_single_stay_admissions(stays: DataFrame) -> DataFrame:
    """Keep the stays whose admission has exactly one stay. Uses an aggregation so skewed keys are reduced map-side."""
    value_cols = [name for name in stays.columns if name != "hadm_id"]
    admissions = stays.groupBy("hadm_id").agg(
        F.count("*").alias("_stays"), *(F.first(c).alias(c) for c in value_cols)
    )
    return admissions.filter(F.col("_stays") == 1).select(stays.columns)


def keep_adults(df: DataFrame, min_age: int = ADULT_AGE) -> DataFrame:
    """Keep the rows whose ``age`` is at least ``min_age``."""
    return df.filter(F.col("age") >= min_age)


def add_mortality_flags(stays: DataFrame) -> DataFrame:
    """Add five mortality flags. The study label, ``mortality_tf``, is death at any time.

    ``mortality_in_stay`` and ``mortality_in_admission`` are null where missing timestamps leave them undetermined.
    """
    died = F.col("dod").isNotNull() | F.col("deathtime").isNotNull()
    died_in_stay = F.col("dod").between(F.col("intime"), F.col("outtime"))
    died_in_admission = F.col("deathtime").between(
        F.col("admittime"), F.col("dischtime")
    )
    return stays.withColumns(
        {
            "mortality_tf": died,
            "mortality_in_stay": died_in_stay,
            "mortality_in_admission": died_in_admission,
            "all_mortality": F.coalesce(died_in_stay & died_in_admission, F.lit(False)),
            "died_in_hospital": F.col("dod_hosp").isNotNull(),
        }
    )


def select_cohort(joined_stays: DataFrame) -> DataFrame:
    """Select the cohort from ``join_stays`` output: drop transfers, then keep single-stay admissions of adults."""
    flagged = add_mortality_flags(drop_transfers(joined_stays)).select(
        "icustay_id",
        *VISIT_KEYS,
        "gender",
        "intime",
        "outtime",
        age_years("intime", "dob", "icu").alias("age"),
        "mortality_tf",
        "mortality_in_stay",
        "mortality_in_admission",
        "all_mortality",
        "died_in_hospital",
    )
    return keep_adults(keep_single_stay_admissions(flagged))


def count_attrition(icustays: DataFrame, joined_stays: DataFrame) -> DataFrame:
    """Return one row per ``select_cohort`` criterion, with the stays and patients remaining and the stays dropped."""
    has_no_transfer = _has_no_transfer()
    is_adult = age_years("intime", "dob", "icu") >= ADULT_AGE
    visits = snapshot(
        joined_stays.groupBy(VISIT_KEYS).agg(
            F.count("*").alias("joined"),
            F.count_if(has_no_transfer).alias("no_transfer"),
            F.count_if(has_no_transfer & is_adult).alias("adult"),
        )
    )
    admissions = visits.groupBy("hadm_id").agg(
        (F.sum("no_transfer") == 1).cast("int").alias("alone")
    )
    by_patient = attach_summary(visits, admissions, ["hadm_id"]).groupBy("subject_id")
    stay_counts = by_patient.agg(
        F.sum("joined").alias("joined"),
        F.sum("no_transfer").alias("no_transfer"),
        F.sum(F.col("no_transfer") * F.col("alone")).alias("single_stay"),
        F.sum(F.col("adult") * F.col("alone")).alias("adult"),
    )
    totals = stay_counts.agg(
        *(
            F.coalesce(F.sum(step), F.lit(0)).alias(f"{step}_stays")
            for step in COHORT_STEPS
        ),
        *(
            F.count_if(F.col(step) > 0).alias(f"{step}_patients")
            for step in COHORT_STEPS
        ),
    ).withColumn("all_stays", row_count(icustays))
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step_name"),
            F.col(f"{step}_stays").alias("n_stays"),
            F.col(f"{step}_patients").alias("n_patients"),
            (F.col(f"{previous_step}_stays") - F.col(f"{step}_stays")).alias(
                "n_dropped"
            ),
        )
        for step_no, (previous_step, step) in enumerate(
            zip(("all", *COHORT_STEPS), COHORT_STEPS), start=1
        )
    ]
    return totals.select(F.inline(F.array(steps)))


def patient_labels(cohort: DataFrame, label_col: str = "mortality_tf") -> DataFrame:
    """Return one row per patient, with ``label_col`` true if it is true for any of their stays."""
    return cohort.groupBy("subject_id").agg(
        F.coalesce(F.bool_or(label_col), F.lit(False)).alias(label_col)
    )


def attach_labels(
    df: DataFrame, labels: DataFrame, join_key: str = "subject_id"
) -> DataFrame:
    """Add each patient's label, dropping the rows of unlabelled patients."""
    return df.join(labels, join_key)


def class_balance(
    df: DataFrame, entity_col: str, label_col: str, within: str
) -> DataFrame:
    """Count distinct entities per ``within`` and ``label_col``, with their overall ``share`` and ``share_in_<within>``."""
    counts = snapshot(
        df.groupBy(within, label_col).agg(
            F.count_distinct(entity_col).alias("n_patients")
        )
    )
    subtotals = counts.groupBy(within).agg(F.sum("n_patients").alias("_subtotal"))
    return attach_summary(counts, subtotals, [within]).select(
        *counts.columns,
        (F.col("n_patients") / counts.agg(F.sum("n_patients")).scalar()).alias("share"),
        (F.col("n_patients") / F.col("_subtotal")).alias(f"share_in_{within}"),
    )


def restrict_to_cohort(
    df: DataFrame, cohort: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``join_keys`` occur in ``cohort``."""
    return df.join(cohort.select(*join_keys), list(join_keys), "left_semi").select(
        df.columns
    )


def find_orphan_rows(
    df: DataFrame, cohort: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows that ``restrict_to_cohort`` drops, including those with a null join key."""
    return df.join(cohort.select(*join_keys), list(join_keys), "left_anti").select(
        df.columns
    )
