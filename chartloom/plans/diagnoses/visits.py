"""Diagnosis categories for adult visits, and their encodings as model inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order, multi_hot
from chartloom.functions.codes import icd9_category, pack_codes, unpack_codes
from chartloom.functions.times import age_years
from chartloom.operators.cohort import ADULT_AGE, join_stays, keep_adults
from chartloom.operators.joins import prepare_for_skew_join
from chartloom.operators.sampling import DEFAULT_SEED, TRAIN_TEST, split_by_patient
from chartloom.operators.sequences import collect_patient_visits
from chartloom.operators.shaping import require_min_length, union_events
from chartloom.operators.visits import compute_cohort_stats, number_visits
from chartloom.operators.vocabulary import (
    build_vocabulary,
    encode_tokens,
    get_frequent_tokens,
    index_tokens,
)
from chartloom.session import run_concurrently
from chartloom.sources.coded_tables import DIAGNOSES, load_stacked_events
from chartloom.sources.delimited import scan_csv, write_csv
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_tables
from chartloom.sources.workspace import Workspace

EXPORT_SCHEMA = "hadm_id bigint, subject_id bigint, gender string, visit_no int, age int, mortality int, icd9 string"
MIN_CATEGORY_VISITS = 50


class DiagnosisCohort:
    """Adult admissions that have diagnoses. Each table is computed once, on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        patients, admissions, visit_codes = scan_tables(
            spark, data_dir, "patients", "admissions", "visit_codes"
        )
        self._diagnoses = load_stacked_events(visit_codes, [DIAGNOSES])
        self._admissions = join_stays(None, admissions, patients).select(
            "hadm_id",
            "subject_id",
            "gender",
            "admittime",
            age_years("admittime", "dob", "visit").alias("age"),
            F.col("dod_hosp").isNotNull().cast("int").alias("mortality"),
        )
        self._adults = snapshot(keep_adults(self._admissions))

    @cached_property
    def _tallies(self) -> DataFrame:
        """Diagnosis counts by visit and category, in one scan. Rows outside the cohort form one null-key group."""
        adult_ids = prepare_for_skew_join(
            self._adults.select(F.col("hadm_id").alias("kept")).distinct()
        )
        is_matched = F.isnotnull("kept")
        joined = self._diagnoses.join(
            adult_ids, F.col("hadm_id") == F.col("kept"), "left"
        )
        grouped = joined.groupBy(
            F.col("kept").alias("hadm_id"),
            F.when(is_matched, icd9_category("code")).alias("token"),
        )
        return snapshot(
            grouped.agg(
                F.min("seq_num").alias("priority"), F.count("*").alias("n_rows")
            )
        )

    @property
    def categories(self) -> DataFrame:
        """One row per visit and category (``token``), with its lowest ``seq_num`` in that visit as ``priority``."""
        return self._tallies.filter(F.col("hadm_id").isNotNull()).drop("n_rows")

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The mapping from category to index."""
        return build_vocabulary(self.categories)

    @cached_property
    def visits(self) -> DataFrame:
        """One row per visit, with its ``visit_no`` and its category indices in priority order as ``codes``."""
        ordered_codes = collect_in_order(
            "token_idx", F.col("priority").isNull(), "priority"
        )
        code_lists = (
            encode_tokens(self.categories, self.vocabulary)
            .groupBy("hadm_id")
            .agg(ordered_codes.alias("codes"))
        )
        return number_visits(
            snapshot(self._adults.join(code_lists, "hadm_id")), ["admittime", "hadm_id"]
        )

    def exclusions(self) -> DataFrame:
        """Count excluded admissions and diagnosis rows by reason."""
        excluded = {
            "admissions_under_18": self._admissions.filter(
                F.col("age") < ADULT_AGE
            ).withColumn("n_rows", F.lit(1)),
            "diagnoses_without_kept_admission": self._tallies.filter(
                F.col("hadm_id").isNull()
            ),
        }
        total = F.zeroifnull(F.sum("n_rows")).alias("n_rows")
        return union_events(
            {reason: df.agg(total) for reason, df in excluded.items()}, tag="reason"
        )


def export_visit_table(
    cohort: DiagnosisCohort, workspace: Workspace, seed: int
) -> tuple[DataFrame, str]:
    """Split visits by patient and write them as CSV, partitioned by split. Return the table and its path."""
    visits = cohort.visits.select(
        "hadm_id",
        "subject_id",
        "gender",
        "visit_no",
        "age",
        "mortality",
        pack_codes("codes").alias("icd9"),
    )
    table = snapshot(split_by_patient(visits, "subject_id", TRAIN_TEST, seed))
    csv_path = workspace.new_path("visit_table_csv")
    run_concurrently(
        workspace.spark,
        lambda: write_csv(table, csv_path, split_col="split"),
        lambda: workspace.write("categories", cohort.vocabulary),
    )
    return table, csv_path


def diagnosis_visit_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a table of adult visits with indexed diagnosis categories and an in-hospital mortality label.

    Writes the train and test visits to ``visit_table_csv`` and the vocabulary to ``categories``, and
    reports exclusion counts.
    """
    workspace = Workspace(spark, out_dir)
    cohort = DiagnosisCohort(spark, data_dir)
    exclusions = cohort.exclusions()
    (table, _), _ = run_concurrently(
        spark,
        lambda: export_visit_table(cohort, workspace, seed),
        lambda: workspace.report("visit_table_exclusions", exclusions),
    )
    return table


def diagnosis_cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the visit table's ages, categories per visit and visits per patient."""
    return compute_cohort_stats(DiagnosisCohort(spark, data_dir).visits)


def collect_multi_visit_patients(visits: DataFrame) -> DataFrame:
    """Return one row per patient with at least two visits, with admissions and code lists in chronological order."""
    histories = collect_patient_visits(
        visits, {"hadm_ids": "hadm_id", "visits": "codes"}, first=["mortality"]
    )
    return require_min_length(histories, ["visits"], 2)


def visit_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the visit table, then read it back as one sequence of code lists per patient with multiple visits."""
    _, csv_path = export_visit_table(
        DiagnosisCohort(spark, data_dir), Workspace(spark, out_dir), DEFAULT_SEED
    )
    exported = scan_csv(spark, csv_path, EXPORT_SCHEMA, multiline=False)
    return collect_multi_visit_patients(
        exported.withColumn("codes", unpack_codes("icd9"))
    )


def patient_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each patient's last visit, and the union of their visits, as multi-hot vectors over all categories.

    The wide vectors are built after aggregation, so only category indices are shuffled.
    """
    cohort = DiagnosisCohort(spark, data_dir)
    is_last_visit = F.col("visit_no") == F.col("n_visits") - 1
    patients = (
        cohort.visits.withColumn("code", F.explode("codes"))
        .groupBy("subject_id", "mortality")
        .agg(
            F.max_by("hadm_id", "visit_no").alias("last_hadm_id"),
            F.collect_set(F.when(is_last_visit, F.col("code"))).alias("last_codes"),
            F.collect_set("code").alias("all_codes"),
        )
    )
    vocab_size = cohort.vocabulary.count()
    return patients.select(
        "subject_id",
        "last_hadm_id",
        multi_hot("last_codes", vocab_size).alias("last_visit"),
        multi_hot("all_codes", vocab_size).alias("all_visits"),
        F.size("all_codes").alias("n_categories"),
        "mortality",
    )


def frequent_code_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_visits: int = MIN_CATEGORY_VISITS,
) -> DataFrame:
    """Encode each patient's visits as multi-hot vectors over frequent categories only, for sequence autoencoders.

    ``mask`` flags visits with at least one frequent category. Writes the vocabulary to ``frequent_categories``.
    """
    cohort = DiagnosisCohort(spark, data_dir)
    frequent_tokens = index_tokens(
        get_frequent_tokens(cohort.categories, "token", min_visits)
    )
    vocabulary = Workspace(spark, out_dir).write("frequent_categories", frequent_tokens)
    reindexed = (
        cohort.categories.join(vocabulary, "token", "left")
        .groupBy("hadm_id")
        .agg(
            F.collect_list("token_idx").alias("kept"),
            F.count_if(F.col("token_idx").isNull()).alias("dropped"),
        )
    )
    patients = collect_patient_visits(
        cohort.visits.join(reindexed, "hadm_id"), {"kept": "kept", "dropped": "dropped"}
    )
    vocab_size = vocabulary.count()
    return patients.select(
        "subject_id",
        F.transform("kept", lambda codes: multi_hot(codes, vocab_size)).alias("x"),
        F.transform("kept", lambda codes: F.size(codes) > 0).alias("mask"),
        F.aggregate(
            "dropped", F.lit(0), lambda total, dropped: total + dropped.cast("int")
        ).alias("n_dropped"),
    )
