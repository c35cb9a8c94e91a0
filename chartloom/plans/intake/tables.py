"""Ingestion jobs for the raw hospital tables: loading, staging, validation and subsetting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.cohort import (
    VISIT_KEYS,
    join_stays,
    find_orphan_rows,
    restrict_to_cohort,
)
from chartloom.operators.joins import prepare_for_skew_join
from chartloom.operators.ordering import limit_entities, get_top_rows
from chartloom.operators.shaping import union_events
from chartloom.session import map_concurrently
from chartloom.sources.delimited import scan_csv
from chartloom.sources.schemas import ICU_TABLES, get_table_schema
from chartloom.sources.tables import scan_parquet, scan_tables, build_schema_catalog
from chartloom.sources.workspace import Workspace

EVENT_TABLES = ("chartevents", "labevents", "outputevents", "visit_codes")


def load_hospital_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load ``patients.csv`` and ``admissions.csv`` into typed Parquet tables and return admissions joined to patients.

    Each input may be a single file or a directory of files.
    """
    workspace = Workspace(spark, out_dir)

    def load_table(table: str) -> DataFrame:
        return workspace.write(
            table, scan_csv(spark, f"{data_dir}/{table}.csv", get_table_schema(table))
        )

    admissions, patients = map_concurrently(
        spark, load_table, ["admissions", "patients"]
    )
    return join_stays(None, admissions, patients).select(
        "hadm_id",
        "subject_id",
        "gender",
        F.col("dob").cast("date"),
        "admittime",
        F.col("dischtime").cast("date").alias("discharge_date"),
        "deathtime",
        "diagnosis",
        "hospital_expire_flag",
    )


def stage_raw_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Stage the six ICU tables without their surrogate keys and return a catalog of their schemas.

    Later runs reuse the staged tables unless ``refresh`` is set.
    """
    workspace = Workspace(spark, out_dir, refresh)

    def stage_table(table: str) -> DataFrame:
        return workspace.materialize(
            table,
            lambda: scan_parquet(spark, data_dir, table, keep_row_id=False),
            settings={"data_dir": data_dir},
        ).rows

    return build_schema_catalog(
        dict(zip(ICU_TABLES, map_concurrently(spark, stage_table, ICU_TABLES)))
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event rows with no matching admission, by table and visit key, with the reason for each mismatch."""
    admissions, *event_dfs = scan_tables(spark, data_dir, "admissions", *EVENT_TABLES)
    event_keys = union_events(
        {name: df.select(VISIT_KEYS) for name, df in zip(EVENT_TABLES, event_dfs)},
        tag="table_name",
    )
    key_counts = event_keys.groupBy("table_name", *VISIT_KEYS).agg(
        F.count("*").alias("n_rows")
    )
    admission_ids = prepare_for_skew_join(
        admissions.select("hadm_id", F.lit(True).alias("admitted")).distinct()
    )
    reason = (
        F.when(F.col("subject_id").isNull() | F.col("hadm_id").isNull(), "missing_id")
        .when(F.col("admitted").isNull(), "unknown_admission")
        .otherwise("other_patient")
    )
    orphans = find_orphan_rows(key_counts, admissions, VISIT_KEYS).join(
        admission_ids, "hadm_id", "left"
    )
    return orphans.select("table_name", *VISIT_KEYS, reason.alias("reason"), "n_rows")


def dev_subset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_patients: int = 1_000,
) -> DataFrame:
    """Copy all rows for the first ``n_patients`` patients and return per-patient row counts for each table.

    The subset is written to ``dev_subset``, which can be used as the ``data_dir`` of any job.
    """
    subset_dir = Workspace(spark, out_dir).new_path("dev_subset")

    def write_table(table: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{subset_dir}/{table}.parquet")
        return (
            spark.read.schema(df.schema)
            .parquet(f"{subset_dir}/{table}.parquet")
            .select("subject_id")
        )

    def copy_cohort_rows(table: str) -> DataFrame:
        # The upper bound on subject_id is pushed down to the scan, which can then skip entire row groups.
        df = scan_parquet(spark, data_dir, table).filter(
            F.col("subject_id") <= F.lit(max_subject_id)
        )
        return write_table(table, restrict_to_cohort(df, cohort, ["subject_id"]))

    cohort = write_table(
        "patients",
        limit_entities(
            scan_parquet(spark, data_dir, "patients"), "subject_id", n_patients
        ),
    )
    max_subject_id = cohort.agg(F.max("subject_id")).first()[0]
    tables = ("admissions", "icustays", *EVENT_TABLES)
    copied_ids = union_events(
        {
            "patients": cohort,
            **dict(zip(tables, map_concurrently(spark, copy_cohort_rows, tables))),
        }
    )
    counts = copied_ids.groupBy("subject_id").agg(
        *(F.count_if(F.col("source") == t).alias(f"n_{t}") for t in tables)
    )
    ranked = get_top_rows(counts, ["subject_id"], n_patients)
    return ranked.select(
        "subject_id", (F.col("rank") - 1).alias("position"), *counts.columns[1:]
    )
