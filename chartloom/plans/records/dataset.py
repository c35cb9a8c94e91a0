"""Load hospital diagnoses, procedures and prescriptions as coded events and nested patient records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.cohort import VISIT_KEYS, restrict_to_cohort
from chartloom.operators.ontology import CodeMappings, translate_events
from chartloom.operators.records import RECORD_SCHEMA, nest_records, unnest_records
from chartloom.operators.shaping import drop_incomplete
from chartloom.operators.visits import clean_events, count_events, number_events
from chartloom.sources.coded_tables import (
    HOSPITAL_LAYOUT,
    OMOP_LAYOUT,
    SOURCE_TABLES,
    TableLayout,
    select_table_layouts,
    load_coded_events,
    load_stacked_events,
)
from chartloom.sources.delimited import scan_csv
from chartloom.sources.tables import scan_parquet, scan_tables
from chartloom.sources.workspace import Workspace

LAYOUTS: Mapping[str, Mapping[str, TableLayout]] = {
    "hospital": HOSPITAL_LAYOUT,
    "omop": OMOP_LAYOUT,
}
VISIT_ATTRIBUTES = ("admission_type", "insurance", "ethnicity")


class CodedDataset(NamedTuple):
    """The patients, their visits, and the cleaned coded events of those visits."""

    patients: DataFrame
    visits: DataFrame
    events: DataFrame


def read_dataset(
    spark: SparkSession,
    data_dir: str,
    source_tables: Sequence[str] = SOURCE_TABLES,
    mappings: CodeMappings | None = None,
) -> CodedDataset:
    """Read patients, visits and the cleaned events from ``source_tables``, applying code ``mappings`` if given."""
    patients, admissions, visit_codes = scan_tables(
        spark, data_dir, "patients", "admissions", "visit_codes"
    )
    visits = restrict_to_cohort(admissions, patients, ["subject_id"])
    events = clean_events(load_stacked_events(visit_codes, source_tables), visits)
    if mappings:
        events = translate_events(
            events, scan_parquet(spark, data_dir, "medical_codes"), mappings
        )
    return CodedDataset(patients, visits, events)


def coded_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_tables: Sequence[str] = SOURCE_TABLES,
    refresh: bool = False,
) -> DataFrame:
    """Build a single table of cleaned coded events, tagged with their vocabulary and numbered within each visit.

    The table is materialized as ``coded_events`` and reused by later runs unless ``refresh`` is set.
    """
    tables = sorted(select_table_layouts(HOSPITAL_LAYOUT, source_tables))

    def build_events() -> DataFrame:
        events = number_events(read_dataset(spark, data_dir, tables).events)
        return events.select(
            "hadm_id",
            "source_table",
            "position",
            "subject_id",
            "vocabulary",
            "code",
            "event_time",
            "dosage",
        )

    settings = {"data_dir": data_dir, "source_tables": tables}
    return (
        Workspace(spark, out_dir, refresh)
        .materialize("coded_events", build_events, settings)
        .rows
    )


def load_coded_csv(
    spark: SparkSession,
    data_dir: str,
    layout: str = "omop",
    tables: Sequence[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load coded events from database tables exported as ``<table>.csv``.

    ``layout`` is ``"omop"`` or ``"hospital"``, and ``tables`` selects a subset of its tables. Rows missing a
    patient ID, visit ID or code are dropped. Set ``multiline`` if quoted fields may contain line breaks; this
    prevents large files from being split across tasks.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}")
    table_layouts = select_table_layouts(
        LAYOUTS[layout], LAYOUTS[layout] if tables is None else tables
    )
    raw_dfs = {
        name: scan_csv(spark, f"{data_dir}/{name}.csv", table.schema, multiline)
        for name, table in table_layouts.items()
    }
    return drop_incomplete(
        load_coded_events(raw_dfs, table_layouts), VISIT_KEYS
    ).select(
        F.col("subject_id").alias("patient_id"),
        F.col("hadm_id").alias("visit_id"),
        "source_table",
        "vocabulary",
        "code",
        "event_time",
    )


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, patients, visits and distinct codes per source table and overall."""
    dataset = read_dataset(spark, data_dir)
    return count_events(dataset.events, dataset.visits, SOURCE_TABLES)


def patient_records(
    spark: SparkSession,
    data_dir: str,
    visit_attributes: Sequence[str] = VISIT_ATTRIBUTES,
    source_tables: Sequence[str] = SOURCE_TABLES,
    mappings: CodeMappings | None = None,
) -> DataFrame:
    """Build one nested record per patient, containing their visits and each visit's events.

    If ``mappings`` is given, codes are mapped and each event keeps its original code in ``source_code``.
    """
    return nest_records(
        *read_dataset(spark, data_dir, source_tables, mappings),
        visit_attributes=visit_attributes,
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``patient_records`` stored in ``data_dir`` into event rows with positions and composite IDs."""
    return unnest_records(spark.read.schema(RECORD_SCHEMA).parquet(data_dir)).drop(
        "seq_num"
    )
