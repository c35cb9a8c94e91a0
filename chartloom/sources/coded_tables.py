"""Normalize diagnosis, procedure and drug tables from different databases to a common coded event schema.

A coded event has ``subject_id``, ``hadm_id``, ``source_table``, ``vocabulary``, ``code``, ``seq_num``,
``event_time`` and ``dosage``. Codes are preserved verbatim.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIAGNOSES = "DIAGNOSES_ICD"
PROCEDURES = "PROCEDURES_ICD"
PRESCRIPTIONS = "PRESCRIPTIONS"
SOURCE_TABLES = (DIAGNOSES, PROCEDURES, PRESCRIPTIONS)

_EVENT_TYPES = {
    "subject_id": "bigint",
    "hadm_id": "bigint",
    "code": "string",
    "seq_num": "int",
    "event_time": "timestamp_ntz",
    "dosage": "string",
}


@dataclass(frozen=True)
class TableLayout:
    """A source table's code vocabulary and the mapping from coded event fields to its columns."""

    vocabulary: str
    subject_id: str
    hadm_id: str
    code: str
    seq_num: str | None = None
    event_time: str | None = None
    dosage: str | None = None

    @property
    def schema(self) -> str:
        """The DDL schema of the mapped source columns."""
        return ", ".join(
            f"{getattr(self, field)} {dtype}"
            for field, dtype in _EVENT_TYPES.items()
            if getattr(self, field)
        )


HOSPITAL_LAYOUT = {
    DIAGNOSES: TableLayout(
        "ICD9CM", "subject_id", "hadm_id", "icd9_code", seq_num="seq_num"
    ),
    PROCEDURES: TableLayout(
        "ICD9PROC", "subject_id", "hadm_id", "icd9_code", seq_num="seq_num"
    ),
    PRESCRIPTIONS: TableLayout(
        "NDC", "subject_id", "hadm_id", "ndc", event_time="startdate"
    ),
}


def _build_omop_layout(code_col: str, time_col: str) -> TableLayout:
    return TableLayout(
        code_col.upper(),
        "person_id",
        "visit_occurrence_id",
        code_col,
        event_time=time_col,
    )


OMOP_LAYOUT = {
    "condition_occurrence": _build_omop_layout(
        "condition_concept_id", "condition_start_datetime"
    ),
    "procedure_occurrence": _build_omop_layout(
        "procedure_concept_id", "procedure_datetime"
    ),
    "drug_exposure": _build_omop_layout(
        "drug_concept_id", "drug_exposure_start_datetime"
    ),
}


def select_table_layouts(
    layouts: Mapping[str, TableLayout], tables: Iterable[str]
) -> dict[str, TableLayout]:
    """Return the layouts for ``tables``. Raise ``ValueError`` if it is empty or includes an unknown table."""
    tables = list(tables)
    unknown = [table for table in tables if table not in layouts]
    if unknown or not tables:
        raise ValueError(
            f"no layout for the source table(s) {unknown}; choose from {', '.join(layouts)}"
        )
    return {table: layouts[table] for table in tables}


def load_coded_events(
    tables: Mapping[str, DataFrame], layouts: Mapping[str, TableLayout]
) -> DataFrame:
    """Convert separately exported ``tables`` to coded events and union them, dropping rows without a code."""
    return reduce(
        DataFrame.unionByName,
        (
            _to_coded_events(
                tables[name], layout, F.lit(name), F.lit(layout.vocabulary)
            )
            for name, layout in select_table_layouts(layouts, tables).items()
        ),
    )


def load_stacked_events(
    visit_codes: DataFrame, source_tables: Iterable[str] = SOURCE_TABLES
) -> DataFrame:
    """Load coded events in a single scan of a combined export, where ``source_table`` identifies each row's source."""
    layouts = select_table_layouts(HOSPITAL_LAYOUT, source_tables)
    source = F.col("source_table")
    vocabulary = F.coalesce(
        *(F.when(source == name, layout.vocabulary) for name, layout in layouts.items())
    )
    stacked_layout = TableLayout(
        "", "subject_id", "hadm_id", "code", "seq_num", "startdate", "dosage"
    )
    return _to_coded_events(
        visit_codes.filter(source.isin(list(layouts))),
        stacked_layout,
        source,
        vocabulary,
    )


def _to_coded_events(
    df: DataFrame, layout: TableLayout, source_table: Column, vocabulary: Column
) -> DataFrame:
    event_cols = [
        (F.col(getattr(layout, field)) if getattr(layout, field) else F.lit(None))
        .cast(dtype)
        .alias(field)
        for field, dtype in _EVENT_TYPES.items()
    ]
    events = df.select(
        source_table.alias("source_table"), vocabulary.alias("vocabulary"), *event_cols
    )
    return events.filter(F.col("code") != "")
