"""Ingestion jobs for the raw hospital tables."""

from chartloom.plans.intake.tables import (
    dev_subset,
    load_hospital_csv,
    orphan_events,
    stage_raw_tables,
)

__all__ = ["dev_subset", "load_hospital_csv", "orphan_events", "stage_raw_tables"]
