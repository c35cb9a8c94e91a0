"""Coded patient records: events, terminology, prediction tasks and their models."""

from chartloom.plans.records.dataset import (
    coded_events,
    dataset_stats,
    flatten_records,
    load_coded_csv,
    patient_records,
)
from chartloom.plans.records.predictors import (
    drug_recommendation_model,
    next_visit_mortality_model,
)
from chartloom.plans.records.samples import (
    custom_task_samples,
    drug_recommendation_samples,
    history_gap_sequences,
    mapped_task_samples,
    mortality_samples,
    timeline_task_samples,
)
from chartloom.plans.records.terminology import (
    code_ancestors,
    code_lookup,
    diagnosis_hierarchy_counts,
    map_codes_to_groups,
    map_drugs_to_atc3,
    reverse_drug_map,
)

__all__ = [
    "code_ancestors",
    "code_lookup",
    "coded_events",
    "custom_task_samples",
    "dataset_stats",
    "diagnosis_hierarchy_counts",
    "drug_recommendation_model",
    "drug_recommendation_samples",
    "flatten_records",
    "history_gap_sequences",
    "load_coded_csv",
    "map_codes_to_groups",
    "map_drugs_to_atc3",
    "mapped_task_samples",
    "mortality_samples",
    "next_visit_mortality_model",
    "patient_records",
    "reverse_drug_map",
    "timeline_task_samples",
]
