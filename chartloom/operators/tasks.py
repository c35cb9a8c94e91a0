"""Build labelled samples for prediction tasks from visits and their code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.cohort import VISIT_KEYS
from chartloom.operators.shaping import require_min_length
from chartloom.operators.visits import (
    codes_per_visit,
    add_next_visit_label,
    number_visits,
    add_visit_history,
)
from chartloom.sources.coded_tables import DIAGNOSES, PRESCRIPTIONS, PROCEDURES
from chartloom.sources.scratch import snapshot

MORTALITY_LISTS = {
    "conditions": DIAGNOSES,
    "procedures": PROCEDURES,
    "drugs": PRESCRIPTIONS,
}


def label_by_next_visit(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Return each visit's conditions, procedures and drugs, labelled with mortality at the next visit.

    Visits missing a code list are dropped only after labelling, so they still supply the preceding visit's label.
    """
    complete_visits = require_min_length(
        codes_per_visit(events, MORTALITY_LISTS), list(MORTALITY_LISTS)
    )
    labelled_visits = complete_visits.join(add_next_visit_label(visits), VISIT_KEYS)
    return labelled_visits.select("hadm_id", "subject_id", *MORTALITY_LISTS, "label")


def renumber_visits(visit_subset: DataFrame, visits: DataFrame) -> DataFrame:
    """Apply ``number_visits`` to ``visit_subset``, counting only the visits it contains."""
    visits_with_times = visit_subset.join(
        visits.select(*VISIT_KEYS, "admittime", "dischtime"), VISIT_KEYS
    )
    return number_visits(snapshot(visits_with_times)).drop("admittime", "dischtime")


def select_treated_visits(
    visits: DataFrame, events: DataFrame, drug_lists: DataFrame
) -> DataFrame:
    """Return visits with non-empty ``conditions``, ``procedures`` and ``drugs`` columns, numbered per patient."""
    code_lists = codes_per_visit(
        events, {"conditions": DIAGNOSES, "procedures": PROCEDURES}
    )
    joined_df = code_lists.join(drug_lists.select(*VISIT_KEYS, "drugs"), VISIT_KEYS)
    return renumber_visits(
        require_min_length(joined_df, ["conditions", "procedures", "drugs"]), visits
    )


def build_drug_histories(kept: DataFrame) -> DataFrame:
    """Build the history up to each visit from ``select_treated_visits``, with that visit's drugs as the target.

    ``conditions`` and ``procedures`` include the current visit. ``drugs_all`` excludes it to prevent
    target leakage.
    """
    samples = add_visit_history(
        kept,
        {name: name for name in ("conditions", "procedures")},
        earlier={"drugs_all": "drugs"},
    )
    return samples.select(
        "hadm_id",
        "subject_id",
        "visit_no",
        "conditions",
        "procedures",
        "drugs_all",
        "drugs",
    )


def count_samples(samples: DataFrame, label: str | None = None) -> DataFrame:
    """Count samples, patients and visits overall, and per ``label`` if given. The overall row has a null label."""
    groups = samples.rollup(label) if label else samples.groupBy()
    return groups.agg(
        F.count("*").alias("n_samples"),
        F.count_distinct("subject_id").alias("n_patients"),
        F.count_distinct("hadm_id").alias("n_visits"),
    )
