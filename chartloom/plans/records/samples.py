"""Labelled samples for the prediction tasks on coded visits."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.arrays import flatten_with_separator
from chartloom.operators.cohort import VISIT_KEYS
from chartloom.operators.ontology import CodeMappings, collect_mapped_codes_per_visit
from chartloom.operators.ordering import has_skewed_groups
from chartloom.operators.records import (
    Record,
    TaskRule,
    apply_task,
    get_visit_codes,
    listing_order,
)
from chartloom.operators.shaping import repartition_before_expansion
from chartloom.operators.tasks import (
    MORTALITY_LISTS,
    count_samples,
    build_drug_histories,
    renumber_visits,
    label_by_next_visit,
    select_treated_visits,
)
from chartloom.operators.timelines import (
    TimelineRule,
    apply_timeline_task,
    stack_timelines,
)
from chartloom.operators.visits import codes_per_visit, add_visit_history
from chartloom.operators.vocabulary import (
    GAP,
    PAD,
    UNKNOWN,
    build_vocabulary,
    encode_tokens,
)
from chartloom.plans.records.dataset import (
    VISIT_ATTRIBUTES,
    patient_records,
    read_dataset,
)
from chartloom.plans.records.terminology import drug_classes
from chartloom.session import temporary_settings
from chartloom.sources.coded_tables import (
    DIAGNOSES,
    PRESCRIPTIONS,
    PROCEDURES,
    SOURCE_TABLES,
)
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_parquet
from chartloom.sources.workspace import Workspace

HISTORY_SPECIALS = (PAD, UNKNOWN, GAP)
TREATMENT_SAMPLE_SCHEMA = "hadm_id bigint, subject_id bigint, procedures array<string>, prescriptions array<string>, label int"
MORTALITY_SAMPLE_SCHEMA = """
    hadm_id bigint, subject_id bigint,
    conditions array<string>, procedures array<string>, drugs array<string>, label int"""

# Map diagnoses and procedures to CCS groups, and NDC products to ATC drug classes via RxNorm.
CODE_GROUP_MAPPINGS = {
    "ICD9CM": "CCSCM",
    "ICD9PROC": "CCSPROC",
    "NDC": ["RxNorm", ("ATC", 3)],
}

# Use sort aggregation on rows already sorted by visit, so downstream aggregations and joins avoid re-sorting.
_REUSE_SORT_ORDER = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


def mortality_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build samples of each visit's diagnoses, procedures and drugs, labelled with next-visit mortality."""
    workspace = Workspace(spark, out_dir)
    dataset = read_dataset(spark, data_dir)
    samples = workspace.write(
        "mortality_samples", label_by_next_visit(dataset.visits, dataset.events)
    )
    workspace.report("mortality_sample_counts", count_samples(samples, "label"))
    return samples


def read_treated_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visits for the drug recommendation task, with their diagnoses, procedures and drug classes."""
    dataset = read_dataset(spark, data_dir)
    prescriptions = dataset.events.filter(F.col("source_table") == PRESCRIPTIONS)
    events = dataset.events
    # All aggregations and joins below are keyed by visit, so they can share one shuffle. If visit keys are skewed,
    # keep the separate shuffles so that map-side partial aggregation reduces the hot keys first.
    if not has_skewed_groups(scan_parquet(spark, data_dir, "visit_codes"), VISIT_KEYS):
        events = repartition_before_expansion(events, *VISIT_KEYS)
        prescriptions = repartition_before_expansion(prescriptions, *VISIT_KEYS)
    drugs = collect_mapped_codes_per_visit(
        prescriptions, drug_classes(spark, data_dir), "drugs"
    )
    with temporary_settings(spark, _REUSE_SORT_ORDER):
        return select_treated_visits(dataset.visits, events, drugs)


def drug_recommendation_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build samples of each visit's diagnosis, procedure and prior drug history, labelled with its drug classes."""
    workspace = Workspace(spark, out_dir)
    samples = workspace.write(
        "drug_samples", build_drug_histories(read_treated_visits(spark, data_dir))
    )
    workspace.report("drug_sample_counts", count_samples(samples))
    return samples


def history_gap_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each visit's diagnosis history as a flat sequence of token IDs, with ``<gap>`` separating visits.

    Convolutional models take the history as a single sequence. The vocabulary is written to ``history_vocabulary``.
    """
    workspace = Workspace(spark, out_dir)
    dataset = read_dataset(spark, data_dir, [DIAGNOSES])
    code_lists = snapshot(codes_per_visit(dataset.events, {"codes": DIAGNOSES}))
    vocabulary = workspace.write(
        "history_vocabulary", build_vocabulary(code_lists, "codes", HISTORY_SPECIALS)
    )
    encoded = renumber_visits(
        encode_tokens(code_lists, vocabulary, "codes", "codes", key=VISIT_KEYS),
        dataset.visits,
    )
    return add_visit_history(encoded, {"history": "codes"}).select(
        "hadm_id",
        "subject_id",
        F.size("history").alias("n_visits"),
        flatten_with_separator("history", gap=HISTORY_SPECIALS.index(GAP)).alias(
            "token_ids"
        ),
    )


def _generate_mortality_samples(
    patient: Record, tables_by_field: Mapping[str, str]
) -> Iterator[Record]:
    for visit, next_visit in pairwise(patient["visits"]):
        code_lists = {
            name: get_visit_codes(visit, table)
            for name, table in tables_by_field.items()
        }
        if all(code_lists.values()):
            died = next_visit["hospital_expire_flag"] == 1
            yield {
                "hadm_id": visit["hadm_id"],
                "subject_id": patient["subject_id"],
                **code_lists,
                "label": int(died),
            }


def treatments_before_outcome(patient: Record) -> Iterator[Record]:
    """Task rule that yields visits with both procedures and prescriptions, labelled with next-visit mortality."""
    return _generate_mortality_samples(
        patient, {"procedures": PROCEDURES, "prescriptions": PRESCRIPTIONS}
    )


def codes_before_outcome(patient: Record) -> Iterator[Record]:
    """Task rule that yields visits with conditions, procedures and drugs, labelled with next-visit mortality."""
    return _generate_mortality_samples(patient, MORTALITY_LISTS)


def custom_task_samples(
    spark: SparkSession,
    data_dir: str,
    rule: TaskRule = treatments_before_outcome,
    schema: str = TREATMENT_SAMPLE_SCHEMA,
) -> DataFrame:
    """Apply a custom Python ``rule`` to each patient record and return the samples with the given ``schema``."""
    return apply_task(patient_records(spark, data_dir), rule, schema)


class TreatmentsBeforeOutcome(TimelineRule):
    """Row-by-row version of ``treatments_before_outcome`` that holds only one visit's distinct codes in memory."""

    def __init__(self, patient: Record):
        super().__init__(patient)
        self._hadm_id, self._codes = None, {}

    def visit(self, visit: Record) -> Iterator[Record]:
        """Label the previous visit with this visit's outcome."""
        sort_keys_by_field = {
            "procedures": self._codes.get(PROCEDURES, {}),
            "prescriptions": self._codes.get(PRESCRIPTIONS, {}),
        }
        if all(sort_keys_by_field.values()):
            code_lists = {
                name: sorted(sort_keys, key=sort_keys.get)
                for name, sort_keys in sort_keys_by_field.items()
            }
            died = visit["hospital_expire_flag"] == 1
            yield {
                "hadm_id": self._hadm_id,
                "subject_id": self.patient["subject_id"],
                **code_lists,
                "label": int(died),
            }
        self._hadm_id, self._codes = visit["hadm_id"], {}

    def event(self, event: Record) -> None:
        """Track the minimum sort key of each code in the current visit."""
        sort_keys = self._codes.setdefault(event["source_table"], {})
        sort_key = listing_order(event)
        sort_keys[event["code"]] = min(sort_key, sort_keys.get(event["code"], sort_key))


def timeline_task_samples(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[Record], TimelineRule] = TreatmentsBeforeOutcome,
    schema: str = TREATMENT_SAMPLE_SCHEMA,
    source_tables: Sequence[str] = SOURCE_TABLES,
    mappings: CodeMappings | None = None,
) -> DataFrame:
    """Apply a custom row-by-row ``rule`` to patient timelines of any size and return the resulting samples.

    The rule receives events from ``source_tables`` with any ``mappings`` applied. No patient is collected into one row.
    """
    dataset = read_dataset(spark, data_dir, source_tables, mappings)
    return apply_timeline_task(
        stack_timelines(*dataset, visit_attributes=VISIT_ATTRIBUTES), rule, schema
    )


def mapped_task_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_tables: Sequence[str] = SOURCE_TABLES,
    mappings: CodeMappings = CODE_GROUP_MAPPINGS,
    rule: TaskRule = codes_before_outcome,
    schema: str = MORTALITY_SAMPLE_SCHEMA,
    refresh: bool = False,
) -> DataFrame:
    """Map codes to other vocabularies, then apply a custom ``rule`` to each patient record.

    The mapped records are materialized under ``mapped_records``, keyed by ``source_tables`` and ``mappings``, and
    reused by later runs unless ``refresh`` is set.
    """
    options = {"source_tables": sorted(source_tables), "mappings": dict(mappings)}
    cache_key = hashlib.sha256(
        json.dumps(options, sort_keys=True).encode()
    ).hexdigest()[:16]
    records = Workspace(spark, out_dir, refresh).materialize(
        f"mapped_records/{cache_key}",
        lambda: patient_records(spark, data_dir, **options),
        {"data_dir": data_dir, **options},
    )
    return apply_task(records.rows, rule, schema)
