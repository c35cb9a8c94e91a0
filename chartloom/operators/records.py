"""Nested patient records: each patient contains visits, and each visit contains events."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.functions.arrays import collect_in_order, sort_key
from chartloom.operators.batches import split_batches_by_size, to_python
from chartloom.operators.cohort import VISIT_KEYS
from chartloom.operators.shaping import repartition_before_expansion, drop_incomplete
from chartloom.operators.visits import EVENT_ORDER, VISIT_ORDER

RECORD_SCHEMA = """
    subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz, attributes map<string, string>,
    visits array<struct<
        hadm_id: bigint, admittime: timestamp_ntz, dischtime: timestamp_ntz, hospital_expire_flag: smallint,
        attributes: map<string, string>,
        events: array<struct<
            source_table: string, vocabulary: string, code: string, seq_num: int,
            event_time: timestamp_ntz, dosage: string>>>>"""

VISIT_FIELDS = ("hadm_id", "admittime", "dischtime", "hospital_expire_flag")

Record = dict[str, Any]
TaskRule = Callable[[Record], Iterable[Mapping[str, Any]]]

# Keep batches small: records use many times more memory once converted to Python objects.
_BYTES_PER_BATCH = 2**21
_EVENT_FIELDS = (
    "source_table",
    "vocabulary",
    "code",
    "seq_num",
    "event_time",
    "dosage",
)


def build_attribute_entries(names: Sequence[str]) -> Column:
    """Build an array of string key-value map entries from the named columns."""
    entries = [
        F.struct(F.lit(name).alias("key"), F.col(name).cast("string").alias("value"))
        for name in names
    ]
    return F.array(entries).cast("array<struct<key: string, value: string>>")


def build_event_and_sort_key(events: DataFrame) -> tuple[Column, Column]:
    """Build the event struct used in patient records and its sort key within a visit."""
    optional_fields = ["source_code"] if "source_code" in events.columns else []
    order = sort_key(
        "event_time", "source_table", "seq_num", *optional_fields, "code", "dosage"
    )
    return F.struct(*_EVENT_FIELDS, *optional_fields), order


def nest_records(
    patients: DataFrame,
    visits: DataFrame,
    events: DataFrame,
    patient_attributes: Sequence[str] = (),
    visit_attributes: Sequence[str] = (),
) -> DataFrame:
    """Build one ``RECORD_SCHEMA`` row per patient, retaining patients without visits and visits without events.

    Visits are sorted by admission. Events are sorted by time (nulls last), then by source table and
    sequence number. The requested extra patient and visit columns are stored in ``attributes`` maps.
    Translated events retain ``source_code`` as an additional field.
    """
    # Maps are not orderable, so keep visit attributes as an array of entries until the visits are sorted.
    visit = F.struct(
        *VISIT_FIELDS, build_attribute_entries(visit_attributes).alias("attributes")
    )
    visit_rows = visits.select(*VISIT_KEYS, visit.alias("visit"))

    # Each record holds all of a patient's data, so one shuffle of flat rows by patient covers both nesting levels.
    # Union visits and events, because joining on both keys would trigger another shuffle.
    combined_df = visit_rows.unionByName(
        drop_incomplete(events, VISIT_KEYS), allowMissingColumns=True
    )
    event, event_order = build_event_and_sort_key(events)
    visits_with_events = (
        repartition_before_expansion(combined_df, "subject_id")
        .groupBy(VISIT_KEYS)
        .agg(
            F.collect_list("visit").alias("visits"),
            collect_in_order(event, event_order, where=F.col("visit").isNull()).alias(
                "events"
            ),
        )
        .select("subject_id", F.inline("visits"), "events")
    )
    sorted_visits = F.transform(
        collect_in_order(F.struct(*VISIT_FIELDS, "attributes", "events"), *VISIT_ORDER),
        lambda v: v.withField("attributes", F.map_from_entries(v["attributes"])),
    )
    histories = visits_with_events.groupBy("subject_id").agg(
        sorted_visits.alias("visits")
    )
    return patients.join(histories, "subject_id", "left").select(
        "subject_id",
        "gender",
        "dob",
        "dod",
        F.map_from_entries(build_attribute_entries(patient_attributes)).alias(
            "attributes"
        ),
        F.coalesce("visits", F.array()).alias("visits"),
    )


def unnest_records(records: DataFrame) -> DataFrame:
    """Explode to one row per event, with both array indices and an ``event_id`` of patient, visit and event index."""
    visits = records.select(
        "subject_id", F.posexplode("visits").alias("visit_pos", "visit")
    )
    events = visits.select(
        "subject_id",
        "visit.hadm_id",
        "visit_pos",
        F.posexplode("visit.events").alias("event_pos", "event"),
    )
    event_id = F.concat_ws("_", *VISIT_KEYS, "event_pos").alias("event_id")
    return events.select(event_id, *VISIT_KEYS, "visit_pos", "event_pos", "event.*")


def apply_task(records: DataFrame, rule: TaskRule, schema: str) -> DataFrame:
    """Apply ``rule`` to each patient record, passed as nested dicts and lists, and return the resulting samples.

    Each sample is a mapping that matches ``schema``. The rule may emit any number of samples per patient.
    """
    sample_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BYTES_PER_BATCH):
            samples = [
                sample
                for patient in to_python(batch.to_struct_array())
                for sample in rule(patient)
            ]
            yield pa.RecordBatch.from_pylist(samples, sample_schema)

    return records.mapInArrow(generate_samples, schema)


def listing_order(event: Record) -> list[tuple]:
    """Return an event sort key for task rules: priority, time and original code, with nulls last."""
    source_event = {**event, "code": event.get("source_code", event["code"])}
    return [
        *((source_event[field] is None, source_event[field]) for field in EVENT_ORDER),
        (False, event["code"]),
    ]


def get_visit_codes(visit: Record, source_table: str) -> list[str]:
    """Return a visit's distinct codes from ``source_table``, sorted by ``listing_order``, for use in task rules."""
    events = sorted(
        (event for event in visit["events"] if event["source_table"] == source_table),
        key=listing_order,
    )
    return list(dict.fromkeys(event["code"] for event in events))
