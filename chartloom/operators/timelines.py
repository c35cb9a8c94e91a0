"""Row-by-row task rules for patient histories too large to fit in a single record.

Patients, visits and events are unioned into a flat timeline and passed to a UDTF, partitioned by patient and
ordered by time. Spark's external sort handles the grouping, so a rule keeps only its own state in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.operators.batches import to_python
from chartloom.operators.cohort import VISIT_KEYS, restrict_to_cohort
from chartloom.operators.records import (
    VISIT_FIELDS,
    Record,
    build_attribute_entries,
    build_event_and_sort_key,
)
from chartloom.operators.visits import VISIT_ORDER

Samples = Iterable[Mapping[str, Any]] | None

_PATIENT, _VISIT, _EVENT = range(3)
_COLUMN_BY_ROW_TYPE = {_PATIENT: "patient", _VISIT: "visit", _EVENT: "event"}


class TimelineRule:
    """Callbacks for one patient's timeline: each visit in admission order, followed by its events in time order.

    Patients, visits and events use the same dicts as a patient record, without the nested lists. Each callback
    may return any number of samples, or ``None``.
    """

    def __init__(self, patient: Record):
        self.patient = patient

    def visit(self, visit: Record) -> Samples:
        """Handle the start of a visit. Any previous visit is now complete."""

    def event(self, event: Record) -> Samples:
        """Handle the next event in the current visit."""

    def finish(self) -> Samples:
        """Handle the end of the patient's timeline."""


def stack_timelines(
    patients: DataFrame,
    visits: DataFrame,
    events: DataFrame,
    patient_attributes: Sequence[str] = (),
    visit_attributes: Sequence[str] = (),
) -> DataFrame:
    """Build a flat version of ``nest_records``: one row per ``patient``, ``visit`` or ``event``, with sort keys."""
    cohort = restrict_to_cohort(visits, patients, ["subject_id"]).withColumn(
        "visit_order", F.struct(*VISIT_ORDER)
    )
    patient_attr_map, visit_attr_map = (
        F.map_from_entries(build_attribute_entries(names)).alias("attributes")
        for names in (patient_attributes, visit_attributes)
    )
    event, event_order = build_event_and_sort_key(events)
    event_rows = events.select(
        *VISIT_KEYS, event.alias("event"), event_order.alias("event_order")
    )
    patient = F.struct("subject_id", "gender", "dob", "dod", patient_attr_map).alias(
        "patient"
    )
    rows_by_kind = {
        _PATIENT: patients.select("subject_id", patient),
        _VISIT: cohort.select(
            "subject_id",
            "visit_order",
            F.struct(*VISIT_FIELDS, visit_attr_map).alias("visit"),
        ),
        _EVENT: event_rows.join(
            cohort.select(*VISIT_KEYS, "visit_order"), VISIT_KEYS
        ).drop("hadm_id"),
    }
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name,
        (rows.withColumn("kind", F.lit(kind)) for kind, rows in rows_by_kind.items()),
    )


def apply_timeline_task(
    timelines: DataFrame, rule_factory: Callable[[Record], TimelineRule], schema: str
) -> DataFrame:
    """Run a new rule instance over each patient's timeline and return its samples with the given ``schema``."""
    sample_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_tables(samples: Samples) -> Iterator[pa.Table]:
        if sample_rows := list(samples or ()):
            yield pa.Table.from_pylist(sample_rows, sample_schema)

    @F.arrow_udtf(returnType=schema)
    class ReadTimeline:
        reader: TimelineRule | None = None

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            yield from to_arrow_tables(self.read(batch))

        def terminate(self) -> Iterator[pa.Table]:
            yield from to_arrow_tables(self.reader and self.reader.finish())

        def read(self, batch: pa.RecordBatch) -> Samples:
            records = {
                kind: iter(to_python(batch[name].drop_null()))
                for kind, name in _COLUMN_BY_ROW_TYPE.items()
            }
            for kind in batch["kind"].to_numpy().tolist():
                if kind == _PATIENT:
                    self.reader = rule_factory(next(records[kind]))
                else:
                    callback = (
                        self.reader.visit if kind == _VISIT else self.reader.event
                    )
                    yield from callback(next(records[kind])) or ()

    sorted_timelines = (
        timelines.asTable()
        .partitionBy("subject_id")
        .orderBy("visit_order", "kind", "event_order")
    )
    return ReadTimeline(sorted_timelines)
