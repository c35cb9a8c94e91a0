"""Operators for hospital visits and coded events: ordering, code lists, histories and statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order, sort_key
from chartloom.functions.numeric import int_div
from chartloom.operators.cohort import VISIT_KEYS, restrict_to_cohort
from chartloom.operators.joins import prepare_for_skew_join, row_count
from chartloom.operators.ordering import number_rows_within_groups
from chartloom.operators.shaping import repartition_before_expansion, union_all
from chartloom.sources.coded_tables import PROCEDURES
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table

VISIT_ORDER = ("admittime", "dischtime", "hadm_id")
EVENT_ORDER = ("seq_num", "event_time", "code")
ALL_TABLES = "ALL"
VISITS_PER_BLOCK = 32


def clean_events(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter coded events to known visits and drop procedures with a null ``seq_num`` (priority)."""
    valid_events = events.filter(
        (F.col("source_table") != PROCEDURES) | F.col("seq_num").isNotNull()
    )
    return restrict_to_cohort(valid_events, visits, VISIT_KEYS)


def number_events(events: DataFrame) -> DataFrame:
    """Add each event's ``position`` within its visit and source table, ordered by priority, time, code and dosage."""
    numbered = number_rows_within_groups(
        events, ["hadm_id", "source_table"], [*EVENT_ORDER, "dosage"]
    )
    return numbered.withColumn("position", F.col("position").cast("int"))


def first_occurrence_key() -> Column:
    """Return an aggregate sort key that orders codes by earliest ``position`` without numbering the events."""
    return F.min(sort_key(*EVENT_ORDER))


def codes_per_visit(
    events: DataFrame, tables_by_column: Mapping[str, str]
) -> DataFrame:
    """Return one row per visit with arrays of distinct codes, ordered by first occurrence.

    ``tables_by_column`` maps each output column to its source table.
    """
    source = F.col("source_table")
    filtered = events.filter(source.isin(*tables_by_column.values()))
    codes = filtered.groupBy(*VISIT_KEYS, "source_table", "code").agg(
        first_occurrence_key().alias("first")
    )
    return codes.groupBy(VISIT_KEYS).agg(
        *(
            collect_in_order("code", "first", where=source == table).alias(name)
            for name, table in tables_by_column.items()
        )
    )


def number_visits(
    visits: DataFrame, order_by: Sequence[str] = VISIT_ORDER
) -> DataFrame:
    """Add a zero-based ``visit_no`` per patient and the patient's total ``n_visits``."""
    numbered = number_rows_within_groups(
        visits, ["subject_id"], order_by, "visit_no", size="n_visits"
    )
    return numbered.withColumns(
        {name: F.col(name).cast("int") for name in ("visit_no", "n_visits")}
    )


def add_next_visit_label(
    visits: DataFrame, status_col: str = "hospital_expire_flag"
) -> DataFrame:
    """Set ``label`` to 1 if ``status_col`` is 1 in the next visit, else 0. Each patient's last visit is dropped."""
    numbered = snapshot(
        number_visits(visits).select(*VISIT_KEYS, "visit_no", status_col)
    )
    next_visits = numbered.select(
        "subject_id",
        (F.col("visit_no") - 1).alias("visit_no"),
        F.col(status_col).eqNullSafe(1).cast("int").alias("label"),
    )
    return numbered.join(next_visits, ["subject_id", "visit_no"]).select(
        *VISIT_KEYS, "label"
    )


def get_visit_at(visits: DataFrame, index: int = -1) -> DataFrame:
    """Return each patient's visit at ``index`` from numbered visits. Negative indices count from the end."""
    return visits.filter(
        F.col("visit_no") == (index if index >= 0 else F.col("n_visits") + index)
    )


def add_visit_history(
    visits: DataFrame,
    inclusive: Mapping[str, str],
    earlier: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add arrays of historical column values to numbered visits, oldest first.

    Both mappings go from output column to source column: ``inclusive`` includes the current visit and
    ``earlier`` excludes it.

    Output size is quadratic in history length, so long histories are split into blocks of visits.
    Each block receives a copy of the prior visits it needs and is expanded independently.
    """
    target_blocks = F.sequence(
        *(int_div(column, VISITS_PER_BLOCK) for column in ("visit_no", "n_visits"))
    )
    replicated = repartition_before_expansion(
        visits.withColumn("block", F.explode(target_blocks)), "subject_id", "block"
    )
    visit_history = collect_in_order(F.struct(visits.columns), "visit_no").alias(
        "_past"
    )
    block_visits = F.slice(
        "_past", (F.col("block") * VISITS_PER_BLOCK + 1).cast("int"), VISITS_PER_BLOCK
    )
    expanded = (
        replicated.groupBy("subject_id", "block")
        .agg(visit_history)
        .select("_past", F.inline(block_visits))
    )

    def slice_history(columns: Mapping[str, str], length: Column) -> dict[str, Column]:
        return {
            name: F.slice(F.col("_past")[column], 1, length)
            for name, column in columns.items()
        }

    visit_no = F.col("visit_no")
    return expanded.withColumns(
        slice_history(inclusive, visit_no + 1) | slice_history(earlier or {}, visit_no)
    ).drop("_past")


def add_prior_codes(visits: DataFrame, codes_col: str, output_col: str) -> DataFrame:
    """Add the distinct codes from a patient's prior visits to numbered visits, ordered by first visit, then code.

    Only the first visit for each code is tracked, which avoids joining the full history to every visit.
    """
    occurrences = visits.select(
        "subject_id", "visit_no", F.explode(codes_col).alias("code")
    )
    first_seen = occurrences.groupBy("subject_id", "code").agg(
        F.min("visit_no").alias("since")
    )
    patient_codes = first_seen.groupBy("subject_id").agg(
        F.sort_array(F.collect_list(F.struct("since", "code"))).alias("_known")
    )
    prior_codes = F.coalesce(
        F.filter("_known", lambda entry: entry["since"] < F.col("visit_no"))["code"],
        F.array(),
    )
    return visits.join(
        prepare_for_skew_join(patient_codes), "subject_id", "left"
    ).select(*visits.columns, prior_codes.alias(output_col))


def compute_cohort_stats(visits: DataFrame, codes_col: str = "codes") -> DataFrame:
    """Compute count, mean, min, max and population stddev for age, codes per visit and visits per patient."""
    return summarise_measures(
        {
            "age": visits.select("age"),
            "codes_per_visit": visits.select(F.size(codes_col)),
            "visits_per_patient": visits.groupBy("subject_id").count().select("count"),
        }
    )


def summarise_measures(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of summary statistics for each named single-column DataFrame."""
    value = F.col("value").cast("double")
    return union_all(
        df.toDF("value").agg(
            F.lit(name).alias("measure"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.stddev_pop(value).alias("std"),
        )
        for name, df in measures.items()
    )


def count_events(
    events: DataFrame, visits: DataFrame, source_tables: Sequence[str]
) -> DataFrame:
    """Count events, patients, visits and distinct codes for each of ``source_tables``, plus an ``ALL`` total row."""
    # Pre-aggregate in a single pass: the distinct counts only need one row per visit and one row per code.
    visit_cols = ["source_table", *VISIT_KEYS]
    code_cols = ["source_table", "vocabulary", "code"]
    aggregated = events.groupingSets(
        [visit_cols, code_cols], *visit_cols, "vocabulary", "code"
    ).count()
    replicated = aggregated.withColumn(
        "source_table", F.explode(F.array("source_table", F.lit(ALL_TABLES)))
    )
    table_names = create_local_table(
        events.sparkSession,
        [(name,) for name in (*source_tables, ALL_TABLES)],
        "source_table string",
    )
    counts = (
        replicated.unionByName(table_names, allowMissingColumns=True)
        .groupBy("source_table")
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("code").isNotNull(), F.col("count"))), F.lit(0)
            ).alias("n_events"),
            F.count_distinct("subject_id").alias("n_patients"),
            F.count_distinct("hadm_id").alias("n_visits"),
            F.count_distinct("vocabulary", "code").alias("n_codes"),
        )
    )
    return counts.withColumn(
        "events_per_visit", F.try_divide("n_events", row_count(visits))
    )
