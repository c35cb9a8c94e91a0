"""Chart, laboratory and output readings: observation window filtering, hourly aggregation and tokenization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import is_finite
from chartloom.functions.times import hour_bucket
from chartloom.functions.tokens import numeric_token, text_token
from chartloom.operators.cohort import VISIT_KEYS, attach_labels, restrict_to_cohort
from chartloom.operators.quantiles import compute_quantile_edges
from chartloom.operators.shaping import conform_columns, drop_incomplete, union_events
from chartloom.operators.vocabulary import UNKNOWN
from chartloom.sources.scratch import snapshot

CHART, LAB, OUTPUT = SOURCES = ("chart", "lab", "output")
ITEM_KEYS = ("source", "itemid")
N_BINS = 10

# 2**14 registers give a standard error of 0.8%.
_COVERAGE_SKETCH_BITS = 14


def outputs_as_readings(outputevents: DataFrame) -> DataFrame:
    """Conform fluid outputs to the readings schema, with the volume as ``valuenum`` and an empty ``value``."""
    passthrough_columns = {name: name for name in outputevents.columns}
    return conform_columns(
        outputevents, {**passthrough_columns, "value": F.lit(""), "valuenum": "value"}
    )


def add_hours_since_first(
    events: DataFrame, patients: DataFrame | None = None
) -> DataFrame:
    """Add ``hour``, measured from each patient's earliest ``charttime``.

    ``patients`` limits the result to those patients and adds their columns without an extra scan of the events.
    """
    timestamped_events = drop_incomplete(events, ["charttime"])
    start_times = timestamped_events.groupBy("subject_id").agg(
        F.min("charttime").alias("_start")
    )
    if patients is not None:
        start_times = attach_labels(start_times, patients)
    joined = timestamped_events.join(snapshot(start_times), "subject_id")
    return joined.withColumn("hour", hour_bucket("charttime", "_start")).drop("_start")


def events_in_stay(
    events: DataFrame, stays: DataFrame, join_keys: Sequence[str] = VISIT_KEYS
) -> DataFrame:
    """Join each event to the stay in its admission that spans its ``charttime``, adding ``hour`` since ``intime``."""
    joined = events.drop("icustay_id").join(stays, list(join_keys))
    stay_events = joined.filter(
        F.col("charttime").between(F.col("intime"), F.col("outtime"))
    )
    return stay_events.withColumn("hour", hour_bucket("charttime", "intime"))


def filter_observation_window(events: DataFrame, time_h: int) -> DataFrame:
    """Keep events from hours 0 to ``time_h``, inclusive."""
    return events.filter(F.col("hour").between(0, time_h))


def window_measurements(
    charts: DataFrame,
    labs: DataFrame,
    outputs: DataFrame,
    stays: DataFrame,
    time_h: int,
    carry: Sequence[str] = (),
    chart_patients: DataFrame | None = None,
) -> DataFrame:
    """Union the readings from all three sources that fall in the first ``time_h`` hours of ``stays``.

    ``add_reading_hours`` computes the ``hour`` for each source.
    """
    sources = zip(SOURCES, (charts, labs, outputs))
    readings_by_source = {
        source: add_reading_hours(source, readings, stays, carry, chart_patients)
        for source, readings in sources
    }
    return union_windowed_readings(readings_by_source, time_h, carry)


def add_reading_hours(
    source: str,
    readings: DataFrame,
    stays: DataFrame,
    carry: Sequence[str] = (),
    chart_patients: DataFrame | None = None,
) -> DataFrame:
    """Filter one source's readings to ``stays`` and add their ``hour``.

    Outputs are kept only if their ``icustay_id`` matches a stay. If ``chart_patients`` is given, their chart
    hours are measured from their earliest chart event instead of from a stay. ``carry`` lists the columns of
    the stays (and of those patients) to pass through.
    """
    if source == CHART and chart_patients is not None:
        return add_hours_since_first(readings, chart_patients)
    if source == OUTPUT:
        readings = restrict_to_cohort(
            outputs_as_readings(readings), stays, ["icustay_id"]
        )
    return events_in_stay(
        readings, stays.select(*VISIT_KEYS, "intime", "outtime", *carry)
    )


def union_windowed_readings(
    readings_by_source: Mapping[str, DataFrame], time_h: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter each source's readings to the observation window by ``hour`` and union them in a common schema."""
    columns = [
        "row_id",
        "subject_id",
        "itemid",
        "charttime",
        "hour",
        "value",
        "valuenum",
        *carry,
    ]
    return union_events(
        {
            source: filter_observation_window(df, time_h).select(columns)
            for source, df in readings_by_source.items()
        }
    )


def roll_up_hours(measurements: DataFrame) -> DataFrame:
    """Aggregate by patient, hour and item: row count, maximum finite value, and whether the latest row has text."""
    latest = F.max(
        F.struct(
            "charttime",
            "row_id",
            "source",
            F.col("value").isNotNull().alias("has_value"),
        )
    )
    return measurements.groupBy("subject_id", "hour", "itemid").agg(
        F.count("*").alias("n_rows"),
        F.max(F.when(is_finite("valuenum"), F.col("valuenum"))).alias("max_valuenum"),
        latest["has_value"].alias("last_has_value"),
    )


def classify_value_kind(measurements: DataFrame) -> DataFrame:
    """Keep readings with a finite numeric value or a text value, and add an ``is_numeric`` flag.

    Outputs have no text of their own, so those without a finite volume are dropped.
    """
    is_numeric = F.coalesce(is_finite("valuenum"), F.lit(False))
    has_text = F.col("value").isNotNull() & (F.col("source") != OUTPUT)
    return measurements.filter(is_numeric | has_text).withColumn(
        "is_numeric", is_numeric
    )


def fit_bin_edges(measurements: DataFrame) -> DataFrame:
    """Compute the decile edges per source and item, for use by ``tokenize_events``."""
    return compute_quantile_edges(measurements, ITEM_KEYS, "valuenum", N_BINS)


def tokenize_events(
    measurements: DataFrame, edges: DataFrame | None = None
) -> DataFrame:
    """Add a ``token`` combining each reading's item with its decile or text. Empty readings are dropped.

    If omitted, ``edges`` are fitted on the readings. A numeric reading whose item has no edges becomes
    ``<unk>``. Streaming DataFrames are supported when ``edges`` is provided.
    """
    if edges is None:
        edges = snapshot(fit_bin_edges(measurements))
    readings = classify_value_kind(measurements).join(
        edges.select(*ITEM_KEYS, "edges"), list(ITEM_KEYS), "left"
    )
    decile_token = F.coalesce(
        numeric_token("itemid", "valuenum", "edges", N_BINS), F.lit(UNKNOWN)
    )
    token = F.when(F.col("is_numeric"), decile_token).otherwise(
        text_token("itemid", "value")
    )
    return readings.select(*measurements.columns, token.alias("token"))


def estimate_item_coverage(measurements: DataFrame) -> DataFrame:
    """Compute exact row counts and HyperLogLog estimates of distinct patients and texts per source and item."""
    is_text = F.col("valuenum").isNull() & F.col("value").isNotNull()

    def estimate_distinct_count(value):
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _COVERAGE_SKETCH_BITS))

    return measurements.groupBy(*ITEM_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_text).alias("n_text_rows"),
        estimate_distinct_count("subject_id").alias("approx_patients"),
        # Hash the text first because the sketch ignores empty strings.
        estimate_distinct_count(F.when(is_text, F.xxhash64(F.lower("value")))).alias(
            "approx_texts"
        ),
    )
