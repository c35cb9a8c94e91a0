"""Streaming jobs that incrementally update tables from bedside readings and lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.numeric import is_finite
from chartloom.functions.times import truncate_to_hour, hour_bucket
from chartloom.operators.measurements import (
    LAB,
    fit_bin_edges,
    filter_observation_window,
    tokenize_events,
)
from chartloom.operators.shaping import drop_incomplete, union_events
from chartloom.plans.icu.build import DEFAULT_HOURS
from chartloom.sources.tables import scan_parquet
from chartloom.sources.workspace import Workspace
from chartloom.streaming.runner import (
    FILES_PER_BATCH,
    process_available_files,
    upsert_streaming_aggregate,
    stream_table,
)

ROLLUP_KEYS = ["subject_id", "itemid", "hour_start"]
STAY_KEYS = ["icustay_id", "subject_id"]


def stream_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``hourly_readings`` with the row count, maximum and last text value per patient, item and clock hour.

    Late data can update any hour, so there is no watermark and state is never evicted.
    """
    charts_df = drop_incomplete(
        stream_table(spark, data_dir, "chartevents", files_per_batch), ["charttime"]
    )
    hourly_groups = charts_df.withColumn(
        "hour_start", truncate_to_hour("charttime")
    ).groupBy(ROLLUP_KEYS)
    hourly_df = hourly_groups.agg(
        F.count("*").alias("n_rows"),
        F.max(F.when(is_finite("valuenum"), F.col("valuenum"))).alias("max_valuenum"),
        F.max(F.struct("charttime", "row_id", "value"))["value"].alias("last_value"),
    )
    return upsert_streaming_aggregate(
        hourly_df, ROLLUP_KEYS, Workspace(spark, out_dir), "hourly_readings"
    )


def stream_lab_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append a token to ``lab_tokens`` for each incoming lab result.

    The first run fits the bin edges (``lab_edges``) on the available results. The edges are then frozen so that
    tokens stay consistent with those a model was trained on.
    """
    workspace = Workspace(spark, out_dir)
    bin_edges = workspace.materialize(
        "lab_edges",
        lambda: fit_bin_edges(
            union_events({LAB: scan_parquet(spark, data_dir, "labevents")})
        ),
    )
    labs_df = union_events(
        {LAB: stream_table(spark, data_dir, "labevents", files_per_batch)}
    )
    tokens_df = tokenize_events(labs_df, bin_edges.rows).select(
        "row_id", "subject_id", "charttime", "token"
    )
    folder = f"{workspace.root}/lab_tokens"
    process_available_files(
        tokens_df.writeStream.format("parquet").option("path", folder),
        workspace,
        "lab_tokens",
    )
    return spark.read.schema(tokens_df.schema).parquet(folder)


def stream_stay_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``stay_sequences`` with the items charted per hour in each stay's first ``time_h`` hours.

    Ongoing stays are included. The state per stay is a bounded set of (hour, item) pairs, so it is unaffected by
    out-of-order or duplicate rows.
    """
    stays_df = scan_parquet(spark, data_dir, "icustays").select(
        *STAY_KEYS, "intime", "outtime"
    )
    charts_df = stream_table(spark, data_dir, "chartevents", files_per_batch).select(
        *STAY_KEYS, "itemid", "charttime"
    )
    in_stay = F.col("charttime").between(
        F.col("intime"), F.coalesce("outtime", "charttime")
    )
    events_df = (
        charts_df.join(stays_df, STAY_KEYS)
        .filter(in_stay)
        .withColumn("hour", hour_bucket("charttime", "intime"))
    )
    entries = F.sort_array(F.collect_set(F.struct("hour", "itemid"))).alias("entries")
    last_charttime = F.max("charttime").alias("last_charttime")
    per_stay_df = (
        filter_observation_window(events_df, time_h)
        .groupBy(STAY_KEYS)
        .agg(entries, last_charttime)
    )

    hours = F.array_distinct("entries.hour")
    itemids = F.transform(
        hours,
        lambda hour: F.filter("entries", lambda entry: entry["hour"] == hour)["itemid"],
    )
    sequences_df = per_stay_df.select(
        *STAY_KEYS, hours.alias("hours"), itemids.alias("itemids"), "last_charttime"
    )
    return upsert_streaming_aggregate(
        sequences_df, STAY_KEYS, Workspace(spark, out_dir), "stay_sequences"
    )
