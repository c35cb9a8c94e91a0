"""Extract observation windows from bucketed measurement tables, for studies that evaluate many cohorts."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import hour_bucket
from chartloom.operators.cohort import (
    VISIT_KEYS,
    attach_labels,
    patient_labels,
    restrict_to_cohort,
)
from chartloom.operators.measurements import (
    CHART,
    LAB,
    OUTPUT,
    events_in_stay,
    outputs_as_readings,
    union_windowed_readings,
)
from chartloom.plans.icu.build import DEFAULT_HOURS, MEASUREMENT_TABLES
from chartloom.plans.icu.cohort import read_cohort
from chartloom.session import get_shuffle_partitions, run_concurrently
from chartloom.sources.buckets import BucketedEvents, stage_bucketed_events
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import scan_parquet, build_table_paths
from chartloom.sources.workspace import Workspace

# Chart hours are anchored per patient; lab and output hours are anchored per admission.
BUCKET_KEYS = dict(zip(MEASUREMENT_TABLES, (["subject_id"], VISIT_KEYS, VISIT_KEYS)))


class StagedMeasurements(NamedTuple):
    """The three measurement tables, each bucketed by its cohort join keys."""

    charts: BucketedEvents
    labs: BucketedEvents
    outputs: BucketedEvents

    def window(self, cohort: DataFrame, time_h: int) -> DataFrame:
        """Return a materialized cohort's windowed readings. Only the cohort and per-key aggregates are shuffled."""
        labels = patient_labels(cohort)
        stays = attach_labels(cohort.select(*VISIT_KEYS, "intime", "outtime"), labels)
        readings_by_source = {
            CHART: self._since_first_chart(labels),
            LAB: events_in_stay(
                self.labs.rows, self.labs.in_lanes(stays), self.labs.join_keys
            ),
            OUTPUT: self._outputs_in(stays, cohort),
        }
        return union_windowed_readings(
            readings_by_source, time_h, carry=["mortality_tf"]
        )

    def _since_first_chart(self, labels: DataFrame) -> DataFrame:
        charts = self.charts
        min_start = F.min("_start").alias("_start")
        partial_starts = (
            charts.rows.withColumnRenamed("charttime", "_start")
            .groupBy(charts.join_keys)
            .agg(min_start)
        )
        patient_starts = attach_labels(
            partial_starts.groupBy("subject_id").agg(min_start), labels
        )
        joined_df = charts.rows.join(charts.in_lanes(patient_starts), charts.join_keys)
        return joined_df.withColumn("hour", hour_bucket("charttime", "_start"))

    def _outputs_in(self, stays: DataFrame, cohort: DataFrame) -> DataFrame:
        """Keep outputs that reference a cohort stay, looking up each admission's few stay IDs instead of every row."""
        outputs = self.outputs
        keys = self.outputs.join_keys
        stay_ids = restrict_to_cohort(
            outputs.rows.select(*keys, "icustay_id").distinct(), cohort, ["icustay_id"]
        )
        valid = outputs.in_lanes(stays).join(
            stay_ids.groupBy(keys).agg(F.collect_set("icustay_id").alias("_valid")),
            keys,
        )
        readings = outputs_as_readings(outputs.rows).withColumnRenamed(
            "icustay_id", "_named"
        )
        return events_in_stay(readings, outputs.aligned(valid), keys).filter(
            F.array_contains("_valid", F.col("_named"))
        )


def stage_measurements(
    workspace: Workspace, data_dir: str, n_buckets: int | None = None
) -> StagedMeasurements:
    """Stage the measurement tables under ``bucketed``. ``n_buckets`` defaults to the number of shuffle partitions."""
    spark = workspace.spark

    def stage_table(table: str) -> BucketedEvents:
        return stage_bucketed_events(
            workspace,
            f"bucketed/{table}",
            partial(scan_parquet, spark, data_dir, table),
            BUCKET_KEYS[table],
            n_buckets or get_shuffle_partitions(spark),
            settings={"data_dir": data_dir},
            reads=build_table_paths(data_dir, table),
        )

    return StagedMeasurements(
        *run_concurrently(
            spark, *(partial(stage_table, table) for table in MEASUREMENT_TABLES)
        )
    )


def bucketed_measurements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    n_buckets: int | None = None,
    notice_changes: bool = False,
) -> DataFrame:
    """Return the cohort's windowed readings from bucketed copies of the measurement tables.

    The rows match ``windowed_measurements``. The first run in ``out_dir`` shuffles each table once to bucket it.
    Later runs do not shuffle or sort the readings, regardless of window length or cohort size.
    """
    staged = stage_measurements(
        Workspace(spark, out_dir, notice_changes=notice_changes), data_dir, n_buckets
    )
    return staged.window(snapshot(read_cohort(spark, data_dir)), time_h)
