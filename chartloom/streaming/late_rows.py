"""Incrementally merge late-arriving chart rows into a stored observation window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.arrays import collect_in_order
from chartloom.operators.cohort import find_orphan_rows, restrict_to_cohort
from chartloom.operators.measurements import (
    add_hours_since_first,
    filter_observation_window,
)
from chartloom.operators.shaping import drop_incomplete
from chartloom.plans.icu.build import DEFAULT_HOURS
from chartloom.sources.scratch import freeing_snapshots, snapshot
from chartloom.sources.tables import scan_parquet
from chartloom.sources.workspace import Workspace
from chartloom.streaming.changes import (
    BATCH_COLUMN,
    append_changes,
    get_latest_rows,
    get_latest_batch_no,
    read_changes,
)

READING_SCHEMA = (
    "row_id bigint, subject_id bigint, itemid bigint, charttime timestamp_ntz"
)
PATIENT_SCHEMA = "subject_id bigint, hours array<struct<hour: int, n_rows: bigint, itemids: array<bigint>>>"
HOUR_KEYS = ["subject_id", "hour"]
N_BUCKETS = 16

_SCHEMAS = {"readings": READING_SCHEMA, "patients": PATIENT_SCHEMA}


class IncrementalHourlyWindow:
    """An incremental table with one row per patient and hour since their first chart, equivalent to a full rebuild.

    A patient's hours are stored in one row, so a single upsert inserts, updates and deletes hours. A late row can only
    move a patient's start time earlier, so readings that leave the window never re-enter it, and only in-window
    readings are stored. Both tables are hash-partitioned by patient into ``n_buckets``, and each merge reads only the
    affected buckets.
    """

    def __init__(
        self,
        workspace: Workspace,
        time_h: int = DEFAULT_HOURS,
        n_buckets: int = N_BUCKETS,
    ):
        self.spark, self.time_h = workspace.spark, time_h
        self.folder = f"{workspace.root}/chart_window_{time_h}h_{n_buckets}_buckets"
        self._bucket = F.pmod(F.hash("subject_id"), F.lit(n_buckets))

    def hours(self) -> DataFrame:
        """Return the current table, with one row per patient and hour."""
        return get_latest_rows(self._read("patients"), ["subject_id"]).select(
            "subject_id", F.inline("hours")
        )

    def merge(self, delivery: DataFrame) -> None:
        """Merge a batch of chart rows, inserting, updating and deleting hours as needed.

        Rows are matched on their unique ``row_id``, so replaying a batch or an interrupted merge is idempotent.
        """
        incoming_df = drop_incomplete(delivery, ["charttime"]).select(
            StructType.fromDDL(READING_SCHEMA).names
        )
        with freeing_snapshots(self.spark):
            cohort_df = snapshot(incoming_df.select("subject_id").distinct())
            buckets = [
                bucket
                for [bucket] in cohort_df.select(self._bucket).distinct().collect()
            ]
            stored_readings_df, stored_patients_df = (
                restrict_to_cohort(
                    self._read(table).filter(F.col("bucket").isin(buckets)),
                    cohort_df,
                    ["subject_id"],
                )
                for table in _SCHEMAS
            )
            new_df = find_orphan_rows(
                incoming_df, stored_readings_df, ["row_id"]
            ).withColumn("is_new", F.lit(True))
            combined_df = new_df.unionByName(
                stored_readings_df.drop(BATCH_COLUMN, "bucket").withColumn(
                    "is_new", F.lit(False)
                )
            )
            in_window_df = snapshot(
                filter_observation_window(
                    add_hours_since_first(combined_df), self.time_h
                )
            )

            self._append(
                "readings", in_window_df.filter("is_new").select(incoming_df.columns)
            )
            patients_df = _by_patient(in_window_df)
            self._append(
                "patients",
                find_orphan_rows(
                    patients_df,
                    get_latest_rows(stored_patients_df, ["subject_id"]),
                    patients_df.columns,
                ),
            )

    def _read(self, table: str) -> DataFrame:
        return read_changes(
            self.spark,
            f"{self.folder}/{table}",
            StructType.fromDDL(f"{_SCHEMAS[table]}, bucket int"),
        )

    def _append(self, table: str, rows: DataFrame) -> None:
        folder = f"{self.folder}/{table}"
        bucketed_df = rows.withColumn("bucket", self._bucket).hint(
            "rebalance", "bucket"
        )
        append_changes(
            bucketed_df, get_latest_batch_no(self.spark, folder) + 1, folder, ["bucket"]
        )


def _by_patient(readings: DataFrame) -> DataFrame:
    itemids = F.sort_array(F.collect_set("itemid")).alias("itemids")
    hourly_df = readings.groupBy(HOUR_KEYS).agg(F.count("*").alias("n_rows"), itemids)
    return hourly_df.groupBy("subject_id").agg(
        collect_in_order(F.struct("hour", "n_rows", "itemids")).alias("hours")
    )


def diff_hourly_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two hourly tables, returning every hour in either one with its ``after`` values.

    The ``change`` column marks each row as inserted, updated, deleted or unchanged.
    """
    row_values = F.struct("n_rows", "itemids")
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("n_rows").isNull(), "deleted")
        .when(F.col("before") == row_values, "unchanged")
        .otherwise("updated")
    )
    joined_df = after.join(
        before.select(*HOUR_KEYS, row_values.alias("before")), HOUR_KEYS, "full"
    )
    return joined_df.select(*after.columns, change_type.alias("change"))


def merge_late_chart_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    late_after_h: int = 24,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Merge late-arriving chart rows into the observation window and report the changes.

    The window is first built from rows entered within ``late_after_h`` hours of observation, and a baseline is saved
    as ``timely_chart_window``. Late rows are then merged in, and each remaining hour is labeled with its change type
    relative to that baseline.
    """
    workspace = Workspace(spark, out_dir)
    charts_df = scan_parquet(spark, data_dir, "chartevents")
    is_late = (
        F.col("storetime") - F.col("charttime") > F.lit(timedelta(hours=late_after_h))
    ).eqNullSafe(True)
    window = IncrementalHourlyWindow(workspace, time_h, n_buckets)

    def build_baseline() -> DataFrame:
        window.merge(charts_df.filter(~is_late))
        return window.hours()

    baseline = workspace.materialize(
        "timely_chart_window",
        build_baseline,
        {"window": window.folder.rpartition("/")[2]},
    )
    window.merge(charts_df.filter(is_late))
    return diff_hourly_rows(baseline.rows, window.hours()).filter(
        F.col("change") != "deleted"
    )
