from datetime import datetime, timedelta

import pytest

from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Workspace
from chartloom.streaming import late_rows
from chartloom.streaming.late_rows import (
    READING_SCHEMA,
    IncrementalHourlyWindow,
    diff_hourly_rows,
)


def test_late_row_with_earlier_timestamp_shifts_hours_and_merge_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def make_batch(*readings):
        rows = [
            (*ids, datetime(2201, 1, 5) + timedelta(hours=hour))
            for *ids, hour in readings
        ]
        return create_local_table(spark, rows, READING_SCHEMA)

    def simulate_failure(readings_df):
        raise RuntimeError("made to fail")

    workspace = Workspace(spark, str(tmp_path))
    window = IncrementalHourlyWindow(workspace, time_h=3)
    window.merge(make_batch((1, 1, 10, 0), (2, 1, 11, 3), (3, 1, 12, 9), (4, 2, 20, 0)))
    initial_df = workspace.write("first", window.hours())
    late_df = make_batch((5, 1, 13, -1))
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patched.setattr(late_rows, "_by_patient", simulate_failure)
        window.merge(late_df)
    window.merge(late_df)
    assert {
        row[:2]: row[2:]
        for row in diff_hourly_rows(initial_df, window.hours()).collect()
    } == {
        (1, 0): (1, [13], "updated"),
        (1, 1): (1, [10], "inserted"),
        (1, 3): (None, None, "deleted"),
        (2, 0): (1, [20], "unchanged"),
    }
    files_before_replay = set(tmp_path.rglob("*.parquet"))
    window.merge(late_df)
    assert set(tmp_path.rglob("*.parquet")) == files_before_replay
    assert sorted(
        row["row_id"]
        for row in spark.read.parquet(f"{window.folder}/readings").collect()
    ) == [1, 2, 4, 5]


def test_late_row_reads_only_affected_buckets_and_writes_only_affected_patient(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    window = IncrementalHourlyWindow(workspace)
    columns = (
        "id AS row_id",
        "id % 5000 AS subject_id",
        "7L AS itemid",
        "timestamp_ntz '2201-01-05' AS charttime",
    )
    window.merge(spark.range(50_000).selectExpr(*columns))
    initial_df = workspace.write("first", window.hours())
    bucket = spark.sql("SELECT pmod(hash(3L), 16)").first()[0]

    files = tmp_path.glob("chart_window*/*/*/*/*.parquet")
    backups = {
        path: path.read_bytes()
        for path in files
        if path.parent.name != f"bucket={bucket}"
    }
    for path in backups:
        path.write_text("deliberately spoiled, so that reading it would fail")
    window.merge(
        create_local_table(
            spark, [(-1, 3, 8, datetime(2201, 1, 4, 22))], READING_SCHEMA
        )
    )
    for path, content in backups.items():
        path.write_bytes(content)

    diff_df = diff_hourly_rows(initial_df, window.hours()).filter(
        "change != 'unchanged'"
    )
    assert len(backups) == 30 and sorted(diff_df.collect()) == [
        (3, 0, 1, [8], "updated"),
        (3, 2, 10, [7], "inserted"),
    ]
    assert spark.read.parquet(f"{window.folder}/patients/batch_no=1").count() == 1
