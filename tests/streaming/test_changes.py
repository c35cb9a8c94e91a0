from datetime import datetime

import pytest

from chartloom import streaming
from chartloom.sources.tables import create_local_table
from chartloom.streaming.changes import append_changes, get_latest_rows, read_changes
from tests.support import write_table

KEY_VALUE_SCHEMA = "key int, value string"


def test_change_log_returns_latest_row_per_key_and_replays_are_idempotent(
    spark, tmp_path
):
    def read_latest_rows() -> list:
        changes_df = read_changes(
            spark, log_dir, create_local_table(spark, [], KEY_VALUE_SCHEMA).schema
        )
        return sorted(
            map(tuple, get_latest_rows(changes_df, ["key"]).collect()), key=str
        )

    log_dir = str(tmp_path / "pairs")
    batches = [
        [(1, "a"), (2, "b"), (None, "n")],
        [(2, None), (3, "c")],
        [],
        [(None, "m")],
    ]
    assert read_latest_rows() == []
    for batch_id, rows in enumerate(batches):
        expected = {
            key: value for batch in batches[: batch_id + 1] for key, value in batch
        }
        for _attempt in ("first", "replay"):
            append_changes(
                create_local_table(spark, rows, KEY_VALUE_SCHEMA), batch_id, log_dir
            )
        assert read_latest_rows() == sorted(expected.items(), key=str)
    with pytest.raises(ValueError, match="already holds"):
        append_changes(
            create_local_table(spark, [(9, "stale")], KEY_VALUE_SCHEMA), 0, log_dir
        )


def test_batch_updating_all_patients_writes_only_changed_hours(spark, tmp_path):
    def make_readings(hours: range) -> list[dict]:
        return [
            {"subject_id": n, "itemid": 7, "charttime": datetime(2201, 1, 1, h)}
            for n in range(50)
            for h in hours
        ]

    for part, hours in {"first": range(20), "second": range(19, 21)}.items():
        write_table(tmp_path, "chartevents", make_readings(hours), part)
        rollup_df = streaming.stream_hourly_rollup(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    batch_counts_df = (
        spark.read.parquet(str(tmp_path / "out" / "hourly_readings"))
        .groupBy("batch_no")
        .count()
    )
    assert dict(batch_counts_df.collect()) == {0: 1_000, 1: 100}
    assert dict(rollup_df.groupBy("n_rows").count().collect()) == {1: 1_000, 2: 50}
