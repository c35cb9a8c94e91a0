"""Streams give the batch result however their input is cut, and wherever they are stopped."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from chartloom import streaming
from chartloom.statements import load_statement
from chartloom.streaming import runner
from chartloom.streaming.changes import append_changes
from tests.support import (
    assert_same_rows,
    read_table,
    collect_rows,
    run_sql,
    write_table,
)


@pytest.mark.parametrize(
    "job, table",
    [
        (streaming.stream_hourly_rollup, "chartevents"),
        (streaming.stream_stay_sequences, "chartevents"),
        (streaming.stream_run_metrics, "inference_log"),
    ],
)
def test_a_crash_after_a_write_loses_and_doubles_nothing(
    spark, awkward, tmp_path, monkeypatch, job, table
):
    rows = read_table(awkward, table)
    shutil.copy(awkward / "icustays.parquet", tmp_path)

    def catch_up():
        return job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)

    def upsert_then_crash(changed, batch, folder):
        append_changes(changed, batch, folder)
        if batch == 1:
            raise RuntimeError("made to fail")

    write_table(tmp_path, table, rows[0::3], part="first")
    write_table(tmp_path, table, rows[1::3], part="second")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patched.setattr(runner, "append_changes", upsert_then_crash)
        catch_up()
    write_table(tmp_path, table, rows[2::3], part="third")

    expected = run_sql(awkward, load_statement(job.__name__))
    assert_same_rows(catch_up(), expected)
    assert_same_rows(catch_up(), expected)


def test_lab_edges_stay_frozen_for_later_files(spark, tmp_path):
    def deliver(part, readings):
        rows = [
            {"row_id": n, "subject_id": 1, "itemid": item, "valuenum": value}
            for n, item, value in readings
        ]
        write_table(tmp_path, "labevents", rows, part)
        tokens = collect_rows(
            streaming.stream_lab_tokens(spark, str(tmp_path), str(tmp_path / "out"))
        )
        return [row["token"] for row in sorted(tokens, key=lambda row: row["row_id"])]

    first = deliver("first", [(n, 7, float(n)) for n in range(1, 11)])
    assert first == [f"7_{number}" for number in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10)]
    assert deliver("second", [(11, 7, 900.0), (12, 7, 9.5), (13, 8, 1.0)]) == [
        *first,
        "7_10",
        "7_9",
        "<unk>",
    ]
