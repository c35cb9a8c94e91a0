import csv
from collections import Counter
from pathlib import Path

from chartloom.plans import intake, splits
from chartloom.sources.schemas import ICU_TABLES
from chartloom.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    assert_valid_split,
    group_rows,
    only,
    read_table,
    collect_rows,
    runs,
)


def test_loads_external_csv_exports_unchanged(spark, awkward, tmp_path):
    tables = {name: read_table(awkward, name) for name in ("patients", "admissions")}
    for name, rows in tables.items():
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [map(str.upper, rows[0]), *map(dict.values, rows)]
            )
    loaded_df = intake.load_hospital_csv(spark, str(tmp_path), str(tmp_path / "out"))
    subject_ids = {patient["subject_id"] for patient in tables["patients"]}
    assert loaded_df.count() == sum(
        visit["subject_id"] in subject_ids for visit in tables["admissions"]
    )
    expected = [
        {**visit, "diagnosis": visit["diagnosis"] or None}
        for visit in tables["admissions"]
    ]
    assert_same_rows(
        Workspace(spark, str(tmp_path / "out")).read("admissions"), expected
    )


def test_staging_raw_tables_is_idempotent(spark, awkward, tmp_path):
    first_result = collect_rows(
        intake.stage_raw_tables(spark, str(awkward), str(tmp_path))
    )
    assert_same_rows(
        intake.stage_raw_tables(spark, str(awkward), str(tmp_path)), first_result
    )
    assert sorted(path.parent.name for path in tmp_path.glob("*/v*")) == sorted(
        ICU_TABLES
    )
    staged_df = Workspace(spark, str(tmp_path)).read("labevents")
    assert_same_rows(
        staged_df, only(read_table(awkward, "labevents"), *staged_df.columns)
    )


def test_dev_subset_keeps_all_rows_of_selected_patients(spark, awkward, tmp_path):
    assert (
        intake.dev_subset(spark, str(awkward), str(tmp_path), n_patients=5).count() == 5
    )
    for table in (*ICU_TABLES, "visit_codes"):
        expected = [
            row
            for row in read_table(awkward, table)
            if row["subject_id"] in range(1, 6)
        ]
        assert_same_rows(read_table(tmp_path / "dev_subset/v0001", table), expected)


@runs(splits.split_rows, "sf0.01", "awkward")
def test_split_rows_assigns_batches_within_each_split(run):
    assert_same_rows(
        *(
            only(rows, "hadm_id", "subject_id")
            for rows in (run.rows, run.input("admissions"))
        )
    )
    assert_valid_split(run.rows, "hadm_id", train=8, val=1, test=1)
    for rows in group_rows(run.rows, "split").values():
        assert sorted((row["position"], row["batch_no"]) for row in rows) == [
            (n, n // 64) for n in range(len(rows))
        ]


@runs(splits.split_by_patient, "sf0.01", "awkward")
def test_chart_events_are_split_by_patient(run):
    assert_same_rows(
        only(run.rows, "row_id", "subject_id"),
        run.input("chartevents", "row_id", "subject_id"),
    )
    assert_valid_split(run.rows, "subject_id", train=8, val=1, test=1)
    assert len(list(Path(run.workspace.root).glob("chart_splits/v0001/split=*"))) == 3


@runs([splits.balanced_sample, splits.bootstrap_sample], "sf0.01", "awkward")
def test_samples_contain_only_labeled_admissions(run):
    outcomes = {
        (row["hadm_id"], row["hospital_expire_flag"]) for row in run.input("admissions")
    }
    labeled = {(hadm_id, outcome) for hadm_id, outcome in outcomes if outcome in (0, 1)}
    assert {(row["hadm_id"], row["label"]) for row in run.rows} <= labeled
    if run.job is splits.balanced_sample:
        assert Counter(row["label"] for row in run.rows) == {
            0: len(labeled) // 2,
            1: len(labeled) // 2,
        }
    else:
        assert Counter(row["mode"] for row in run.rows) == {
            "share": len(labeled),
            "even": len(labeled),
        }
