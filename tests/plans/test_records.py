from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.types import StructType
from pytest import approx

from chartloom.operators.records import RECORD_SCHEMA
from chartloom.plans import records
from chartloom.sources.workspace import Workspace
from chartloom.statements import load_statement
from tests.support import (
    assert_same_rows,
    assert_valid_split,
    compute_auc_from_rows,
    group_rows,
    only,
    collect_rows,
    run_sql,
    runs,
)

EVENT_COLUMNS = (
    "subject_id",
    "hadm_id",
    "source_table",
    "vocabulary",
    "code",
    "event_time",
    "dosage",
)


@runs(records.patient_records, "awkward")
def test_records_keep_every_patient_and_visit_in_order(run):
    visits = group_rows(
        sorted(run.stated("ordered_visits"), key=lambda visit: visit["visit_pos"]),
        "subject_id",
    )
    assert len(run.rows) == len(run.input("patients")) > len(visits)
    for record in run.rows:
        actual = [
            (visit["hadm_id"], dict(visit["attributes"])["insurance"])
            for visit in record["visits"]
        ]
        assert actual == [
            (visit["hadm_id"], visit["insurance"])
            for visit in visits.get(record["subject_id"], [])
        ]
        for visit in record["visits"]:
            event_times = [
                event["event_time"] or datetime.max for event in visit["events"]
            ]
            assert event_times == sorted(event_times)


def test_flattened_records_match_coded_events(spark, awkward, tmp_path):
    nested_df = records.patient_records(spark, str(awkward))
    assert (
        nested_df.schema.simpleString()
        == StructType.fromDDL(RECORD_SCHEMA).simpleString()
    )
    nested_df.write.parquet(str(tmp_path / "records"))
    rows = collect_rows(records.flatten_records(spark, str(tmp_path / "records")))
    assert_same_rows(
        only(rows, *EVENT_COLUMNS),
        run_sql(awkward, load_statement("coded_events")).select(EVENT_COLUMNS),
    )
    assert len({row["event_id"] for row in rows}) == len(rows)


def test_custom_task_is_applied_once_per_patient(spark, awkward):
    def extract_readmissions(patient):
        return [{"hadm_id": visit["hadm_id"]} for visit in patient["visits"][1:]]

    expected = [
        row
        for row in collect_rows(run_sql(awkward, load_statement("ordered_visits")))
        if row["visit_pos"] > 0
    ]
    samples_df = records.custom_task_samples(
        spark, str(awkward), extract_readmissions, "hadm_id bigint"
    )
    assert_same_rows(samples_df, only(expected, "hadm_id"))


def test_coded_events_are_reused_until_refresh_or_option_change(
    spark, awkward, tmp_path
):
    def run_and_get_version(**options):
        records.coded_events(spark, str(awkward), str(tmp_path), **options)
        return Workspace(spark, str(tmp_path)).current("coded_events").path[-1]

    assert [
        run_and_get_version(),
        run_and_get_version(),
        run_and_get_version(refresh=True),
    ] == ["1", "1", "2"]
    assert run_and_get_version(source_tables=["PRESCRIPTIONS"]) == "3"
    with pytest.raises(ValueError, match="LABEVENTS"):
        run_and_get_version(source_tables=["LABEVENTS"])


def test_omop_and_hospital_layouts_load_into_common_schema(spark, tmp_path):
    header = (
        "PERSON_ID,visit_occurrence_id,drug_exposure_start_datetime,drug_concept_id\n"
    )
    (tmp_path / "drug_exposure.csv").write_text(
        header + "1,2,2201-01-01 08:00:00, 007\n1,,,8\n1,2,,\n"
    )
    (tmp_path / "DIAGNOSES_ICD.csv").write_text(
        "ROW_ID,SUBJECT_ID,HADM_ID,SEQ_NUM,ICD9_CODE\n9,1,2,1,0389\n"
    )
    [drug] = records.load_coded_csv(
        spark, str(tmp_path), "omop", ["drug_exposure"]
    ).collect()
    assert tuple(drug) == (
        1,
        2,
        "drug_exposure",
        "DRUG_CONCEPT_ID",
        " 007",
        datetime(2201, 1, 1, 8),
    )
    [diagnosis] = records.load_coded_csv(
        spark, str(tmp_path), "hospital", ["DIAGNOSES_ICD"]
    ).collect()
    assert tuple(diagnosis) == (1, 2, "DIAGNOSES_ICD", "ICD9CM", "0389", None)
    with pytest.raises(ValueError, match="measurement"):
        records.load_coded_csv(spark, str(tmp_path), "omop", ["measurement"])


def test_large_csv_is_read_in_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    lines = (f"{n},{n},1,0389\n" for n in range(20_000))
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    (tmp_path / "DIAGNOSES_ICD.csv").write_text(
        "".join(["SUBJECT_ID,HADM_ID,SEQ_NUM,ICD9_CODE\n", *lines])
    )
    events_df = records.load_coded_csv(
        session, str(tmp_path), "hospital", ["DIAGNOSES_ICD"]
    )
    assert events_df.rdd.getNumPartitions() > 4 and events_df.count() == 20_000


@runs(records.next_visit_mortality_model, "sf0.1")
def test_next_visit_model_selects_best_candidate(run):
    groups = group_rows(run.stated("map_codes_to_groups"), "source_table")[
        "DIAGNOSES_ICD"
    ]
    mapped_hadm_ids = {row["hadm_id"] for row in groups if row["group_codes"]}
    expected = [
        row
        for row in run.stated("mortality_samples")
        if row["hadm_id"] in mapped_hadm_ids
    ]
    assert_same_rows(
        *(only(rows, "hadm_id", "subject_id", "label") for rows in (run.rows, expected))
    )
    assert_valid_split(run.rows, "subject_id", train=8, val=1, test=1)
    splits = group_rows(run.rows, "split")
    assert (
        compute_auc_from_rows(splits["train"]) > 0.6
        and compute_auc_from_rows(splits["val"] + splits["test"]) > 0.6
    )
    best_score = max(
        row["average_precision"] for row in run.stored("reports/next_visit_candidates")
    )
    [val_metrics] = group_rows(run.stored("reports/next_visit_mortality"), "split")[
        "val"
    ]
    assert val_metrics["average_precision"] == approx(best_score)


@runs(records.drug_recommendation_model, "sf0.1", "awkward")
def test_every_training_drug_class_is_scored_for_every_sample(run):
    assert_valid_split(run.rows, "subject_id", train=8, val=1, test=1)
    samples = run.stated("drug_recommendation_samples")
    assert_same_rows(
        only(run.rows, "hadm_id", "drugs"), only(samples, "hadm_id", "drugs")
    )
    classes = sorted(
        {drug for row in run.rows if row["split"] == "train" for drug in row["drugs"]}
    )
    for row in run.rows:
        assert [
            entry["drug"] for entry in row["scores"] if 0 <= entry["score"] <= 1
        ] == classes
        assert row["recommended"] == [
            entry["drug"] for entry in row["scores"] if entry["score"] > 0.5
        ]


@runs(records.drug_recommendation_model, "sf0.1")
def test_recommendations_outperform_popularity_baseline(run):
    splits = group_rows(run.rows, "split")
    popularity = Counter(drug for row in splits["train"] for drug in row["drugs"])

    def compute_mean_average_precision(score_fn):
        average_precisions = []
        for row in splits["test"]:
            scores = np.array([score_fn(entry) for entry in row["scores"]])
            y_true = np.array(
                [entry["drug"] in row["drugs"] for entry in row["scores"]]
            )
            average_precisions.append(
                np.mean(
                    [y_true[scores >= score].mean() for score in scores[y_true]] or [0]
                )
            )
        return np.mean(average_precisions)

    model_score = compute_mean_average_precision(lambda entry: entry["score"])
    assert model_score > compute_mean_average_precision(
        lambda entry: popularity[entry["drug"]]
    )
    assert run.stored("reports/drug_recommendation")[0]["pr_auc_samples"] == approx(
        model_score
    )


@runs(records.drug_recommendation_model, "sf0.1")
def test_recommender_validates_every_epoch_and_selects_best(run):
    epochs, losses = (
        run.stored(f"reports/drug_recommendation_{name}") for name in ("epochs", "fit")
    )
    assert sorted(row["epoch_no"] for row in epochs) == list(range(1, len(losses)))

    val_rows = group_rows(run.rows, "split")["val"]
    classes = [entry["drug"] for entry in val_rows[0]["scores"]]
    y_true, y_pred = (
        np.array([np.isin(classes, row[name]) for row in val_rows])
        for name in ("drugs", "recommended")
    )
    jaccard = (y_true & y_pred).sum(axis=0) / np.maximum(
        (y_true | y_pred).sum(axis=0), 1
    )
    assert np.average(jaccard, weights=y_true.sum(axis=0)) == approx(
        max(row["jaccard_weighted"] for row in epochs)
    )
