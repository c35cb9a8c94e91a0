"""End-to-end job tests on a synthetic three-patient dataset, with hand-computed expected results."""

from datetime import datetime

import pytest
from pytest import approx

from chartloom.plans import diagnoses, evaluation, icu, records, splits
from chartloom.sources.workspace import Workspace
from tests.support import write_table

TABLES = {
    "patients": (
        "subject_id gender dob dod dod_hosp",
        (1, "F", "2150-06-01", "2201-01-05", "2201-01-05"),
        (2, "M", "2160-06-01"),
        (3, "M", "2195-06-01"),
    ),
    "admissions": (
        "subject_id hadm_id admittime dischtime hospital_expire_flag deathtime",
        (1, 19, "2200-06-01", "2200-06-04", 0),
        (1, 10, "2201-01-01", "2201-01-05", 1, "2201-01-05"),
        (2, 20, "2201-02-01", "2201-02-04", 0),
        (3, 30, "2201-03-01", "2201-03-04", 0),
    ),
    "icustays": (
        "subject_id hadm_id icustay_id intime outtime first_wardid last_wardid first_careunit last_careunit",
        (1, 10, 100, "2201-01-01 06:00", "2201-01-04 06:00", 1, 1, "MICU", "MICU"),
        (2, 20, 200, "2201-02-01 00:00", "2201-02-03 12:00", 1, 1, "MICU", "MICU"),
        (3, 30, 300, "2201-03-01 00:00", "2201-03-03 00:00", 1, 1, "MICU", "MICU"),
        (1, 19, 190, "2200-06-01 00:00", "2200-06-02 00:00", 1, 2, "MICU", "MICU"),
    ),
    "chartevents": (
        "subject_id hadm_id itemid charttime valuenum value",
        (1, 10, 7, "2201-01-01 07:00", 10.0),
        (1, 10, 7, "2201-01-01 07:59", 20.0),
        (1, 10, 7, "2201-01-01 09:00", 30.0),
        (1, 10, 7, "2201-01-03 08:00", 99.0),
        (2, 20, 8, "2201-02-01 05:00", None, "Sinus Rhythm Now"),
        (3, 30, 7, "2201-03-01 01:00", 1.0),
    ),
    "labevents": (
        "subject_id hadm_id itemid charttime valuenum",
        (1, 10, 5, "2201-01-01 05:00", 0.5),
        (2, 20, 5, "2201-02-01 03:30", 1.5),
    ),
    "outputevents": (
        "subject_id hadm_id icustay_id itemid charttime value",
        (2, 20, 200, 6, "2201-02-01 00:10", 50.0),
    ),
    "visit_codes": (
        "subject_id hadm_id source_table code seq_num startdate",
        (1, 19, "DIAGNOSES_ICD", "4280", 1),
        (1, 19, "DIAGNOSES_ICD", "2500", 2),
        (1, 19, "DIAGNOSES_ICD", "4280", 3),
        (1, 19, "PROCEDURES_ICD", "3961", 1),
        (1, 19, "PROCEDURES_ICD", "9999", None),
        (1, 19, "PRESCRIPTIONS", "p3", None, "2200-06-01"),
        (1, 19, "PRESCRIPTIONS", "p3", None, "2200-06-01"),
        (1, 19, "PRESCRIPTIONS", "p2", None, "2200-06-02"),
        (1, 19, "PRESCRIPTIONS", "p1", None, "2200-06-02"),
        (2, 20, "PRESCRIPTIONS", "p3", None, "2201-02-01"),
    ),
    "medical_codes": (
        "vocabulary code parent_code maps_to",
        *[
            ("ATC", code, code[:-1] or None)
            for code in ("A", "A1", "A1a", "A1b", "A1b1")
        ],
        ("NDC", "p1", None, [("ATC", "A1b1")]),
        ("NDC", "p2", None, [("ATC", "A1b"), ("ATC", "A1a")]),
        ("NDC", "p3", None, [("ATC", "A1")]),
        ("ICD9CM", "428.0", None, [("CCSCM", "108")]),
    ),
    "inference_log": (
        "prediction_id task batch_no y_true y_prob true_labels label_probs",
        (1, "binary", 0, 1, 0.2),
        (2, "binary", 0, 0, 0.9),
        (2, "binary", 0, 0, 0.9),
        (3, "binary", 1, 0, 0.1),
        (4, "binary", 1, 0, 0.5),
        (5, "multilabel", 0, None, None, [0], [0.9, 0.6, 0.1]),
        (6, "multilabel", 0, None, None, [0, 1], [0.2, 0.8, 0.4]),
    ),
}


@pytest.fixture(scope="module")
def hospital(tmp_path_factory) -> str:
    def parse_value(name: str, value):
        is_timestamp = value and (
            name.startswith("do") or name.endswith(("time", "date"))
        )
        return datetime.fromisoformat(value) if is_timestamp else value

    data_dir = tmp_path_factory.mktemp("three_patients")
    run_defaults = {"run_name": "r", "epoch_no": 1, "split_name": "val"}
    for table, (header, *rows) in TABLES.items():
        parsed_rows = [
            {name: parse_value(name, value) for name, value in zip(header.split(), row)}
            for row in rows
        ]
        write_table(data_dir, table, [run_defaults | row for row in parsed_rows])
    return str(data_dir)


def test_cohort(spark, hospital):
    assert sorted(
        icu.icu_cohort(spark, hospital).drop("intime", "outtime").collect()
    ) == [
        (100, 1, 10, "F", 50, True, False, True, False, True),
        (200, 2, 20, "M", 40, False, None, None, False, False),
    ]


def test_episode_sequences_and_vocabulary(spark, hospital, tmp_path):
    sequences_df = icu.episode_sequences(spark, hospital, str(tmp_path))
    assert sorted(sequences_df.collect()) == [
        (1, [[3, 4], [2]], True),
        (2, [[1, 5], [0]], False),
    ]
    vocabulary = dict(Workspace(spark, str(tmp_path)).read("vocabulary").collect())
    assert vocabulary == {
        "5_10": 0,
        "6_10": 1,
        "7_10": 2,
        "7_2": 3,
        "7_7": 4,
        "8_sinus_rhythm now": 5,
    }


def test_mortality_samples(spark, hospital):
    samples = records.mortality_samples(spark, hospital).collect()
    assert samples == [(19, 1, ["4280", "2500"], ["3961"], ["p3", "p1", "p2"], 1)]


def test_map_drugs_to_atc3(spark, hospital):
    mapped_df = records.map_drugs_to_atc3(spark, hospital)
    assert sorted(mapped_df.collect()) == [
        (19, 1, ["A1b", "A1a"], 4, 2),
        (20, 2, [], 1, 1),
    ]


def test_mapped_records_preserve_unmapped_vocabularies_and_are_stored_per_mapping(
    spark, hospital, tmp_path
):
    def collect_samples(**options):
        mappings = {"ICD9CM": "CCSCM", "NDC": [["ATC", 3]]}
        return records.mapped_task_samples(
            spark, hospital, str(tmp_path), mappings=mappings, **options
        ).collect()

    def extract_vocabularies(patient):
        return [
            {"name": event["vocabulary"]}
            for visit in patient["visits"]
            for event in visit["events"]
        ]

    assert collect_samples() == [(19, 1, ["108"], ["3961"], ["A1b", "A1a"], 1)]
    names = sorted(
        row["name"]
        for row in collect_samples(rule=extract_vocabularies, schema="name string")
    )
    assert names == ["ATC", "ATC", "ATC", "CCSCM", "CCSCM", "ICD9PROC"]
    assert [path.name for path in tmp_path.glob("mapped_records/*/*")] == ["v0001"]


def test_multilabel_metrics(spark, hospital):
    [row] = evaluation.multilabel_metrics(spark, hospital).collect()
    assert row[3:] == approx((2, 1 / 3, 0, 2 / 3, 2 / 3, 1 / 2, 2 / 3, 1 / 2, 11 / 12))


def test_density_aware_loss(spark, hospital):
    batches = sorted(
        row[3:] for row in evaluation.density_aware_loss(spark, hospital).collect()
    )
    assert batches == [(0, 2, 1, 1, approx(2.33517, abs=1e-5)), (1, 2, 0, 0, 0.0)]


def test_class_balance_and_margins(spark, hospital):
    balance_df = icu.cohort_class_balance(spark, hospital)
    assert sorted(balance_df.collect()) == [
        ("F", True, 1, 0.5, 1),
        ("M", False, 1, 0.5, 1),
    ]
    assert sorted(splits.class_margins(spark, hospital).collect()) == [
        (0, 3, 0.75, approx(0.00759836), approx(0.01074570)),
        (1, 1, 0.25, approx(0.01), approx(0.01414214)),
    ]


def test_hourly_rollup(spark, hospital):
    assert sorted(icu.hourly_rollup(spark, hospital).collect()) == [
        (1, 0, 7, 2, 20.0, False),
        (1, 2, 7, 1, 30.0, False),
        (2, 0, 6, 1, 50.0, True),
        (2, 0, 8, 1, None, True),
        (2, 3, 5, 1, 1.5, False),
    ]


def test_zscores_use_sample_standard_deviation(spark, hospital):
    # The five values have a mean of 32 and a sum of squared deviations of 6,082.
    expected = {
        value: approx((value - 32) / (6_082 / 4) ** 0.5)
        for value in (1, 10, 20, 30, 99)
    }
    assert (
        dict(
            icu.measurement_zscores(spark, hospital)
            .select("valuenum", "zscore")
            .collect()
        )
        == expected
    )


def test_hourly_grid_forward_fills_from_median_or_configured_default(spark, hospital):
    grid_df = icu.hourly_feature_grid(
        spark, hospital, time_h=3, measurements={9: 0.5, 7: None}
    )
    assert sorted(
        grid_df.select("icustay_id", "hour", "readings", "observed").collect()
    ) == [
        (100, 0, [0.5, 20.0], [0, 0]),
        (100, 1, [0.5, 20.0], [0, 1]),
        (100, 2, [0.5, 20.0], [0, 0]),
        (100, 3, [0.5, 30.0], [0, 1]),
        *((200, hour, [0.5, 20.0], [0, 0]) for hour in range(4)),
    ]


def test_cohort_and_dataset_statistics(spark, hospital):
    assert sorted(diagnoses.diagnosis_cohort_stats(spark, hospital).collect()) == [
        ("age", 1, 49, 49, 49, 0),
        ("codes_per_visit", 1, 2, 2, 2, 0),
        ("visits_per_patient", 1, 1, 1, 1, 0),
    ]
    assert sorted(records.dataset_stats(spark, hospital).collect()) == [
        ("ALL", 9, 2, 2, 6, 2.25),
        ("DIAGNOSES_ICD", 3, 1, 1, 2, 0.75),
        ("PRESCRIPTIONS", 5, 2, 2, 3, 1.25),
        ("PROCEDURES_ICD", 1, 1, 1, 1, 0.25),
    ]


def test_calibration_deduplicates_predictions(spark, hospital):
    bins = sorted(
        row[3:] for row in evaluation.calibration_table(spark, hospital).collect()
    )
    assert bins == [
        (1, 1, 0, 0.1, 0),
        (2, 1, 1, 0.2, 1),
        (5, 1, 0, 0.5, 0),
        (9, 1, 0, 0.9, 0),
    ]
