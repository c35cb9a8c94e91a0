import re
from datetime import datetime

import pytest

from chartloom.operators.records import nest_records
from chartloom.sources.tables import create_local_table


@pytest.fixture
def records(crowded):
    """Return synthetic nested records built from input with a duplicate patient, visit and event, null keys and orphan events."""
    patients_df = create_local_table(
        crowded,
        [(subject_id, "F", None, None) for subject_id in (1, 2, 2, 3, None)],
        "subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz",
    )
    admissions = [
        (1, 11, 2),
        (1, 10, 3),
        (1, 10, 3),
        (1, None, 1),
        (2, 20, 1),
        (None, 30, 1),
    ]
    visits_df = create_local_table(
        crowded,
        [
            (subject_id, hadm_id, datetime(2201, 1, day), None, 0)
            for subject_id, hadm_id, day in admissions
        ],
        "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, hospital_expire_flag int",
    )
    matched_events = [
        (1, 10, None, "a"),
        (1, 10, 2, "b"),
        (1, 10, 1, "c"),
        (1, 10, 1, "c"),
        (1, 11, 1, None),
    ]
    orphan_events = [
        (1, None, 1, "x"),
        (None, 30, 1, "x"),
        (2, 10, 1, "x"),
        (3, 99, 1, "x"),
    ]
    events_df = create_local_table(
        crowded,
        [
            (*event, "DIAGNOSES_ICD", "ICD9CM", None, None)
            for event in matched_events + orphan_events
        ],
        """subject_id bigint, hadm_id bigint, seq_num int, code string,
        source_table string, vocabulary string, event_time timestamp_ntz, dosage string""",
    )
    return nest_records(patients_df, visits_df, events_df)


def test_duplicates_are_preserved_and_null_join_keys_do_not_match(records):
    def get_visit_codes(patient):
        return [
            (visit["hadm_id"], [event["code"] for event in visit["events"]])
            for visit in patient["visits"]
        ]

    actual = [
        (row["subject_id"], get_visit_codes(row))
        for row in records.orderBy("subject_id").collect()
    ]
    duplicate_visits = [(10, ["c", "c", "b", "a"])] * 2
    assert actual == [
        (None, []),
        (1, [(None, []), (11, [None]), *duplicate_visits]),
        (2, [(20, [])]),
        (2, [(20, [])]),
        (3, []),
    ]


def test_events_are_shuffled_once_before_nesting(records, capsys):
    records.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        len(exchanges) == 2 and sum("dosage" in columns for columns in exchanges) == 1
    )
