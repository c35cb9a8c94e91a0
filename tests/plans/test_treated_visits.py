import re
from datetime import datetime

import pytest

from chartloom.operators import tasks
from chartloom.plans.records.samples import read_treated_visits
from chartloom.session import ROWS_PER_TASK_SETTING
from chartloom.sources.coded_tables import DIAGNOSES, PRESCRIPTIONS, PROCEDURES
from tests.support import write_table


@pytest.fixture(scope="module")
def hospital(tmp_path_factory) -> str:
    """Write synthetic tables with a skewed visit, a duplicate visit, a visit without drugs, and null keys and codes."""
    folder = tmp_path_factory.mktemp("hospital")
    write_table(folder, "patients", [{"subject_id": 1}])
    stays = [(10, 2), (11, 1), (11, 1), (12, 3), (None, 4)]
    admissions = [
        {"subject_id": 1, "hadm_id": hadm_id, "admittime": datetime(2201, 1, day)}
        for hadm_id, day in stays
    ]
    write_table(folder, "admissions", admissions)

    events = [(10, DIAGNOSES, 2, "b")] * 30 + [
        (10, DIAGNOSES, 1, "c"),
        (10, DIAGNOSES, 1, None),
    ]
    for hadm_id in (10, 11, 12, None):
        drug = "unknown" if hadm_id == 12 else "pill"
        events += [
            (hadm_id, DIAGNOSES, None, "a"),
            (hadm_id, PROCEDURES, 1, "p"),
            (hadm_id, PRESCRIPTIONS, None, drug),
        ]
    columns = ("subject_id", "hadm_id", "source_table", "seq_num", "code")
    write_table(
        folder, "visit_codes", [dict(zip(columns, (1, *event))) for event in events]
    )

    parents = {"A": None, "A1": "A", "A1X": "A1"}
    atc_rows = [
        {"vocabulary": "ATC", "code": code, "parent_code": parent}
        for code, parent in parents.items()
    ]
    ndc_row = {
        "vocabulary": "NDC",
        "code": "pill",
        "maps_to": [{"vocabulary": "ATC", "code": "A1X"}],
    }
    write_table(folder, "medical_codes", [*atc_rows, ndc_row])
    return str(folder)


@pytest.mark.parametrize(
    "rows_per_task, n_shuffles_by_code", [(1_000, 0), (20, 2)], ids=["ordinary", "hot"]
)
def test_codes_are_shuffled_only_by_visit_unless_skewed(
    spark, hospital, monkeypatch, capsys, rows_per_task, n_shuffles_by_code
):
    def explain_and_snapshot(df):
        df.explain()
        return original_snapshot(df)

    session = spark.newSession()
    original_snapshot = tasks.snapshot
    session.conf.set(ROWS_PER_TASK_SETTING, rows_per_task)
    monkeypatch.setattr(tasks, "snapshot", explain_and_snapshot)
    df = read_treated_visits(session, hospital).select(
        "visit_no", "hadm_id", "conditions", "procedures", "drugs"
    )
    assert sorted(map(tuple, df.collect())) == [
        (0, 11, ["a"], ["p"], ["A1X"]),
        (1, 11, ["a"], ["p"], ["A1X"]),
        (2, 10, ["c", "b", "a"], ["p"], ["A1X"]),
    ]
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*(?:code|target)#", plan))
        == n_shuffles_by_code
    )
    assert ("REPARTITION" in plan) == (n_shuffles_by_code == 0)
