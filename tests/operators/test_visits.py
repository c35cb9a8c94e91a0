from datetime import datetime

import pytest

from chartloom.operators.visits import (
    VISITS_PER_BLOCK,
    add_prior_codes,
    add_next_visit_label,
    number_visits,
    get_visit_at,
    add_visit_history,
)
from chartloom.sources.tables import create_local_table


@pytest.fixture(scope="module")
def visits(spark):
    rows = [(1, 30, 1, 0), (1, 10, 2, None), (1, 20, 3, 1), (2, 40, 1, 1)]
    return create_local_table(
        spark,
        [
            (subject_id, hadm_id, datetime(2201, 1, day), datetime(2201, 2, 1), died)
            for subject_id, hadm_id, day, died in rows
        ],
        "subject_id int, hadm_id int, admittime timestamp_ntz, dischtime timestamp_ntz, hospital_expire_flag int",
    )


def test_null_outcome_is_labelled_as_survival(visits):
    assert dict(add_next_visit_label(visits).select("hadm_id", "label").collect()) == {
        30: 0,
        10: 1,
    }


@pytest.mark.parametrize(
    "index, expected", [(0, [30, 40]), (1, [10]), (-1, [20, 40]), (-3, [30]), (-4, [])]
)
def test_get_visit_at(visits, index, expected):
    assert (
        sorted(
            row["hadm_id"]
            for row in get_visit_at(number_visits(visits), index).collect()
        )
        == expected
    )


def test_visit_history_can_exclude_current_visit(visits):
    history_df = add_visit_history(
        number_visits(visits), {}, earlier={"earlier": "hadm_id"}
    )
    assert dict(history_df.select("hadm_id", "earlier").collect()) == {
        30: [],
        10: [30],
        20: [30, 10],
        40: [],
    }


def test_prior_codes_are_deduplicated_and_exclude_current_visit(spark):
    rows = [
        (1, 0, ["c", "b", "c"]),
        (1, 1, ["a", "b"]),
        (1, 2, None),
        (1, 3, ["d"]),
        (2, 0, ["a"]),
        (3, 0, []),
    ]
    visits_df = create_local_table(
        spark, rows, "subject_id int, visit_no int, codes array<string>"
    )
    actual = (
        add_prior_codes(visits_df, "codes", "earlier")
        .orderBy("subject_id", "visit_no")
        .collect()
    )
    assert [row["earlier"] for row in actual] == [
        [],
        ["b", "c"],
        ["b", "c", "a"],
        ["b", "c", "a"],
        [],
        [],
    ]


@pytest.mark.parametrize("length", [VISITS_PER_BLOCK, 3 * VISITS_PER_BLOCK + 1])
def test_visit_history_is_complete_across_blocks(spark, length):
    visits_df = create_local_table(
        spark,
        [(1, n, length) for n in range(length)],
        "subject_id int, visit_no int, n_visits int",
    )
    histories = (
        add_visit_history(visits_df, {"so_far": "visit_no"})
        .select("visit_no", "so_far")
        .collect()
    )
    assert sorted(map(tuple, histories)) == [
        (n, list(range(n + 1))) for n in range(length)
    ]
