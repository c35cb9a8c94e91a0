from datetime import date, datetime, timedelta

import pytest

from chartloom.functions.times import (
    age_years,
    truncate_to_hour,
    hour_bucket,
    parse_time,
)
from tests.support import evaluate_expression

TIMESTAMP_PAIR_SCHEMA = "at timestamp_ntz, since timestamp_ntz"
# This time falls in a daylight saving gap, so it does not exist in the session time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def test_parse_time_keeps_missing_values_null(spark):
    texts = [("2201-03-04 05:06:07",), ("2201-03-04",), ("",), (None,)]
    expected = [datetime(2201, 3, 4, 5, 6, 7), datetime(2201, 3, 4), None, None]
    assert (
        evaluate_expression(spark, parse_time("text"), "text string", *texts)
        == expected
    )
    assert evaluate_expression(
        spark, parse_time("text", as_date=True), "text string", texts[0]
    ) == [date(2201, 3, 4)]


def test_hour_bucket_floors_positive_and_negative_offsets(spark):
    offsets = [
        timedelta(minutes=minutes)
        for minutes in (-61, -60, -30, 0, 48 * 60 + 59, 49 * 60)
    ]
    rows = [
        (DST_GAP_TIME + offset, DST_GAP_TIME)
        for offset in [*offsets, timedelta(microseconds=-1)]
    ]
    assert evaluate_expression(
        spark, hour_bucket("at", "since"), TIMESTAMP_PAIR_SCHEMA, *rows
    ) == [-2, -1, -1, 0, 48, 49, -1]
    assert evaluate_expression(
        spark, hour_bucket("at", "since", minutes=30), TIMESTAMP_PAIR_SCHEMA, rows[4]
    ) == [97]


def test_truncate_to_hour_ignores_daylight_saving(spark):
    assert evaluate_expression(
        spark, truncate_to_hour("at"), "at timestamp_ntz", (DST_GAP_TIME,)
    ) == [datetime(2024, 3, 10, 2)]


def test_age_rules_treat_shifted_birth_dates_differently(spark):
    event_time = datetime(2201, 6, 1)
    rows = [(event_time, datetime(year, 1, 1)) for year in (2150, 2105, 1901, 2205)] + [
        (event_time, None)
    ]
    assert evaluate_expression(
        spark, age_years("at", "since", "icu"), TIMESTAMP_PAIR_SCHEMA, *rows
    ) == [51, 96, 90, 90, None]
    assert evaluate_expression(
        spark, age_years("at", "since", "visit"), TIMESTAMP_PAIR_SCHEMA, *rows
    ) == [51, 89, 89, -4, None]
    with pytest.raises(ValueError, match="lunar"):
        age_years("at", "since", "lunar")
