"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column
from chartloom.functions.numeric import int_div

# De-identification shifts the birth dates of patients over 89 back by about 300 years.
SHIFTED_AGE_THRESHOLD = 292
SHIFTED_ICU_AGE = 90
VISIT_AGE_CAP = 89


def parse_time(text: ColumnOrName, as_date: bool = False) -> Column:
    """Text such as ``2201-03-04 05:06:07`` or ``2201-03-04`` as a time or a date. Blank text is null."""
    timestamp = F.nullif(F.trim(text), F.lit("")).cast("timestamp_ntz")
    return timestamp.cast("date") if as_date else timestamp


def elapsed_periods(
    time: ColumnOrName, since: ColumnOrName, period: timedelta
) -> Column:
    """Compute ``floor((time - since) / period)`` with microsecond precision. Negative before ``since``."""
    time, since = as_column(time), as_column(since)
    elapsed = time - since
    interval = F.lit(period)
    microsecond = F.lit(timedelta(microseconds=1))
    return F.when(time < since, int_div(elapsed + microsecond, interval) - 1).otherwise(
        int_div(elapsed, interval)
    )


def hour_bucket(time: ColumnOrName, anchor: ColumnOrName, minutes: int = 60) -> Column:
    """Return the zero-based bucket index of ``time``, using ``minutes``-long buckets starting at ``anchor``."""
    return elapsed_periods(time, anchor, timedelta(minutes=minutes)).cast("int")


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of the hour."""
    return as_column(time).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def age_years(as_of: ColumnOrName, dob: ColumnOrName, rule: str) -> Column:
    """Compute age in whole years using one of two study conventions.

    * ``"icu"``: elapsed time in years of 365.2425 days; a shifted birth date or negative age gives 90.
    * ``"visit"``: days between the two dates in years of 365.25 days, capped at 89.
    """
    if rule == "icu":
        years = elapsed_periods(as_of, dob, timedelta(days=365.2425))
        return (
            F.when((years < 0) | (years >= SHIFTED_AGE_THRESHOLD), SHIFTED_ICU_AGE)
            .otherwise(years)
            .cast("int")
        )
    if rule == "visit":
        years = F.floor(
            F.datediff(as_column(as_of).cast("date"), as_column(dob).cast("date"))
            / 365.25
        )
        return F.when(years > VISIT_AGE_CAP, VISIT_AGE_CAP).otherwise(years).cast("int")
    raise ValueError(f"unknown age rule {rule!r}; choose 'icu' or 'visit'")
