"""Resample irregular readings to one row per hour of a stay, forward-filling each item's latest value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.times import hour_bucket
from chartloom.operators.cohort import VISIT_KEYS


def fill_hourly_grid(
    readings: DataFrame,
    stays: DataFrame,
    fill_values: Mapping[int, float | None],
    time_h: int,
) -> DataFrame:
    """Expand each stay to one row for every ``hour`` up to ``time_h`` that starts at or before its ``outtime``.

    ``readings`` must have the time columns from ``events_in_stay``. Adds two arrays with one element per item in
    ``fill_values``: ``readings`` holds the latest ``valuenum`` so far, ordered by time and then ``row_id``, or the fill
    value before the first reading, and ``observed`` is 1 if the item was measured in that hour. Readings are reduced to
    one per hour and item before the shuffle, so the forward-fill window holds at most one row per hour of a stay.
    """
    grid_keys = [*VISIT_KEYS, "hour"]
    selected = readings.filter(F.col("itemid").isin(*fill_values))
    latest = selected.groupBy(*grid_keys, "itemid").agg(
        F.max(F.struct("charttime", "row_id", "valuenum")).alias("last")
    )
    entry = F.struct("itemid", "last.valuenum")
    observations = (
        latest.repartition(*VISIT_KEYS)
        .groupBy(grid_keys)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("_seen"))
    )

    last_hour = F.least(hour_bucket("outtime", "intime"), F.lit(time_h))
    valid_stays = stays.filter(F.col("outtime") >= F.col("intime"))
    grid = valid_stays.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), last_hour))
    ).join(observations, grid_keys, "left")

    fill_window = (
        Window.partitionBy(VISIT_KEYS)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    current_values = {
        item: F.try_element_at("_seen", F.lit(item).cast("long"))
        for item in fill_values
    }
    forward_filled = [
        F.coalesce(F.last(current_values[item], True).over(fill_window), F.lit(fill))
        for item, fill in fill_values.items()
    ]
    return grid.select(
        *stays.columns,
        "hour",
        F.array(*forward_filled).cast("array<double>").alias("readings"),
        F.array(*(value.isNotNull() for value in current_values.values()))
        .cast("array<int>")
        .alias("observed"),
    )
