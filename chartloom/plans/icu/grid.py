"""Resample each stay's chart readings to a gap-filled hourly series, for models that need regular time steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.numeric import is_finite
from chartloom.operators.cohort import VISIT_KEYS
from chartloom.operators.grids import fill_hourly_grid
from chartloom.operators.measurements import events_in_stay, filter_observation_window
from chartloom.operators.quantiles import compute_quantile_edges
from chartloom.plans.icu.build import DEFAULT_HOURS
from chartloom.plans.icu.episodes import open_build
from chartloom.sources.scratch import freeing_snapshots, snapshot
from chartloom.sources.tables import scan_parquet, create_local_table

N_MEASUREMENTS = 17


def hourly_feature_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_h: int = DEFAULT_HOURS,
    measurements: int | Sequence[int] | Mapping[int, float | None] = N_MEASUREMENTS,
) -> DataFrame:
    """Resample each stay's numeric chart readings to hourly rows, forward-filling gaps and flagging observed values.

    ``measurements`` is the number of most frequent items to select (ties broken by lowest ID), a list of item IDs,
    or a mapping from item ID to the value to impute before a stay's first reading. The fill value defaults to the
    item's upper median, or null if the item has no readings. Writes the series to ``hourly_grid``, and the items
    with their positions and fill values to ``grid_measurements``.
    """
    build = open_build(spark, data_dir, out_dir, time_h)
    stays = build.cohort.rows.select(
        "icustay_id", *VISIT_KEYS, "intime", "outtime", "mortality_tf"
    )
    charts = scan_parquet(spark, data_dir, "chartevents").filter(is_finite("valuenum"))
    overrides = (
        {int(item): fill for item, fill in measurements.items()}
        if isinstance(measurements, Mapping)
        else {}
    )
    item_ids = (
        None
        if isinstance(measurements, int)
        else list(dict.fromkeys(map(int, measurements)))
    )
    if item_ids is not None:
        charts = charts.filter(F.col("itemid").isin(item_ids))

    with freeing_snapshots(spark):
        windowed_df = filter_observation_window(events_in_stay(charts, stays), time_h)
        readings = snapshot(
            windowed_df.select(
                *VISIT_KEYS, "hour", "itemid", "charttime", "row_id", "valuenum"
            )
        )
        if item_ids is None:
            top_items = (
                readings.groupBy("itemid")
                .count()
                .orderBy(F.desc("count"), "itemid")
                .take(measurements)
            )
            item_ids = sorted(row["itemid"] for row in top_items)
        median_input = readings.filter(
            F.col("itemid").isin(
                [item for item in item_ids if overrides.get(item) is None]
            )
        )
        medians = {
            row["itemid"]: row["edges"][0]
            for row in compute_quantile_edges(
                median_input, ["itemid"], n_bins=2
            ).collect()
        }
        fill_values = {
            item: medians.get(item, overrides.get(item)) for item in item_ids
        }

        item_rows = [
            (position, item, fill)
            for position, (item, fill) in enumerate(fill_values.items())
        ]
        items_df = create_local_table(
            spark, item_rows, "position int, itemid bigint, fill_value double"
        )
        build.workspace.write("grid_measurements", items_df.coalesce(1))
        item_ids_col = F.lit(item_ids).cast("array<bigint>").alias("itemids")
        columns = [
            "icustay_id",
            "hour",
            "subject_id",
            item_ids_col,
            "readings",
            "observed",
            "mortality_tf",
        ]
        return build.workspace.write(
            "hourly_grid",
            fill_hourly_grid(readings, stays, fill_values, time_h).select(columns),
        )
