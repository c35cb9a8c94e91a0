"""Per-item statistics over the full measurement tables, with no cohort or observation window filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.measurements import (
    CHART,
    ITEM_KEYS,
    LAB,
    OUTPUT,
    estimate_item_coverage,
    fit_bin_edges,
    outputs_as_readings,
)
from chartloom.operators.quantiles import (
    merge_quantile_sketches,
    compute_quantile_edges,
    build_quantile_sketches,
    compute_edges_from_sketches,
    zscore_by_group,
)
from chartloom.operators.shaping import union_events
from chartloom.plans.icu.build import MEASUREMENT_TABLES
from chartloom.sources import filesystem
from chartloom.sources.tables import scan_parquet, scan_tables
from chartloom.sources.workspace import Workspace

_READING_COLUMNS = ["subject_id", "itemid", "value", "valuenum"]


def _load_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    charts, labs, outputs = scan_tables(spark, data_dir, *MEASUREMENT_TABLES)
    sources = {CHART: charts, LAB: labs, OUTPUT: outputs_as_readings(outputs)}
    return union_events(
        {source: df.select(_READING_COLUMNS) for source, df in sources.items()}
    )


def decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact decile edges for every chart, lab and output item."""
    return fit_bin_edges(_load_all_readings(spark, data_dir))


def approx_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate decile edges in a single pass without sorting, for items with high-cardinality values."""
    return compute_quantile_edges(
        _load_all_readings(spark, data_dir), ITEM_KEYS, exact=False
    )


def update_decile_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a batch of measurements into the stored quantile sketches and return the cumulative decile edges.

    Reads only the tables in ``data_dir`` and ``item_summaries`` in ``out_dir``. Items with no new numeric values keep
    their edges. ``delivery`` is the batch ID and defaults to the input directory; re-ingesting a batch is a no-op.
    The edges are written to ``item_edges``, with the number of ingested batches in the ``delivery`` column.
    """
    workspace = Workspace(spark, out_dir)
    batch_id = delivery or filesystem.qualify_path(spark, data_dir)
    previous = workspace.current("item_summaries")
    batch_ids = list(
        dict.fromkeys(
            [*(previous.notes["settings"]["deliveries"] if previous else []), batch_id]
        )
    )

    def merge_sketches() -> DataFrame:
        incoming = build_quantile_sketches(
            _load_all_readings(spark, data_dir), ITEM_KEYS
        )
        return (
            merge_quantile_sketches(
                incoming.unionByName(previous.read(spark)), ITEM_KEYS
            )
            if previous
            else incoming
        )

    def compute_edges() -> DataFrame:
        return compute_edges_from_sketches(sketches.rows, ITEM_KEYS).select(
            F.lit(len(batch_ids)).alias("delivery"), "*"
        )

    sketches = workspace.materialize(
        "item_summaries", merge_sketches, {"deliveries": batch_ids}
    )
    return workspace.materialize("item_edges", compute_edges, after=[sketches]).rows


def measurement_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each numeric chart reading relative to all readings of the same item."""
    charts = scan_parquet(spark, data_dir, "chartevents").select(
        "row_id", "itemid", "valuenum"
    )
    return zscore_by_group(charts, ["itemid"], "valuenum")


def approx_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct patient and text value counts per chart and lab item, to estimate vocabulary size."""
    charts, labs = scan_tables(spark, data_dir, "chartevents", "labevents")
    return estimate_item_coverage(
        union_events(
            {CHART: charts.select(_READING_COLUMNS), LAB: labs.select(_READING_COLUMNS)}
        )
    )
