"""Per-group distribution statistics: quantile edges and z-scores. Null and non-finite values are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import int_div, is_finite
from chartloom.operators.joins import join_null_safe
from chartloom.operators.ordering import add_running_totals
from chartloom.sources.scratch import snapshot

SKETCH_ACCURACY = 10_000
# A KLL sketch retains at most about three times this many values, with a rank error below 0.1%.
SUMMARY_SIZE = 4_096


def compute_quantile_edges(
    df: DataFrame,
    by: Sequence[str],
    value: str = "valuenum",
    n_bins: int = 10,
    exact: bool = True,
) -> DataFrame:
    """Compute each group's count ``n`` and ``edges``, the observed values at quantiles ``1/n_bins`` through 1.

    Exact edge k is the sorted value at the position nearest to ``(n - 1) * k / n_bins``. Duplicates are
    aggregated into counts before sorting. With ``exact=False``, a single-pass sketch replaces the sort,
    with a rank error of up to 0.01% of the group's rows; the last edge is still the exact maximum.
    """
    finite_df = df.filter(is_finite(value))
    if not exact:
        inner = F.percentile_approx(
            value, [k / n_bins for k in range(1, n_bins)], SKETCH_ACCURACY
        )
        return finite_df.groupBy(*by).agg(
            F.count("*").alias("n"), F.array_append(inner, F.max(value)).alias("edges")
        )

    counts = snapshot(finite_df.groupBy(*by, value).agg(F.count("*").alias("repeats")))
    cumulative_counts = add_running_totals(
        counts, by, [value], {"repeats": "repeats"}, has_ties=False
    )
    last_position = F.col("repeats_total") - 1
    edges = [
        F.min(
            F.when(
                F.col("repeats_running")
                > int_div(2 * k * last_position + n_bins, 2 * n_bins),
                F.col(value),
            )
        )
        for k in range(1, n_bins + 1)
    ]
    return cumulative_counts.groupBy(*by).agg(
        F.sum("repeats").alias("n"), F.array(edges).alias("edges")
    )


def build_quantile_sketches(
    df: DataFrame, by: Sequence[str], value: str = "valuenum", size: int = SUMMARY_SIZE
) -> DataFrame:
    """Build a storable, mergeable summary of bounded size per group: ``n``, ``maximum`` and a KLL ``sketch``."""
    sketch = F.kll_sketch_agg_double(F.col(value).cast("double"), size).alias("sketch")
    return (
        df.filter(is_finite(value))
        .groupBy(*by)
        .agg(F.count("*").alias("n"), F.max(value).alias("maximum"), sketch)
    )


def merge_quantile_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's sketches into one. Groups with a single sketch are left unchanged."""
    sketch = (
        F.when(F.count("*") == 1, F.first("sketch"))
        .otherwise(F.kll_merge_agg_double("sketch"))
        .alias("sketch")
    )
    return sketches.groupBy(*by).agg(
        F.sum("n").alias("n"), F.max("maximum").alias("maximum"), sketch
    )


def compute_edges_from_sketches(
    sketches: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Approximate ``compute_quantile_edges`` from sketches. Edges are observed values, ending at the exact maximum."""
    inner = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([k / n_bins for k in range(1, n_bins)])
    )
    return sketches.select(
        *by, "n", F.array_append(inner, F.col("maximum")).alias("edges")
    )


def zscore_by_group(
    df: DataFrame, by: Sequence[str], value: str, name: str = "zscore"
) -> DataFrame:
    """Keep rows with a finite value and add a per-group z-score, using the sample standard deviation.

    The z-score is null if all values in the group are equal. Statistics are aggregated and joined back,
    because a window would process every row of a skewed key in a single task.
    """
    finite_df = df.filter(is_finite(value))
    group_stats = finite_df.groupBy(*by).agg(
        F.avg(value).alias("_mean"),
        F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias("_spread"),
    )
    joined_df = join_null_safe(finite_df, snapshot(group_stats), by)
    return joined_df.select(
        *df.columns, F.try_divide(F.col(value) - F.col("_mean"), "_spread").alias(name)
    )
