"""Skew-resistant row numbering and running totals.

A window sorts each of its partitions in a single task. To avoid that bottleneck, large groups are range-partitioned
by sort order. Each range is processed independently, then offset by the totals of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName
from chartloom.operators.joins import join_null_safe
from chartloom.session import rows_per_task, get_shuffle_partitions
from chartloom.sources.scratch import snapshot

# Maximum number of skewed group keys to broadcast. Above this limit, all groups are range-partitioned.
MAX_HOT_GROUPS = 10_000

# monotonically_increasing_id() stores the partition ID in its upper bits and the row index in the lower 33.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its total row count."""

    rows: DataFrame
    total: int


def _to_sort_columns(order: Sequence[ColumnOrName]) -> list[Column]:
    return [
        F.col(key).asc_nulls_last() if isinstance(key, str) else key for key in order
    ]


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "position"
) -> NumberedRows:
    """Assign consecutive zero-based row numbers. Column names in ``order`` sort ascending with nulls last.

    The sorted rows are materialized before counting, so the numbers stay stable if an executor is lost.
    """
    sorted_df = snapshot(
        df.orderBy(_to_sort_columns(order)).withColumn(
            name, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    partition_offset = F.expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    position = partition_offset + F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    return NumberedRows(sorted_df.withColumn(name, position), offsets[-1])


def number_rows_within_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Assign consecutive zero-based row numbers per group, optionally adding the group's row count as ``size``.

    Column names in ``order`` sort ascending with nulls last.
    """
    new_columns = [
        (F.col("rows_running") - 1).alias(name),
        *([F.col("rows_total").alias(size)] if size else []),
    ]
    return add_running_totals(df, by, order, {"rows": F.lit(1)}).select(
        *df.columns, *new_columns
    )


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    has_ties: bool = True,
) -> DataFrame:
    """Add a per-group cumulative sum ``<name>_running`` and group total ``<name>_total`` for each amount.

    Skew detection takes an extra pass over the keys, so ``df`` should be cheap to read twice. If ``order``
    is unique within each group, pass ``has_ties=False`` to skip one snapshot of the skewed groups.
    """
    by, order = list(by), _to_sort_columns(order)
    skewed_groups = _find_skewed_groups(df, by)
    if skewed_groups.num_rows == 0:
        return add_windowed_totals(df, by, order, amounts)
    if not by or skewed_groups.num_rows > MAX_HOT_GROUPS:
        return _add_range_partitioned_totals(df, by, order, amounts, has_ties)
    skewed_keys = F.broadcast(
        df.sparkSession.createDataFrame(skewed_groups.select(by), df.select(by).schema)
    )
    unskewed_totals = add_windowed_totals(
        join_null_safe(df, skewed_keys, by, "left_anti"), by, order, amounts
    )
    skewed_rows = join_null_safe(df, skewed_keys, by, "left_semi")
    return unskewed_totals.unionByName(
        _add_range_partitioned_totals(skewed_rows, by, order, amounts, has_ties)
    )


def has_skewed_groups(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group is too large for a single task. Requires one pass over the keys."""
    return _find_skewed_groups(df, list(by)).num_rows > 0


def _find_skewed_groups(df: DataFrame, by: list[str]) -> pa.Table:
    """Return up to ``MAX_HOT_GROUPS + 1`` keys of groups exceeding both a task's row limit and its average load."""
    spark = df.sparkSession
    sizes = df.groupBy(by).agg(F.count("*").alias("_size"))
    large_groups = (
        sizes.filter(F.col("_size") > rows_per_task(spark))
        .limit(MAX_HOT_GROUPS + 1)
        .toArrow()
    )
    if large_groups.num_rows > MAX_HOT_GROUPS:
        return large_groups
    counts = large_groups["_size"].to_numpy()
    return large_groups.filter(counts >= counts.sum() / get_shuffle_partitions(spark))


def add_windowed_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add the same columns as ``add_running_totals`` using a plain window, for groups known to be small."""
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"{name}_running": F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
        | {
            f"{name}_total": F.sum(amount).over(full_window)
            for name, amount in amounts.items()
        }
    )


def _add_range_partitioned_totals(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    amounts: Mapping[str, ColumnOrName],
    has_ties: bool,
) -> DataFrame:
    keyed_df = df.withColumn("_tie", F.lit(0))
    if has_ties:
        # The tiebreaker lets identical rows span partitions. Materialize it before using it as a shuffle key.
        keyed_df = snapshot(df.withColumn("_tie", F.monotonically_increasing_id()))
    ranges = snapshot(
        keyed_df.repartitionByRange(*by, *order, "_tie").withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    sums = ranges.groupBy(*by, "_slice").agg(
        *(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items())
    )
    offsets = add_windowed_totals(
        sums, by, [F.col("_slice")], {f"_{name}": f"_{name}" for name in amounts}
    )
    partitioned_df = ranges.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    local_totals = add_windowed_totals(
        partitioned_df, [*by, "_slice"], [*order, F.col("_tie")], amounts
    )
    return join_null_safe(local_totals, snapshot(offsets), [*by, "_slice"]).select(
        *df.columns,
        *(
            (
                F.col(f"_{name}_running") - F.col(f"_{name}") + F.col(f"{name}_running")
            ).alias(f"{name}_running")
            for name in amounts
        ),
        *(F.col(f"_{name}_total").alias(f"{name}_total") for name in amounts),
    )


def get_top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, ranked from 1. Each task emits only its local top ``k``."""
    order = _to_sort_columns(order)
    return (
        df.orderBy(order)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def limit_entities(df: DataFrame, key: str, n: int, tail: bool = False) -> DataFrame:
    """Return all rows for the ``n`` smallest distinct values of ``key``, or the largest if ``tail`` is set."""
    keys = df.select(key).dropna().distinct()
    return df.join(
        keys.orderBy(key, ascending=not tail).limit(n), key, "left_semi"
    ).select(df.columns)
