"""Helpers for joining per-group aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to a potentially skewed table.

    Spark would otherwise reuse the aggregate's partitioning, and adaptive query execution can split a skewed
    partition only when both sides come directly from a shuffle.
    """
    return summary.hint("rebalance")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def attach_summary(df: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the columns of ``summary``, which must have one row per ``by`` group, or a single row if ``by`` is empty."""
    if by:
        return join_null_safe(df, prepare_for_skew_join(summary), by)
    global_summary = summary.select(F.struct(summary.columns)).scalar()
    return df.withColumn("_summary", global_summary).select(*df.columns, "_summary.*")


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.groupBy().count().scalar()
