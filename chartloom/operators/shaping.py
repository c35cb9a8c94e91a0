"""Helpers for projecting, unioning, filtering and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column
from chartloom.session import get_shuffle_partitions


def conform_columns(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select exactly the columns named in ``mapping``, each from a source column or an expression."""
    return df.select(
        [as_column(source).alias(name) for name, source in mapping.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_events(sources: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union named DataFrames, prepending a ``tag`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(tag), "*") for name, df in sources.items()
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def require_min_length(
    df: DataFrame, columns: Sequence[str], min_length: int = 1
) -> DataFrame:
    """Keep rows where every array in ``columns`` has at least ``min_length`` elements."""
    return df.filter(reduce(and_, (F.size(name) >= min_length for name in columns)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small materialized table across all cores before expensive per-row work.

    Its few row groups would otherwise limit parallelism. Tables with enough partitions are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= 2 * parallelism
        else df.repartition(parallelism, *keys)
    )


def repartition_before_expansion(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, so AQE does not coalesce based on pre-expansion size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
