"""Helpers that corpus operators use to distribute rows and fitted state to Spark tasks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.texts import text_bytes
from chartloom.session import get_shuffle_partitions

Value = TypeVar("Value")

MAX_SHARED_BYTES = 2**28

# Join keys that identify a document; see ``row_identity``.
IDENTITY_COLUMNS = ["id", "variant"]
_MAX_ID = 2**63 - 1


class ManagedBroadcast(Generic[Value]):
    """A broadcast variable with a size limit. Each Python worker deserializes it once and caches it across tasks.

    As a context manager it is destroyed on exit, so any result that depends on it must be materialized by then.
    """

    def __init__(self, spark: SparkSession, value: Value):
        serialized = cloudpickle.dumps(value)
        if len(serialized) > MAX_SHARED_BYTES:
            raise ValueError(
                f"a {type(value).__name__} of {len(serialized):,} bytes is too large to broadcast"
            )
        self._broadcast = spark.sparkContext.broadcast({"packed": serialized})

    def __enter__(self) -> ManagedBroadcast[Value]:
        return self

    def __exit__(self, *error: object) -> None:
        self._broadcast.destroy()

    @property
    def value(self) -> Value:
        """The deserialized value, cached per process."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def row_identity(key: str, text: str) -> list[Column]:
    """Return non-null ``id`` and ``variant`` columns that identify a row by its integer key and text hash.

    Null keys sort last.
    """
    row_id = F.coalesce(F.col(key).cast("long"), F.lit(_MAX_ID))
    return [row_id.alias("id"), F.xxhash64(text_bytes(text)).alias("variant")]


def nest_columns(df: DataFrame, *helper_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``helper_cols``."""
    return df.select(F.struct("*").alias("row"), *helper_cols)


def unnest_columns(nested_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``new_cols`` replaces the column of the same name or is appended."""
    names = nested_df.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in new_cols else name: F.col("row")[name]
        for name in names
    } | new_cols
    return nested_df.select([column.alias(name) for name, column in columns.items()])


def map_shards(
    df: DataFrame,
    by: list[str],
    n_shards: float,
    compute: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition the rows into shards on the ``by`` columns and apply ``compute`` to each whole shard.

    A task loads one shard at a time, so choose ``n_shards`` large enough to bound its memory use.
    """
    n_shards = max(1, math.ceil(n_shards))
    sharded = df.withColumn(
        "shard", F.pmod(F.xxhash64(*by), F.lit(n_shards)).cast("int")
    )
    repartitioned = sharded.repartitionById(
        min(n_shards, get_shuffle_partitions(df.sparkSession)), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(
        lambda shard: compute(shard), schema
    )
