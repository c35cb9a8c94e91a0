"""Event tables that are bucketed and sorted once, so that downstream cohort joins do not shuffle them.

Adaptive query execution cannot split a bucket, so hot keys are salted on write and the table is bucketed by key and
salt (the ``lane`` column). The other side of a join replicates the rows of a hot key once per salt value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.joins import join_null_safe
from chartloom.session import rows_per_task, apply_default_settings
from chartloom.sources import filesystem
from chartloom.sources.versions import Version
from chartloom.sources.workspace import Workspace

SALT_COLUMN = "lane"

# Lets the planner use the sort order within each bucket, so joins skip the sort as well as the shuffle.
BUCKET_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class BucketedEvents:
    """Salted, bucketed event ``rows``. ``hot`` holds the salt count (``n_lanes``) for each hot value of ``keys``."""

    rows: DataFrame
    hot: DataFrame
    keys: list[str]
    n_buckets: int

    @property
    def join_keys(self) -> list[str]:
        """The columns on which the rows can be joined or grouped without a shuffle."""
        return [*self.keys, SALT_COLUMN]

    def in_lanes(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` once per salt value of its key. ``df`` must have the same ``keys`` columns."""
        max_salt = F.coalesce("n_lanes", F.lit(1)) - 1
        joined_df = df.join(self.hot, self.keys, "left")
        return joined_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        ).drop("n_lanes")

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets. More partitions on these keys would make a join shuffle events."""
        return df.repartition(self.n_buckets, *self.join_keys)


def stage_bucketed_events(
    workspace: Workspace,
    name: str,
    load_events: Callable[[], DataFrame],
    keys: Sequence[str],
    n_buckets: int,
    row_key: str = "row_id",
    settings: Mapping[str, Any] | None = None,
    reads: Sequence[str] = (),
) -> BucketedEvents:
    """Materialize ``load_events()`` as stage ``name``, one sorted file per bucket, and register it in the catalog.

    The stage is reused, even across sessions, as ``Workspace.materialize`` describes. ``row_key`` identifies a row.
    """
    spark, keys, bucket_cols = workspace.spark, list(keys), [*keys, SALT_COLUMN]
    apply_default_settings(spark, BUCKET_SETTINGS)

    def find_hot_keys() -> DataFrame:
        n_salts = (
            F.ceil(F.count("*") / rows_per_task(spark)).cast("int").alias("n_lanes")
        )
        return load_events().groupBy(keys).agg(n_salts).filter("n_lanes > 1")

    def salt_events() -> DataFrame:
        salt = F.pmod(F.hash(row_key), F.coalesce("n_lanes", F.lit(1)))
        return (
            join_null_safe(load_events(), hot_keys.rows, keys, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("n_lanes")
        )

    def write_bucketed(df: DataFrame, path: str) -> None:
        writer = (
            df.repartition(n_buckets, *bucket_cols)
            .write.bucketBy(n_buckets, *bucket_cols)
            .sortBy(*bucket_cols)
        )
        writer.saveAsTable(
            _build_table_name(spark, path),
            "parquet",
            path=filesystem.qualify_path(spark, path),
        )

    hot_keys = workspace.materialize(
        f"{name}_hot_keys",
        find_hot_keys,
        {**(settings or {}), "keys": keys},
        reads=reads,
    )
    stage = workspace.materialize(
        name,
        salt_events,
        {"n_buckets": n_buckets},
        after=[hot_keys],
        write=write_bucketed,
    )
    return BucketedEvents(
        _register_bucketed_table(spark, stage.version, bucket_cols, n_buckets),
        hot_keys.rows,
        keys,
        n_buckets,
    )


def _build_table_name(spark: SparkSession, path: str) -> str:
    return f"chartloom_{hashlib.sha256(filesystem.qualify_path(spark, path).encode()).hexdigest()[:24]}"


def _register_bucketed_table(
    spark: SparkSession, version: Version, bucket_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    """Register the files as an external table, since the planner only gets bucketing metadata from the catalog."""
    name = _build_table_name(spark, version.path)
    columns = ", ".join(f"`{column}`" for column in bucket_cols)
    location = (
        filesystem.qualify_path(spark, version.path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({version.schema.toNullable().toDDL()}) USING parquet "
        f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(name)
