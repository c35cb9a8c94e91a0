"""Merge-on-read upserts on plain Parquet, using an append-only changelog partitioned by batch.

Readers take the latest row per key. Existing data is never rewritten, so each batch writes only its changed rows.
Replaying a batch after a crash is idempotent: it appends the same rows, leaving the latest row per key unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chartloom.sources import filesystem
from chartloom.sources.tables import create_local_table

BATCH_COLUMN = "batch_no"


def get_latest_batch_no(spark: SparkSession, folder: str) -> int:
    """Return the number of the latest batch that wrote changes, or -1 if there is none."""
    partitions = (name.partition("=") for name in filesystem.list_names(spark, folder))
    return max(
        (int(value) for column, _, value in partitions if column == BATCH_COLUMN),
        default=-1,
    )


def append_changes(
    changes_df: DataFrame, batch_no: int, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch's inserted and updated rows to the changelog."""
    if batch_no < get_latest_batch_no(changes_df.sparkSession, folder):
        raise ValueError(
            f"{folder} already holds batches after {batch_no}; was the stream's checkpoint lost?"
        )
    changes_df.withColumn(BATCH_COLUMN, F.lit(batch_no)).write.parquet(
        folder, "append", [BATCH_COLUMN, *partition_by]
    )


def read_changes(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the full changelog, including the ``batch_no`` column."""
    schema = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
    if not filesystem.exists(spark, folder):
        return create_local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(folder)


def get_latest_rows(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key."""
    columns = changes_df.drop(BATCH_COLUMN).columns
    latest_row = F.max_by(
        F.struct([name for name in columns if name not in keys]), BATCH_COLUMN
    ).alias("_latest")
    return (
        changes_df.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "_latest.*")
        .select(columns)
    )
