"""Read Parquet tables from a data folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from chartloom.session import JOB_SETTINGS, map_concurrently, apply_default_settings
from chartloom.sources import filesystem
from chartloom.sources.schemas import get_table_schema


def scan_parquet(
    spark: SparkSession, root: str, table: str, keep_row_id: bool = True
) -> DataFrame:
    """Read ``root/<table>.parquet`` (a file or folder) and conform it to the table's declared schema.

    Narrower integers are widened and nanosecond timestamps are truncated to microseconds. A missing table or
    column raises an error that includes its name.
    """
    apply_default_settings(spark, JOB_SETTINGS)
    conformed_df = _conform_to_schema(
        spark.read.parquet(resolve_table_path(spark, root, table)), table
    )
    return conformed_df if keep_row_id else conformed_df.drop("row_id")


def scan_tables(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    """Read several tables with ``scan_parquet``, listing their files concurrently."""
    return map_concurrently(
        spark, lambda table: scan_parquet(spark, root, table), tables
    )


def build_table_paths(root: str, *tables: str) -> list[str]:
    """Return the expected Parquet path of each table under ``root``."""
    return [f"{root}/{table}.parquet" for table in tables]


def resolve_table_path(spark: SparkSession, root: str, table: str) -> str:
    """Return the table's path under ``root``. Raise ``FileNotFoundError`` if it does not exist."""
    [path] = build_table_paths(root, table)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"table {table!r} is missing: there is no {path}")
    return path


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    schema = get_table_schema(table)
    missing = [name for name in schema.fieldNames() if name not in source_types]
    if missing:
        raise ValueError(f"table {table!r} lacks the column(s) {', '.join(missing)}")
    return df.select(
        [_cast_to_declared_type(field, source_types[field.name]) for field in schema]
    )


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column | str:
    if source_type == field.dataType:
        return field.name
    if isinstance(field.dataType, TimestampNTZType) and isinstance(
        source_type, LongType
    ):
        microseconds = F.call_function("div", F.col(field.name), F.lit(1000))
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return (epoch + F.lit(timedelta(microseconds=1)) * microseconds).alias(
            field.name
        )
    return F.col(field.name).cast(field.dataType).alias(field.name)


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows as a local relation, so that the planner knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_schema_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its position, data type, table row count and null count."""
    return reduce(
        DataFrame.unionByName,
        (_describe_columns(name, df) for name, df in tables.items()),
    )


def _describe_columns(table: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(field.name)).alias("n_null"),
        )
        for position, field in enumerate(df.schema)
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))
