"""Read and write CSV exports with a header row and RFC 4180 quoting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from chartloom.functions.times import parse_time
from chartloom.sources.quoted_lines import UnbalancedQuotesError, scan_records
from chartloom.sources.tables import create_local_table

log = logging.getLogger(__name__)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Quotes are escaped by doubling, so backslashes are literal. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    multiline: bool = True,
    whole_files: bool = False,
) -> DataFrame:
    """Read CSV files with a common header. Columns match by name, ignoring case and order. Empty fields are null.

    If ``schema`` is given, the result has exactly its columns, and a value that cannot be cast raises an error.
    ``multiline`` allows line breaks in quoted fields at the cost of extra passes; large files are still read in
    parallel. Disable it for exports without free text.

    ``whole_files`` reads each multiline file in a single task, which also handles stray quotes within a field and
    CR-only line endings. This mode is used automatically if a file has an odd number of quotes or the schema has to
    be inferred.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if schema is not None and not spark.read.text(path).inputFiles():
        return create_local_table(spark, [], schema)
    strict_reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    raw_df = strict_reader.csv(path, multiLine=multiline, inferSchema=schema is None)
    if multiline and schema is not None and not whole_files:
        try:
            raw_df = _parse_records(scan_records(spark, path), raw_df.columns)
        except UnbalancedQuotesError as error:
            log.warning("each file is read by one task, because %s", error)
    raw_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
    if schema is None:
        return raw_df
    missing = [
        name for name in schema.fieldNames() if name.lower() not in raw_df.columns
    ]
    if missing:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")

    def cast_field(field):
        value = F.nullif(F.col(field.name).cast("string"), F.lit(""))
        if isinstance(field.dataType, (TimestampNTZType, DateType)):
            return parse_time(value, as_date=isinstance(field.dataType, DateType))
        return value.cast(field.dataType)

    return raw_df.select([cast_field(field).alias(field.name) for field in schema])


def _parse_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """Parse CSV records into string fields. ``columns`` lists the header columns, then any partition columns."""
    partition_cols = records.schema["folders"].dataType.names[1:]
    header = [name for name in columns if name not in partition_cols]
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "mode": "FAILFAST",
        "multiLine": "true",
    }
    record_schema = ", ".join(f"_{i} string" for i in range(len(header)))
    parsed_df = records.withColumn(
        "fields", F.from_csv("record", record_schema, options | {"header": "false"})
    )
    fields = [F.col(f"fields._{i}") for i in range(len(header))]

    # Spark gives unnamed columns positional names such as _c0.
    names = F.array(
        *(F.lower(F.coalesce(field, F.lit(f"_c{i}"))) for i, field in enumerate(fields))
    )
    header_matches = names == F.lit([name.lower() for name in header])
    error_message = F.concat(
        F.lit("CSV header does not conform to that of the first file: "), "record"
    )
    # Avoid a filter: Spark would merge it with the caller's, which could then see a header or drop it unvalidated.
    data = (
        F.when(~F.col("is_header"), F.array("fields"))
        .when(header_matches, F.array())
        .otherwise(F.raise_error(error_message))
    )
    return parsed_df.select(
        F.inline(data), *(F.col("folders")[name] for name in partition_cols)
    ).toDF(*header, *partition_cols)


def write_csv(df: DataFrame, path: str, split_col: str | None = None) -> None:
    """Write CSV files compatible with ``scan_csv``, partitioned by ``split_col`` if given."""
    writer = df.write.options(**_CSV_OPTIONS, timestampNTZFormat=TIME_FORMAT)
    (writer.partitionBy(split_col) if split_col else writer).csv(path)
