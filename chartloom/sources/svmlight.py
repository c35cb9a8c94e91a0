"""Read and write sparse labelled features in SVMLight (LIBSVM) text format: ``label index:value index:value ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_INDEX_VALUE_PATTERN = r"\s(\d+):(\S+)"


def scan_libsvm(
    spark: SparkSession, path: str, n_features: int | None = None
) -> DataFrame:
    """Parse each line into a row with ``label``, ``n_features``, ``indices`` and ``feature_values``.

    Indices are preserved as written; Spark's built-in reader would reject index 0. Comments and blank lines
    are skipped. ``n_features`` defaults to the largest index in the input plus one.
    """
    line = F.trim(F.substring_index("value", "#", 1))
    lines = (
        spark.read.text(path)
        .select(line.alias("line"))
        .filter(F.col("line").rlike(r"\S"))
    )
    parsed_df = lines.select(
        F.regexp_extract("line", r"\S+", 0).cast("double").cast("int").alias("label"),
        F.regexp_extract_all("line", F.lit(_INDEX_VALUE_PATTERN), 1)
        .cast("array<int>")
        .alias("indices"),
        F.regexp_extract_all("line", F.lit(_INDEX_VALUE_PATTERN), 2)
        .cast("array<double>")
        .alias("feature_values"),
    )
    if n_features is None:
        feature_count = parsed_df.agg(
            F.coalesce(F.max(F.array_max("indices")) + 1, F.lit(0))
        ).scalar()
    else:
        feature_count = F.lit(n_features)
    return parsed_df.select(
        "label", feature_count.alias("n_features"), "indices", "feature_values"
    )


def write_libsvm(df: DataFrame, path: str) -> None:
    """Write ``label``, ``indices`` and ``feature_values`` as one line per row."""
    pairs = F.zip_with(
        "indices", "feature_values", lambda index, value: F.concat_ws(":", index, value)
    )
    df.select(F.concat_ws(" ", "label", pairs)).write.text(path)
