"""Detect changes to input files from their metadata, without reading their contents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Fingerprint = dict[str, int | str]


def compute_fingerprints(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, Fingerprint]:
    """Return ``n_files``, ``n_bytes`` and a ``digest`` of file paths, sizes and modification times for each path.

    Adding, replacing or removing a file changes the digest, unless Spark's readers ignore that file. The digest is
    aggregated in Spark from ``_metadata``, so the collected and stored result does not grow with the file count.
    """

    def summarize_files(path: str) -> DataFrame:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
            .select("_metadata.*")
        )
        digest = F.sum(
            F.xxhash64("file_path", "file_size", "file_modification_time").cast(
                "decimal(20, 0)"
            )
        )
        return files.agg(
            F.lit(path).alias("path"),
            F.count("*").alias("n_files"),
            F.zeroifnull(F.sum("file_size")).alias("n_bytes"),
            F.zeroifnull(digest).cast("string").alias("digest"),
        )

    summaries = (
        reduce(DataFrame.union, map(summarize_files, paths)).collect() if paths else []
    )
    return {
        fields.pop("path"): fields for fields in (row.asDict() for row in summaries)
    }
