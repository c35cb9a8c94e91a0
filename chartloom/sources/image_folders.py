"""Read image datasets with the directory layout ``root/<split>/<class>/<file>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.sources import filesystem


def scan_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file with ``file_path``, ``n_bytes``, ``content``, ``split`` and ``class_name``.

    ``file_path`` is relative to ``root``. Files are opened only if ``content`` is used. As usual in Spark,
    empty files and names that start with ``.`` or ``_`` are skipped.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    relative_path = F.substr(
        "path", F.lit(len(filesystem.qualify_path(spark, root)) + 2)
    )
    return with_split_and_class(
        files.select(
            relative_path.alias("file_path"),
            F.col("length").alias("n_bytes"),
            "content",
        )
    )


def with_split_and_class(files: DataFrame) -> DataFrame:
    """Filter to files whose ``file_path`` matches ``split/class/name`` and add ``split`` and ``class_name``."""
    parts = F.split("file_path", "/")
    valid_files = files.filter(F.col("file_path").rlike(r"\A[^/]+/[^/]+/[^/]+\z"))
    return valid_files.withColumns(
        {"split": F.get(parts, 0), "class_name": F.get(parts, 1)}
    )
