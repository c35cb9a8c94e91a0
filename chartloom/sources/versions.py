"""Immutable, versioned Parquet outputs.

Each write goes to a new numbered folder and is committed by writing a manifest that describes it.
A folder without a manifest is an incomplete write and is skipped by readers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.sources import filesystem

Writer = Callable[[DataFrame, str], None]

MANIFEST_FILENAME = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Version:
    """A committed table version. ``counts`` and ``notes`` hold metadata recorded by the writer."""

    path: str
    schema: StructType
    counts: Mapping[str, int]
    notes: Mapping[str, Any]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version, preserving the original column order."""
        quoted_columns = [
            f"`{name.replace('`', '``')}`" for name in self.schema.fieldNames()
        ]
        return spark.read.schema(self.schema).parquet(self.path).select(quoted_columns)


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, filesystem.list_names(spark, folder))
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def _build_version_path(folder: str, version_number: int) -> str:
    return f"{folder}/v{version_number:04d}"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version path in ``folder``, numbered after all committed and uncommitted versions."""
    return _build_version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )


def write_version(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    counts: Mapping[str, Column] | None = None,
    notes: Mapping[str, Any] | None = None,
    write: Writer | None = None,
) -> Version:
    """Write ``df`` as the next version and commit its manifest.

    ``counts`` maps names to aggregates that are computed over the written rows and recorded in the manifest.
    ``write`` is an optional custom function that writes the Parquet files to a given path.
    """
    spark = df.sparkSession
    path = next_version_path(spark, folder)
    if write:
        write(df, path)
    else:
        df.write.parquet(path, partitionBy=partition_by)
    version = Version(path, df.schema, {}, dict(notes or {}))
    if counts:
        # Avoid observe() during the write: in Spark 4.1 it leaves the session unable to apply fitted MLlib models.
        counts_df = version.read(spark).agg(
            *(count.alias(name) for name, count in counts.items())
        )
        version = replace(version, counts=counts_df.first().asDict())
    manifest = {
        "counts": version.counts,
        "notes": version.notes,
        "schema": version.schema.jsonValue(),
    }
    filesystem.write_bytes(
        spark, f"{path}/{MANIFEST_FILENAME}", json.dumps(manifest, indent=1).encode()
    )
    return version


def iter_committed_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions in ``folder``, newest first."""
    for version_number in _list_version_numbers(spark, folder):
        path = _build_version_path(folder, version_number)
        if filesystem.exists(spark, f"{path}/{MANIFEST_FILENAME}"):
            yield read_version(spark, path)


def read_version(spark: SparkSession, path: str) -> Version:
    """Load the committed version at ``path`` from its manifest."""
    manifest = json.loads(filesystem.read_bytes(spark, f"{path}/{MANIFEST_FILENAME}"))
    return Version(
        path,
        StructType.fromJson(manifest["schema"]),
        manifest["counts"],
        manifest["notes"],
    )
