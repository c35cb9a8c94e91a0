"""Manage the output folder for a job's stages, exports, models and reports."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.sources import filesystem
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.scratch import freeing_snapshots, get_checkpoint_folder
from chartloom.sources.versions import (
    Version,
    Writer,
    iter_committed_versions,
    next_version_path,
    read_version,
    write_version,
)

log = logging.getLogger(__name__)

LOGGED_REPORT_ROWS = 50


@dataclass(frozen=True)
class Stage:
    """A materialized table. ``reused`` is true if an existing version was used instead of rebuilding."""

    name: str
    rows: DataFrame
    version: Version
    reused: bool

    @property
    def n_rows(self) -> int:
        """The row count recorded when the table was written."""
        return self.version.counts["rows"]


class Workspace:
    """Versioned outputs under ``root/<name>/v0001``, ``v0002``, etc. The latest committed version is current.

    ``root`` defaults to a new folder in the cluster's shared folder. Set ``refresh`` to true to rebuild every
    stage, or pass the names of the stages to rebuild. With ``notice_changes``, stages record fingerprints of their
    input files and are rebuilt when those fingerprints change.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        refresh: bool | Collection[str] = False,
        notice_changes: bool = False,
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_checkpoint_folder(spark)}/chartloom-{uuid.uuid4().hex}"
        )
        self._refresh = refresh
        self._notice_changes = notice_changes

    def subfolder(self, name: str) -> Workspace:
        """Return a nested workspace, used to isolate multiple runs of the same job."""
        return Workspace(
            self.spark, f"{self.root}/{name}", self._refresh, self._notice_changes
        )

    def new_path(self, name: str) -> str:
        """Return an unused path for a non-Parquet output, such as a model or a CSV export."""
        return next_version_path(self.spark, f"{self.root}/{name}")

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a table and read it back from storage. ``options`` are passed to Spark's Parquet writer."""

        def write_parquet(output_df: DataFrame, path: str) -> None:
            output_df.write.options(**(options or {})).parquet(
                path, partitionBy=partition_by
            )

        version = write_version(df, f"{self.root}/{name}", write=write_parquet)
        log.info("stored %s", version.path)
        return version.read(self.spark)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"no finished table {name!r} in {self.root}")
        return version.read(self.spark)

    def current(self, name: str) -> Version | None:
        """Return the latest committed version of a table, or ``None`` if there is none."""
        return next(iter_committed_versions(self.spark, f"{self.root}/{name}"), None)

    def built_from(self, version: Version, name: str) -> Version:
        """Return the version of the upstream stage ``name`` that ``version`` was built from."""
        return read_version(self.spark, self.root + version.notes["after"][name])

    def materialize(
        self,
        name: str,
        build: Callable[[], DataFrame],
        settings: Mapping[str, Any] | None = None,
        after: Sequence[Stage] = (),
        partition_by: str | None = None,
        counts: Mapping[str, Column] | None = None,
        reads: Sequence[str] = (),
        write: Writer | None = None,
    ) -> Stage:
        """Write the result of ``build()``, recording its schema, row count and any additional ``counts``.

        The current version is reused if it was built with the same ``settings`` and upstream stages (``after``).
        ``reads`` lists the input paths of ``build``, used when change detection is enabled. They are fingerprinted
        before being read, so a file that arrives in between triggers a rebuild on the next run instead of being missed.
        Snapshots created by ``build`` are removed as soon as the table is written.
        """
        upstream_paths = {
            stage.name: stage.version.path.removeprefix(self.root) for stage in after
        }
        lineage = json.loads(
            json.dumps(
                {"settings": settings or {}, "after": upstream_paths}, default=str
            )
        )
        if self._notice_changes and reads:
            lineage["inputs"] = compute_fingerprints(self.spark, reads)
        force_refresh = (
            self._refresh if isinstance(self._refresh, bool) else name in self._refresh
        )
        version = None if force_refresh else self.current(name)
        if version is not None and all(
            version.notes.get(key) == lineage[key] for key in lineage
        ):
            return self._stage(name, version, reused=True)
        counts = {"rows": F.count("*"), **(counts or {})}
        with freeing_snapshots(self.spark):
            version = write_version(
                build(), f"{self.root}/{name}", partition_by, counts, lineage, write
            )
        return self._stage(name, version, reused=False)

    def write_file(self, name: str, file_name: str, content: bytes) -> str:
        """Write a single small file as a new version of ``name`` and return its path."""
        path = f"{self.new_path(name)}/{file_name}"
        filesystem.write_bytes(self.spark, path, content)
        return path

    def report(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Write a summary to the table ``reports/<name>`` and log its first rows."""
        report_df = self.write(f"reports/{name}", summary_df)
        if log.isEnabledFor(logging.INFO):
            for row in report_df.take(LOGGED_REPORT_ROWS):
                log.info("%s: %s", name, row.asDict())
        return report_df

    def _stage(self, name: str, version: Version, reused: bool) -> Stage:
        log.info(
            "%s %s: %s",
            "reused" if reused else "stored",
            version.path,
            dict(version.counts),
        )
        return Stage(name, version.read(self.spark), version, reused)
