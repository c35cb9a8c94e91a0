"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chartloom.sources import filesystem

Snapshot = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: dict[tuple[str, str], str] = {}
_snapshot_override: ContextVar[Snapshot | None] = ContextVar("snapshot", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartloom-"))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _scratch_folders:
        _scratch_folders[key] = filesystem.make_session_folder(spark, parent)
    return _scratch_folders[key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the scratch folder and read it back.

    This truncates lineage and gives the planner accurate size statistics: a small snapshot is broadcast, and
    a large one uses a regular shuffle join, where adaptive query execution can split skewed partitions.
    """
    override = _snapshot_override.get()
    return (
        override(df)
        if override
        else _materialize_to_parquet(df, new_scratch_path(df.sparkSession))
    )


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_snapshots(spark: SparkSession) -> Iterator[Snapshot]:
    """Yield a function like ``snapshot`` whose output is deleted when the context exits.

    Any results needed afterwards must be written elsewhere before then.
    """
    with filesystem.passing_folder(spark, _get_scratch_folder(spark)) as folder:
        yield lambda df: _materialize_to_parquet(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def freeing_snapshots(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every ``snapshot`` that this thread created within the context."""
    with passing_snapshots(spark) as temp_snapshot:
        token = _snapshot_override.set(temp_snapshot)
        try:
            yield
        finally:
            _snapshot_override.reset(token)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query in the context finishes, unless the session disables this.

    Peak shuffle disk usage for a chain of materialized steps is then that of the largest step, not their sum.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
