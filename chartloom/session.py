"""Default Spark settings for the jobs, and a session builder that applies them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK_SETTING = "spark.chartloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Applied when a job reads its input, unless already set on the session.
JOB_SETTINGS = {
    # Optimize skewed joins even if this adds a shuffle before the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Outputs are partitioned by source or split, so a few concurrent writers avoid a sort in each task.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Nanosecond timestamps can only be read as longs; scan_parquet converts them.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Limit memory use for wide rows: a Python worker holds several copies of a batch, and a task may chain workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**24),
}

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run many short queries. These three settings reduce planning and codegen overhead per query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "chartloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_default_settings(spark, JOB_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply runtime settings without overriding existing user or cluster configuration."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply default settings until the context exits. They also affect concurrent jobs in the same session."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count threshold up to which a group is processed by a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool so that their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
