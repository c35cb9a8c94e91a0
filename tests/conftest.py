"""Shared Spark session and fixtures for running jobs end to end on a named dataset."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chartloom.session import ROWS_PER_TASK_SETTING, build_session
from chartloom.sources.schemas import TABLE_SCHEMAS
from chartloom.sources.workspace import Workspace
from tests.awkward_hospital import write_edge_case_dataset
from tests.support import JobRun, get_data_folder, write_table

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        # Fail on missing join keys instead of silently producing a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with daylight saving to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("chartloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark) -> SparkSession:
    """Return a session that forces large-table plans: auto-broadcast is off and small groups count as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "12")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(folder)
    return folder


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        write_table(folder, table, [])
    return folder


@pytest.fixture(scope="module")
def started_jobs(request, spark, crowded, awkward, empty, tmp_path_factory):
    """Run the jobs for the module's selected tests concurrently, since a single job leaves most cores idle."""
    generated_datasets = {
        "awkward": (crowded, str(awkward)),
        "empty": (spark, str(empty)),
    }

    def run_job(job, dataset: str, out_dir: Path) -> JobRun:
        session, data_dir = (
            generated_datasets[dataset]
            if dataset in generated_datasets
            else (spark, get_data_folder(dataset))
        )
        options = (
            {"out_dir": str(out_dir)}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return JobRun(
            job,
            data_dir,
            job(session, data_dir, **options).toArrow(),
            Workspace(session, str(out_dir)),
        )

    marks = [
        item.get_closest_marker("job")
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    unique_job_args = dict.fromkeys(mark.args for mark in marks if mark)
    yield {
        args: pool.submit(run_job, *args, tmp_path_factory.mktemp("out"))
        for args in unique_job_args
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_jobs) -> JobRun:
    return started_jobs[request.node.get_closest_marker("job").args].result()
