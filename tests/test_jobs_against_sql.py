"""Test that every job with a reference SQL statement returns the same rows as that statement."""

from chartloom.cli import discover_jobs
from chartloom.statements import find_statement_files
from tests.support import assert_same_rows, runs

JOBS_WITH_SQL = [
    job for name, job in discover_jobs().items() if name in find_statement_files()
]


@runs(JOBS_WITH_SQL, "sf0.01", "awkward")
def test_job_matches_reference_sql(run):
    assert run.rows
    assert_same_rows(run.rows, run.stated(run.job.__name__))
