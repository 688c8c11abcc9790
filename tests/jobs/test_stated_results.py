"""Every job whose result can be stated in SQL gives exactly that result."""

import pytest

from farelane.concurrency import map_concurrently
from farelane.jobs import jobs_by_subject, stated_sql
from tests.support.compare import assert_matches_sql

SQL_JOBS_BY_SUBJECT = {
    subject: stated
    for subject, jobs in jobs_by_subject().items()
    if (stated := list(filter(stated_sql, jobs.values())))
}


@pytest.mark.parametrize("subject", SQL_JOBS_BY_SUBJECT)
def test_jobs_equal_their_sql(spark, subject, any_dir):
    def mismatch(job) -> str | None:
        try:
            assert_matches_sql(job(spark, any_dir), any_dir, stated_sql(job))
        except AssertionError as error:
            return f"{job.__name__}: {error}"
        return None

    # On small tables a job mostly waits, so a subject's jobs run side by side.
    mismatches = list(
        filter(None, map_concurrently(spark, mismatch, SQL_JOBS_BY_SUBJECT[subject]))
    )
    assert not mismatches, "\n".join(mismatches)


def test_a_job_outside_any_package_states_no_sql():
    def job(spark, data_dir):
        return spark.range(0)

    job.__module__ = "own_script"
    assert stated_sql(job) is None
