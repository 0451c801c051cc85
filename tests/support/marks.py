"""Pytest marks for parametrising a test across multiple jobs."""

import pytest


def parametrize_jobs(argname, values_by_job):
    """Parametrise a test by job, using each job's ``run`` fixture and its value for ``argname``."""
    cases = [
        pytest.param(value, marks=pytest.mark.job(job), id=job)
        for job, value in values_by_job.items()
    ]
    return pytest.mark.parametrize(argname, cases)
