"""Tests that every job with an exact result matches its independent SQL specification on the supplied tables."""

import pytest

from tests.support import assert_same_rows
from vulnlake.cli import discover_jobs
from vulnlake.plans.specifications import list_specifications

JOBS_WITH_SPECS = sorted(set(discover_jobs()) & set(list_specifications()))


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_specification(supplied, name):
    expected = supplied.specified_rows(name)
    assert expected
    assert_same_rows(supplied.rows(discover_jobs()[name]), expected)
