"""Tests that each job with a SQL definition returns the same rows and column types as that definition."""

import pytest

from ledgerscore import definitions
from ledgerscore.catalog import get_jobs
from tests.helpers import assert_same_rows, get_column_types, run_sql

JOBS_WITH_SQL_DEFINITIONS = [name for name in get_jobs() if name in definitions.names()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_sql_definition(request, job_runs, tables, name):
    expected = run_sql(
        request.getfixturevalue(f"{tables}_dir"), definitions.render_sql(name)
    )

    actual = job_runs[name, tables].result()

    assert expected.num_rows > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
