"""Tests that every job succeeds on empty input and produces no spurious wallet rows."""

import pytest

from ledgerscore.catalog import get_jobs

# These jobs return rows per saved model or centroid, so their output is non-empty.
MODEL_LEVEL_JOBS = {"check_model_bundles", "refine_centroids", "cluster_stability"}


@pytest.mark.parametrize("name", get_jobs())
@pytest.mark.parametrize("tables", ["empty"])
def test_job_on_empty_tables(job_runs, tables, name):
    assert (job_runs[name, tables].result().num_rows > 0) == (name in MODEL_LEVEL_JOBS)
