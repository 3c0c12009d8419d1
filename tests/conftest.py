"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerscore.catalog import get_jobs
from ledgerscore.session import build_session
from ledgerscore.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ledgerscore-tests",
        {
            # Retry a failed task once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            # The tables are tiny, so query planning and JVM warm-up dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m -XX:ReservedCodeCacheSize=400m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic tables with about 800 wallets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    """Small edge-case tables with ties, nulls, duplicates and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    """Populated model and lookup tables, with all other tables empty."""
    reference_tables = (
        "model_bundles",
        "goodness_weights",
        "assets",
        "action_mappings",
    )
    empty_tables = {name: [] for name in SCHEMAS if name not in reference_tables}
    return write_tables(tmp_path_factory.mktemp("empty"), sample_dir, **empty_tables)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def job_runs(request, spark):
    """Submit the job for each selected test in the module and yield futures keyed by ``(name, tables)``.

    Query planning dominates on small tables, so batch jobs run concurrently. Streaming jobs run sequentially
    because they modify the session configuration during startup.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in tests if "job_runs" in item.fixturenames]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        futures = {}
        for case in cases:
            pool = stream_pool if case["name"].startswith("stream_") else batch_pool
            folder = request.getfixturevalue(f"{case['tables']}_dir")
            futures[case["name"], case["tables"]] = pool.submit(
                _run_job, spark, case["name"], folder
            )
        yield futures
        for future in futures.values():
            future.cancel()


def _run_job(spark, name, folder):
    return get_jobs()[name](spark, folder).toArrow()
