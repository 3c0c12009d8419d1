"""Helpers for building small test tables and comparing results."""

import json
import math
import shutil
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerscore import definitions
from ledgerscore.functions.times import to_epoch_ms
from ledgerscore.operators.cleaning import clean_events
from ledgerscore.sources.tables import SCHEMAS, create_local_df
from ledgerscore.sources.versioned import VersionedFolder

START = datetime(2024, 3, 1, tzinfo=timezone.utc)

_tx_ids = count(1)


def time_at(**offset):
    """Return ``START`` plus the given offset."""
    return START + timedelta(**offset)


def make_log_row(
    wallet, event_time=START, action="deposit", amount="1", token="AAA", **overrides
):
    """Build a synthetic transaction log row."""
    return {
        "tx_id": next(_tx_ids),
        "user_wallet": wallet,
        "from_address": "relayer",
        "to_address": "pool",
        "timestamp_ms": event_time and to_epoch_ms(event_time),
        "action_name": action,
        "action_data": json.dumps(
            {"amount": amount, "assetSymbol": token}, separators=(",", ":")
        ),
        "ingested_at": event_time or START,
        **overrides,
    }


def make_log_df(spark, rows):
    return create_local_df(
        spark, [row.values() for row in rows], SCHEMAS["wallet_transactions"]
    )


def make_events_df(spark, rows):
    return clean_events(make_log_df(spark, rows))


def write_tables(output_dir, source_dir, **tables):
    """Copy the tables in ``source_dir`` to ``output_dir``, replacing the rows of any in ``tables``; None omits a table."""
    Path(output_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        source = Path(source_dir, f"{name}.parquet")
        target = Path(output_dir, f"{name}.parquet")
        if name not in tables:
            shutil.copyfile(source, target)
        elif tables[name] is not None:
            schema = pq.read_schema(source)
            rows = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in tables[name]
            ]
            pq.write_table(pa.Table.from_pylist(rows, schema), target)
    return str(output_dir)


def list_files_recursively(directory):
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@contextmanager
def setting(spark, key, value):
    """Temporarily set a Spark config option. On exit it is reset to its default, not its previous value."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


class Outage(Exception):
    """A failure injected by a test."""


def inject_commit_failure(fail_on_call):
    """Return a patch that makes commit number ``fail_on_call`` (1-based) fail after its data files are written."""
    original_commit = VersionedFolder.commit
    call_counter = count(1)

    def failing_commit(folder, version, **kwargs):
        if next(call_counter) == fail_on_call:
            raise Outage(version.path)
        original_commit(folder, version, **kwargs)

    return patch.object(VersionedFolder, "commit", failing_commit)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def run_sql_definition(data_dir, name):
    """Run the named SQL definition and return its rows as dicts."""
    return records(run_sql(data_dir, definitions.render_sql(name)))


def records(result):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    fields = [
        (field.name, pa.timestamp("us", "UTC")) if _is_timestamp(field) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def index_by_key(result, key="walletaddress"):
    """Index the result rows by ``key``, asserting that it is unique."""
    rows = result if isinstance(result, list) else records(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(actual, expected, rel_tol=1e-9, abs_tol=1e-9):
    """Assert that two results have the same rows, ignoring order. ``abs_tol`` may be a function of the column name."""
    actual_rows, expected_rows = (
        rows if isinstance(rows, list) else records(rows) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in actual_row.items():
            if isinstance(value, float) and isinstance(
                expected_row[name], (int, float)
            ):
                tolerance = abs_tol(name) if callable(abs_tol) else abs_tol
                assert math.isclose(
                    value, expected_row[name], rel_tol=rel_tol, abs_tol=tolerance
                ), (name, actual_row, expected_row)
            else:
                assert value == expected_row[name], (name, actual_row, expected_row)


def get_column_types(table):
    """Return the name and type of each column in an Arrow table, ignoring engine-specific type details."""
    return [
        (field.name, "time" if _is_timestamp(field) else field.type.id)
        for field in table.schema
    ]


def pairwise_distances(left, right):
    return np.column_stack([np.linalg.norm(left - point, axis=1) for point in right])


def _is_timestamp(field):
    return pa.types.is_timestamp(field.type)


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]
