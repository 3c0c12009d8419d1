"""Test as-of lookups against a brute-force scan of the change history."""

import random

import pytest

from ledgerscore.operators.timeline import get_state_as_of, join_as_of
from ledgerscore.sources.tables import create_local_df
from tests.helpers import time_at, records, setting

SKEWED_TIMESTAMP = time_at(hours=50)


@pytest.fixture(scope="module")
def changes():
    rng = random.Random(0)
    hot_key_changes = [
        ("busy", time_at(minutes=30 * step), step)
        for step in rng.sample(range(20, 180), 60)
        if step != 100
    ]
    return [
        *hot_key_changes,
        ("busy", SKEWED_TIMESTAMP, 1000),
        ("rare", time_at(days=-9000), 7),
        ("late", time_at(days=99), 8),
    ]


@pytest.fixture(scope="module")
def frames(spark, changes):
    rng = random.Random(1)
    keys = ["busy", "busy", "rare", "late", "unchanged", None]
    random_rows = [
        (rng.choice(keys), time_at(minutes=10 * rng.randrange(600)))
        for _ in range(2000)
    ]
    probes_df = create_local_df(
        spark,
        random_rows + [("busy", SKEWED_TIMESTAMP), ("busy", None)] * 2000,
        "name STRING, moment TIMESTAMP",
    )
    return probes_df.repartition(16), create_local_df(
        spark, changes, "name STRING, moment TIMESTAMP, value BIGINT"
    )


def get_values_as_of(changes, row):
    history = [
        change
        for change in changes
        if change[0] == row["name"] and row["moment"] and change[1] <= row["moment"]
    ]
    return [value for _, _, value in sorted(history)]


def test_join_as_of_returns_latest_value_and_spreads_skew_across_partitions(
    spark, changes, frames
):
    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_df = join_as_of(*frames, "name", "moment", "value")
        rows = records(joined_df.selectExpr("*", "spark_partition_id() AS task"))

    assert len(rows) == 6000
    assert all(
        row["value"] == [None, *get_values_as_of(changes, row)][-1] for row in rows
    )
    for skewed_timestamp in (SKEWED_TIMESTAMP, None):
        assert (
            len({row["task"] for row in rows if row["moment"] == skewed_timestamp}) >= 3
        )


def test_get_state_as_of_returns_cumulative_aggregate_per_distinct_probe(
    changes, frames
):
    probes_df, changes_df = frames

    rows = records(
        get_state_as_of(
            changes_df,
            probes_df,
            ["name"],
            "moment",
            lambda window: {"value": f"sum(value) {window}"},
        )
    )

    assert len(rows) == probes_df.dropna().distinct().count()
    assert all(
        row["value"] == (sum(get_values_as_of(changes, row)) or None) for row in rows
    )
