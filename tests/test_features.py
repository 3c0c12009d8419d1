"""Tests for wallet features, using transaction histories small enough to verify by hand."""

import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from ledgerscore.errors import InputError
from ledgerscore.operators import pivot
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.ranking import add_global_row_number, get_top_n_per_group
from ledgerscore.vocabulary import EXTRA_FEATURES, FEATURES
from tests.helpers import time_at, index_by_key, make_events_df, make_log_row, setting


@pytest.fixture(scope="module")
def features(spark):
    log = [
        make_log_row("ordinary", time_at(), "deposit", "100"),
        make_log_row("ordinary", time_at(days=2), "borrow", 200),
        make_log_row("ordinary", time_at(hours=12), "deposit", "300", "BBB"),
        make_log_row("ordinary", time_at(days=3), "repay", "50"),
        make_log_row("ordinary", time_at(days=4), "redeemunderlying", "40", "BBB"),
        make_log_row("borrower", time_at(hours=23), "borrow", "5"),
        make_log_row("messy", time_at(hours=23), "deposit", "abc", None),
        make_log_row(
            "messy", time_at(hours=25), "deposit", action_data='{"amount": "10"}'
        ),
        make_log_row(
            "messy", time_at(hours=25), "liquidationcall", action_data='"oops"'
        ),
        make_log_row("misspelt", time_at(), "Deposit", "7", None),
        make_log_row("misspelt", time_at(hours=6), None, "7", None),
        make_log_row("endless", time_at(), "deposit", "inf"),
        make_log_row("endless", time_at(), "deposit", "8"),
        make_log_row("endless", time_at(), "borrow", "2"),
        make_log_row("timeless", None),
        make_log_row("cancelling", time_at(), "deposit", "-1e-9"),
        make_log_row("cancelling", time_at(), "borrow", "1"),
        make_log_row("overflowing", time_at(), "borrow", "1e305"),
        make_log_row(None, time_at(days=5, hours=1)),
    ]
    return index_by_key(
        wallet_features(make_events_df(spark, log), FEATURES + EXTRA_FEATURES)
    )


def assert_row_contains(row, **expected):
    assert {name: row[name] for name in expected} == approx(expected)


def test_computes_all_features_for_typical_history(features):
    activity = [5, 4, 5, 2, 1, 24, 1]
    totals = [400, 200, 50, 40, 0]
    counts = [2, 1, 1, 1, 0]
    means = [200, 200, 50, 40]
    ratios = [0.5, 0.25, 0.1]
    stddevs = [math.sqrt(20000), 0, 0]
    extras = [2, 210, 138, 0]

    expected = [
        "ordinary",
        *activity,
        *totals,
        *counts,
        *means,
        *ratios,
        150,
        *stddevs,
        *extras,
    ]
    assert list(features["ordinary"].values()) == approx(expected)


def test_recency_counts_whole_days_to_latest_timestamp_including_null_wallets(features):
    assert None not in features
    assert_row_contains(features["borrower"], last_transaction_recency_days=4)


def test_borrowing_without_deposits_gives_large_ratio(features):
    assert_row_contains(features["borrower"], borrow_to_deposit_ratio=5e9)


def test_unparseable_amounts_count_as_zero_and_missing_symbol_counts_as_token(features):
    assert_row_contains(
        features["messy"],
        count_deposit=2,
        avg_deposit_amount=5,
        std_deposit_amount=math.sqrt(50),
    )
    assert_row_contains(
        features["messy"],
        unique_tokens_interacted=1,
        duration_days=2,
        avg_time_between_tx_hours=1,
    )
    assert_row_contains(features["messy"], liquidation_flag=1)


def test_actions_are_case_sensitive_and_null_actions_contribute_timestamps(features):
    assert_row_contains(
        features["misspelt"],
        total_transactions=1,
        count_deposit=0,
        avg_time_between_tx_hours=6,
    )
    assert_row_contains(
        features["misspelt"], unique_tokens_interacted=0, avg_transaction_value=7
    )


def test_infinite_total_is_zeroed_before_computing_ratios(features):
    assert_row_contains(
        features["endless"],
        total_deposit_amount=0,
        std_deposit_amount=0,
        borrow_to_deposit_ratio=2e9,
    )


def test_undefined_and_overflowing_ratios_are_zero(features):
    assert_row_contains(features["cancelling"], borrow_to_deposit_ratio=0)
    assert_row_contains(
        features["overflowing"], borrow_to_deposit_ratio=0, net_borrow_repay=1e305
    )


def test_wallet_without_timestamps_gets_default_time_features(features):
    assert_row_contains(
        features["timeless"],
        active_days=0,
        duration_days=1,
        last_transaction_recency_days=0,
    )


def test_recency_uses_as_of_timestamp(spark):
    events = make_events_df(
        spark,
        [make_log_row("early", time_at()), make_log_row("late", time_at(days=20))],
    )

    rows = wallet_features(
        events, ["last_transaction_recency_days"], as_of=time_at(days=10)
    ).collect()

    assert dict(rows) == {"early": 10, "late": 0}


def test_stddev_of_large_amounts_is_numerically_stable_when_merged_across_months(spark):
    amounts = {
        "equal": [3.1e24] * 40,
        "close": [3.1e24 + step * 1e17 for step in range(40)],
    }
    log = [
        make_log_row(wallet, time_at(days=9 * i), amount=repr(amount))
        for wallet, series in amounts.items()
        for i, amount in enumerate(series)
    ]

    stddevs = dict(
        wallet_features(
            make_events_df(spark, log).repartition(7), ["std_deposit_amount"]
        ).collect()
    )

    assert stddevs["equal"] == 0
    assert stddevs["close"] == approx(statistics.stdev(amounts["close"]), rel=1e-9)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-200, 200), st.integers(0, 10**6), st.text(max_size=1)),
        min_size=2,
        max_size=80,
    )
)
def test_distinct_counts_and_stddev_for_arbitrary_history(spark, history):
    log = [
        make_log_row("wallet", time_at(days=day), amount=str(amount), token=token)
        for day, amount, token in history
    ]
    days, amounts, tokens = zip(*history)

    row = index_by_key(wallet_features(make_events_df(spark, log)))["wallet"]

    assert_row_contains(
        row, active_days=len(set(days)), unique_tokens_interacted=len(set(tokens))
    )
    assert_row_contains(row, std_deposit_amount=statistics.stdev(amounts))


def test_pivot_has_distinct_columns_for_case_variants_and_empty_action(spark):
    events = make_events_df(
        spark,
        [
            make_log_row("a", action="repay"),
            make_log_row("b", action="Repay"),
            make_log_row("b", action=""),
        ],
    )

    pivoted = index_by_key(
        pivot.pivot_actions(events, pivot.get_distinct_actions(events))
    )

    assert_row_contains(
        pivoted["a"],
        sum_repay=1,
        count_repay=1,
        sum__52_epay=0,
        count__52_epay=0,
        sum_=0,
        count_=0,
    )
    assert_row_contains(pivoted["b"], count_repay=0, count__52_epay=1, count_=1)


def test_pivot_raises_when_actions_exceed_pivot_max_values(spark):
    events = make_events_df(
        spark, [make_log_row("wallet", action=action) for action in "abc"]
    )

    with setting(spark, "spark.sql.pivotMaxValues", 2), pytest.raises(
        InputError, match="over 2 different actions"
    ):
        pivot.get_distinct_actions(events)


def test_top_n_per_group_above_window_group_limit_threshold(spark):
    df = spark.range(100, numPartitions=5).selectExpr("id", "id % 2 AS parity")

    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", 1):
        top_rows = get_top_n_per_group(df, ["parity"], "id DESC", 2).collect()

    assert sorted(top_rows) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_sorted_rows_are_numbered_across_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        numbered_df = add_global_row_number(
            spark.range(1000).selectExpr("id * 7 % 1000 AS value").orderBy("value"),
            "place",
        )

    assert sorted(numbered_df.collect()) == [
        (value, value + 1) for value in range(1000)
    ]
