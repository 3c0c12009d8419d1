"""Test reports against hand-calculated values for a three-wallet dataset."""

import math
from datetime import date

import pytest

from ledgerscore.plans import behaviour
from tests.helpers import assert_same_rows, time_at, make_log_row
from tests.small_world import write_small_dataset

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
Z = 1.96
EVENTS = {
    "ann": [
        (1, time_at(), "deposit", 100.0),
        (2, time_at(days=1), "borrow", 60.0),
        (3, time_at(days=3), "repay", 20.0),
    ],
    "bob": [(4, time_at(days=1), "deposit", 50.0)],
    "cy": [(5, time_at(days=31), "borrow", 0.0)],
}
SCORES = {"ann": (1, 900), "bob": (0, 100), "cy": (0, 100)}
HALF_WIDTH = Z / (2 * math.sqrt(2 + Z**2))

EXPECTED = {
    "cluster_sizes": [(0, 100, 2, 2 / 3), (1, 900, 1, 1 / 3)],
    # Scaled features are (3, 2) for ann and (1, -2) for the others. Centroid goodness values are 0.5 and 2.
    "continuous_wallet_scores": [
        ("ann", 1, 900, 2.0, 900.0),
        *(
            (wallet, 0, 100, 0.0, 100 + 100 * math.tanh(-0.5))
            for wallet in ("bob", "cy")
        ),
    ],
    "cluster_report": [
        (0, 1, "active_days", -2.0, 2, 2 / 3, 0.0, 0, 200, 100),
        (0, 2, "total_transactions", 1.0, 2, 2 / 3, 0.0, 0, 200, 100),
        (1, 1, "total_transactions", 3.0, 1, 1 / 3, 2.0, 800, 1000, 900),
        (1, 2, "active_days", 2.0, 1, 1 / 3, 2.0, 800, 1000, 900),
    ],
    "outlier_wallets": [("ann", 1, 4.0, "active_days", 1, 900)],
    "review_extreme_wallets": [
        (side, rank, event_number, wallet, *SCORES[wallet], *event, "AAA")
        for side, wallets in (
            ("high", ("ann", "bob", "cy")),
            ("low", ("bob", "cy", "ann")),
        )
        for rank, wallet in enumerate(wallets, start=1)
        for event_number, event in enumerate(EVENTS[wallet], start=1)
    ],
    "sender_fallback_scores": [
        *[
            ("ann", 3, 900, None, None),
            ("bob", 1, 100, 2, 100),
            ("cy", 1, 100, None, None),
        ],
        ("relayer", None, None, 3, 900),
    ],
    "score_calibration": [
        (100, 2, 200.0, 2, 1, 0.5, 0.5 - HALF_WIDTH, 0.5 + HALF_WIDTH),
        (900, 1, 800.0, 1, 0, 0.0, 0.0, Z**2 / (1 + Z**2)),
    ],
    "score_default_separation": [("current", 2, 1, 0.75, 0.5)],
    # With additive smoothing of 0.5 wallets per score, shares shift from (1/2, 1/2) to (5/8, 3/8).
    "score_stability_index": [(APRIL, 3, 2, math.log(5 / 3) / 8)],
    "cohort_retention": [
        *((MARCH, score, MARCH, 0, 1, 1, 1, 1.0) for score in (100, 900)),
        *((MARCH, score, APRIL, 1, 1, 0, 0, 0.0) for score in (100, 900)),
        (APRIL, 100, APRIL, 0, 1, 1, 1, 1.0),
    ],
    "point_in_time_scores": [
        (1, "ann", 2, 2, 3, 0, 100),
        (2, "ann", 3, 3, 2, 1, 900),
        (3, "cy", 0, *[None] * 4),
    ],
    "wallet_loan_to_value": [
        ("ann", 50.0, 20.0, 0, 0.4),
        ("bob", 25.0, 0.0, 0, 0.0),
        ("cy", 0.0, 0.0, 0, None),
    ],
    "daily_protocol_value": [
        ("AAA", date(2024, 3, day), *values)
        for day, values in enumerate(
            [(3.0, 30.0, 0.0), (3.0, 45.0, 18.0), (5.0, 75.0, 30.0)], start=1
        )
    ],
    "wallet_transaction_gaps": [
        ("ann", time_at(), time_at(days=3), 2, 0, 36.0, 36.0, 48.0),
        *(
            (wallet, time_at(days=day), time_at(days=day), 0, 0, 0.0, 0.0, 0.0)
            for wallet, day in (("bob", 1), ("cy", 31))
        ),
    ],
    # Daily net value changes for ann are 20, -12, 0 and 4.
    "net_value_volatility": [
        ("ann", 4, 3.0, math.sqrt(524 / 3), 12.0),
        ("bob", 1, 10.0, 0.0, 0.0),
        ("cy", 1, 0.0, 0.0, 0.0),
    ],
    "deposit_moving_averages": [
        *(
            ("ann", date(2024, 3, day), value, 20 / 7, 20 / 30)
            for day, value in ((1, 20.0), (2, 0.0), (4, 0.0))
        ),
        ("bob", date(2024, 3, 2), 10.0, 10 / 7, 10 / 30),
        ("cy", APRIL, 0.0, 0.0, 0.0),
    ],
    "decayed_wallet_activity": [
        (
            "ann",
            0.5 ** (31 / 30) + 0.5 + 0.5 ** (28 / 30),
            0.0,
            20 * 0.5 ** (31 / 30),
            6.0,
            4 * 0.5 ** (28 / 30),
            0.0,
        ),
        ("bob", 0.5, 0.0, 5.0, 0.0, 0.0, 0.0),
        ("cy", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ],
    "payload_shape_drift": [
        (month, key, "string", payload_count, 1.0, month == MARCH)
        for month, payload_count in ((MARCH, 4), (APRIL, 1))
        for key in ("amount", "assetSymbol")
    ],
    "transaction_quality_report": [
        (MARCH, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0),
        (date(2024, 3, 2), 2, 0, 2, 0, 0, 0, 0, 0, 0, 0),
        (date(2024, 3, 6), 1, 0, 1, 0, 0, 1, 0, 0, 0, 0),
        (APRIL, 1, 0, 1, 0, 0, 0, 0, 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory, sample_dir):
    return write_small_dataset(tmp_path_factory.mktemp("small"), sample_dir)


@pytest.mark.parametrize("name", EXPECTED)
@pytest.mark.parametrize("tables", ["small"])
def test_job_output_matches_hand_calculated_values(job_runs, tables, name):
    actual = job_runs[name, tables].result()

    assert_same_rows(
        actual,
        [dict(zip(actual.column_names, row, strict=True)) for row in EXPECTED[name]],
    )


@pytest.mark.parametrize(
    ("last", "bursts"),
    [(time_at(minutes=60), []), (time_at(minutes=59), [("bot", 10, 11, 900)])],
)
def test_rapid_redeemers_flags_ten_redeems_in_under_an_hour(
    spark, sample_dir, tmp_path, last, bursts
):
    transactions = [
        make_log_row("bot", timestamp, "redeemunderlying")
        for timestamp in [time_at(days=-1), *[time_at()] * 9, last]
    ]

    result_df = behaviour.rapid_redeemers(
        spark,
        write_small_dataset(tmp_path, sample_dir, wallet_transactions=transactions),
    )

    assert result_df.drop("peak_start").collect() == bursts
