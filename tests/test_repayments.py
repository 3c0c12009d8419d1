"""Tests for repayment delays against a FIFO reference implementation that uses exact fractions."""

import math
from collections import Counter, defaultdict, deque
from fractions import Fraction

from ledgerscore.operators.timeseries import compute_repayment_delays
from ledgerscore.plans import behaviour
from tests.helpers import (
    assert_same_rows,
    time_at,
    run_sql_definition,
    make_events_df,
    make_log_row,
)


def settle_loans_fifo(daily_amounts):
    open_loans, repaid, weighted_days = deque(), 0, 0
    for day, amounts in sorted(daily_amounts.items()):
        open_loans.append([day, amounts["borrow"]])
        remaining = amounts["repay"]
        while remaining and open_loans:
            applied = min(remaining, open_loans[0][1])
            remaining = remaining - applied
            repaid = repaid + applied
            weighted_days = weighted_days + applied * (day - open_loans[0][0]).days
            open_loans[0][1] -= applied
            if not open_loans[0][1]:
                open_loans.popleft()
    return {
        "borrowed": float(sum(amounts["borrow"] for amounts in daily_amounts.values())),
        "repaid": float(repaid),
        "mean_days_to_repay": float(weighted_days / repaid) if repaid else None,
    }


def test_delays_match_fifo_reference(spark, data_dir):
    positions = defaultdict(lambda: defaultdict(Counter))
    for row in run_sql_definition(data_dir, "clean_transactions"):
        if (
            row["walletaddress"] is not None
            and row["event_date"]
            and 0 < row["amount"] < math.inf
        ):
            daily_amounts = positions[row["walletaddress"], row["token"]]
            daily_amounts[row["event_date"]][row["action_name"]] += Fraction(
                row["amount"]
            )
    expected = [
        {"walletaddress": wallet, "token": token} | settle_loans_fifo(daily_amounts)
        for (wallet, token), daily_amounts in positions.items()
    ]

    assert_same_rows(
        behaviour.repayment_delays(spark, data_dir),
        [row for row in expected if row["borrowed"]],
    )


def test_overpayment_does_not_settle_later_loans(spark):
    history = [
        (0, "repay", 99),
        (1, "borrow", 10),
        (3, "borrow", 30),
        (5, "repay", 20),
        (6, "borrow", 5),
    ]
    events_df = make_events_df(
        spark,
        [
            make_log_row("a", time_at(days=day), action, amount)
            for day, action, amount in history
        ],
    )

    assert compute_repayment_delays(events_df).collect() == [("a", "AAA", 45, 20, 3)]


def test_large_overpayment_causes_no_precision_loss_for_later_loans(spark):
    history = [(0, "repay", "1e24"), (1, "borrow", "1e6"), (3, "repay", "1e6")]
    events_df = make_events_df(
        spark,
        [
            make_log_row("a", time_at(days=day), action, amount)
            for day, action, amount in history
        ],
    )

    assert compute_repayment_delays(events_df).collect() == [("a", "AAA", 1e6, 1e6, 2)]
