"""Time series features of wallet activity.

Window functions never run over a wallet's raw events. Events are first aggregated by day, or by distinct
timestamp within an hour, so window size is bounded by the time range even for heavily skewed wallets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerscore.functions.flows import (
    DEBT_SIGNS,
    NET_VALUE_SIGNS,
    SUPPLY_SIGNS,
    amount_if,
    is_action,
    signed_amount,
)
from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.numbers import safe_divide, finite_or_zero, is_positive
from ledgerscore.functions.times import HOUR_MS, MINUTE_MS, period_number
from ledgerscore.functions.windows import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over
from ledgerscore.operators.cleaning import filter_events_with_wallet_and_time
from ledgerscore.operators.features import latest_event_ms
from ledgerscore.vocabulary import WALLET


def deposit_moving_averages(
    events: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute deposit totals per wallet and active day, with trailing moving averages over calendar days."""

    def moving_average_expr(days: int) -> str:
        window = over(
            [WALLET], "day", f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        )
        return f"sum(deposit_value) {window} / {days}D AS moving_avg_{days}d"

    return (
        filter_events_with_wallet_and_time(events)
        .groupBy(WALLET, *aliased_columns(day="unix_date(event_date)"))
        .agg(*aliased_columns(deposit_value=f"sum({amount_if('deposit', 'amount')})"))
        .selectExpr(
            WALLET,
            "date_from_unix_date(day) AS event_date",
            "deposit_value",
            *map(moving_average_expr, window_days),
        )
    )


def net_value_volatility(events: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of daily net value changes, and max drawdown, per wallet.

    The series covers every day from the wallet's first event to its last. Inactive days count as zeros,
    but only their count is needed for the moments, so they are never materialized.
    """
    cumulative_window = over([WALLET], "event_date", CUMULATIVE_FRAME)
    scatter = "active_days * (active_variance + active_mean * active_mean * (1D - active_days / series_days))"
    return (
        filter_events_with_wallet_and_time(events)
        .groupBy(WALLET, "event_date")
        .agg(
            *aliased_columns(change=f"sum({signed_amount(NET_VALUE_SIGNS, 'amount')})")
        )
        .selectExpr("*", f"sum(change) {cumulative_window} AS net_value")
        .selectExpr(
            "*",
            f"greatest(max(net_value) {cumulative_window}, 0D) - net_value AS drawdown",
        )
        .groupBy(WALLET)
        .agg(
            *aliased_columns(
                series_days="datediff(max(event_date), min(event_date)) + 1L",
                active_days="count(*)",
                total_change="sum(change)",
                active_mean="avg(change)",
                active_variance="IF(min(change) = max(change), 0D, var_pop(change))",
                max_drawdown="max(drawdown)",
            )
        )
        .selectExpr(
            WALLET,
            "series_days",
            "total_change / series_days AS mean_daily_change",
            f"coalesce(sqrt({safe_divide(scatter, 'series_days - 1')}), 0D) AS volatility",
            "max_drawdown",
        )
    )


def compute_running_balances(events: DataFrame) -> DataFrame:
    """Compute end-of-day supply, debt and running peak debt per wallet, token and day with supply or debt events."""
    cumulative_window = over([WALLET, "token"], "event_date", CUMULATIVE_FRAME)
    return (
        filter_events_with_wallet_and_time(events)
        .filter(is_action([*SUPPLY_SIGNS, *DEBT_SIGNS]))
        .selectExpr("*", f"{finite_or_zero('amount')} AS finite_amount")
        .groupBy(WALLET, "token", "event_date")
        .agg(
            *aliased_columns(
                movements="count(token)",
                supply=f"sum({signed_amount(SUPPLY_SIGNS, 'finite_amount')})",
                debt=f"sum({signed_amount(DEBT_SIGNS, 'finite_amount')})",
            )
        )
        # Drop null tokens. Filtering on the token column directly would make Spark parse each payload twice.
        .filter("movements > 0")
        .selectExpr(
            "* EXCEPT (supply, debt)",
            f"sum(supply) {cumulative_window} AS net_supply",
            f"sum(debt) {cumulative_window} AS net_debt",
        )
        .selectExpr("*", f"max(net_debt) {cumulative_window} AS peak_debt")
    )


def compute_repayment_delays(events: DataFrame) -> DataFrame:
    """Compute the amount repaid and the amount-weighted mean days to repay, per wallet and borrowed token.

    Each day's repayments settle outstanding borrows in FIFO order, including same-day borrows. Overpayments
    are ignored. Loans are not matched to individual repayments: the mean delay is the weighted mean repayment
    day minus the weighted mean borrow day of the settled amount. Amounts that are not finite and positive
    are treated as 0.
    """
    keys = [WALLET, "token"]
    amount = f"IF({is_positive('amount')}, amount, 0D)"
    preceding_window = over(keys, "day", PRECEDING_ROWS_FRAME)
    full_window = over(keys)
    # Debt is floored at 0, so it equals cumulative net borrowing minus its running minimum.
    opening_debt = f"net_before - min(net_before) {over(keys, 'day', CUMULATIVE_FRAME)}"
    settled_amount = f"least(lent, greatest(sum(paid) {full_window} - coalesce(sum(lent) {preceding_window}, 0D), 0D))"
    return (
        filter_events_with_wallet_and_time(events)
        .filter(is_action(DEBT_SIGNS))
        .groupBy(*keys, *aliased_columns(day="unix_date(event_date)"))
        .agg(
            *aliased_columns(
                lent=f"sum({amount_if('borrow', amount)})",
                offered=f"sum({amount_if('repay', amount)})",
            )
        )
        # Cap repayments: after a huge overpayment, later loans would be lost to rounding in the running sum.
        .selectExpr(
            "* EXCEPT (offered)",
            f"least(offered, sum(lent) {over(keys, 'day', CUMULATIVE_FRAME)}) AS offered",
        )
        .selectExpr(
            "*", f"coalesce(sum(lent - offered) {preceding_window}, 0D) AS net_before"
        )
        .selectExpr(
            "*",
            f"least(offered, lent + ({opening_debt})) AS paid",
            f"day - min(day) {full_window} AS age",
        )
        .selectExpr("*", f"{settled_amount} AS settled")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                borrowed="sum(lent)",
                repaid="sum(paid)",
                mean_days_to_repay=safe_divide(
                    "greatest(sum((paid - settled) * age), 0D)", "sum(paid)"
                ),
            )
        )
        .filter("borrowed > 0")
    )


def compute_decayed_activity(
    events: DataFrame, half_life_hours: float = 720
) -> DataFrame:
    """Compute exponentially decayed event counts and amounts per wallet, using the given half-life."""
    elapsed_half_lives = (
        f"(latest_ms - unix_millis(event_time)) / {float(half_life_hours * HOUR_MS)}D"
    )
    action_by_metric = {
        "deposits": "deposit",
        "borrows": "borrow",
        "repays": "repay",
        "redeems": "redeemunderlying",
    }
    decayed_sums = {
        f"decayed_{name}": f"sum(weight * {amount_if(action, 'amount')})"
        for name, action in action_by_metric.items()
    }
    return (
        filter_events_with_wallet_and_time(events)
        .withColumn("latest_ms", latest_event_ms(events))
        .selectExpr("*", f"power(0.5D, {elapsed_half_lives}) AS weight")
        .groupBy(WALLET)
        .agg(
            *aliased_columns(
                decayed_transactions="sum(IF(action_name IS NULL, 0D, weight))",
                decayed_liquidations=f"sum({amount_if('liquidationcall', 'weight')})",
                **decayed_sums,
            )
        )
    )


def compute_transaction_gaps(events: DataFrame) -> DataFrame:
    """Compute each wallet's first and last event time, and the count, mean, exact median and max of its event gaps.

    The median is computed from a histogram of gap lengths. Gaps are whole milliseconds and sum to the
    wallet's lifetime, so even a century of activity has fewer than three million distinct lengths.
    """
    hour_expr = f"{period_number('event_ms', HOUR_MS)} AS hour"
    hour_window = over([WALLET, "hour"], "event_ms")
    timestamp_counts = _count_events_per_timestamp(
        filter_events_with_wallet_and_time(events)
    ).selectExpr("*", hour_expr)
    # Emit two rows per timestamp: the zero-length gaps between its events, and the gap since the previous one.
    # That gap is not yet known for an hour's first timestamp, so emit the hour's first and last times instead.
    stack_expr = """stack(2,
        0L, NULL, NULL, events - 1,
        gap_ms, IF(gap_ms IS NULL, event_ms, NULL), IF(gap_ms IS NULL, hour_end_ms, NULL), 1L
    ) AS (gap_ms, first_ms, last_ms, gaps)"""
    cross_hour_gap = f"first_ms - lag(last_ms) {over([WALLET], 'first_ms NULLS LAST')}"
    gap_counts = (
        timestamp_counts.selectExpr(
            "*",
            f"event_ms - lag(event_ms) {hour_window} AS gap_ms",
            f"max(event_ms) {over([WALLET, 'hour'])} AS hour_end_ms",
        )
        .selectExpr(WALLET, stack_expr)
        .filter("gaps > 0")
        .groupBy(WALLET, "gap_ms", "first_ms", "last_ms")
        .agg(*aliased_columns(gaps="sum(gaps)"))
        .selectExpr(
            "* EXCEPT (gap_ms)", f"coalesce(gap_ms, {cross_hour_gap}) AS gap_ms"
        )
        .selectExpr("* EXCEPT (gaps)", "IF(gap_ms IS NULL, 0L, gaps) AS gaps")
    )
    lower_median = "min(IF(2 * gaps_so_far >= all_gaps, gap_ms, NULL))"
    upper_median = "min(IF(2 * gaps_so_far > all_gaps, gap_ms, NULL))"
    return (
        gap_counts.selectExpr(
            "*",
            f"sum(gaps) {over([WALLET], 'gap_ms', CUMULATIVE_FRAME)} AS gaps_so_far",
            f"sum(gaps) {over([WALLET])} AS all_gaps",
        )
        .groupBy(WALLET)
        .agg(
            *aliased_columns(
                first_time="timestamp_millis(min(first_ms))",
                last_time="timestamp_millis(max(last_ms))",
                gap_count="sum(gaps)",
                zero_gaps="sum(IF(gap_ms = 0, gaps, 0L))",
                mean_gap_hours=_millis_to_hours_expr(
                    safe_divide("max(last_ms) - min(first_ms)", "sum(gaps)")
                ),
                median_gap_hours=_millis_to_hours_expr(
                    f"({lower_median} + {upper_median}) / 2D"
                ),
                max_gap_hours=_millis_to_hours_expr("max(gap_ms)"),
            )
        )
    )


def find_peak_bursts(events: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find each wallet's ``peak_events`` in any sliding window, the earliest peak's start, and its total events.

    Timestamps are bucketed into periods of ``window_minutes`` and replicated into the preceding period, so
    every sliding window fits in one partition. Burst size is the difference between two cumulative counts,
    because Spark would recompute a sliding frame for every row.
    """
    window_ms = window_minutes * MINUTE_MS

    def cumulative_count_expr(upper_bound: str) -> str:
        return f"sum(events) {over([WALLET, 'period'], 'event_ms', f'RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound}')}"

    burst_expr = f"{cumulative_count_expr(f'{window_ms - 1} FOLLOWING')} - {cumulative_count_expr('CURRENT ROW')} + events"
    return (
        _count_events_per_timestamp(filter_events_with_wallet_and_time(events))
        .selectExpr("*", "explode(array(0, 1)) AS periods_back")
        .selectExpr(
            "*", f"{period_number('event_ms', window_ms)} - periods_back AS period"
        )
        .selectExpr("*", f"{burst_expr} AS burst")
        .filter("periods_back = 0")
        .groupBy(WALLET)
        .agg(
            *aliased_columns(
                peak="max(struct(burst, -event_ms AS earliness))",
                all_events="sum(events)",
            )
        )
        .selectExpr(
            WALLET,
            "peak.burst AS peak_events",
            "timestamp_millis(-peak.earliness) AS peak_start",
            "all_events",
        )
    )


def _count_events_per_timestamp(events: DataFrame) -> DataFrame:
    return events.groupBy(
        WALLET, *aliased_columns(event_ms="unix_millis(event_time)")
    ).agg(*aliased_columns(events="count(*)"))


def _millis_to_hours_expr(milliseconds: str) -> str:
    return f"coalesce({milliseconds} / {HOUR_MS}D, 0D)"
