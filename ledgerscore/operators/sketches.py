"""Approximate aggregations using mergeable sketches, so only fixed-size summaries are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerscore.functions.literals import (
    array_expr,
    double_literal,
    doubles,
    aliased_columns,
    quoted,
    string,
)
from ledgerscore.operators.cleaning import filter_events_with_wallet_and_time
from ledgerscore.vocabulary import WALLET


def estimate_active_wallets(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30), precision_bits: int = 14
) -> DataFrame:
    """For each day with events, return its row count and the estimated distinct wallets per trailing window.

    Each daily theta sketch retains the 2^``precision_bits`` smallest wallet hashes. Counts below that limit
    are exact; larger counts have a relative standard error of 2^(-``precision_bits`` / 2). Duplicates and
    row order do not affect the estimates.
    """
    # Hash the address first: sketches ignore empty strings, which must count as a wallet here.
    daily_sketches = (
        filter_events_with_wallet_and_time(events)
        .groupBy("event_date")
        .agg(
            *aliased_columns(
                tx_count="count(*)",
                sketch=f"theta_sketch_agg(xxhash64({WALLET}), {precision_bits})",
            )
        )
    )
    estimate_exprs = {
        f"wallets_{days}d": f"theta_sketch_estimate(theta_union_agg(IF(age < {days}, sketch, NULL), {precision_bits}))"
        for days in window_days
    }
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .groupBy(*aliased_columns(event_date="date_add(event_date, age)"))
        .agg(
            *aliased_columns(
                tx_count="max(IF(age = 0, tx_count, NULL))", **estimate_exprs
            )
        )
        .filter("tx_count IS NOT NULL")
    )


def find_heavy_hitter_wallets(
    events: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find wallets with at least ``min_share`` of a day's rows, using one frequent-items sketch per day.

    Counts are never underestimated, so there are no false negatives. They are overestimated by at most
    ``max_error`` times the day's row count.
    """
    # The sketch's error is at most 3.5 / table size, where the table size is 4/3 of the tracked item count.
    max_items_tracked = math.ceil(3.5 * 0.75 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    return (
        filter_events_with_wallet_and_time(events)
        .groupBy("event_date")
        .agg(
            *aliased_columns(
                day_rows="count(*)",
                leaders=f"approx_top_k({WALLET}, {top_k}, {max_items_tracked})",
            )
        )
        .selectExpr(
            "event_date", "day_rows", f"inline(leaders) AS ({WALLET}, estimated_rows)"
        )
        .filter(f"estimated_rows / day_rows >= {double_literal(min_share)}")
        .selectExpr("event_date", WALLET, "day_rows", "estimated_rows")
    )


def estimate_feature_quantiles(
    wallets: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate feature percentiles per group. Each is an observed value with rank error at most 1 / ``accuracy``."""
    probabilities = doubles(percentile / 100 for percentile in percentiles)
    quantiles_expr = array_expr(
        f"named_struct('feature', {string(name)}, "
        f"'estimates', percentile_approx(double({quoted(name)}), {probabilities}, {accuracy}))"
        for name in feature_cols
    )
    return (
        wallets.groupBy(group_col)
        .agg(*aliased_columns(wallets="count(*)", per_feature=quantiles_expr))
        .selectExpr(group_col, "wallets", "inline(per_feature)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            group_col,
            "feature",
            f"{array_expr(map(str, percentiles))}[place] AS percentile",
            "wallets",
            "estimate",
        )
    )
