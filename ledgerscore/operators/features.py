"""Compute behavioral features for wallets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.literals import (
    aliased_exprs,
    array_expr,
    double_literal,
    string,
)
from ledgerscore.functions.numbers import safe_divide, finite_or_zero, parse_number
from ledgerscore.functions.times import DAY_MS, HOUR_MS, to_epoch_ms, period_number
from ledgerscore.operators.joins import prefilter_by_wallets
from ledgerscore.operators.ranking import get_top_n_per_group
from ledgerscore.operators.summaries import (
    VARIANCE_ACTIONS,
    aggregate_event_facts,
    summarize_facts,
)
from ledgerscore.vocabulary import ACTIONS, FEATURES, RATIO_EPSILON, WALLET


def latest_event_ms(events: DataFrame) -> Column:
    """Return a scalar subquery for the latest event time. Reads one column and includes events without a wallet."""
    return events.selectExpr("max(unix_millis(event_time))").scalar()


def wallet_features(
    events: DataFrame,
    columns: Sequence[str] = FEATURES,
    as_of: datetime | None = None,
    wallets: DataFrame | None = None,
) -> DataFrame:
    """Compute one row of features per wallet. Events are not deduplicated, and all output values are finite.

    ``columns`` may include any of ``FEATURES`` and ``EXTRA_FEATURES``, and the counters ``row_count`` and
    ``unvalued_rows``. Recency is relative to ``as_of``, which defaults to the latest time across all events,
    even when the output is restricted to the materialized DataFrame ``wallets``.
    """
    filtered_events = (
        events.filter(f"{WALLET} IS NOT NULL")
        if wallets is None
        else prefilter_by_wallets(events, wallets)
    )
    summaries = summarize_facts(aggregate_event_facts(filtered_events))
    if wallets is not None:
        summaries = summaries.join(wallets, WALLET, "left_semi")
    as_of_ms = latest_event_ms(events) if as_of is None else F.lit(to_epoch_ms(as_of))
    return derive_features(
        summaries.withColumn("as_of_ms", as_of_ms), [WALLET], columns
    )


def features_from_summaries(
    summaries: DataFrame,
    columns: Sequence[str] = FEATURES,
    as_of: datetime | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute features from stored summaries, keeping ``extra_keys``. Null wallets only affect the default ``as_of``."""
    as_of_ms = (
        summaries.selectExpr("max(last_ms)").scalar()
        if as_of is None
        else F.lit(to_epoch_ms(as_of))
    )
    wallet_summaries = summaries.filter(f"{WALLET} IS NOT NULL").withColumn(
        "as_of_ms", as_of_ms
    )
    return derive_features(wallet_summaries, [WALLET, *extra_keys], columns)


def features_per_scope(
    events: DataFrame, scopes: Mapping[str, str], columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute wallet features for several overlapping subsets of events, parsing each payload once.

    ``scopes`` maps each scope name to a SQL filter condition. The result has one row per ``scope`` and
    wallet, and recency is relative to the latest event time within the scope.
    """
    memberships = array_expr(
        f"IF({condition}, {string(name)}, NULL)" for name, condition in scopes.items()
    )
    scoped_events = events.selectExpr("*", f"explode({memberships}) AS scope")
    keys = ["scope", WALLET]
    summaries = summarize_facts(
        aggregate_event_facts(scoped_events.dropna(subset=keys), keys), keys
    )
    latest_time_entries = ", ".join(
        f"{string(name)}, max(IF({condition}, unix_millis(event_time), NULL))"
        for name, condition in scopes.items()
    )
    as_of_ms = events.selectExpr(f"map({latest_time_entries})").scalar()[F.col("scope")]
    return derive_features(summaries.withColumn("as_of_ms", as_of_ms), keys, columns)


def derive_features(
    summaries: DataFrame, keys: Sequence[str], columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Project summaries to ``keys`` and feature ``columns``. Recency is relative to the ``as_of_ms`` column."""
    derived_exprs = _derived_feature_exprs()
    return summaries.selectExpr(
        *keys, *aliased_exprs(_base_feature_exprs())
    ).selectExpr(
        *keys, *aliased_exprs({name: derived_exprs.get(name, name) for name in columns})
    )


def _base_feature_exprs() -> dict[str, str]:
    duration = f"coalesce({period_number('last_ms', DAY_MS)} - {period_number('first_ms', DAY_MS)} + 1L, 1L)"
    features = {
        "row_count": "row_count",
        "unvalued_rows": "unvalued_rows",
        "total_transactions": "coalesce(action_rows, 0L)",
        "active_days": "coalesce(day_count, 0L)",
        "duration_days": duration,
        "unique_tokens_interacted": "coalesce(token_count, 0L)",
        # Intervals between consecutive events sum to the total time span, so their mean needs no sort.
        "avg_time_between_tx_hours": f"coalesce({safe_divide('last_ms - first_ms', 'timed_rows - 1L')} / {HOUR_MS}D, 0D)",
        "last_transaction_recency_days": f"greatest((as_of_ms - last_ms) div {DAY_MS}L, 0L)",
        "avg_transaction_value": finite_or_zero(safe_divide("amount_sum", "row_count")),
    }
    for action, short_name in ACTIONS.items():
        features[f"count_{action}"] = f"coalesce({action}_rows, 0L)"
        features[f"total_{short_name}_amount"] = finite_or_zero(f"{action}_sum")
        features[f"avg_{short_name}_amount"] = finite_or_zero(
            safe_divide(f"{action}_sum", f"{action}_rows")
        )
    for action in VARIANCE_ACTIONS:
        variance = safe_divide(f"{action}_scatter", f"{action}_rows - 1L")
        features[f"std_{action}_amount"] = finite_or_zero(f"sqrt({variance})")
    return features


def _derived_feature_exprs() -> dict[str, str]:
    """Return SQL expressions for features derived from the base features, whose totals are already finite."""
    ratios = [
        ("borrow", "deposit"),
        ("repay", "borrow"),
        ("redeem", "deposit"),
        ("deposit", "borrow"),
    ]
    amount_exprs = {
        f"{numerator}_to_{denominator}_ratio": safe_divide(
            f"total_{numerator}_amount",
            f"total_{denominator}_amount + {double_literal(RATIO_EPSILON)}",
        )
        for numerator, denominator in ratios
    }
    amount_exprs["net_borrow_repay"] = "total_borrow_amount - total_repay_amount"
    amount_exprs["net_value_change"] = (
        "total_deposit_amount + total_repay_amount - total_borrow_amount - total_redeem_amount"
    )
    return {
        "transactions_per_day": "total_transactions / duration_days",
        "liquidation_flag": "int(count_liquidationcall > 0)",
        **{name: finite_or_zero(expr) for name, expr in amount_exprs.items()},
    }


def attach_features(features: DataFrame, block: DataFrame) -> DataFrame:
    """Left join the per-wallet columns in ``block``, filling missing values with 0, or false for booleans."""
    added_columns = [name for name in block.columns if name != WALLET]
    return (
        features.join(block, WALLET, "left")
        .fillna(0, added_columns)
        .fillna(False, added_columns)
    )


def offchain_features(signals: DataFrame) -> DataFrame:
    """Return each wallet's latest off-chain signal as finite values. Nulls are not filled from older signals."""
    newest_first = "observed_at DESC NULLS LAST, signal_id DESC"
    return get_top_n_per_group(signals, [WALLET], newest_first, 1).selectExpr(
        WALLET,
        "true AS has_signal",
        f"{finite_or_zero(parse_number('account_age_days'))} AS account_age_days",
        f"{finite_or_zero('reputation')} AS reputation",
    )
