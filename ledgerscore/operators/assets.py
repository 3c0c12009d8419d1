"""Convert token amounts to a common unit using fixed reference rates or market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerscore.functions.flows import (
    DEBT_SIGNS,
    SUPPLY_SIGNS,
    amount_if,
    is_action,
    signed_amount,
)
from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.numbers import (
    safe_divide,
    finite_or_zero,
    is_finite,
    is_positive,
)
from ledgerscore.functions.times import utc_date
from ledgerscore.functions.windows import over
from ledgerscore.operators.joins import broadcast_if_small
from ledgerscore.operators.timeline import join_as_of
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import WALLET

# Maps each action to its output column in ``market_value_features``.
_VALUE_COLUMNS = {
    "deposit": "deposit_value",
    "borrow": "borrow_value",
    "repay": "repay_value",
    "redeemunderlying": "redeem_value",
    "liquidationcall": "liquidation_value",
}

# With a nullable join key, Spark pushes down an IS NOT NULL filter that would parse each payload a second time.
_NULL_SAFE_TOKEN = "coalesce(token, '')"


def with_asset_details(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``is_listed``, ``units_per_token`` and ``reference_rate``. Symbols must match exactly."""
    details = assets.selectExpr(
        "asset_symbol AS token",
        "true AS is_listed",
        "power(10D, decimals) AS units_per_token",
        "reference_rate",
    )
    return events.join(broadcast_if_small(details), "token", "left")


def normalize_amounts(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``normalized_amount`` at the reference rate, and a ``status`` that explains any null result."""
    status_expr = f"""CASE WHEN is_listed IS NULL THEN 'unlisted'
        WHEN units_per_token IS NULL OR {is_positive("reference_rate")} IS NOT TRUE THEN 'no_rate'
        WHEN NOT {is_finite("amount")} THEN 'bad_amount'
        ELSE 'ok' END"""
    normalized_expr = "IF(status = 'ok', amount / units_per_token * reference_rate, NULL) AS normalized_amount"
    return (
        with_asset_details(events, assets)
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(*events.columns, normalized_expr, "status")
    )


def convert_to_common_unit(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Replace ``amount`` with its value in the common unit, or null if it cannot be converted."""
    return normalize_amounts(events, assets).selectExpr(
        *(
            "normalized_amount AS amount" if name == "amount" else name
            for name in events.columns
        )
    )


def get_valid_quotes(prices: DataFrame) -> DataFrame:
    """Return ``token``, ``quoted_at`` and ``quote`` for each finite, positive price.

    ``quote`` is a struct that sorts by time and then id, so its maximum is the latest corrected quote.
    """
    return prices.filter(is_positive("price")).selectExpr(
        "asset_symbol AS token",
        "quoted_at",
        "struct(quoted_at, quote_id, price) AS quote",
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return ``latest_price`` per quoted token, materialized so its size is known for join planning."""
    latest_prices = (
        get_valid_quotes(prices)
        .groupBy("token")
        .agg(*aliased_columns(latest_price="max(quote).price"))
    )
    return broadcast_if_small(materialize(latest_prices))


def with_market_value(
    events: DataFrame, assets: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add the latest quote at or before each event (``quoted_at``, ``price``) and its ``market_value``.

    Avoids a regular join because events and quotes are heavily skewed by token and both are too large to broadcast.
    """
    quotes = (
        get_valid_quotes(prices)
        .groupBy("token", *aliased_columns(event_time="quoted_at"))
        .agg(*aliased_columns(quote="max(quote)"))
    )
    priced_events = join_as_of(
        events, materialize(quotes), "token", "event_time", "quote"
    )
    return (
        with_asset_details(priced_events, assets)
        .selectExpr(
            *events.columns,
            "quote.quoted_at",
            "quote.price",
            f"IF({is_finite('amount')}, amount / units_per_token, NULL) AS whole_tokens",
        )
        .selectExpr("*", "whole_tokens * price AS market_value")
    )


def market_value_features(
    events: DataFrame, assets: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each wallet's totals per action at event-time prices, and its net debt at the latest prices."""
    value_aggs = {
        column: f"sum({amount_if(action, 'market_value')})"
        for action, column in _VALUE_COLUMNS.items()
    }
    token_totals = (
        with_market_value(events.filter(f"{WALLET} IS NOT NULL"), assets, prices)
        .groupBy(WALLET, "token")
        .agg(
            *aliased_columns(
                **value_aggs,
                unpriced_rows="count_if(market_value IS NULL)",
                tokens_owed=f"sum(IF(market_value IS NULL, NULL, {signed_amount(DEBT_SIGNS, 'whole_tokens')}))",
            )
        )
    )
    wallet_aggs = {
        column: f"sum({column})" for column in (*value_aggs, "unpriced_rows")
    }
    return (
        token_totals.join(get_latest_prices(prices), "token", "left")
        .groupBy(WALLET)
        .agg(
            *aliased_columns(
                **wallet_aggs,
                net_debt_now="coalesce(sum(tokens_owed * latest_price), 0D)",
            )
        )
    )


def loan_to_value(events: DataFrame, assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each wallet's outstanding supply and debt at the latest prices, and its debt-to-supply ratio.

    Per-token positions are floored at 0. Tokens without decimals or a price count only toward ``unpriced_tokens``.
    """
    amount = finite_or_zero("amount")
    positions = (
        events.filter(
            f"{WALLET} IS NOT NULL AND {is_action([*SUPPLY_SIGNS, *DEBT_SIGNS])}"
        )
        .groupBy(WALLET, "token")
        .agg(
            *aliased_columns(
                supply=f"sum({signed_amount(SUPPLY_SIGNS, amount)})",
                debt=f"sum({signed_amount(DEBT_SIGNS, amount)})",
            )
        )
    )
    unit_price = "(latest_price / units_per_token)"
    return (
        with_asset_details(positions, assets)
        .join(get_latest_prices(prices), "token", "left")
        .groupBy(WALLET)
        .agg(
            *aliased_columns(
                supply_value=f"coalesce(sum(greatest(supply, 0D) * {unit_price}), 0D)",
                debt_value=f"coalesce(sum(greatest(debt, 0D) * {unit_price}), 0D)",
                unpriced_tokens=f"count_if({unit_price} IS NULL)",
            )
        )
        .selectExpr(
            "*", f"{safe_divide('debt_value', 'supply_value')} AS loan_to_value"
        )
    )


def daily_protocol_value(
    events: DataFrame, assets: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute net supply and net debt per token at each day's closing price, starting at its first quote.

    Events and quotes are pre-aggregated by day, so each token's window partition scales with the number of days.
    """
    quotes = get_valid_quotes(prices).selectExpr(
        "token", f"{utc_date('quoted_at')} AS value_date", "quote"
    )
    closing_quotes = quotes.groupBy("token", "value_date").agg(
        *aliased_columns(quote="max(quote)")
    )
    date_spine = (
        closing_quotes.groupBy("token")
        .agg(*aliased_columns(first_day="unix_date(min(value_date))"))
        .withColumn(
            "last_day", quotes.selectExpr("unix_date(max(value_date))").scalar()
        )
        .selectExpr("token", "explode(sequence(first_day, last_day)) AS day")
        .selectExpr(
            "token", "date_from_unix_date(day) AS value_date", "true AS is_reported"
        )
    )
    daily_flows = (
        events.filter("event_time IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(token IS NOT NULL AND {is_finite('amount')}, amount, 0D) AS finite_amount",
        )
        .groupBy(*aliased_columns(token=_NULL_SAFE_TOKEN, value_date="event_date"))
        .agg(
            *aliased_columns(
                supply=f"sum({signed_amount(SUPPLY_SIGNS, 'finite_amount')})",
                debt=f"sum({signed_amount(DEBT_SIGNS, 'finite_amount')})",
            )
        )
    )
    cumulative_window = over(["token"], "value_date")
    daily_balances = (
        date_spine.unionByName(closing_quotes, allowMissingColumns=True)
        .unionByName(daily_flows, allowMissingColumns=True)
        .selectExpr(
            "token",
            "value_date",
            "is_reported",
            f"(max(quote) {cumulative_window}).price AS closing_price",
            f"coalesce(sum(supply) {cumulative_window}, 0D) AS supply",
            f"coalesce(sum(debt) {cumulative_window}, 0D) AS debt",
        )
        .filter("is_reported")
    )
    return (
        with_asset_details(daily_balances, assets)
        .filter("units_per_token IS NOT NULL")
        .selectExpr(
            "token",
            "value_date",
            "closing_price",
            "supply / units_per_token * closing_price AS supply_value",
            "debt / units_per_token * closing_price AS debt_value",
        )
    )
