"""Jobs that value token amounts at reference rates or market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators import assets, evaluation
from ledgerscore.plans.inputs import CURRENT_MODEL, Inputs

_EVENT_KEY_COLUMNS = ("tx_id", "walletaddress", "event_time", "action_name", "token")


def normalize_asset_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's amount to the common unit at fixed reference rates, or report why conversion failed.

    ``status`` is ``unlisted``, ``no_rate``, ``bad_amount`` or ``ok``.
    """
    inputs = Inputs(spark, data_dir)
    normalized_events = assets.normalize_amounts(inputs.events, inputs.table("assets"))
    return normalized_events.selectExpr(
        *_EVENT_KEY_COLUMNS, "amount", "normalized_amount", "status"
    )


def value_at_historical_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each event at the market price as of its event time.

    Uses the token's latest finite, positive quote at or before the event, with no staleness limit.
    """
    valued_events = assets.with_market_value(*_load_market_inputs(spark, data_dir))
    return valued_events.selectExpr(
        *_EVENT_KEY_COLUMNS, "quoted_at", "price", "market_value"
    )


def market_value_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's totals at historical prices and its net debt at the latest prices.

    ``unpriced_rows`` counts the wallet's events that have no market value and are excluded from the totals.
    """
    return assets.market_value_features(*_load_market_inputs(spark, data_dir))


def wallet_loan_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's outstanding debt-to-supply ratio at the latest prices to find positions near liquidation.

    Returns one row per wallet with a deposit, redeem, borrow or repay. The ratio is null if there is no supply.
    """
    return assets.loan_to_value(*_load_market_inputs(spark, data_dir))


def daily_protocol_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the protocol's net supply and net debt per token and day at the daily closing price.

    Each token has a row for every day from its first quote onward. Prices are forward-filled on days without quotes.
    """
    return assets.daily_protocol_value(*_load_market_inputs(spark, data_dir))


def debt_exposure_by_score(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Aggregate outstanding supply and debt by wallet score and token.

    Returns one row per score and token, in the common unit, with the largest individual debt.
    """
    inputs = Inputs(spark, data_dir, model)
    return evaluation.exposure_by_score(inputs.valued_events, inputs.scores)


def _load_market_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.events, inputs.table("assets"), inputs.table("asset_prices")
