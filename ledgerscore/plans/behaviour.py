"""Jobs that track each wallet's behaviour over time and across protocols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.functions.flows import is_action
from ledgerscore.operators import protocols, timeseries
from ledgerscore.operators.scoring import score_features
from ledgerscore.plans.ingest import load_unified_events
from ledgerscore.plans.inputs import CURRENT_MODEL, Inputs
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import WALLET


def wallet_transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's first and last activity, and the mean, median and longest gap between transactions.

    Gaps are in hours, and events with the same timestamp have a gap of 0.
    """
    return timeseries.compute_transaction_gaps(Inputs(spark, data_dir).events)


def deposit_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's daily deposits in the common unit, with 7-day and 30-day moving averages.

    Returns one row per wallet and day with any event. Inactive days count as 0 in the averages.
    """
    return timeseries.deposit_moving_averages(Inputs(spark, data_dir).valued_events)


def net_value_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily volatility and maximum drawdown of each wallet's net value in the common unit.

    Deposits and repays increase the net value; borrows and redeems decrease it.
    """
    return timeseries.net_value_volatility(Inputs(spark, data_dir).valued_events)


def running_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's end-of-day supply and debt balances per token, in raw units.

    Returns one row per wallet, token and day with an inflow or outflow. Interest and liquidations are not applied,
    so balances can be negative.
    """
    return timeseries.compute_running_balances(Inputs(spark, data_dir).events)


def repayment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much debt each wallet has repaid per token, and the average repayment delay in days.

    Amounts are in raw units, and repayments are matched to loans FIFO. The delay is null if nothing was repaid.
    """
    return timeseries.compute_repayment_delays(Inputs(spark, data_dir).events)


def decayed_wallet_activity(
    spark: SparkSession, data_dir: str, half_life_hours: float = 720.0
) -> DataFrame:
    """Compute activity and value per wallet with exponential time decay, giving recent transactions more weight.

    An event's age is measured from the log's latest timestamp. Amounts are in the common unit.
    """
    return timeseries.compute_decayed_activity(
        Inputs(spark, data_dir).valued_events, half_life_hours
    )


def rapid_redeemers(
    spark: SparkSession,
    data_dir: str,
    model: str = CURRENT_MODEL,
    min_redeems: int = 10,
    minutes: int = 60,
) -> DataFrame:
    """Find and score bot-like wallets that redeemed at least ``min_redeems`` times within ``minutes``.

    The sliding window can start at any time. ``peak_start`` is the earliest start of a wallet's busiest window.
    """
    inputs = Inputs(spark, data_dir, model)
    bursts = timeseries.find_peak_bursts(
        inputs.events.filter(is_action(["redeemunderlying"])), minutes
    )
    flagged_wallets = materialize(bursts.filter(f"peak_events >= {min_redeems}"))
    scores = score_features(
        inputs.features_of(inputs.events, flagged_wallets), inputs.model
    )
    return flagged_wallets.join(scores, WALLET).selectExpr(
        WALLET,
        "peak_events AS peak_redeems",
        "peak_start",
        "all_events AS timed_redeems",
        "credit_score",
    )


def wallet_protocol_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each wallet's protocol usage, including its first and most used protocol.

    Returns one row per wallet and protocol that it has used.
    """
    return protocols.summarize_protocol_activity(
        load_unified_events(Inputs(spark, data_dir))
    )
