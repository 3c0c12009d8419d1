"""Jobs that monitor the quality, schema and volume of incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators import protocols, quality, sketches
from ledgerscore.plans.ingest import load_unified_events
from ledgerscore.plans.inputs import Inputs


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each type of data quality issue per ingestion day.

    The issues are a missing or anomalous wallet or timestamp, arrival over a day late, a missing action or token,
    an invalid amount, and redelivery. A row can have several issues.
    """
    return quality.build_quality_report(Inputs(spark, data_dir).events)


def payload_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling payload keys and their JSON types per month and flagging new ones.

    Returns one row per ingestion month, top-level key and type, with its share of that month's payloads.
    """
    return quality.profile_payload_schemas(Inputs(spark, data_dir).log)


def unknown_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each protocol's action names that no feature covers, with suggested corrections for misspellings.

    Use it to keep ``action_mappings`` complete. ``protocol_share`` is the action's share of its protocol's events.
    """
    inputs = Inputs(spark, data_dir)
    return protocols.find_unknown_actions(
        load_unified_events(inputs), inputs.table("action_mappings")
    )


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and monthly active wallet counts for each day.

    Counts up to 16,384 are exact, and larger ones have a standard error of 0.8%.
    """
    return sketches.estimate_active_wallets(Inputs(spark, data_dir).events)


def approx_busiest_wallets(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter wallets with at least ``min_share`` of a day's rows, accurate to within ``min_share / 10``."""
    return sketches.find_heavy_hitter_wallets(
        Inputs(spark, data_dir).events, min_share, min_share / 10
    )
