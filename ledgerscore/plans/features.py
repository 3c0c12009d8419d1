"""Jobs that build feature tables, with one row per wallet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators import features, pivot
from ledgerscore.operators.cleaning import clean_events
from ledgerscore.plans.inputs import Inputs
from ledgerscore.sources.versioned import publish
from ledgerscore.sources.workspace import resolve_output_folder
from ledgerscore.stores.feature_store import FeatureStore
from ledgerscore.vocabulary import EXTRA_FEATURES, FEATURES, WALLET


def wallet_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table of 28 behaviour features per wallet, with amounts in raw token units.

    Raises an ``InputError`` naming any wallet, time, action or payload column missing from the log.
    """
    feature_table = features.wallet_features(Inputs(spark, data_dir).events)
    return publish(
        feature_table, resolve_output_folder(spark, output_dir, "wallet_features")
    )


def extra_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four optional features for each wallet.

    These are the deposit-to-borrow ratio; deposits and repays minus borrows and redeems; the mean amount over all
    rows; and whether the wallet was ever liquidated.
    """
    return features.wallet_features(Inputs(spark, data_dir).events, EXTRA_FEATURES)


def normalized_wallet_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 28 features with amounts in the common unit, plus a count of rows that could not be converted."""
    feature_table = features.wallet_features(
        Inputs(spark, data_dir).valued_events, [*FEATURES, "unvalued_rows"]
    )
    output_path = resolve_output_folder(spark, output_dir, "normalized_wallet_features")
    return publish(
        feature_table.withColumnRenamed("unvalued_rows", "unconverted_rows"),
        output_path,
    )


def attach_offchain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the 28 features with each wallet's latest account age and reputation from off-chain sources.

    Both values come from the same signal record and default to 0 if missing or unparseable. ``has_signal``
    indicates whether the wallet has a signal.
    """
    inputs = Inputs(spark, data_dir)
    offchain_features = features.offchain_features(inputs.table("offchain_signals"))
    return features.attach_features(
        features.wallet_features(inputs.events), offchain_features
    )


def incremental_wallet_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 28 features incrementally, merging the log into the feature store one ingestion month at a time.

    A rerun skips unchanged months already in ``output_dir``, and replaces the facts of any month with new rows.
    """
    inputs = Inputs(spark, data_dir)
    store = FeatureStore(
        spark, resolve_output_folder(spark, output_dir, "incremental_wallet_features")
    )
    for batch in inputs.monthly_deliveries():
        store.put(clean_events(batch.rows), batch.month, batch.label)
    return store.features().selectExpr(
        WALLET, *FEATURES, "date(last_batch) AS last_batch_month"
    )


def action_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each wallet's sum and count per action as a wide table, and return it unpivoted.

    Every wallet is paired with every action in the log, with zeros for actions it never performed.
    """
    events = Inputs(spark, data_dir).events
    actions = pivot.get_distinct_actions(events)
    pivoted = publish(
        pivot.pivot_actions(events, actions),
        resolve_output_folder(spark, output_dir, "action_pivot"),
    )
    return pivot.unpivot_actions(pivoted, actions)
