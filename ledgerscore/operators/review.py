"""Select wallets and transactions for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerscore.functions.literals import aliased_columns, string
from ledgerscore.model import ScoringModel
from ledgerscore.operators.joins import prefilter_by_wallets
from ledgerscore.operators.ranking import get_top_n_per_group
from ledgerscore.operators.scoring import apply_model
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import WALLET


def get_top_and_bottom_wallets(scores_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest- and lowest-scoring wallets with ``side`` and ``wallet_rank``, breaking ties by address."""
    exploded_df = scores_df.selectExpr(
        "explode(array('high', 'low')) AS side", WALLET, "cluster_id", "credit_score"
    )
    order_by = f"IF(side = 'high', -credit_score, credit_score), {WALLET}"
    return get_top_n_per_group(exploded_df, ["side"], order_by, limit, "wallet_rank")


def get_first_events(
    events_df: DataFrame, wallets_df: DataFrame, limit: int = 5
) -> DataFrame:
    """Join each row of the materialised ``wallets_df`` to its wallet's earliest events, numbered in ``tx_rank``."""
    order_by = "event_time NULLS LAST, tx_id, ingested_at"
    return get_top_n_per_group(
        prefilter_by_wallets(events_df, wallets_df),
        [WALLET],
        order_by,
        limit,
        "tx_rank",
    ).join(wallets_df, WALLET)


def get_first_log_rows(
    log_df: DataFrame, wallets_df: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the earliest raw log rows and the total row count for each distinct wallet in ``wallets_df``."""
    filtered_df = prefilter_by_wallets(
        log_df.withColumnRenamed("user_wallet", WALLET), wallets_df
    )
    row_counts_df = (
        filtered_df.groupBy(WALLET)
        .agg(*aliased_columns(wallet_rows="count(*)"))
        .join(wallets_df, WALLET, "left_semi")
    )
    first_rows_df = get_top_n_per_group(
        filtered_df,
        [WALLET],
        "timestamp_ms NULLS LAST, tx_id, ingested_at",
        limit,
        "tx_rank",
    )
    return first_rows_df.join(row_counts_df, WALLET).selectExpr(
        WALLET,
        "tx_rank",
        "wallet_rows",
        "tx_id",
        "timestamp_ms",
        "action_name",
        "action_data",
    )


def cluster_exemplars(
    features_df: DataFrame, model: ScoringModel, limit: int = 5
) -> DataFrame:
    """Return each cluster's wallets nearest to its centroid, breaking ties (to six decimals) by address."""
    model.require_clusters()
    output_columns = (
        "credit_score",
        "total_transactions",
        "active_days",
        "total_deposit_amount",
        "net_borrow_repay",
    )
    members_df = apply_model(features_df, model).selectExpr(
        "cluster_id",
        WALLET,
        "sqrt(array_min(squared_distances)) AS distance",
        *output_columns,
    )
    nearest_df = get_top_n_per_group(
        members_df,
        ["cluster_id"],
        f"round(distance, 6), {WALLET}",
        limit,
        "exemplar_rank",
    )
    return nearest_df.selectExpr(
        "cluster_id", "exemplar_rank", WALLET, "distance", *output_columns
    )


def sample_stratified_by_score(
    scores_df: DataFrame, samples_per_score: int = 20, salt: str = "review-1"
) -> DataFrame:
    """Return a deterministic, equal-size sample per score, with weights that sum to the number of wallets.

    Selects the wallets with the smallest SHA-256 of ``<salt>:<address>``, so anyone can verify the sample.
    """
    materialized_df = materialize(scores_df.select(WALLET, "credit_score"))
    stratum_sizes_df = materialized_df.groupBy("credit_score").agg(
        *aliased_columns(group_wallets="count(*)")
    )
    hash_expr = f"sha2(concat({string(salt + ':')}, {WALLET}), 256)"
    return (
        get_top_n_per_group(
            materialized_df,
            ["credit_score"],
            hash_expr,
            samples_per_score,
            "sample_rank",
        )
        .join(stratum_sizes_df, "credit_score")
        .selectExpr(
            WALLET,
            "credit_score",
            "sample_rank",
            "group_wallets",
            f"group_wallets / least(group_wallets, {samples_per_score}) AS sample_weight",
        )
    )
