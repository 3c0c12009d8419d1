"""Jobs that select individual wallets and explain their scores for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators import diagnostics, review
from ledgerscore.operators.neighbours import find_nearest_wallets
from ledgerscore.operators.scoring import apply_model, point_array_expr
from ledgerscore.plans.inputs import CURRENT_MODEL, Inputs
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import WALLET


def review_extreme_wallets(
    spark: SparkSession,
    data_dir: str,
    model: str = CURRENT_MODEL,
    wallets: int = 10,
    transactions: int = 5,
) -> DataFrame:
    """Select the highest- and lowest-scoring wallets with their earliest transactions.

    Returns one row per side, wallet and transaction. Score ties are broken by ascending address.
    """
    inputs = Inputs(spark, data_dir, model)
    extreme_wallets = materialize(
        review.get_top_and_bottom_wallets(inputs.scores, wallets)
    )
    return review.get_first_events(
        inputs.events, extreme_wallets, transactions
    ).selectExpr(
        *("side", "wallet_rank", "tx_rank", WALLET, "cluster_id", "credit_score"),
        *("tx_id", "event_time", "action_name", "amount", "token"),
    )


def wallet_drilldown(
    spark: SparkSession, data_dir: str, transactions: int = 20
) -> DataFrame:
    """Return the earliest raw log rows for each wallet with a review request.

    Rows are ranked chronologically in ``tx_rank``. Payloads are returned unchanged, even if malformed.
    """
    inputs = Inputs(spark, data_dir)
    return review.get_first_log_rows(
        inputs.log, inputs.table("review_requests"), transactions
    )


def explain_wallet_scores(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Return each wallet's score, its three most unusual features and its second-nearest cluster.

    The closer ``runner_up_distance`` is to ``distance``, the more sensitive the score is to feature changes.
    """
    inputs = Inputs(spark, data_dir, model)
    return diagnostics.explain_scores(inputs.model_features, inputs.model)


def outlier_wallets(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL, percent: float = 1.0
) -> DataFrame:
    """Return the wallets with the highest PCA reconstruction error, whose scores are the least reliable.

    Wallets are ranked by the squared reconstruction error of their scaled features.
    """
    inputs = Inputs(spark, data_dir, model)
    return diagnostics.top_wallets_by_reconstruction_error(
        inputs.model_features, inputs.model, percent
    )


def cluster_exemplars(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL, wallets: int = 5
) -> DataFrame:
    """Return the most representative wallets in each cluster.

    Exemplars are the wallets nearest to the saved centroid. The output includes a few interpretable features.
    """
    inputs = Inputs(spark, data_dir, model)
    return review.cluster_exemplars(inputs.model_features, inputs.model, wallets)


def sample_wallets_per_score(
    spark: SparkSession,
    data_dir: str,
    model: str = CURRENT_MODEL,
    wallets: int = 20,
    draw: str = "review-1",
) -> DataFrame:
    """Return a deterministic stratified sample of equal size per score, so small clusters are also reviewed.

    ``sample_weight`` is the number of wallets each sampled wallet represents. ``draw`` acts as the sampling seed.
    """
    return review.sample_stratified_by_score(
        Inputs(spark, data_dir, model).scores, wallets, draw
    )


def approx_similar_wallets(
    spark: SparkSession,
    data_dir: str,
    model: str = CURRENT_MODEL,
    wallets: int = 5,
    max_visits: int = 16,
) -> DataFrame:
    """Find the approximate nearest neighbours of each wallet under review, within a 10% distance tolerance.

    Returns one row per wallet and neighbour, with their distance in the model's PCA space. The search probes the
    query wallet's own cell, then the ``max_visits`` nearest cells, then any others still within the search radius.
    """
    inputs = Inputs(spark, data_dir, model)
    inputs.model.require_clusters()
    scored_df = apply_model(inputs.model_features, inputs.model)
    points = scored_df.selectExpr(
        WALLET, "credit_score", point_array_expr(inputs.model)
    )
    review_requests = inputs.table("review_requests")
    return find_nearest_wallets(
        points,
        len(inputs.model.pca_components),
        review_requests,
        wallets,
        max_visits=max_visits,
    )
