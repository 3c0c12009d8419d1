"""Cluster profiling and score band assignment based on cluster goodness.

Wallets are aggregated to one row per cluster and model feature before any window function runs, so the
size of an unpartitioned window is bounded by the size of the model.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions import vectors
from ledgerscore.functions.literals import (
    array_expr,
    double_literal,
    doubles,
    aliased_columns,
    string,
)
from ledgerscore.functions.windows import over
from ledgerscore.model import ScoreBand, ScoringModel
from ledgerscore.operators.scoring import (
    apply_model,
    get_scaled_columns,
    cluster_score_expr,
    get_value_columns,
)
from ledgerscore.sources.tables import SCHEMAS, create_local_df
from ledgerscore.vocabulary import MAX_SCORE, NEUTRAL_SCORE, WALLET

# Used when no weight table is provided. Capital and regular activity increase a cluster's goodness;
# liquidations, inactivity, high transaction rates and heavy withdrawals decrease it.
DEFAULT_GOODNESS_WEIGHTS = {
    "total_deposit_amount": 0.2,
    "total_repay_amount": 0.1,
    "net_borrow_repay": 0.1,
    "active_days": 0.1,
    "duration_days": 0.1,
    "transactions_per_day": -0.05,
    "redeem_to_deposit_ratio": -0.05,
    "last_transaction_recency_days": -0.1,
    "count_liquidationcall": -0.2,
}

_BAND_TYPE = "STRUCT<goodness: DOUBLE, min_score: INT, max_score: INT>"


def create_default_weights(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_GOODNESS_WEIGHTS`` as a DataFrame."""
    return create_local_df(
        spark, DEFAULT_GOODNESS_WEIGHTS.items(), SCHEMAS["goodness_weights"]
    )


def saved_band_expr(model: ScoringModel) -> str:
    """Build a SQL lookup of the model's ``goodness``, ``min_score`` and ``max_score`` by ``cluster_id``."""

    def band_literal(band: ScoreBand | None) -> str:
        if band is None:
            return f"CAST(NULL AS {_BAND_TYPE})"
        goodness = "NULL" if band.goodness is None else double_literal(band.goodness)
        return f"CAST(struct({goodness}, {band.min_score}, {band.max_score}) AS {_BAND_TYPE})"

    bands = array_expr(
        band_literal(model.score_bands.get(cluster_id))
        for cluster_id in range(len(model.centroids))
    )
    return f"get(CAST({bands} AS ARRAY<{_BAND_TYPE}>), cluster_id)"


def cluster_sizes(scores: DataFrame) -> DataFrame:
    """Compute the wallet count and share of all wallets for each cluster and score."""
    return (
        scores.groupBy("cluster_id", "credit_score")
        .agg(*aliased_columns(wallets="count(*)"))
        .selectExpr("*", "wallets / sum(wallets) OVER () AS share")
    )


def compute_cluster_profile(features: DataFrame, model: ScoringModel) -> DataFrame:
    """Compute the mean raw and scaled value of each model feature per non-empty cluster."""
    means_expr = array_expr(
        f"named_struct('feature', {string(name)}, 'mean_value', avg({value}), 'mean_scaled', avg({scaled}))"
        for name, value, scaled in zip(
            model.feature_names, get_value_columns(model), get_scaled_columns(model)
        )
    )
    return (
        apply_model(features.limit(0) if model.is_neutral else features, model)
        .groupBy("cluster_id")
        .agg(*aliased_columns(wallets="count(*)", means=means_expr))
        .selectExpr("cluster_id", "wallets", "inline(means)")
        .selectExpr("cluster_id", "feature", "wallets", "mean_value", "mean_scaled")
    )


def compute_cluster_goodness(profile: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each cluster's weighted sum of scaled feature means, ignoring features without a weight."""
    return (
        profile.join(weights, "feature", "left")
        .groupBy("cluster_id")
        .agg(*aliased_columns(goodness="coalesce(sum(weight * mean_scaled), 0D)"))
    )


def assign_bands(goodness: DataFrame) -> DataFrame:
    """Split the score range into equal-width bands and assign one per cluster in ascending order of goodness."""
    return (
        goodness.selectExpr(
            "*",
            "row_number() OVER (ORDER BY goodness, cluster_id) AS goodness_rank",
            "count(*) OVER () AS clusters",
        )
        .selectExpr(
            "* EXCEPT (clusters)",
            f"int({MAX_SCORE} * (goodness_rank - 1) div clusters) AS min_score",
            f"int({MAX_SCORE} * goodness_rank div clusters) - int(goodness_rank < clusters) AS max_score",
        )
        .selectExpr("*", "int(bround((min_score + max_score) / 2)) AS credit_score")
    )


def rank_clusters(
    features: DataFrame, model: ScoringModel, weights: DataFrame
) -> DataFrame:
    """Return the goodness, rank, score band and score of each non-empty cluster."""
    return assign_bands(
        compute_cluster_goodness(compute_cluster_profile(features, model), weights)
    )


def refit_bands(
    features: DataFrame, model: ScoringModel, weights: DataFrame
) -> ScoringModel:
    """Return a copy of the model with score bands reassigned by cluster goodness on ``features``."""
    ranked_clusters = rank_clusters(features, model, weights).collect()
    return replace(model, score_bands=collect_score_bands(ranked_clusters))


def collect_score_bands(ranked_clusters: Iterable[Row]) -> dict[int, ScoreBand]:
    """Convert ``rank_clusters`` rows to a mapping of cluster ID to score band."""
    return {
        row.cluster_id: ScoreBand(row.min_score, row.max_score, row.goodness)
        for row in ranked_clusters
    }


def compute_continuous_scores(
    features: DataFrame, model: ScoringModel, weights: DataFrame
) -> DataFrame:
    """Compute each wallet's ``goodness`` and a ``continuous_score`` within its cluster's score band.

    A wallet at the centroid scores the band's midpoint. The offset from the midpoint is proportional to
    tanh(wallet goodness - centroid goodness). Each wallet is scored independently of the others.
    """
    model.require_clusters()
    weight_by_feature = dict(
        weights.select("feature", "weight")
        .filter(F.col("feature").isin(*model.feature_names))
        .collect()
    )
    weight_vector = np.array(
        [weight_by_feature.get(name, 0.0) for name in model.feature_names]
    )
    centroid_goodness = (
        np.array(model.centroids) @ np.array(model.pca_components) + model.pca_means
    ) @ weight_vector
    band_position = (
        f"(1 + tanh(goodness - {doubles(centroid_goodness)}[cluster_id])) / 2"
    )
    score_expr = f"band.min_score + (band.max_score - band.min_score) * {band_position}"
    goodness = vectors.dot(get_scaled_columns(model), weight_vector)
    return (
        apply_model(features, model)
        .selectExpr(
            WALLET,
            "cluster_id",
            "credit_score",
            f"{goodness} AS goodness",
            f"{saved_band_expr(model)} AS band",
        )
        .selectExpr(
            "* EXCEPT (band)",
            f"coalesce({score_expr}, {NEUTRAL_SCORE}D) AS continuous_score",
        )
    )


def cluster_report(
    features: DataFrame, model: ScoringModel, weights: DataFrame, top_features: int = 5
) -> DataFrame:
    """Report each non-empty cluster's most distinctive features, with its size, goodness, band and score."""
    ranked_features = (
        compute_cluster_profile(features, model)
        .join(weights, "feature", "left")
        .selectExpr(
            "*",
            f"row_number() {over(['cluster_id'], 'abs(mean_scaled) DESC, feature')} AS feature_rank",
            f"coalesce(sum(weight * mean_scaled) {over(['cluster_id'])}, 0D) AS goodness",
            f"wallets / sum(wallets) {over(['feature'])} AS share",
            f"{saved_band_expr(model)} AS band",
        )
    )
    return ranked_features.filter(f"feature_rank <= {top_features}").selectExpr(
        "cluster_id",
        "feature_rank",
        "feature",
        "mean_scaled",
        "wallets",
        "share",
        "goodness",
        "band.min_score",
        "band.max_score",
        f"{cluster_score_expr(model, 'cluster_id')} AS credit_score",
    )
