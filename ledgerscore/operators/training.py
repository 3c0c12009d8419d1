"""Train the scoring model and select its number of clusters.

Every function scans ``features`` several times, so pass a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerscore.model import ScoreBand, ScoringModel
from ledgerscore.operators.kmeans import fit_clusterings
from ledgerscore.operators.moments import fit_components, fit_scaler
from ledgerscore.operators.scoring import apply_model, point_array_expr, project
from ledgerscore.operators.segments import rank_clusters, saved_band_expr, refit_bands
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import EXTRA_FEATURES, FEATURES, NEUTRAL_SCORE, WALLET


def fit_projection(
    features: DataFrame,
    columns: Sequence[str] = FEATURES,
    variance_threshold: float = 0.95,
) -> ScoringModel | None:
    """Fit the scaler and PCA and return a model without clusters, or None if there are no wallets."""
    scaler = fit_scaler(features, columns)
    if scaler is None:
        return None
    components = fit_components(features, scaler, variance_threshold)
    return replace(
        scaler.as_model(),
        pca_means=components.means,
        pca_components=components.loadings,
        extra_features=not set(columns).isdisjoint(EXTRA_FEATURES),
        kept_variance=float(sum(components.explained_ratios)),
    )


def materialize_points(
    features: DataFrame, model: ScoringModel, *extra_columns: str
) -> DataFrame:
    """Materialize each wallet's ``point`` in the model's PCA space, plus ``extra_columns``, for repeated passes."""
    return materialize(
        project(features, model).selectExpr(point_array_expr(model), *extra_columns)
    )


def refit_centroids(
    features: DataFrame, model: ScoringModel, num_clusters: int, seed: int = 0
) -> ScoringModel:
    """Return a copy of the model with centroids fitted to ``features`` and its score bands cleared."""
    fits = fit_clusterings(
        materialize_points(features, model),
        len(model.pca_components),
        [num_clusters],
        seed,
    )
    return replace(
        model,
        centroids=fits[0].clustering.centroids.tolist() if fits else [],
        score_bands={},
    )


def train_model(
    features: DataFrame,
    weights: DataFrame,
    columns: Sequence[str] = FEATURES,
    num_clusters: int = 5,
    variance_threshold: float = 0.95,
    seed: int = 0,
) -> ScoringModel | None:
    """Fit the scaler, PCA, centroids and score bands. Return None if there are no wallets.

    Fewer than ``num_clusters`` clusters are fitted when there are not enough distinct wallets. If only one
    remains, the model has no centroids and assigns every wallet the neutral score.
    """
    if num_clusters < 1:
        raise ValueError(f"the cluster count must be at least 1, not {num_clusters}")
    projection = fit_projection(features, columns, variance_threshold)
    if projection is None or not projection.pca_components:
        return projection
    clustered = refit_centroids(features, projection, num_clusters, seed)
    return (
        refit_bands(features, clustered, weights)
        if len(clustered.centroids) > 1
        else projection
    )


def score_with_bands(features: DataFrame, model: ScoringModel) -> DataFrame:
    """Return each wallet's cluster and score, with the cluster's goodness and score band from the model."""
    return (
        apply_model(features, model)
        .selectExpr(
            WALLET, "cluster_id", f"{saved_band_expr(model)} AS band", "credit_score"
        )
        .selectExpr(WALLET, "cluster_id", "band.*", "credit_score")
    )


def subdivide_cluster(
    members: DataFrame,
    model: ScoringModel,
    cluster_id: int,
    weights: DataFrame,
    num_subclusters: int = 4,
    seed: int = 0,
) -> ScoringModel:
    """Fit a model that splits one cluster's members into sub-clusters, ordered by ascending goodness.

    The cluster's score band is divided into equal intervals, and each sub-cluster scores its interval's midpoint.
    """
    submodel = refit_centroids(members, model, num_subclusters, seed)
    ranked = sorted(
        rank_clusters(members, submodel, weights).collect(),
        key=lambda row: row.goodness_rank,
    )
    band = model.score_bands.get(cluster_id, ScoreBand(NEUTRAL_SCORE, NEUTRAL_SCORE))
    sub_bands = {}
    for rank, row in enumerate(ranked):
        score = round(
            band.min_score
            + (band.max_score - band.min_score) * (rank + 0.5) / len(ranked)
        )
        sub_bands[rank] = ScoreBand(score, score, row.goodness)
    return replace(
        submodel,
        centroids=[submodel.centroids[row.cluster_id] for row in ranked],
        score_bands=sub_bands,
    )


def annotate_elbow_curve(curve: DataFrame, chosen_k: int) -> DataFrame:
    """Flag the elbow, the best silhouette and the chosen cluster count on a curve with one row per ``k``.

    The elbow is the largest second difference of ``wcss``, and ties go to the smaller ``k``. If ``chosen_k`` is
    not on the curve, the largest ``k`` is flagged instead.
    """

    def is_max_expr(metric: str) -> str:
        return f"{metric} IS NOT NULL AND row_number() OVER (ORDER BY {metric} DESC NULLS LAST, k) = 1"

    second_diff_expr = (
        "lag(wcss) OVER (ORDER BY k) - 2 * wcss + lead(wcss) OVER (ORDER BY k)"
    )
    return curve.selectExpr("*", f"{second_diff_expr} AS bend").selectExpr(
        *curve.columns,
        f"{is_max_expr('bend')} AS is_elbow",
        f"{is_max_expr('silhouette')} AS is_best_silhouette",
        f"row_number() OVER (ORDER BY k = {chosen_k} DESC, k DESC) = 1 AS is_chosen",
    )
