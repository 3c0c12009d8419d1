"""Evaluate the fit quality and stability of a model's clusters on a population of wallets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from ledgerscore.model import ScoringModel
from ledgerscore.operators.kmeans import (
    Clustering,
    ClusterStats,
    count_cluster_overlap,
    refine_clusterings,
    compute_cluster_stats,
)
from ledgerscore.operators.scoring import apply_model, point_array_expr, project
from ledgerscore.operators.silhouette import (
    estimate_euclidean_silhouettes,
    compute_squared_silhouettes,
)
from ledgerscore.operators.training import materialize_points
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import WALLET


def evaluate_models(
    features: DataFrame, models: Sequence[ScoringModel]
) -> list[tuple[ClusterStats, float | None]]:
    """Compute each model's cluster statistics and squared-distance silhouette on a materialized feature table.

    The projected points of all models are unioned into one table, so any number of models takes only two passes.
    """
    flags = [f"in_model_{index}" for index in range(len(models))]
    projections = (
        project(features, model).selectExpr(
            point_array_expr(model),
            *(f"{flag == model_flag} AS {flag}" for flag in flags),
        )
        for model, model_flag in zip(models, flags)
    )
    points = materialize(reduce(DataFrame.unionByName, projections))
    stats = compute_cluster_stats(
        points,
        [
            Clustering(np.array(model.centroids), flag)
            for model, flag in zip(models, flags)
        ],
    )
    return list(zip(stats, compute_squared_silhouettes(points, stats)))


def estimate_cluster_silhouettes(
    features: DataFrame, model: ScoringModel
) -> list[tuple[int, int, float | None]]:
    """Return the ID, size and estimated Euclidean silhouette of each non-empty cluster."""
    model.require_clusters()
    points = materialize(
        apply_model(features, model).selectExpr(
            WALLET, "cluster_id", point_array_expr(model)
        )
    )
    [stats] = compute_cluster_stats(
        points.select("point"), [Clustering(np.array(model.centroids))]
    )
    return [
        (cluster, stats.sizes[cluster], value)
        for cluster, value in estimate_euclidean_silhouettes(points, stats).items()
    ]


def compute_fold_overlaps(
    features: DataFrame, model: ScoringModel, num_folds: int
) -> list[tuple[int, ...]]:
    """Count members per fold and cluster in the full refit, the refit with the fold held out, and their intersection.

    A wallet's fold is the first byte of its address's SHA-256, modulo ``num_folds``. All fits share the same scans.
    """
    model.require_clusters()
    fold_expr = f"int(conv(left(sha2({WALLET}, 256), 2), 16, 10)) % {num_folds}"
    flags = [f"outside_fold_{fold}" for fold in range(num_folds)]
    points = materialize_points(
        features,
        model,
        *(f"{fold_expr} <> {fold} AS {flag}" for fold, flag in enumerate(flags)),
    )
    initial_clusterings = [
        Clustering(np.array(model.centroids), flag) for flag in (None, *flags)
    ]
    full_centroids, *fold_centroids = (
        stats.means for stats, _ in refine_clusterings(points, initial_clusterings)
    )
    return [
        (fold, cluster, *counts)
        for fold, overlap in enumerate(
            count_cluster_overlap(points, full_centroids, fold_centroids)
        )
        for cluster, counts in enumerate(overlap.tolist())
    ]
