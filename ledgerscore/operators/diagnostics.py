"""Diagnostics for saved models: validation, feature drift, score explanations and reconstruction error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions import vectors
from ledgerscore.functions.literals import (
    aliased_exprs,
    array_expr,
    double_literal,
    aliased_columns,
    string,
    strings,
)
from ledgerscore.model import ScoringModel
from ledgerscore.operators.ranking import add_global_row_number
from ledgerscore.operators.scoring import (
    apply_model,
    get_point_columns,
    get_scaled_columns,
    cluster_score_expr,
    standardize,
    get_value_columns,
)
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import FEATURES, WALLET


def bundle_report(bundles: DataFrame) -> DataFrame:
    """Report each model bundle's status (``ready``, ``neutral`` or ``unusable``), dimensions and mismatch counts."""
    per_feature_arrays = (
        "concat(array(scaler_means, scaler_scales, pca_means), pca_components)"
    )
    has_invalid_shape = f"""features = 0
        OR exists({per_feature_arrays}, piece -> size(piece) <> features)
        OR (components > 0 AND exists(centroids, centroid -> size(centroid) <> components))"""
    status_expr = f"""CASE WHEN {has_invalid_shape} THEN 'unusable'
        WHEN components = 0 OR clusters = 0 THEN 'neutral' ELSE 'ready' END"""
    cluster_ids = "transform(centroids, (centroid, id) -> id)"
    return bundles.selectExpr(
        "*",
        "size(feature_names) AS features",
        "size(pca_components) AS components",
        "size(centroids) AS clusters",
    ).selectExpr(
        "model_name",
        f"{status_expr} AS status",
        "features",
        "components",
        "clusters",
        f"size(array_except(feature_names, {strings(FEATURES)})) AS unknown_features",
        f"size(array_except({strings(FEATURES)}, feature_names)) AS unused_features",
        f"size(array_except({cluster_ids}, score_bands.cluster_id)) AS clusters_without_band",
    )


def scaled_feature_rows(features: DataFrame, model: ScoringModel) -> DataFrame:
    """Unpivot to one row per wallet and model input, with its position, name, raw value and scaled value."""
    feature_structs = array_expr(
        f"named_struct('feature_position', {position}, 'feature', {string(name)}, "
        f"'raw_value', {value}, 'scaled_value', {scaled})"
        for position, (name, value, scaled) in enumerate(
            zip(
                model.feature_names, get_value_columns(model), get_scaled_columns(model)
            )
        )
    )
    return standardize(features, model).selectExpr(WALLET, f"inline({feature_structs})")


def feature_drift(
    features: DataFrame, model: ScoringModel, z_threshold: float = 3
) -> DataFrame:
    """Summarize each model input's current distribution as z-scores relative to the training data."""
    return (
        scaled_feature_rows(features, model)
        .groupBy("feature")
        .agg(
            *aliased_columns(
                mean_shift="avg(scaled_value)",
                spread_ratio="IF(min(scaled_value) = max(scaled_value), 0D, stddev_pop(scaled_value))",
                min_scaled="min(scaled_value)",
                max_scaled="max(scaled_value)",
                outlier_share=f"count_if(abs(scaled_value) > {double_literal(z_threshold)}) / count(*)",
            )
        )
    )


def explain_scores(
    features: DataFrame, model: ScoringModel, top_n: int = 3
) -> DataFrame:
    """Return each wallet's score, centroid distance, second-nearest cluster and top features by absolute z-score."""
    model.require_clusters()
    cluster_distances = array_expr(
        f"named_struct('remoteness', remoteness[{cluster_id}], 'id', {cluster_id})"
        for cluster_id in range(len(model.centroids))
    )
    ranked_features = vectors.sort_names_by_magnitude(
        get_scaled_columns(model), model.feature_names
    )
    return (
        apply_model(features, model)
        .selectExpr("*", f"get(sort_array({cluster_distances}), 1) AS runner_up")
        .selectExpr(
            WALLET,
            "cluster_id",
            "credit_score",
            "sqrt(array_min(squared_distances)) AS distance",
            "runner_up.id AS runner_up_cluster",
            "sqrt(get(squared_distances, runner_up.id)) AS runner_up_distance",
            f"{cluster_score_expr(model, 'runner_up.id')} AS runner_up_score",
            f"slice({ranked_features}, 1, {top_n}) AS top_features",
        )
    )


def reconstruction_errors(features: DataFrame, model: ScoringModel) -> DataFrame:
    """Return each wallet's squared PCA reconstruction error in scaled space, and its largest-residual feature."""
    model.require_clusters()
    residuals = {
        f"residual_{position}": f"{scaled} - {double_literal(mean)} - {vectors.dot(get_point_columns(model), loadings)}"
        for position, (scaled, mean, loadings) in enumerate(
            zip(get_scaled_columns(model), model.pca_means, zip(*model.pca_components))
        )
    }
    return (
        apply_model(features, model)
        .selectExpr(WALLET, "cluster_id", "credit_score", *aliased_exprs(residuals))
        .selectExpr(
            WALLET,
            f"{vectors.total([f'{name} * {name}' for name in residuals])} AS residual_error",
            f"{vectors.sort_names_by_magnitude(list(residuals), model.feature_names)}[0] AS worst_feature",
            "cluster_id",
            "credit_score",
        )
    )


def top_wallets_by_reconstruction_error(
    features: DataFrame, model: ScoringModel, percent: float = 1
) -> DataFrame:
    """Return the top ``percent`` of wallets (count rounded up) by reconstruction error, with exact ranks.

    An approximate quantile, lowered by more than its error bound, filters out most rows before the parallel sort.
    """
    errors = materialize(reconstruction_errors(features, model))
    quantile = double_literal(max(0.0, 1 - percent / 100 - 0.01))
    num_wallets, threshold = errors.selectExpr(
        "count(*)", f"percentile_approx(residual_error, {quantile}, 1000)"
    ).first()
    candidates = errors.filter(F.col("residual_error") >= F.lit(threshold))
    ranked = add_global_row_number(
        candidates.orderBy(F.desc("residual_error"), WALLET), "outlier_rank"
    )
    return ranked.filter(
        f"outlier_rank <= {math.ceil(num_wallets * percent / 100)}L"
    ).selectExpr(
        WALLET,
        "outlier_rank",
        "residual_error",
        "worst_feature",
        "cluster_id",
        "credit_score",
    )
