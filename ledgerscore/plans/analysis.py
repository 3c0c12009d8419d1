"""Jobs that analyse saved models and the wallet segments they produce."""

from __future__ import annotations

import logging
from itertools import combinations
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerscore.errors import ModelError
from ledgerscore.functions.literals import array_expr
from ledgerscore.functions.numbers import safe_divide
from ledgerscore.operators import (
    diagnostics,
    evaluation,
    moments,
    segments,
    sketches,
    validation,
)
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.scoring import apply_model, get_point_columns, project
from ledgerscore.plans.inputs import CURRENT_MODEL, PREVIOUS_MODEL, Inputs
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import publish
from ledgerscore.sources.workspace import materialize, resolve_output_folder
from ledgerscore.vocabulary import FEATURES, WALLET

logger = logging.getLogger(__name__)


def check_model_bundles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every model in the bundle table, save each usable one to a directory and verify it by reloading.

    Returns each model's status and sizes, plus counts of features that do not match the current feature set and
    clusters that do not match its score bands. A ``neutral`` model is consistent but scores every wallet 500.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "check_model_bundles")
    for name, model in inputs.usable_models().items():
        model_dir = f"{output_path}/model-{quote(name, safe='')}"
        ModelFolder(spark, model_dir).save(model)
        if ModelFolder(spark, model_dir).load() != model:
            raise ModelError(f"model {name} came back changed from {model_dir}")
    return diagnostics.bundle_report(inputs.table("model_bundles"))


def standardize_features(
    spark: SparkSession, data_dir: str, model: str = PREVIOUS_MODEL
) -> DataFrame:
    """Return each wallet's raw and scaled value for every model feature, and log any unused features."""
    inputs = Inputs(spark, data_dir, model)
    unused_features = [
        name
        for name in inputs.model.feature_columns
        if name not in inputs.model.feature_names
    ]
    if unused_features:
        logger.warning(
            "model %s does not use these features: %s",
            model,
            ", ".join(unused_features),
        )
    return diagnostics.scaled_feature_rows(inputs.model_features, inputs.model)


def project_wallets(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Return each wallet's coordinate on every principal component of a model."""
    inputs = Inputs(spark, data_dir, model)
    coordinates = f"posexplode(CAST({array_expr(get_point_columns(inputs.model))} AS ARRAY<DOUBLE>)) AS (component, coordinate)"
    return project(inputs.model_features, inputs.model).selectExpr(WALLET, coordinates)


def cluster_sizes(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Return the score distribution as the count and share of wallets in each cluster."""
    return segments.cluster_sizes(Inputs(spark, data_dir, model).scores)


def cluster_profile(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Compute the raw and scaled mean of every feature per cluster, for use in a cluster heatmap.

    Returns one row per non-empty cluster and model feature. All wallets are weighted equally.
    """
    inputs = Inputs(spark, data_dir, model)
    return segments.compute_cluster_profile(inputs.model_features, inputs.model)


def cluster_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Write each cluster's size, score band, goodness and five most distinctive features.

    Returns one row per non-empty cluster and distinctive feature, ranked by absolute mean scaled value.
    """
    inputs = Inputs(spark, data_dir, model)
    report = segments.cluster_report(
        inputs.model_features, inputs.model, inputs.table("goodness_weights")
    )
    return publish(report, resolve_output_folder(spark, output_dir, "cluster_report"))


def feature_drift(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Measure feature drift from a model's training statistics to detect when it needs retraining.

    Returns one row per model feature. Without drift, ``mean_shift`` is 0 and ``spread_ratio`` is 1.
    """
    inputs = Inputs(spark, data_dir, model)
    return diagnostics.feature_drift(inputs.model_features, inputs.model)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over all wallets; null if either feature is constant."""
    schema = "feature_a STRING, feature_b STRING, correlation DOUBLE, wallets BIGINT"
    features = materialize(wallet_features(Inputs(spark, data_dir).events))
    scaler = moments.fit_scaler(features, sorted(FEATURES))
    if scaler is None:
        return create_local_df(spark, [], schema)
    matrix = moments.correlation_matrix(features, scaler)
    rows = [
        (
            feature_a,
            feature_b,
            None if np.isnan(matrix[i, j]) else matrix[i, j],
            scaler.wallets,
        )
        for (i, feature_a), (j, feature_b) in combinations(
            enumerate(scaler.feature_names), 2
        )
    ]
    return create_local_df(spark, rows, schema)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Estimate the percentiles of every feature per score, as a summary that is robust to outlier wallets.

    Returns one row per score, feature and percentile: 5, 25, 50, 75, 95 and 99.
    """
    inputs = Inputs(spark, data_dir, model)
    return sketches.estimate_feature_quantiles(
        apply_model(inputs.model_features, inputs.model), "credit_score", FEATURES
    )


def compare_model_scores(
    spark: SparkSession,
    data_dir: str,
    model: str = CURRENT_MODEL,
    previous_model: str = PREVIOUS_MODEL,
) -> DataFrame:
    """Report how scores would change if ``model`` replaced ``previous_model``.

    Returns one row per pair of old and new score, with its wallet and transaction counts.
    """
    new = Inputs(spark, data_dir, model)
    old = Inputs(spark, data_dir, previous_model)
    old_scores = apply_model(old.model_features, old.model)
    if old.model.shares_features_with(new.model):
        features = old_scores.selectExpr(
            *old.model_features.columns, "credit_score AS previous_score"
        )
    else:
        features = new.model_features.join(
            old_scores.selectExpr(WALLET, "credit_score AS previous_score"), WALLET
        )
    return evaluation.score_transitions(
        apply_model(features, new.model, [WALLET, "previous_score"])
    )


def bundle_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each saved model's cluster cohesion (WCSS) and separation (silhouette) on the current wallets.

    Returns one row per model that has clusters. Both metrics use squared distances and are exact.
    """
    schema = "model_name STRING, clusters_used INT, largest_share DOUBLE, wcss DOUBLE, silhouette DOUBLE"
    inputs = Inputs(spark, data_dir)
    models = {
        name: model
        for name, model in inputs.usable_models().items()
        if not model.is_neutral
    }
    if not models:
        return create_local_df(spark, [], schema)
    metrics = validation.evaluate_models(
        materialize(wallet_features(inputs.events)), list(models.values())
    )
    rows = [
        (
            name,
            np.count_nonzero(stats.sizes),
            stats.sizes.max() / stats.sizes.sum(),
            stats.costs.sum(),
            silhouette,
        )
        for name, (stats, silhouette) in zip(models, metrics)
        if stats.sizes.any()
    ]
    return create_local_df(spark, rows, schema)


def approx_euclidean_silhouette(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Return each cluster's size and estimated Euclidean silhouette, without computing all pairwise distances.

    Every wallet is evaluated. Clusters of up to 4096 wallets are used in full; larger ones are sampled to that size.
    """
    inputs = Inputs(spark, data_dir, model)
    rows = validation.estimate_cluster_silhouettes(inputs.model_features, inputs.model)
    return create_local_df(
        spark, rows, "cluster_id INT, wallets BIGINT, silhouette DOUBLE"
    )


def cluster_stability(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL, folds: int = 4
) -> DataFrame:
    """Measure how much each cluster's membership changes when it is refitted with one fold of wallets held out.

    Returns one row per fold and cluster. ``jaccard`` is 1 if the fit without the fold gives the cluster the same
    members as the fit on all wallets.
    """
    schema = "fold INT, cluster_id INT, full_wallets BIGINT, fold_wallets BIGINT, shared_wallets BIGINT"
    inputs = Inputs(spark, data_dir, model)
    overlaps = create_local_df(
        spark,
        validation.compute_fold_overlaps(inputs.model_features, inputs.model, folds),
        schema,
    )
    jaccard = safe_divide(
        "shared_wallets", "full_wallets + fold_wallets - shared_wallets"
    )
    return overlaps.selectExpr("*", f"{jaccard} AS jaccard")
