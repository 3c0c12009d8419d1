"""Jobs that fit the scoring model or its individual stages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerscore.errors import InputError
from ledgerscore.functions.literals import array_expr, double_literal, doubles
from ledgerscore.operators import kmeans, moments, segments, training
from ledgerscore.operators.assets import convert_to_common_unit, market_value_features
from ledgerscore.operators.features import (
    attach_features,
    offchain_features,
    wallet_features,
)
from ledgerscore.operators.scoring import apply_model
from ledgerscore.operators.silhouette import compute_squared_silhouettes
from ledgerscore.plans.inputs import CURRENT_MODEL, Inputs
from ledgerscore.sources.model_store import ModelFolder, get_model_artifacts
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import publish
from ledgerscore.sources.workspace import materialize, resolve_output_folder
from ledgerscore.vocabulary import EXTRA_FEATURES, FEATURES, WALLET

_BANDED_SCORES_SCHEMA = f"{WALLET} STRING, cluster_id INT, goodness DOUBLE, min_score INT, max_score INT, credit_score INT"


def train_and_save(
    events: DataFrame,
    model_dir: str,
    clusters: int = 5,
    variance_share: float = 0.95,
    weights: DataFrame | None = None,
    assets: DataFrame | None = None,
    columns: Sequence[str] = FEATURES,
    seed: int = 0,
    further_features: Sequence[DataFrame] = (),
) -> DataFrame:
    """Train a model on log events, save it, and return wallet scores from the reloaded model.

    If ``assets`` is given, amounts are first normalized to the common unit and the model is flagged accordingly.
    Each table in ``further_features`` is keyed by wallet and adds its numeric columns as training features;
    missing wallets default to 0. Nothing is saved if the log has no wallets.
    """
    spark = events.sparkSession
    base_features = wallet_features(
        events if assets is None else convert_to_common_unit(events, assets), columns
    )
    features = materialize(
        reduce(
            attach_features,
            map(_ensure_unique_wallets, further_features),
            base_features,
        )
    )
    weights = segments.create_default_weights(spark) if weights is None else weights
    model = training.train_model(
        features, weights, features.columns[1:], clusters, variance_share, seed
    )
    if model is None:
        return create_local_df(spark, [], _BANDED_SCORES_SCHEMA)
    ModelFolder(spark, model_dir).save(
        replace(model, normalized_amounts=assets is not None)
    )
    return training.score_with_bands(features, ModelFolder(spark, model_dir).load())


def _ensure_unique_wallets(table: DataFrame) -> DataFrame:
    materialized_df = materialize(table.filter(f"{WALLET} IS NOT NULL"))
    if duplicate := materialized_df.groupBy(WALLET).count().filter("count > 1").first():
        raise InputError(
            f"a table of further features has several rows for the wallet {duplicate[WALLET]!r}"
        )
    return materialized_df


def train_score_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    variance_share: float = 0.95,
) -> DataFrame:
    """Fit the scaler, PCA, k-means and score bands on the log, and save the model to ``output_dir``.

    Returns each wallet's cluster with its goodness, band and score. Nothing is saved if the log has no wallets.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "train_score_model")
    return train_and_save(
        inputs.events,
        folder,
        clusters,
        variance_share,
        inputs.table("goodness_weights"),
    )


def train_on_normalized_amounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    variance_share: float = 0.95,
) -> DataFrame:
    """Train and save a model on amounts normalized to the common unit, including the four optional features.

    Raw amounts overweight tokens with many decimals. The saved model is flagged so that scoring jobs normalize
    amounts automatically.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "train_on_normalized_amounts")
    weights = inputs.table("goodness_weights")
    assets = inputs.table("assets")
    scores = train_and_save(
        inputs.events,
        folder,
        clusters,
        variance_share,
        weights,
        assets,
        FEATURES + EXTRA_FEATURES,
    )
    return scores.drop("min_score", "max_score")


def train_on_external_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    variance_share: float = 0.95,
) -> DataFrame:
    """Train and save a model on the 28 base features, two off-chain signals and six market-value features.

    Returns each wallet's cluster, goodness and score, with the number of components and their explained variance.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "train_on_external_features")
    market_features = market_value_features(
        inputs.events, inputs.table("assets"), inputs.table("asset_prices")
    )
    external_features = [
        offchain_features(inputs.table("offchain_signals")).drop("has_signal"),
        market_features.drop("unpriced_rows"),
    ]
    weights = inputs.table("goodness_weights")
    scores = train_and_save(
        inputs.events,
        folder,
        clusters,
        variance_share,
        weights,
        further_features=external_features,
    )
    store = ModelFolder(spark, folder)
    model = store.load() if store.exists() else None
    return scores.selectExpr(
        "* EXCEPT (min_score, max_score)",
        f"{len(model.pca_components) if model else 0} AS components",
        f"{double_literal(model.kept_variance if model else 0)} AS kept_variance",
    )


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler that standardizes each feature to zero mean and unit variance.

    Returns one row per feature. The scale is the population standard deviation, or 1 for a constant feature.
    """
    schema = "feature STRING, feature_position INT, mean_value DOUBLE, scale DOUBLE, wallets BIGINT"
    scaler = moments.fit_scaler(
        wallet_features(Inputs(spark, data_dir).events), FEATURES
    )
    if scaler is None:
        return create_local_df(spark, [], schema)
    artifacts = get_model_artifacts(scaler.as_model(), "features", "scaler")
    ModelFolder(
        spark, resolve_output_folder(spark, output_dir, "fit_scaler")
    ).save_pieces(artifacts)
    rows = [
        (name, i, scaler.means[i], scaler.scales[i], scaler.wallets)
        for i, name in enumerate(FEATURES)
    ]
    return create_local_df(spark, rows, schema)


def fit_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variance_share: float = 0.95,
) -> DataFrame:
    """Fit PCA on the scaled features and save the fewest components that explain ``variance_share`` of the variance.

    Returns one row per retained component and feature, with the loading and the explained variance ratio.
    """
    schema = "component INT, feature STRING, loading DOUBLE, explained_ratio DOUBLE, cumulative_ratio DOUBLE"
    features = materialize(wallet_features(Inputs(spark, data_dir).events))
    scaler = moments.fit_scaler(features, FEATURES)
    if scaler is None:
        return create_local_df(spark, [], schema)
    pca = moments.fit_components(features, scaler, variance_share)
    model = replace(scaler.as_model(), pca_means=pca.means, pca_components=pca.loadings)
    artifacts = get_model_artifacts(model, "features", "scaler", "components")
    ModelFolder(spark, resolve_output_folder(spark, output_dir, "fit_pca")).save_pieces(
        artifacts
    )
    cumulative_ratios = list(accumulate(pca.explained_ratios))
    rows = [
        (
            component,
            feature,
            loading,
            pca.explained_ratios[component],
            cumulative_ratios[component],
        )
        for component, loadings in enumerate(pca.loadings)
        for feature, loading in zip(FEATURES, loadings)
    ]
    return create_local_df(spark, rows, schema)


def fit_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
    clusters: int = 5,
) -> DataFrame:
    """Refit k-means from scratch in a saved model's PCA space and save the centroids.

    Returns each wallet's cluster, that cluster's centroid and the squared distance to it. The saved model has no
    score bands; run ``rank_clusters_into_bands`` to assign them.
    """
    schema = f"{WALLET} STRING, cluster_id INT, centroid ARRAY<DOUBLE>, squared_distance DOUBLE"
    inputs = Inputs(spark, data_dir, model)
    features = materialize(inputs.model_features)
    fitted_model = training.refit_centroids(features, inputs.model, clusters)
    if fitted_model.is_neutral:
        return create_local_df(spark, [], schema)
    ModelFolder(spark, resolve_output_folder(spark, output_dir, "fit_kmeans")).save(
        fitted_model
    )
    return apply_model(features, fitted_model).selectExpr(
        WALLET,
        "cluster_id",
        f"{array_expr(map(doubles, fitted_model.centroids))}[cluster_id] AS centroid",
        "array_min(squared_distances) AS squared_distance",
    )


def select_cluster_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_clusters: int = 10,
    chosen: int = 5,
) -> DataFrame:
    """Write the k-means cost (WCSS), silhouette score and centroids for each k from 2 to ``max_clusters``.

    The elbow and the best silhouette are flagged as suggestions; ``chosen`` is the k selected by the analyst.
    """
    folder = resolve_output_folder(spark, output_dir, "select_cluster_count")
    features = materialize(wallet_features(Inputs(spark, data_dir).events))
    projection = training.fit_projection(features)
    curve_rows, centroid_rows = [], []
    if projection and projection.pca_components:
        points = training.materialize_points(features, projection)
        fits = kmeans.fit_clusterings(
            points, len(projection.pca_components), range(2, max_clusters + 1)
        )
        for fit, silhouette in zip(fits, compute_squared_silhouettes(points, fits)):
            curve_rows.append((len(fit.sizes), fit.costs.sum(), silhouette))
            centroid_rows += [
                (len(fit.sizes), *indexed_centroid)
                for indexed_centroid in enumerate(fit.clustering.centroids.tolist())
            ]
    publish(
        create_local_df(
            spark, centroid_rows, "k INT, cluster_id INT, centroid ARRAY<DOUBLE>"
        ),
        f"{folder}/centroids",
    )
    curve_df = training.annotate_elbow_curve(
        create_local_df(spark, curve_rows, "k INT, wcss DOUBLE, silhouette DOUBLE"),
        chosen,
    )
    return publish(curve_df, f"{folder}/curve")


def refine_centroids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Warm-start k-means on current wallets from the saved centroids, preserving cluster IDs, and save a new model.

    Returns one row per centroid and component, with the cluster size and the number of iterations until the
    assignments converged, capped at 20.
    """
    schema = (
        "cluster_id INT, component INT, coordinate DOUBLE, wallets BIGINT, rounds INT"
    )
    inputs = Inputs(spark, data_dir, model)
    inputs.model.require_clusters()
    points = training.materialize_points(inputs.model_features, inputs.model)
    [(stats, iterations)] = kmeans.refine_clusterings(
        points, [kmeans.Clustering(np.array(inputs.model.centroids))]
    )
    refined_model = replace(inputs.model, centroids=stats.means.tolist())
    ModelFolder(
        spark, resolve_output_folder(spark, output_dir, "refine_centroids")
    ).save(refined_model)
    rows = [
        (*idx, coordinate, stats.sizes[idx[0]], iterations)
        for idx, coordinate in np.ndenumerate(stats.means)
    ]
    return create_local_df(spark, rows, schema)


def rank_clusters_into_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Assign score bands by each cluster's current goodness and flag those that differ from the saved model.

    Returns one row per non-empty cluster. The model with the new bands is saved to ``output_dir``.
    """
    inputs = Inputs(spark, data_dir, model)
    ranked_df = materialize(
        segments.rank_clusters(
            inputs.model_features, inputs.model, inputs.table("goodness_weights")
        )
    )
    if bands := segments.collect_score_bands(ranked_df.collect()):
        folder = resolve_output_folder(spark, output_dir, "rank_clusters_into_bands")
        ModelFolder(spark, folder).save(replace(inputs.model, score_bands=bands))
    return ranked_df.selectExpr(
        "*", f"{segments.saved_band_expr(inputs.model)} AS saved"
    ).selectExpr(
        *ranked_df.columns,
        "NOT (saved.min_score <=> min_score AND saved.max_score <=> max_score) AS band_changed",
    )


def split_largest_cluster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
    parts: int = 4,
) -> DataFrame:
    """Split the largest cluster into subclusters with finer-grained scores within its band, and save them.

    Returns one row per wallet in that cluster. ``sub_rank`` ranks the subclusters by ascending goodness.
    """
    inputs = Inputs(spark, data_dir, model)
    inputs.model.require_clusters()
    features = inputs.model_features
    assignments = materialize(
        apply_model(features, inputs.model).selectExpr(*features.columns, "cluster_id")
    )
    cluster_sizes = dict(sorted(assignments.groupBy("cluster_id").count().collect()))
    largest_cluster_id = max(cluster_sizes, key=cluster_sizes.get, default=0)
    members = assignments.filter(f"cluster_id = {largest_cluster_id}").drop(
        "cluster_id"
    )
    subcluster_model = training.subdivide_cluster(
        members,
        inputs.model,
        largest_cluster_id,
        inputs.table("goodness_weights"),
        parts,
    )
    if cluster_sizes:
        ModelFolder(
            spark, resolve_output_folder(spark, output_dir, "split_largest_cluster")
        ).save(subcluster_model)
    return training.score_with_bands(members, subcluster_model).selectExpr(
        WALLET,
        f"{largest_cluster_id} AS cluster_id",
        f"{inputs.model.cluster_scores[largest_cluster_id]} AS credit_score",
        "cluster_id + 1 AS sub_rank",
        "goodness",
        "credit_score AS refined_score",
    )
