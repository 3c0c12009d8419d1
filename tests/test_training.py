"""Test fitted models against brute-force reference implementations."""

import hashlib

import numpy as np
import pytest
from pytest import approx

from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.segments import assign_bands
from ledgerscore.operators.training import annotate_elbow_curve
from ledgerscore.plans import analysis, scoring, training
from ledgerscore.plans.inputs import Inputs
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import Table
from ledgerscore.vocabulary import EXTRA_FEATURES, FEATURES
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    run_sql_definition,
    make_log_row,
    pairwise_distances,
    records,
    write_tables,
)


def assert_good_clustering(points, labels, num_clusters):
    assert set(labels) == set(range(num_clusters))
    assert brute_force.compute_wcss(
        points, labels
    ) <= 1.15 * brute_force.find_best_kmeans_cost(points, num_clusters)


def assert_trained_well(rows, features, weights):
    """Assert that the rows form five low-WCSS clusters in PCA space, with scores ordered by goodness."""
    scaled = brute_force.standardize(features)
    labels = np.array([row["cluster_id"] for row in rows])
    assert_good_clustering(
        scaled @ brute_force.compute_principal_components(scaled)[0].T, labels, 5
    )
    goodness = np.array(
        [scaled[labels == label].mean(axis=0) @ weights for label in range(5)]
    )
    assert [row["goodness"] for row in rows] == approx(goodness[labels])
    assert [row["credit_score"] for row in rows] == list(
        100 + 200 * goodness.argsort().argsort()[labels]
    )


def test_pca_components_match_svd(spark, data_dir, tmp_path):
    components, variance_ratios = brute_force.compute_principal_components(
        brute_force.standardize(brute_force.population(data_dir).features)
    )

    rows = records(training.fit_pca(spark, data_dir, tmp_path))

    saved_components = np.array(
        ModelFolder(spark, tmp_path).load_pieces("components")["pca_components"]
    )
    assert np.abs(saved_components @ components.T) == approx(
        np.eye(len(components)), abs=1e-8
    )
    assert len(rows) == saved_components.size
    for row in rows:
        assert (
            row["loading"]
            == saved_components[row["component"], FEATURES.index(row["feature"])]
        )
        assert row["explained_ratio"] == approx(variance_ratios[row["component"]])
        assert row["cumulative_ratio"] == approx(
            variance_ratios[: row["component"] + 1].sum()
        )


def test_kmeans_assigns_nearest_centroid_and_converges_to_low_wcss(
    spark, data_dir, tmp_path
):
    wallets = brute_force.population(data_dir)

    rows_by_wallet = index_by_key(training.fit_kmeans(spark, data_dir, tmp_path))

    rows = [rows_by_wallet[wallet] for wallet in wallets.wallets]
    labels = np.array([row["cluster_id"] for row in rows])
    centroids = np.array(ModelFolder(spark, tmp_path).load().centroids)
    min_squared_distances = (
        pairwise_distances(wallets.points, centroids).min(axis=1) ** 2
    )
    assert [row["centroid"] for row in rows] == centroids[labels].tolist()
    assert [row["squared_distance"] for row in rows] == approx(min_squared_distances)
    assert (
        brute_force.compute_wcss(wallets.points, labels)
        >= 0.99 * min_squared_distances.sum()
    )
    assert_good_clustering(wallets.points, labels, 5)


def test_trained_model_scores_the_same_after_saving(spark, data_dir, tmp_path):
    wallets = brute_force.population(data_dir)

    trained_df = training.train_score_model(spark, data_dir, tmp_path)

    rows_by_wallet = index_by_key(trained_df)
    rows = [rows_by_wallet[wallet] for wallet in wallets.wallets]
    assert_trained_well(rows, wallets.features, brute_force.goodness_weights(data_dir))
    common_columns = ["walletaddress", "cluster_id", "credit_score"]
    assert_same_rows(
        scoring.score_wallets(spark, data_dir, model=tmp_path).select(common_columns),
        trained_df.select(common_columns),
    )


def test_model_trained_on_normalized_amounts_normalizes_scoring_input(
    spark, sample_dir, tmp_path
):
    events_df = Inputs(spark, sample_dir).valued_events
    columns = FEATURES + EXTRA_FEATURES
    features = records(wallet_features(events_df, columns))

    trained_df = training.train_on_normalized_amounts(spark, sample_dir, tmp_path)

    rows_by_wallet = index_by_key(trained_df)
    rows = [rows_by_wallet[row["walletaddress"]] for row in features]
    assert_trained_well(
        rows,
        brute_force.to_matrix(features, columns),
        brute_force.goodness_weights(sample_dir, columns),
    )
    model = ModelFolder(spark, tmp_path).load()
    assert model.normalized_amounts and model.feature_names == list(columns)
    common_columns = ["walletaddress", "cluster_id", "credit_score"]
    assert_same_rows(
        scoring.score_wallets(spark, sample_dir, model=tmp_path).select(common_columns),
        trained_df.select(common_columns),
    )
    score_counts_df = (
        analysis.compare_model_scores(spark, sample_dir, model=tmp_path)
        .groupBy("current_score")
        .sum("wallets")
    )
    assert dict(score_counts_df.collect()) == dict(
        trained_df.groupBy("credit_score").count().collect()
    )


@pytest.mark.parametrize(
    ("amounts", "scores"),
    [
        ([], []),
        (["5", "5"], [500, 500]),
        (["5", "5", "9"], [250, 250, 750]),
        (["1", "5", "9", "9"], [166, 499, 833, 833]),
    ],
)
def test_training_caps_cluster_count_at_distinct_feature_vectors(
    spark, sample_dir, tmp_path, amounts, scores
):
    transactions = [
        make_log_row(f"wallet{index}", amount=amount)
        for index, amount in enumerate(amounts)
    ]
    input_dir = write_tables(
        tmp_path / "data", sample_dir, wallet_transactions=transactions
    )

    rows = sorted(
        training.train_score_model(spark, input_dir, tmp_path / "model").collect()
    )

    assert [row.credit_score for row in rows] == scores
    assert (tmp_path / "model").exists() == bool(amounts)
    if len(set(amounts)) == 1:
        assert ModelFolder(spark, tmp_path / "model").load().centroids == []
        assert rows[0][1:5] == (None, None, None, None)


def test_wcss_and_silhouette_curves_match_saved_centroids(spark, data_dir, tmp_path):
    scaled = brute_force.standardize(brute_force.population(data_dir).features)
    components = brute_force.compute_principal_components(scaled)[0]
    points = (
        scaled
        @ np.array(
            [
                component * np.sign(component[np.abs(component).argmax()])
                for component in components
            ]
        ).T
    )

    metrics_by_k = index_by_key(
        training.select_cluster_count(spark, data_dir, tmp_path), "k"
    )

    centroid_rows = records(Table(spark, tmp_path / "centroids").read())
    assert sorted(metrics_by_k) == list(range(2, 11))
    for k, row in metrics_by_k.items():
        distances = pairwise_distances(
            points,
            np.array(
                [
                    centroid_row["centroid"]
                    for centroid_row in centroid_rows
                    if centroid_row["k"] == k
                ]
            ),
        )
        assert_good_clustering(points, distances.argmin(axis=1), k)
        assert row["wcss"] == approx(np.square(distances.min(axis=1)).sum())
        assert row["silhouette"] == approx(
            brute_force.compute_silhouettes(points, distances.argmin(axis=1), 2).mean()
        )


@pytest.mark.parametrize(
    ("curve", "marked"),
    [
        (
            [(2, 90, 0.5), (3, 40, 0.7), (4, 30, 0.7), (5, 25, 0.6), (6, 24, 0.1)],
            ([3], [3], [5]),
        ),
        ([(2, 40, 0.1), (3, 30, 0.2), (4, 20, 0.3), (5, 10, 0.4)], ([3], [5], [5])),
        ([(2, 40, 0.9), (3, 0, 0.0)], ([], [2], [3])),
    ],
)
def test_flags_elbow_best_silhouette_and_chosen_k(spark, curve, marked):
    rows = annotate_elbow_curve(
        create_local_df(spark, curve, "k INT, wcss DOUBLE, silhouette DOUBLE"), 5
    ).collect()

    flags = ("is_elbow", "is_best_silhouette", "is_chosen")
    assert tuple([row.k for row in rows if row[flag]] for flag in flags) == marked


def test_score_bands_are_assigned_by_goodness_rank(spark):
    goodness_df = create_local_df(
        spark,
        enumerate([0.29, 6.32, 0.31, 6.77, -0.6]),
        "cluster_id INT, goodness DOUBLE",
    )

    bands = [row[3:] for row in sorted(assign_bands(goodness_df).collect())]

    assert bands == [
        (200, 399, 300),
        (600, 799, 700),
        (400, 599, 500),
        (800, 1000, 900),
        (0, 199, 100),
    ]


def test_refined_centroids_match_lloyds_algorithm(spark, data_dir, tmp_path):
    wallets = brute_force.population(data_dir)
    centroids, labels, iterations = brute_force.run_lloyd(
        wallets.points, wallets.centroids
    )

    rows = sorted(training.refine_centroids(spark, data_dir, tmp_path).collect())

    assert [row.coordinate for row in rows] == approx(centroids.ravel(), abs=1e-9)
    assert all(
        row[3:] == (np.sum(labels == row.cluster_id), iterations) for row in rows
    )
    saved_model = ModelFolder(spark, tmp_path).load()
    assert np.array(saved_model.centroids) == approx(centroids, abs=1e-9)
    assert saved_model.score_bands == Inputs(spark, data_dir).model.score_bands


def test_cluster_stability_compares_each_fold_with_full_fit(spark, data_dir):
    wallets = brute_force.population(data_dir)
    folds = np.array(
        [hashlib.sha256(wallet.encode()).digest()[0] % 4 for wallet in wallets.wallets]
    )

    def fit_and_predict(train_mask):
        centroids = brute_force.run_lloyd(
            wallets.points[train_mask], wallets.centroids
        )[0]
        return pairwise_distances(wallets.points, centroids).argmin(axis=1)

    full_labels = fit_and_predict(folds >= 0)
    expected = []
    for fold in range(4):
        fold_labels = fit_and_predict(folds != fold)
        for cluster in range(len(wallets.centroids)):
            in_full = full_labels == cluster
            in_fold = fold_labels == cluster
            intersection = np.sum(in_full & in_fold)
            union = np.sum(in_full | in_fold)
            expected.append(
                (
                    fold,
                    cluster,
                    in_full.sum(),
                    in_fold.sum(),
                    intersection,
                    intersection / union if union else None,
                )
            )

    assert sorted(analysis.cluster_stability(spark, data_dir).collect()) == expected


def test_fit_quality_matches_brute_force_metrics(spark, data_dir):
    assigned_rows = [
        row
        for row in run_sql_definition(data_dir, "wallets_under_every_model")
        if row["cluster_id"] is not None
    ]

    metrics_by_model = index_by_key(
        analysis.bundle_fit_quality(spark, data_dir), "model_name"
    )

    assert set(metrics_by_model) == {row["model_name"] for row in assigned_rows}
    for model_name, metrics in metrics_by_model.items():
        rows = [row for row in assigned_rows if row["model_name"] == model_name]
        points = np.array([row["point"] for row in rows])
        labels = np.array([row["cluster_id"] for row in rows])
        assert metrics["clusters_used"] == len(set(labels))
        assert metrics["largest_share"] == approx(
            np.bincount(labels).max() / len(labels)
        )
        assert metrics["wcss"] == approx(
            sum(min(row["distances"]) ** 2 for row in rows)
        )
        expected = (
            brute_force.compute_silhouettes(points, labels, 2).mean()
            if len(set(labels)) > 1
            else None
        )
        assert metrics["silhouette"] == approx(expected)


def test_largest_cluster_is_split_within_its_score_band(spark, data_dir, tmp_path):
    wallets = brute_force.population(data_dir)
    largest_cluster_id = np.bincount(wallets.clusters).argmax()
    member_indices = np.flatnonzero(wallets.clusters == largest_cluster_id)
    band = Inputs(spark, data_dir).model.score_bands.get(largest_cluster_id)

    rows_by_wallet = index_by_key(
        training.split_largest_cluster(spark, data_dir, tmp_path)
    )

    assert len(rows_by_wallet) == len(member_indices)
    rows = [rows_by_wallet[wallets.wallets[index]] for index in member_indices]
    labels = np.array([row["sub_rank"] - 1 for row in rows])
    assert_good_clustering(wallets.points[member_indices], labels, 4)
    weights = brute_force.goodness_weights(data_dir)
    goodness = [
        wallets.scaled[member_indices[labels == label]].mean(axis=0) @ weights
        for label in range(4)
    ]
    min_score, max_score = (band.min_score, band.max_score) if band else (500, 500)
    scores = [
        round(min_score + (max_score - min_score) * eighths / 8)
        for eighths in (1, 3, 5, 7)
    ]
    assert goodness == sorted(goodness)
    assert ModelFolder(spark, tmp_path).load().cluster_scores == scores
    for row, label in zip(rows, labels):
        assert (row["cluster_id"], row["credit_score"]) == (
            largest_cluster_id,
            wallets.scores[member_indices[0]],
        )
        assert (row["goodness"], row["refined_score"]) == (
            approx(goodness[label]),
            scores[label],
        )
