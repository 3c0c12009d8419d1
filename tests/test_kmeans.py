"""Tests for k-means clustering on synthetic points."""

import numpy as np
import pytest
from pytest import approx

from ledgerscore.errors import ModelError
from ledgerscore.operators import joins
from ledgerscore.operators.kmeans import (
    Clustering,
    fit_clusterings,
    refine_clusterings,
    compute_cluster_stats,
)
from ledgerscore.operators.seeding import build_coreset
from ledgerscore.operators.silhouette import compute_squared_silhouettes
from ledgerscore.sources.tables import create_local_df


def make_points_df(spark, points, partitions=3):
    return create_local_df(
        spark, [[list(point)] for point in points], "point ARRAY<DOUBLE>"
    ).repartition(partitions)


def test_outliers_get_singleton_clusters_after_multilevel_coreset_reduction(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(0, 1, (9000, 3)), rng.normal(20, 1, (1000, 3)), 1e5 * np.eye(3)]
    )

    [fit] = fit_clusterings(make_points_df(spark, points, partitions=20), 3, [5])

    assert sorted(fit.sizes) == [1, 1, 1, 1000, 9000]


def test_coreset_is_bounded_and_preserves_total_weight_and_mean(spark):
    points = np.random.default_rng(0).lognormal(0, 2, (5000, 2))

    coreset = build_coreset(
        make_points_df(spark, points, partitions=8), 2, size=10, seed=0
    )

    assert len(coreset.points) <= 40
    assert coreset.weights.sum() == 5000
    assert np.average(coreset.points, axis=0, weights=coreset.weights) == approx(
        points.mean(axis=0)
    )


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    points = [[0.1, 0.7]] * 900 + [[0.3, 0.7]] * 500 + [[5.0, 5.0]]

    fits = fit_clusterings(make_points_df(spark, points), 2, range(2, 7))

    assert [sorted(fit.sizes) for fit in fits] == [[1, 1400], [1, 500, 900]]
    assert fits[1].costs.sum() == 0


def test_empty_input_returns_no_clusterings(spark):
    assert fit_clusterings(make_points_df(spark, []), 2, [3]) == []


def test_ties_resolve_to_lowest_id_and_empty_clusters_keep_their_centroids(spark):
    initial_clustering = Clustering(np.array([[0.0], [2.0], [2.0], [99.0]]))

    [(stats, iterations)] = refine_clusterings(
        make_points_df(spark, [[-1.0], [1.0], [2.0]]), [initial_clustering]
    )

    assert stats.sizes.tolist() == [2, 1, 0, 0]
    assert stats.means.ravel().tolist() == [0, 2, 2, 99]
    assert iterations == 2


def test_shuffle_aggregation_gives_correct_costs_and_silhouettes(spark, monkeypatch):
    points = make_points_df(spark, [[0.0], [1.0], [4.0], [5.0]])
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)

    stats = compute_cluster_stats(points, [Clustering(np.array([[0.0], [6.0]]))])

    assert stats[0].costs.tolist() == [1, 5]
    assert compute_squared_silhouettes(points, stats) == approx(
        [1 - (1 / 20.5 + 1 / 12.5) / 2]
    )


def test_fit_raises_when_not_converged(spark):
    points = make_points_df(spark, np.random.default_rng(0).normal(size=(3000, 4)))

    with pytest.raises(ModelError, match="not settled after 2 passes"):
        fit_clusterings(points, 4, [7], tolerance=0, max_passes=2)


def test_extreme_outliers_are_assigned_to_nearest_centroid():
    clustering = Clustering(np.array([[0.0, 0], [1, 0], [0, 1]]))

    assert clustering.labels_of(
        np.array([[1e60, 0], [0, 1e60], [-1e60, -1e60], [0.9, 0]])
    ).tolist() == [1, 2, 0, 1]
