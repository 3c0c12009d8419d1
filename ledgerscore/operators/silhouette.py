"""Silhouette scores for clusterings, computed in time linear in the number of wallets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscore.functions.literals import doubles
from ledgerscore.operators.batches import (
    to_point_matrix,
    squared_distances,
    sum_over_batches,
)
from ledgerscore.operators.kmeans import ClusterStats
from ledgerscore.vocabulary import WALLET

# Number of points per block when computing distances to landmarks, sized to fit in the CPU cache.
_BLOCK_ROWS = 32


def compute_squared_silhouettes(
    points: DataFrame, cluster_stats: Sequence[ClusterStats]
) -> list[float | None]:
    """Compute each clustering's exact mean silhouette using squared Euclidean distance.

    The result is None for a clustering with fewer than two non-empty clusters. No pairwise distances are
    needed: a point's mean squared distance to a cluster's members equals its squared distance to the
    cluster mean plus the cluster variance.
    """

    def sum_silhouettes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for stats in cluster_stats:
            matrix = stats.clustering.points_of(batch)
            variances = np.maximum(stats.costs - stats.savings, 0) / np.maximum(
                stats.sizes, 1
            )
            mean_distances = squared_distances(matrix, stats.means) + variances
            yield _compute_silhouettes(
                mean_distances, stats.clustering.labels_of(matrix), stats.sizes
            ).sum(keepdims=True)

    sums = sum_over_batches(points, sum_silhouettes, [(1,)] * len(cluster_stats))
    return [
        (
            total.item() / int(stats.sizes.sum())
            if np.count_nonzero(stats.sizes) > 1
            else None
        )
        for total, stats in zip(sums, cluster_stats)
    ]


def estimate_euclidean_silhouettes(
    points: DataFrame, stats: ClusterStats, landmarks: int = 4096
) -> dict[int, float | None]:
    """Estimate the mean Euclidean silhouette over all members of each non-empty cluster.

    ``points`` must include the wallet and ``cluster_id`` columns. A point's mean distance to a cluster is
    estimated from a sample of about ``landmarks`` members, and is exact for smaller clusters. The estimate
    is corrected by the difference between the mean radius of the cluster and that of the sample. By the
    triangle inequality, each landmark's residual is at most the point's distance to the cluster mean, so
    the relative standard error is below 1 / sqrt(``landmarks``) even for heavy-tailed data.
    """
    nonempty_clusters = np.flatnonzero(stats.sizes).tolist()
    if len(nonempty_clusters) < 2:
        return dict.fromkeys(nonempty_clusters)
    clustering = stats.clustering
    means = stats.means
    sizes = stats.sizes

    def sum_radii(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        matrix = clustering.points_of(batch)
        labels = clustering.labels_of(matrix)
        yield np.bincount(
            labels, np.linalg.norm(matrix - means[labels], axis=1), len(sizes)
        )

    mean_radii = sum_over_batches(points, sum_radii, [sizes.shape])[0] / np.maximum(
        sizes, 1
    )
    samples = _sample_landmarks(points, stats, landmarks)
    corrections = {
        cluster: mean_radii[cluster] - np.linalg.norm(samples[cluster], axis=1).mean()
        for cluster in nonempty_clusters
    }

    def sum_silhouettes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        matrix = clustering.points_of(batch)
        labels = clustering.labels_of(matrix)
        mean_distances = np.zeros((len(matrix), len(sizes)))
        for cluster in nonempty_clusters:
            mean_distances[:, cluster] = (
                _compute_mean_distances(matrix - means[cluster], samples[cluster])
                + corrections[cluster]
            )
        yield np.bincount(
            labels,
            _compute_silhouettes(np.maximum(mean_distances, 0), labels, sizes),
            len(sizes),
        )

    sums = sum_over_batches(points, sum_silhouettes, [sizes.shape])[0]
    return {
        cluster: float(sums[cluster] / sizes[cluster]) for cluster in nonempty_clusters
    }


def _sample_landmarks(
    points: DataFrame, stats: ClusterStats, sample_size: int
) -> list[np.ndarray]:
    """Sample about ``sample_size`` points per cluster by wallet hash and center them on the cluster mean."""
    fraction_expr = f"{doubles(sample_size / np.maximum(stats.sizes, 1))}[cluster_id]"
    sample = points.filter(
        f"shiftrightunsigned(xxhash64({WALLET}), 11) / {2**53}D < {fraction_expr}"
    ).toArrow()
    matrix = to_point_matrix(sample, stats.means.shape[1])
    labels = sample["cluster_id"].to_numpy()
    return [
        matrix[labels == cluster] - mean for cluster, mean in enumerate(stats.means)
    ]


def _compute_mean_distances(
    points: np.ndarray, landmark_points: np.ndarray
) -> np.ndarray:
    """Compute each point's mean distance to the landmarks, evaluating |p|^2 - 2 p.m + |m|^2 as a matrix product."""
    left = np.column_stack(
        [np.square(points).sum(axis=1), -2 * points, np.ones(len(points))]
    )
    right = np.vstack(
        [
            np.ones(len(landmark_points)),
            landmark_points.T,
            np.square(landmark_points).sum(axis=1),
        ]
    )
    means = np.empty(len(points))
    for start in range(0, len(points), _BLOCK_ROWS):
        sq_dists = left[start : start + _BLOCK_ROWS] @ right
        means[start : start + _BLOCK_ROWS] = np.sqrt(
            np.abs(sq_dists, out=sq_dists), out=sq_dists
        ).mean(axis=1)
    return means


def _compute_silhouettes(
    mean_distances: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouettes from mean point-to-cluster distances that include each point's distance to itself."""
    is_other_cluster = (np.arange(len(sizes)) != labels[:, None]) & (sizes > 0)
    intra_dist = (
        mean_distances[np.arange(len(labels)), labels]
        * (sizes / np.maximum(sizes - 1, 1))[labels]
    )
    nearest_dist = np.where(is_other_cluster, mean_distances, np.inf).min(axis=1)
    denominator = np.maximum(intra_dist, nearest_dist)
    is_defined = (sizes[labels] > 1) & (denominator > 0) & np.isfinite(denominator)
    return np.divide(
        nearest_dist - intra_dist,
        denominator,
        out=np.zeros(len(labels)),
        where=is_defined,
    )
