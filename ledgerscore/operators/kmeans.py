"""Distributed k-means over all wallets, with multiple fits sharing each pass over the data.

Functions take a materialized DataFrame with a ``point`` array column and scan it once per pass. Tasks return
only per-cluster sums. MLlib's estimator is not used because it cannot start from given centroids, has no
restarts, and needs separate passes for every cluster count and every fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscore.errors import ModelError
from ledgerscore.functions.vectors import squared_distance_precision_limit
from ledgerscore.operators.batches import (
    to_point_matrix,
    squared_distances,
    sum_by_label,
    sum_over_batches,
)
from ledgerscore.operators.seeding import Coreset, build_coreset


@dataclass(frozen=True)
class Clustering:
    """Centroids for all points, or for those where the boolean column ``members`` is true.

    ``previous`` optionally holds the previous pass's centroids, used to count reassigned points.
    """

    centroids: np.ndarray
    members: str | None = None
    previous: np.ndarray | None = None

    def points_of(self, batch: pa.RecordBatch) -> np.ndarray:
        return to_point_matrix(batch, self.centroids.shape[1], self.members)

    def labels_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of each point's nearest centroid, breaking ties by lowest id."""
        distances = squared_distances(points, self.centroids)
        far = distances[:, 0] > squared_distance_precision_limit(self.centroids)
        distances[far] = np.square(self.centroids).sum(axis=1) - 2 * (
            points[far, None] * self.centroids
        ).sum(axis=2)
        return distances.argmin(axis=1)


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster statistics from one pass: size, reassignments, and summed squared distances and centroid offsets."""

    clustering: Clustering
    sizes: np.ndarray
    newcomers: np.ndarray
    costs: np.ndarray
    offsets: np.ndarray

    @property
    def shifts(self) -> np.ndarray:
        """Vector from each centroid to its cluster mean, or 0 for an empty cluster."""
        return self.offsets / np.maximum(self.sizes, 1)[:, None]

    @property
    def means(self) -> np.ndarray:
        return self.clustering.centroids + self.shifts

    @property
    def savings(self) -> np.ndarray:
        """Cost reduction per cluster from moving its centroid to the cluster mean."""
        return self.sizes * np.square(self.shifts).sum(axis=1)


def compute_cluster_stats(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> list[ClusterStats]:
    """Assign points and aggregate per-cluster statistics for every clustering in a single pass."""

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for clustering in clusterings:
            matrix = clustering.points_of(batch)
            labels = clustering.labels_of(matrix)
            previous = (
                -1
                if clustering.previous is None
                else Clustering(clustering.previous).labels_of(matrix)
            )
            offsets = matrix - clustering.centroids[labels]
            values = np.column_stack(
                [
                    np.ones(len(matrix)),
                    labels != previous,
                    np.square(offsets).sum(axis=1),
                    offsets,
                ]
            )
            yield sum_by_label(labels, values, len(clustering.centroids))

    shapes = [
        (len(clustering.centroids), 3 + clustering.centroids.shape[1])
        for clustering in clusterings
    ]
    return [
        ClusterStats(
            clustering,
            sums[:, 0].astype(int),
            sums[:, 1].astype(int),
            sums[:, 2],
            sums[:, 3:],
        )
        for clustering, sums in zip(
            clusterings, sum_over_batches(points, aggregate_batch, shapes)
        )
    ]


def refine_clusterings(
    points: DataFrame, initial_clusterings: Sequence[Clustering], max_passes: int = 20
) -> list[tuple[ClusterStats, int]]:
    """Run Lloyd's algorithm from each initial clustering until assignments stop changing, preserving cluster ids.

    Returns each clustering's final statistics, whose ``means`` are the refined centroids, and the number of
    passes used, up to ``max_passes``.
    """
    results: dict[int, tuple[ClusterStats, int]] = {}
    active = dict(enumerate(initial_clusterings))
    for passes in range(1, max_passes + 1):
        stats_by_index = dict(
            zip(active, compute_cluster_stats(points, list(active.values())))
        )
        results.update(
            {index: (stats, passes) for index, stats in stats_by_index.items()}
        )
        active = {
            index: replace(
                stats.clustering,
                centroids=stats.means,
                previous=stats.clustering.centroids,
            )
            for index, stats in stats_by_index.items()
            if passes == 1 or stats.newcomers.any()
        }
        if not active:
            break
    return list(results.values())


def fit_clusterings(
    points: DataFrame,
    dim: int,
    k_values: Sequence[int],
    seed: int = 0,
    tolerance: float = 1e-3,
    max_passes: int = 500,
) -> list[ClusterStats]:
    """Fit k-means from scratch on ``dim``-dimensional points for each cluster count in ``k_values``.

    Each k is capped at the number of distinct points and fitted once. Empty input returns an empty list. A fit
    converges when no cluster is empty and another step would reduce its cost by at most the relative
    ``tolerance``. The returned statistics correspond exactly to the centroids in their ``clustering``. Raises
    ``ModelError`` if a fit has not converged after ``max_passes``.
    """
    coreset = build_coreset(points, dim, max(256, 16 * max(k_values)), seed)
    if not len(coreset.points):
        return []
    rng = np.random.default_rng(seed)
    initial_centroids = (coreset.best_centroids(k, rng) for k in k_values)
    active = {len(centroids): Clustering(centroids) for centroids in initial_centroids}
    results: dict[int, ClusterStats] = {}
    for _ in range(max_passes):
        stats_by_k = dict(
            zip(active, compute_cluster_stats(points, list(active.values())))
        )
        results.update(stats_by_k)
        active = {
            k: Clustering(_update_centroids(stats, coreset))
            for k, stats in stats_by_k.items()
            if not _has_converged(stats, tolerance)
        }
        if not active:
            return list(results.values())
    raise ModelError(
        f"k-means with {sorted(active)} clusters has not settled after {max_passes} passes"
    )


def _has_converged(stats: ClusterStats, tolerance: float) -> bool:
    within_tolerance = stats.savings.sum() <= tolerance * stats.costs.sum()
    return stats.sizes.all() and (
        within_tolerance or np.array_equal(stats.means, stats.clustering.centroids)
    )


def _update_centroids(stats: ClusterStats, coreset: Coreset) -> np.ndarray:
    """Move centroids to their cluster means, reseeding empty clusters at the highest-cost coreset point."""
    centroids = stats.means
    for cluster_id in np.flatnonzero(stats.sizes == 0):
        centroids[cluster_id] = coreset.points[coreset.costs(centroids).argmax()]
    return centroids


def count_cluster_overlap(
    points: DataFrame, base: np.ndarray, others: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """For each centroid set in ``others``, count points per cluster id under ``base``, that set, and both."""
    k, dim = base.shape

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        matrix = to_point_matrix(batch, dim)
        base_labels = Clustering(base).labels_of(matrix)
        for centroids in others:
            other_labels = Clustering(centroids).labels_of(matrix)
            groups = (
                base_labels,
                other_labels,
                base_labels[base_labels == other_labels],
            )
            yield np.column_stack(
                [np.bincount(labels, minlength=k) for labels in groups]
            )

    return [
        sums.astype(int)
        for sums in sum_over_batches(points, aggregate_batch, [(k, 3)] * len(others))
    ]
