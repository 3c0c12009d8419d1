"""Compute initial k-means centroids in a single pass over all points.

Each task reduces its points to a coreset of a few hundred weighted points by k-means++ sampling, and the
coresets are merged in a tree reduction (Ackermann et al., "StreamKM++", 2012). Sampling by squared distance
keeps the rare outlier wallets that dominate the cost and that a uniform sample would miss. Several
initialisations for each cluster count are then tried on the final, bounded-size coreset.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerscore.operators.batches import (
    to_point_column,
    to_point_matrix,
    squared_distances,
    sum_by_label,
)

# Maximum number of per-task coresets merged into one at each level of the tree reduction.
_FAN_IN = 16


@dataclass(frozen=True)
class Coreset:
    """Weighted points that summarise a larger dataset. Exact while all distinct points fit within the size limit."""

    points: np.ndarray
    weights: np.ndarray

    def condensed(self, size: int, rng: np.random.Generator) -> Coreset:
        """Reduce to at most ``size`` points, each the weighted mean of those nearest to one k-means++ seed."""
        if len(self.points) <= size:
            return self
        return self._grouped(*self._seeds(size, rng, candidates=1))

    def best_centroids(
        self, k: int, rng: np.random.Generator, n_init: int = 8, max_iter: int = 20
    ) -> np.ndarray:
        """Return the centroids of the lowest-cost k-means run; fewer than ``k`` if there are fewer distinct points."""
        runs = []
        for _ in range(n_init):
            centroids, labels = self._seeds(k, rng, candidates=2 + int(math.log(k)))
            for _ in range(max_iter):
                centroids = self._grouped(centroids, labels).points
                previous_labels = labels
                labels = squared_distances(self.points, centroids).argmin(axis=1)
                if np.array_equal(previous_labels, labels):
                    break
            runs.append(centroids)
        return min(runs, key=lambda centroids: self.costs(centroids).sum())

    def costs(self, centroids: np.ndarray) -> np.ndarray:
        """Return each point's weighted squared distance to its nearest centroid."""
        return self.weights * squared_distances(self.points, centroids).min(axis=1)

    def _seeds(
        self, k: int, rng: np.random.Generator, candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pick seeds by greedy k-means++, each the best of ``candidates`` samples, and label points by nearest seed."""
        seed_indices = []
        labels = np.zeros(len(self.points), dtype=int)
        min_sq_dists = np.full(len(self.points), np.inf)
        sampling_weights = self.weights
        while len(seed_indices) < k and sampling_weights.any():
            candidate_indices = rng.choice(
                len(sampling_weights),
                candidates,
                p=sampling_weights / sampling_weights.sum(),
            )
            sq_dists = np.minimum(
                squared_distances(self.points, self.points[candidate_indices]),
                min_sq_dists[:, None],
            )
            best = (self.weights @ sq_dists).argmin()
            labels[sq_dists[:, best] < min_sq_dists] = len(seed_indices)
            seed_indices.append(candidate_indices[best])
            min_sq_dists = sq_dists[:, best]
            sampling_weights = self.weights * min_sq_dists
        return self.points[seed_indices], labels

    def _grouped(self, centroids: np.ndarray, labels: np.ndarray) -> Coreset:
        weights = np.bincount(labels, self.weights, len(centroids))
        offsets = sum_by_label(
            labels,
            (self.points - centroids[labels]) * self.weights[:, None],
            len(centroids),
        )
        return Coreset(centroids + offsets / np.maximum(weights, 1)[:, None], weights)


def build_coreset(points_df: DataFrame, num_dims: int, size: int, seed: int) -> Coreset:
    """Reduce a DataFrame's ``point`` column to a coreset of at most ``4 * size`` weighted points."""

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        coreset = Coreset(np.empty((0, num_dims)), np.empty(0))
        for batch in batches:
            coreset = Coreset(
                np.concatenate([coreset.points, to_point_matrix(batch, num_dims)]),
                np.concatenate([coreset.weights, batch["weight"].to_numpy()]),
            ).condensed(size, rng)
        yield pa.record_batch(
            {"point": to_point_column(coreset.points), "weight": coreset.weights}
        )

    schema = "point ARRAY<DOUBLE>, weight DOUBLE"
    num_partitions = points_df.rdd.getNumPartitions()
    coreset_df = points_df.selectExpr("point", "1D AS weight").mapInArrow(
        reduce_partition, schema
    )
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        coreset_df = coreset_df.repartition(num_partitions).mapInArrow(
            reduce_partition, schema
        )
    table = coreset_df.toArrow()
    return Coreset(
        to_point_matrix(table, num_dims), table["weight"].to_numpy()
    ).condensed(4 * size, np.random.default_rng(seed))
