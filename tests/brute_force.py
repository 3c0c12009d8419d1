"""Brute-force, in-memory reference implementations of the fitting algorithms and metrics."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from ledgerscore.vocabulary import FEATURES
from tests.helpers import run_sql_definition, pairwise_distances, records, run_sql


@dataclass
class Population:
    """All wallets in a data directory, scored with its current model using the SQL definitions."""

    wallets: list
    features: np.ndarray
    scaled: np.ndarray
    points: np.ndarray
    clusters: np.ndarray
    scores: np.ndarray
    centroids: np.ndarray


@cache
def population(data_dir):
    rows = run_sql_definition(data_dir, "scored_wallets")
    return Population(
        [row["walletaddress"] for row in rows],
        to_matrix(rows, FEATURES),
        *(
            np.array([row[name] for row in rows])
            for name in ("scaled", "point", "cluster_id", "credit_score")
        ),
        np.array(rows[0]["centroids"]),
    )


def to_matrix(rows, columns):
    return np.array([[row[name] for name in columns] for row in rows], dtype=float)


def goodness_weights(data_dir, columns=FEATURES):
    weights = {
        row["feature"]: row["weight"]
        for row in records(run_sql(data_dir, "FROM goodness_weights"))
    }
    return np.array([weights.get(name, 0) for name in columns])


def standardize(values):
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def compute_principal_components(scaled, variance_threshold=0.95):
    """Return the principal axes and explained variance ratios, using SVD of the data matrix."""
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    n_components = np.argmax(np.cumsum(variance_ratios) >= variance_threshold) + 1
    return axes[:n_components], variance_ratios[:n_components]


def run_lloyd(points, centroids, max_passes=20):
    """Run Lloyd's algorithm and return the final centroids, last cluster labels and iteration count."""
    centroids = centroids.copy()
    previous_labels = None
    for iteration in range(1, max_passes + 1):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
    return centroids, labels, iteration


def compute_wcss(points, labels):
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def find_best_kmeans_cost(points, n_clusters, n_init=20):
    """Return the lowest k-means cost over ``n_init`` runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < n_clusters:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        costs.append(compute_wcss(points, run_lloyd(points, centroids, 50)[1]))
    return min(costs)


def compute_silhouettes(points, labels, power):
    """Compute each point's silhouette coefficient from all pairwise distances raised to ``power``."""
    silhouettes = np.zeros(len(points))
    clusters = set(labels)
    for index, label in enumerate(labels):
        if np.sum(labels == label) > 1:
            distances = np.linalg.norm(points - points[index], axis=1) ** power
            intra_distance = distances[labels == label].sum() / (
                np.sum(labels == label) - 1
            )
            inter_distance = min(
                distances[labels == other].mean() for other in clusters - {label}
            )
            silhouettes[index] = (inter_distance - intra_distance) / max(
                intra_distance, inter_distance
            )
    return silhouettes


def roc_auc(scores, labels):
    """Return the fraction of positive-negative pairs that are ranked correctly, counting ties as half."""
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2
