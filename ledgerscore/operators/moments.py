"""Estimators based on means and covariances: standard scaling, correlation, PCA and ridge regression.

Spark aggregates wallets into sums per feature or feature pair; only that small matrix is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscore.functions.literals import array_expr, quoted
from ledgerscore.functions.numbers import finite_or_zero
from ledgerscore.model import ScoringModel
from ledgerscore.operators.batches import (
    to_point_column,
    to_point_matrix,
    sum_over_batches,
)


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation of each feature. A constant feature has scale 1."""

    feature_names: list[str]
    means: list[float]
    scales: list[float]
    wallets: int

    def as_model(self) -> ScoringModel:
        """Return a model containing only this scaler."""
        return ScoringModel(
            self.feature_names, self.means, self.scales, [0.0] * len(self.means)
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """Centering means, plus component loadings and explained variance ratios in descending order of variance."""

    means: list[float]
    loadings: list[list[float]]
    explained_ratios: list[float]


def fit_scaler(features: DataFrame, columns: Sequence[str]) -> Scaler | None:
    """Fit a scaler to the given columns in one pass, or return None if the input is empty.

    To avoid overflow when squaring, each batch is normalized by its maximum absolute value per column, and
    partial results are normalized by their overall maximum when merged.
    """
    dim = len(columns)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_stats := [
            _compute_column_stats(to_point_matrix(batch, dim)) for batch in batches
        ]:
            yield pa.record_batch(
                {
                    "point": to_point_column(
                        _merged(np.array(batch_stats)).reshape(1, -1)
                    )
                }
            )

    partial_stats = (
        _assemble_points(features, columns)
        .mapInArrow(aggregate_partition, "point ARRAY<DOUBLE>")
        .toArrow()
    )
    if not len(partial_stats):
        return None
    counts, mins, maxs, means, stddevs = _merged(
        to_point_matrix(partial_stats, 5 * dim).reshape(-1, 5, dim)
    )
    is_constant = mins == maxs
    scales = np.where(is_constant | (stddevs == 0), 1, stddevs)
    return Scaler(
        list(columns),
        np.where(is_constant, mins, means).tolist(),
        scales.tolist(),
        int(counts[0]),
    )


def _assemble_points(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    return features.selectExpr(
        f"{array_expr(finite_or_zero(f'double({quoted(name)})') for name in columns)} AS point"
    )


def _compute_column_stats(points: np.ndarray) -> list[np.ndarray]:
    """Compute the count, minimum, maximum, mean and standard deviation of each column."""
    scales = np.maximum(np.abs(points).max(axis=0), 1)
    moments = [
        (points / scales).mean(axis=0) * scales,
        (points / scales).std(axis=0) * scales,
    ]
    return [
        np.full(len(scales), len(points)),
        points.min(axis=0),
        points.max(axis=0),
        *moments,
    ]


def _merged(partial_stats: np.ndarray) -> np.ndarray:
    """Merge partial ``_compute_column_stats`` results into overall statistics."""
    counts, mins, maxs, means, stddevs = partial_stats.swapaxes(0, 1)
    scales = np.maximum(np.maximum(-mins, maxs).max(axis=0), 1)
    mean = np.average(means / scales, axis=0, weights=counts)
    variance = np.average(
        (stddevs / scales) ** 2 + (means / scales - mean) ** 2, axis=0, weights=counts
    )
    return np.array(
        [
            counts.sum(axis=0),
            mins.min(axis=0),
            maxs.max(axis=0),
            mean * scales,
            variance**0.5 * scales,
        ]
    )


def scaled_moments(
    features: DataFrame, scaler: Scaler
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix of the scaled features in one pass.

    On the scaler's training data, this is the correlation matrix, with zeros for constant features.
    Scaling first prevents amounts as large as 1e24 from causing precision loss in the sums.
    """
    dim = len(scaler.feature_names)

    def compute_gram(batch: pa.RecordBatch) -> list[np.ndarray]:
        scaled = np.column_stack(
            [
                np.ones(len(batch)),
                (to_point_matrix(batch, dim) - scaler.means) / scaler.scales,
            ]
        )
        return [scaled.T @ scaled]

    [sums] = sum_over_batches(
        _assemble_points(features, scaler.feature_names),
        compute_gram,
        [(dim + 1, dim + 1)],
    )
    means = sums[0, 1:] / sums[0, 0]
    return means, sums[1:, 1:] / sums[0, 0] - np.outer(means, means)


def fit_components(
    features: DataFrame, scaler: Scaler, variance_share: float = 0.95
) -> PrincipalComponents:
    """Fit PCA on the scaled features, keeping the fewest components that explain ``variance_share`` of the variance.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Returns no components if
    all features are constant.
    """
    if not 0 < variance_share <= 1:
        raise ValueError(
            f"the variance share must be above 0 and at most 1, not {variance_share}"
        )
    means, covariance = scaled_moments(features, scaler)
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = np.maximum(variances[::-1], 0)
    eigenvectors = eigenvectors.T[::-1]
    if not variances.any():
        return PrincipalComponents(means.tolist(), [], [])
    ratios = variances / variances.sum()
    components = eigenvectors[
        : np.searchsorted(np.cumsum(ratios), variance_share - 1e-12) + 1
    ]
    loadings = [
        (component * np.sign(component[np.abs(component).argmax()])).tolist()
        for component in components
    ]
    return PrincipalComponents(
        means.tolist(), loadings, ratios[: len(components)].tolist()
    )


def correlation_matrix(features: DataFrame, scaler: Scaler) -> np.ndarray:
    """Compute Pearson correlations between the scaler's features, with NaN where either feature is constant."""
    _, covariance = scaled_moments(features, scaler)
    stddevs = np.sqrt(np.where(np.diag(covariance) > 0, np.diag(covariance), np.nan))
    return np.clip(covariance / np.outer(stddevs, stddevs), -1, 1)


def fit_ridge(
    rows: DataFrame, columns: Sequence[str], target: str, penalty: float
) -> tuple[Scaler, list, float] | None:
    """Fit ridge regression, minimizing mean squared error plus ``penalty`` times the sum of squared weights.

    Returns the scaler, weights and intercept, or None if the input is empty. The weights apply to scaled
    features and are solved from the normal equations.
    """
    joint_scaler = fit_scaler(rows, [*columns, target])
    if joint_scaler is None:
        return None
    _, covariance = scaled_moments(rows, joint_scaler)
    weights = np.linalg.solve(
        covariance[:-1, :-1] + penalty * np.eye(len(columns)), covariance[:-1, -1]
    )
    scaler = Scaler(
        list(columns),
        joint_scaler.means[:-1],
        joint_scaler.scales[:-1],
        joint_scaler.wallets,
    )
    return scaler, (weights * joint_scaler.scales[-1]).tolist(), joint_scaler.means[-1]
