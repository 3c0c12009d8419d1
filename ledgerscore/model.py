"""The scoring model: a few hundred parameters that are serialized with every task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np

from ledgerscore.errors import ModelError
from ledgerscore.vocabulary import EXTRA_FEATURES, FEATURES, NEUTRAL_SCORE

Vector = Sequence[float]


@dataclass(frozen=True)
class ScoreBand:
    """A cluster's score range and, if known, the goodness metric used to assign it."""

    min_score: int
    max_score: int
    goodness: float | None = None

    @property
    def midpoint(self) -> int:
        """The score assigned to the cluster's wallets: the band midpoint, rounded half to even."""
        return round((self.min_score + self.max_score) / 2)


@dataclass(frozen=True)
class ScoringModel:
    """Scaler, principal components, centroids and score bands for an ordered list of features.

    A centroid's index is its cluster id. ``normalized_amounts`` means the model was trained on
    amounts in the common unit and must not be given raw token amounts. ``extra_features`` means it
    was also trained on the optional features. ``kept_variance`` is the components' total explained
    variance ratio on the scaled training data, if known.
    """

    feature_names: Sequence[str]
    scaler_means: Vector
    scaler_scales: Vector
    pca_means: Vector
    pca_components: Sequence[Vector] = field(default_factory=list)
    centroids: Sequence[Vector] = field(default_factory=list)
    score_bands: Mapping[int, ScoreBand] = field(default_factory=dict)
    normalized_amounts: bool = False
    extra_features: bool = False
    kept_variance: float | None = None

    @classmethod
    def from_estimators(
        cls,
        feature_names: Iterable[str],
        scaler: Any,
        pca: Any,
        kmeans: Any,
        bands: Mapping[int, Mapping[str, int]],
    ) -> ScoringModel:
        """Build a model from fitted scikit-learn estimators, or objects with the same attributes.

        ``kmeans`` may be None, and ``bands`` maps a cluster id to its ``min`` and ``max`` score.
        """
        if getattr(pca, "whiten", False):
            raise ModelError("whitened components are not supported")
        return cls(
            list(feature_names),
            *(
                np.asarray(param).tolist()
                for param in (scaler.mean_, scaler.scale_, pca.mean_, pca.components_)
            ),
            [] if kmeans is None else np.asarray(kmeans.cluster_centers_).tolist(),
            {
                int(cluster_id): ScoreBand(int(band["min"]), int(band["max"]))
                for cluster_id, band in bands.items()
            },
        ).checked("from estimators")

    @property
    def feature_columns(self) -> tuple[str, ...]:
        """The features to compute for this model. Any other model input defaults to 0."""
        return (*FEATURES, *EXTRA_FEATURES) if self.extra_features else FEATURES

    @property
    def is_neutral(self) -> bool:
        """Whether the model lacks components or centroids, so every wallet gets the neutral score."""
        return not (self.pca_components and self.centroids)

    @property
    def cluster_scores(self) -> list[int]:
        """The score of each cluster, indexed by cluster id."""
        bands = [
            self.score_bands.get(cluster_id)
            for cluster_id in range(len(self.centroids))
        ]
        return [band.midpoint if band else NEUTRAL_SCORE for band in bands]

    def shares_features_with(self, other: ScoringModel) -> bool:
        """Return whether both models can be applied to the same feature table."""
        return (self.normalized_amounts, self.extra_features) == (
            other.normalized_amounts,
            other.extra_features,
        )

    def defect(self) -> str | None:
        """Return the first validation error message, or None if the model is valid."""
        num_features = len(self.feature_names)
        num_components = len(self.pca_components)
        if not num_features:
            return "it names no features"
        param_specs = [
            ("scaler_means", [self.scaler_means], num_features),
            ("scaler_scales", [self.scaler_scales], num_features),
            ("pca_means", [self.pca_means], num_features),
            ("pca_components", self.pca_components, num_features),
            ("centroids", self.centroids if num_components else [], num_components),
        ]
        for param_name, vectors, expected_length in param_specs:
            for vector in vectors:
                if len(vector) != expected_length:
                    return f"{param_name} has {len(vector)} values where {expected_length} are needed"
                if not np.isfinite(np.asarray(vector, dtype=float)).all():
                    return f"{param_name} holds a value that is not a finite number"
        if min(self.scaler_scales) <= 0:
            return "scaler_scales holds a value that is not above 0"
        return None

    def checked(self, name: str) -> ScoringModel:
        """Validate and return the model. If invalid, raise a ``ModelError`` that identifies it by ``name``."""
        error = self.defect()
        if error:
            raise ModelError(f"model {name} is unusable: {error}")
        return self

    def require_clusters(self) -> None:
        """Raise a ``ModelError`` if the model has no clusters to analyze."""
        if self.is_neutral:
            raise ModelError("this needs a model with components and centroids")
