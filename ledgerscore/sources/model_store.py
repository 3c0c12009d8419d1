"""Persistence for scoring models in the bundle table and in model folders.

A model folder contains one JSON file per artifact. Each save creates a new version of the folder, so a
scoring job never reads a mix of artifacts from different models.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame

from ledgerscore.errors import ModelError
from ledgerscore.functions.literals import string
from ledgerscore.model import ScoreBand, ScoringModel
from ledgerscore.sources.versioned import VersionedFolder

# Maps each artifact in a model folder to the model fields it stores.
ARTIFACT_FIELDS = {
    "features": ("feature_names", "normalized_amounts", "extra_features"),
    "scaler": ("scaler_means", "scaler_scales"),
    "components": ("pca_means", "pca_components", "kept_variance"),
    "centroids": ("centroids",),
    "bands": ("score_bands",),
}


def load_bundled_model(bundles: DataFrame, name: str) -> ScoringModel:
    """Load and validate the named model from the bundle table."""
    rows = bundles.filter(f"model_name = {string(name)}").head(2)
    if len(rows) != 1:
        raise ModelError(
            f"model {name} is {'listed more than once' if rows else 'missing'}"
        )
    return _model_from_fields(rows[0].asDict(recursive=True)).checked(name)


def load_bundled_models(
    bundles: DataFrame, max_models: int = 1000
) -> dict[str, ScoringModel]:
    """Load all bundled models, unvalidated and keyed by name. Raise ``ModelError`` if there are over ``max_models``."""
    rows = bundles.head(max_models + 1)
    if len(rows) > max_models:
        raise ModelError(
            f"the bundle table has over {max_models} models, which is more than one job can hold"
        )
    return {
        row.model_name: _model_from_fields(row.asDict(recursive=True)) for row in rows
    }


def get_model_artifacts(model: ScoringModel, *artifact_names: str) -> dict[str, dict]:
    """Return the contents of the requested model artifacts, keyed by artifact name."""
    fields = asdict(model)
    bands = sorted(fields["score_bands"].items())
    fields["score_bands"] = [
        {"cluster_id": cluster_id, **band} for cluster_id, band in bands
    ]
    return {
        artifact: {name: fields[name] for name in ARTIFACT_FIELDS[artifact]}
        for artifact in artifact_names
    }


class ModelFolder(VersionedFolder):
    """Versioned storage for a single model or a subset of its artifacts."""

    def save(self, model: ScoringModel, batch: str | None = None) -> None:
        """Validate the model and save it as a new version."""
        self.save_pieces(
            get_model_artifacts(model.checked(f"for {self.path}"), *ARTIFACT_FIELDS),
            batch,
        )

    def load(self) -> ScoringModel:
        """Load and validate the latest model. Raise ``ModelError`` describing anything missing or mismatched."""
        try:
            return _model_from_fields(self.load_pieces(*ARTIFACT_FIELDS)).checked(
                f"in {self.path}"
            )
        except KeyError as error:
            raise ModelError(
                f"the model in {self.path} is missing the field {error}"
            ) from error

    def save_pieces(
        self, artifacts: Mapping[str, Mapping], batch: str | None = None
    ) -> None:
        """Commit a new version with one ``<artifact>.json`` file per artifact."""
        version = self.reserve(batch=batch)
        for artifact, content in artifacts.items():
            self.storage.write_text(
                f"{version.path}/{artifact}.json",
                json.dumps(content, indent=2, allow_nan=False),
            )
        self.commit(version)

    def load_pieces(self, *artifact_names: str) -> dict:
        """Load the fields of the named artifacts from the latest version, or from the root folder if unversioned."""
        path = self.versions[-1].path if self.versions else self.path
        file_names = self.storage.names(path)
        missing = [
            artifact
            for artifact in artifact_names
            if f"{artifact}.json" not in file_names
        ]
        if missing:
            raise ModelError(
                f"the model in {self.path} is missing its {', '.join(missing)}"
            )
        fields = {}
        for artifact in artifact_names:
            try:
                fields.update(
                    json.loads(self.storage.read_text(f"{path}/{artifact}.json"))
                )
            except (TypeError, ValueError) as error:
                raise ModelError(
                    f"the model in {self.path} has an unreadable {artifact} piece: {error}"
                ) from error
        return fields


def _model_from_fields(fields: Mapping) -> ScoringModel:
    return ScoringModel(
        feature_names=fields["feature_names"],
        scaler_means=fields["scaler_means"],
        scaler_scales=fields["scaler_scales"],
        pca_means=fields["pca_means"],
        pca_components=fields["pca_components"],
        centroids=fields["centroids"],
        score_bands={
            band["cluster_id"]: ScoreBand(
                band["min_score"], band["max_score"], band.get("goodness")
            )
            for band in fields["score_bands"]
        },
        normalized_amounts=fields.get("normalized_amounts", False),
        extra_features=fields.get("extra_features", False),
        kept_variance=fields.get("kept_variance"),
    )
