"""Apply a scoring model: standardise, project, assign the nearest centroid and look up its score band.

Model parameters are inlined in the query plan as literals, so scoring is a projection with no join, shuffle
or Python UDF. Each step adds columns, and Spark prunes those that the caller does not select.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ledgerscore.errors import ModelError
from ledgerscore.functions import vectors
from ledgerscore.functions.literals import (
    array_expr,
    double_literal,
    quoted,
    string,
    strings,
)
from ledgerscore.functions.numbers import finite_or_zero
from ledgerscore.model import ScoringModel, Vector
from ledgerscore.vocabulary import NEUTRAL_SCORE, WALLET

SCORE_COLUMNS = ("cluster_id", "credit_score", "score_source")


def get_value_columns(model: ScoringModel) -> list[str]:
    """Return the names of the model input columns added by ``align_features``."""
    return [f"value_{i}" for i in range(len(model.feature_names))]


def get_scaled_columns(model: ScoringModel) -> list[str]:
    """Return the names of the scaled input columns added by ``standardize``."""
    return [f"scaled_{i}" for i in range(len(model.feature_names))]


def get_point_columns(model: ScoringModel) -> list[str]:
    """Return the names of the PCA coordinate columns added by ``project``."""
    return [f"coordinate_{i}" for i in range(len(model.pca_components))]


def point_array_expr(model: ScoringModel) -> str:
    """Return a select expression that combines a wallet's coordinates into the array column ``point``."""
    return f"CAST({array_expr(get_point_columns(model))} AS ARRAY<DOUBLE>) AS point"


def align_features(
    features_df: DataFrame, model: ScoringModel, keys: Sequence[str] = (WALLET,)
) -> DataFrame:
    """Add the model's inputs as finite doubles, in model order. Every column except ``keys`` is a feature.

    Missing features and null, NaN or infinite values default to 0.
    """
    feature_columns = set(features_df.columns) - set(keys)
    value_exprs = (
        (
            finite_or_zero(f"try_cast({quoted(name)} AS DOUBLE)")
            if name in feature_columns
            else "0D"
        )
        for name in model.feature_names
    )
    return _with_columns(features_df, get_value_columns(model), value_exprs)


def standardize(
    features_df: DataFrame, model: ScoringModel, keys: Sequence[str] = (WALLET,)
) -> DataFrame:
    """Align the features and scale them with the model's training statistics."""
    scaled_exprs = (
        f"coalesce(({column} - {double_literal(mean)}) / {double_literal(scale)}, 0D)"
        for column, mean, scale in zip(
            get_value_columns(model),
            model.scaler_means,
            model.scaler_scales,
            strict=True,
        )
    )
    return _with_columns(
        align_features(features_df, model, keys),
        get_scaled_columns(model),
        scaled_exprs,
    )


def project(
    features_df: DataFrame, model: ScoringModel, keys: Sequence[str] = (WALLET,)
) -> DataFrame:
    """Standardise the features and add each wallet's coordinate on every principal component."""
    coordinate_exprs = (
        f"{vectors.dot(get_scaled_columns(model), component)} - {double_literal(_dot(component, model.pca_means))}"
        for component in model.pca_components
    )
    return _with_columns(
        standardize(features_df, model, keys),
        get_point_columns(model),
        coordinate_exprs,
    )


def assign_clusters(
    points_df: DataFrame, coordinates: Sequence[str], centroids: Sequence[Vector]
) -> DataFrame:
    """Add ``squared_distances`` and ``remoteness`` for all centroids, and the nearest (first on ties) as ``cluster_id``.

    ``remoteness`` is the relative squared distance. It is linear in the point, so it ranks centroids even for
    outliers whose squared distances all round to the same value. The full squared distances are needed only
    for nearby points when some centroids are near-duplicates.
    """
    distances_expr = array_expr(
        vectors.squared_distance(coordinates, centroid) for centroid in centroids
    )
    relative_distances_expr = array_expr(
        vectors.relative_squared_distance(coordinates, centroid)
        for centroid in centroids
    )
    if vectors.has_near_duplicate_centres(centroids):
        exceeds_precision_limit = f"squared_distances[0] > {double_literal(vectors.squared_distance_precision_limit(centroids))}"
        relative_distances_expr = f"IF({exceeds_precision_limit}, {relative_distances_expr}, squared_distances)"
    return (
        points_df.selectExpr(
            "*", f"CAST({distances_expr} AS ARRAY<DOUBLE>) AS squared_distances"
        )
        .selectExpr("*", f"{relative_distances_expr} AS remoteness")
        .selectExpr(
            "*", f"{vectors.argmin('remoteness', len(centroids))} AS cluster_id"
        )
    )


def cluster_score_expr(model: ScoringModel, cluster_id: str) -> str:
    """Return an expression that looks up a cluster's score; a null cluster ID gives null."""
    return f"get(CAST({array_expr(map(str, model.cluster_scores))} AS ARRAY<INT>), {cluster_id})"


def apply_model(
    features_df: DataFrame, model: ScoringModel, keys: Sequence[str] = (WALLET,)
) -> DataFrame:
    """Add ``SCORE_COLUMNS`` and the intermediate columns from each scoring step.

    ``score_source`` is ``band`` or ``neutral``, since the neutral score can also be a band's midpoint.
    """
    if model.is_neutral:
        neutral_exprs = ["int(NULL)", str(NEUTRAL_SCORE), "'neutral'"]
        return _with_columns(
            standardize(features_df, model, keys), SCORE_COLUMNS, neutral_exprs
        )
    score_sources = (
        "band" if cluster in model.score_bands else "neutral"
        for cluster in range(len(model.centroids))
    )
    return assign_clusters(
        project(features_df, model, keys), get_point_columns(model), model.centroids
    ).selectExpr(
        "*",
        f"{cluster_score_expr(model, 'cluster_id')} AS credit_score",
        f"get({strings(score_sources)}, cluster_id) AS score_source",
    )


def score_features(
    features_df: DataFrame, model: ScoringModel, keys: Sequence[str] = (WALLET,)
) -> DataFrame:
    """Score each row of a feature table, returning only ``keys`` and ``SCORE_COLUMNS``."""
    return apply_model(features_df, model, keys).selectExpr(*keys, *SCORE_COLUMNS)


def score_with_models(
    features_df: DataFrame,
    models: Mapping[str, ScoringModel],
    keys: Sequence[str] = (WALLET,),
) -> DataFrame:
    """Score every wallet with every model. Each model scans ``features_df``, so materialise it first."""
    if not models:
        raise ModelError("there is no usable model to score with")
    scored_dfs = (
        apply_model(features_df, model, keys).selectExpr(
            f"{string(name)} AS model_name", *keys, *SCORE_COLUMNS
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def _with_columns(
    df: DataFrame, names: Sequence[str], exprs: Iterable[str]
) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in zip(names, exprs, strict=True))
    )


def _dot(left: Vector, right: Vector) -> float:
    return sum(a * b for a, b in zip(left, right, strict=True))
