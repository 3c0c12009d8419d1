"""Supervised models that learn continuous scores from labeled wallets.

Features span dozens of orders of magnitude, so the linear models are fitted on a signed log transform.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, fields, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgerscore.errors import ModelError
from ledgerscore.functions import vectors
from ledgerscore.functions.literals import (
    aliased_exprs,
    array_expr,
    double_literal,
    quoted,
)
from ledgerscore.operators.moments import fit_ridge
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.vocabulary import MAX_SCORE, NEUTRAL_SCORE


@dataclass(frozen=True)
class LinearModel:
    """A model with an intercept and one weight per feature. If ``is_logistic``, the linear predictor is log-odds."""

    intercept: float
    feature_names: Sequence[str] = field(default_factory=list)
    weights: Sequence[float] = field(default_factory=list)
    is_logistic: bool = False

    @classmethod
    def constant(cls, value: float, feature_cols: Sequence[str]) -> LinearModel:
        return cls(float(value), list(feature_cols), [0.0] * len(feature_cols))

    @classmethod
    def load(cls, store: ModelFolder) -> LinearModel:
        """Load the latest model from the store. Raise ``ModelError`` on missing fields or a weight count mismatch."""
        saved = store.load_pieces("model")
        if missing := [
            model_field.name
            for model_field in fields(cls)
            if saved.get(model_field.name) is None
        ]:
            raise ModelError(
                f"the model in {store.path} is missing its {', '.join(missing)}"
            )
        model = cls(
            **{model_field.name: saved[model_field.name] for model_field in fields(cls)}
        )
        if len(model.weights) != len(model.feature_names):
            raise ModelError(
                f"the model in {store.path} does not have one weight per feature"
            )
        return model

    def aligned_to(self, feature_cols: Sequence[str]) -> LinearModel:
        """Return a copy restricted to ``feature_cols``, which is equivalent to treating missing features as 0."""
        weight_by_feature = {
            name: weight
            for name, weight in zip(self.feature_names, self.weights)
            if name in feature_cols
        }
        return replace(
            self,
            feature_names=list(weight_by_feature),
            weights=list(weight_by_feature.values()),
        )

    def prediction(self) -> str:
        """Build the SQL expression for the model's prediction on a feature table."""
        linear_expr = f"{double_literal(self.intercept)} + {vectors.dot(_signed_log_exprs(self.feature_names), self.weights)}"
        return f"1D / (1D + exp(-({linear_expr})))" if self.is_logistic else linear_expr

    def score(self) -> str:
        """Build the SQL expression for the prediction, clamped to the valid score range."""
        return f"least(greatest({self.prediction()}, 0D), {MAX_SCORE}D)"


def probability_to_score_expr(probability: str) -> str:
    """Build the SQL expression that converts the probability of a bad outcome to a credit score."""
    return f"int(bround({MAX_SCORE} * (1 - {probability})))"


def fit_logistic_regression(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 0.01,
) -> LinearModel:
    """Fit a logistic regression on a boolean label.

    The intercept is not regularized, so the mean predicted probability is unbiased. If all labels are
    the same, the model always predicts that label. If the training set is empty, it predicts 0.5.
    """
    positive_rate, wallet_count = training_df.selectExpr(
        f"coalesce(avg(double({label_col})), 0.5D)", "count(*)"
    ).first()
    if positive_rate in (0, 1) or not wallet_count:
        return LinearModel.constant(positive_rate, feature_cols)
    examples = training_df.selectExpr(
        f"double({label_col}) AS label",
        f"{array_expr(_signed_log_exprs(feature_cols))} AS inputs",
    )
    estimator = LogisticRegression(regParam=reg_param, tol=1e-5)
    fitted = estimator.fit(examples.withColumn("features", array_to_vector("inputs")))
    return LinearModel(
        fitted.intercept,
        list(feature_cols),
        fitted.coefficients.toArray().tolist(),
        is_logistic=True,
    )


def fit_ridge_regression(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 0.01,
) -> LinearModel:
    """Fit a ridge regression on a numeric rating. With no training data, the model predicts the neutral score."""
    examples = training_df.selectExpr(
        *aliased_exprs(
            dict(zip(map(quoted, feature_cols), _signed_log_exprs(feature_cols)))
        ),
        label_col,
    )
    fitted = fit_ridge(examples, feature_cols, label_col, reg_param)
    if fitted is None:
        return LinearModel.constant(NEUTRAL_SCORE, feature_cols)
    scaler, scaled_weights, label_mean = fitted
    weights = np.divide(scaled_weights, scaler.scales)
    return LinearModel(
        label_mean - float(weights @ scaler.means), list(feature_cols), weights.tolist()
    )


def _signed_log_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"(signum({quoted(name)}) * log1p(abs({quoted(name)})))" for name in columns
    ]
