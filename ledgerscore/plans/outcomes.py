"""Jobs that evaluate scores against observed outcomes or train models on those outcomes."""

from __future__ import annotations

import logging
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.operators import evaluation, supervised
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.moments import fit_ridge
from ledgerscore.operators.scoring import apply_model, score_features, score_with_models
from ledgerscore.operators.training import train_model
from ledgerscore.plans.inputs import CURRENT_MODEL, Inputs
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import Table, publish
from ledgerscore.sources.workspace import materialize, resolve_output_folder
from ledgerscore.vocabulary import FEATURES, WALLET

logger = logging.getLogger(__name__)

DEFAULT_CUT_OFF = datetime(2024, 5, 1)

_DECISION_SCHEMA = "current_auc DOUBLE, candidate_auc DOUBLE, promoted BOOLEAN"


def liquidation_backtest(
    spark: SparkSession,
    data_dir: str,
    model: str = CURRENT_MODEL,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Score wallets on events before the cutoff and return the liquidation rate per score from the cutoff onward.

    ``lift`` is a score's rate divided by the rate across all scored wallets. Later events never leak into a score.
    """
    inputs = Inputs(spark, data_dir, model)
    events_before, events_after = inputs.events_around(cut_off)
    scores = score_features(inputs.features_of(events_before), inputs.model)
    return evaluation.liquidation_rates(
        evaluation.with_liquidation_outcome(scores, events_after)
    )


def score_calibration(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Return the observed default rate and mean analyst rating per score, to check that higher scores default less."""
    inputs = Inputs(spark, data_dir, model)
    return evaluation.outcomes_per_score(inputs.scores, inputs.table("wallet_labels"))


def score_default_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each usable saved model separates defaulted from non-defaulted wallets.

    Returns each model's ROC AUC and Kolmogorov-Smirnov statistic (0.5 and 0 for a model with no predictive power).
    """
    inputs = Inputs(spark, data_dir)
    labels = (
        inputs.table("wallet_labels")
        .filter("defaulted IS NOT NULL")
        .selectExpr(WALLET, "defaulted")
    )
    labelled_df = materialize(wallet_features(inputs.events).join(labels, WALLET))
    return evaluation.default_separation(
        score_with_models(labelled_df, inputs.usable_models(), [WALLET, "defaulted"])
    )


def predict_liquidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Predict post-cutoff liquidation probability from pre-cutoff features and convert it to a continuous score.

    The model is saved with its ROC AUC on the holdout set, which is excluded from training.
    """
    inputs = Inputs(spark, data_dir)
    events_before, events_after = inputs.events_around(cut_off)
    wallets = _with_labels(
        inputs,
        evaluation.with_liquidation_outcome(
            wallet_features(events_before), events_after
        ),
    )
    model = supervised.fit_logistic_regression(
        wallets.filter("NOT is_holdout"), FEATURES, "liquidated"
    )
    predictions = wallets.selectExpr(
        WALLET, "is_holdout", "liquidated", f"{model.prediction()} AS probability"
    )
    metrics = evaluation.probability_auc(
        predictions.filter("is_holdout"), "probability", "liquidated"
    )
    _save_with_holdout(
        model, metrics, resolve_output_folder(spark, output_dir, "predict_liquidation")
    )
    return predictions.selectExpr(
        "*", f"{supervised.probability_to_score_expr('probability')} AS credit_score"
    )


def predict_analyst_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge regression of analyst ratings on wallet features and predict a rating for every wallet.

    The model is saved with its holdout RMSE and that of a baseline that always predicts the training mean.
    """
    inputs = Inputs(spark, data_dir)
    wallets = _with_labels(inputs, wallet_features(inputs.events))
    train_df = wallets.filter("NOT is_holdout AND analyst_rating IS NOT NULL")
    model = supervised.fit_ridge_regression(train_df, FEATURES, "analyst_rating")
    predictions = wallets.selectExpr(
        WALLET, "is_holdout", "analyst_rating", f"{model.score()} AS predicted_score"
    )
    metrics = (
        predictions.filter("is_holdout")
        .withColumn("baseline", train_df.selectExpr("avg(analyst_rating)").scalar())
        .selectExpr(
            "count(analyst_rating) AS rated_wallets",
            "sqrt(avg(power(predicted_score - analyst_rating, 2))) AS rmse",
            "sqrt(avg(power(baseline - analyst_rating, 2))) AS baseline_rmse",
        )
    )
    _save_with_holdout(
        model,
        metrics,
        resolve_output_folder(spark, output_dir, "predict_analyst_rating"),
    )
    return predictions


def learn_goodness_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.1,
) -> DataFrame:
    """Fit goodness weights to the ``defaulted`` labels with ridge regression and write a new weight table.

    Returns one row per feature. A positive weight means fewer defaults. Holdout wallets are excluded.
    """
    schema = "feature STRING, weight DOUBLE, intercept DOUBLE, training_wallets BIGINT"
    inputs = Inputs(spark, data_dir)
    labels = inputs.table("wallet_labels").filter(
        "defaulted IS NOT NULL AND NOT is_holdout"
    )
    train_df = wallet_features(inputs.events).join(
        labels.selectExpr(WALLET, "int(NOT defaulted) AS is_good"), WALLET
    )
    ridge_fit = fit_ridge(materialize(train_df), FEATURES, "is_good", penalty)
    if ridge_fit is None:
        return create_local_df(spark, [], schema)
    scaler, weights, intercept = ridge_fit
    weights_df = create_local_df(
        spark,
        [(*pair, intercept, scaler.wallets) for pair in zip(FEATURES, weights)],
        schema,
    )
    Table(
        spark, resolve_output_folder(spark, output_dir, "learn_goodness_weights")
    ).replace(weights_df.select("feature", "weight"))
    return weights_df


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Train a candidate model, promote it if it has a higher AUC on known defaults, and publish the scores.

    ``output_dir`` holds the ``candidate`` and ``live`` model folders and the ``decisions`` and ``scores`` tables.
    ``live`` is initialised from ``model`` and retains all previous versions. Promotion is atomic, so an interrupted
    run leaves a complete live model. Returns each wallet's current, candidate and published scores.
    """
    inputs = Inputs(spark, data_dir, model)
    folder = resolve_output_folder(spark, output_dir, "retrain_and_promote")
    live_store = ModelFolder(spark, f"{folder}/live")
    candidate_store = ModelFolder(spark, f"{folder}/candidate")
    if not live_store.exists():
        live_store.save(inputs.model)
    inputs = Inputs(spark, data_dir, live_store.path)
    current_model = inputs.model
    features = materialize(inputs.model_features)
    trained_model = train_model(
        features, inputs.table("goodness_weights"), current_model.feature_columns
    )
    if trained_model is None:
        scores_schema = f"{WALLET} STRING, current_score INT, candidate_cluster INT, candidate_score INT"
        return create_local_df(
            spark, [], f"{scores_schema}, {_DECISION_SCHEMA}, credit_score INT"
        )
    candidate_store.save(
        replace(trained_model, normalized_amounts=current_model.normalized_amounts)
    )
    candidate_model = candidate_store.load()

    current_scores = apply_model(features, current_model).selectExpr(
        *features.columns, "credit_score AS current_score"
    )
    comparison_df = materialize(
        apply_model(current_scores, candidate_model).selectExpr(
            WALLET,
            "current_score",
            "cluster_id AS candidate_cluster",
            "credit_score AS candidate_score",
        )
    )
    unpivot_expr = "stack(2, 'current', current_score, 'candidate', candidate_score) AS (model_name, credit_score)"
    labelled_df = comparison_df.join(inputs.table("wallet_labels"), WALLET).filter(
        "defaulted IS NOT NULL"
    )
    metrics = evaluation.default_separation(
        labelled_df.selectExpr("defaulted", unpivot_expr)
    )
    current_auc, candidate_auc = map(
        dict(metrics.select("model_name", "auc").collect()).get,
        ("current", "candidate"),
    )
    should_promote = candidate_auc is not None and candidate_auc > current_auc
    decision_df = create_local_df(
        spark, [(current_auc, candidate_auc, should_promote)], _DECISION_SCHEMA
    )
    model_path_columns = {
        "current_model": F.lit(live_store.versions[-1].path),
        "candidate_model": F.lit(candidate_store.versions[-1].path),
    }
    Table(spark, f"{folder}/decisions").append(
        decision_df.withColumns(model_path_columns)
    )
    if should_promote:
        live_store.save(candidate_model)

    published_scores = publish(
        score_features(features, live_store.load()), f"{folder}/scores"
    )
    result_df = comparison_df.join(published_scores, WALLET).withColumn(
        "decision", decision_df.selectExpr("struct(*)").scalar()
    )
    return result_df.select(*comparison_df.columns, "decision.*", "credit_score")


def _with_labels(inputs: Inputs, wallets: DataFrame) -> DataFrame:
    return materialize(
        wallets.join(inputs.table("wallet_labels"), WALLET, "left").fillna(
            False, ["is_holdout"]
        )
    )


def _save_with_holdout(
    model: supervised.LinearModel, metrics: DataFrame, folder: str
) -> None:
    holdout_metrics = metrics.first().asDict()
    logger.info("holdout results of the model in %s: %s", folder, holdout_metrics)
    ModelFolder(metrics.sparkSession, folder).save_pieces(
        {"model": asdict(model), "holdout": holdout_metrics}
    )
