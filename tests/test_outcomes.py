"""Tests for supervised models: holdout accuracy and no leakage of holdout wallets into training."""

import numpy as np
import pytest
from pytest import approx

from ledgerscore.operators.evaluation import probability_auc
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.supervised import (
    LinearModel,
    fit_logistic_regression,
    fit_ridge_regression,
)
from ledgerscore.plans import outcomes
from ledgerscore.plans.inputs import Inputs
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import Table
from ledgerscore.vocabulary import FEATURES
from tests import brute_force
from tests.helpers import assert_same_rows, index_by_key, records, run_sql, write_tables


def column_to_array(rows, column):
    return np.array([row[column] for row in rows])


def test_liquidation_model_beats_borrow_count_baseline_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    features_by_wallet = index_by_key(
        wallet_features(
            Inputs(spark, sample_dir).events_around(outcomes.DEFAULT_CUT_OFF)[0]
        )
    )

    rows = records(outcomes.predict_liquidation(spark, sample_dir, tmp_path / "model"))

    assert set(index_by_key(rows)) == set(features_by_wallet)
    is_holdout, liquidated, probabilities = (
        column_to_array(rows, name)
        for name in ("is_holdout", "liquidated", "probability")
    )
    borrow_counts = np.array(
        [features_by_wallet[row["walletaddress"]]["count_borrow"] for row in rows]
    )
    auc = brute_force.roc_auc(probabilities[is_holdout], liquidated[is_holdout])
    assert auc > brute_force.roc_auc(borrow_counts[is_holdout], liquidated[is_holdout])
    assert probabilities[~is_holdout].mean() == approx(
        liquidated[~is_holdout].mean(), abs=0.002
    )
    assert list(column_to_array(rows, "credit_score")) == [
        round(1000 * (1 - p)) for p in probabilities
    ]
    artifacts = ModelFolder(spark, tmp_path / "model").load_pieces("model", "holdout")
    assert artifacts["roc_auc"] == approx(auc) and artifacts["feature_names"] == list(
        FEATURES
    )

    exclude_holdout_outcomes_sql = """FROM wallet_transactions ANTI JOIN wallet_labels
        ON user_wallet = walletaddress AND is_holdout AND epoch_ms(timestamp_ms) >= TIMESTAMP '2024-05-01'"""
    log_rows = records(run_sql(sample_dir, exclude_holdout_outcomes_sql))
    retrained_predictions = index_by_key(
        outcomes.predict_liquidation(
            spark, write_tables(tmp_path, sample_dir, wallet_transactions=log_rows)
        )
    )
    assert [
        retrained_predictions[row["walletaddress"]]["probability"] for row in rows
    ] == approx(probabilities, abs=1e-6)


def test_rating_model_beats_mean_baseline_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    predictions_df = outcomes.predict_analyst_rating(
        spark, sample_dir, tmp_path / "model"
    )

    rows = records(predictions_df.filter("analyst_rating IS NOT NULL"))
    is_holdout, ratings, scores = (
        column_to_array(rows, name)
        for name in ("is_holdout", "analyst_rating", "predicted_score")
    )
    rmse = np.sqrt(np.mean(np.square(scores - ratings)[is_holdout]))
    baseline_rmse = np.sqrt(
        np.mean(np.square(ratings[~is_holdout].mean() - ratings[is_holdout]))
    )
    assert rmse <= 0.75 * baseline_rmse
    assert ModelFolder(spark, tmp_path / "model").load_pieces("holdout") == approx(
        {
            "rated_wallets": is_holdout.sum(),
            "rmse": rmse,
            "baseline_rmse": baseline_rmse,
        }
    )

    scores_df = predictions_df.select("walletaddress", "predicted_score")
    reloaded_model = LinearModel(
        **ModelFolder(spark, tmp_path / "model").load_pieces("model")
    )
    features_df = Inputs(spark, sample_dir).model_features
    assert_same_rows(
        features_df.selectExpr(
            "walletaddress", f"{reloaded_model.score()} AS predicted_score"
        ),
        scores_df,
    )
    training_labels = records(
        run_sql(sample_dir, "FROM wallet_labels WHERE NOT is_holdout")
    )
    retrained_predictions_df = outcomes.predict_analyst_rating(
        spark, write_tables(tmp_path, sample_dir, wallet_labels=training_labels)
    )
    assert_same_rows(retrained_predictions_df.select(scores_df.columns), scores_df)


def test_learned_weights_match_ridge_least_squares_solution(spark, data_dir, tmp_path):
    population = brute_force.population(data_dir)
    labels = index_by_key(
        run_sql(
            data_dir,
            "FROM wallet_labels WHERE defaulted IS NOT NULL AND NOT is_holdout",
        )
    )
    training_indices = [
        index for index, wallet in enumerate(population.wallets) if wallet in labels
    ]
    design_matrix = np.column_stack(
        [
            brute_force.standardize(population.features[training_indices]),
            np.ones(len(training_indices)),
        ]
    )
    penalty_rows = np.sqrt(0.1 * len(training_indices)) * np.eye(28, 29)
    target = [
        not labels[population.wallets[index]]["defaulted"] for index in training_indices
    ] + [0] * 28
    *weights, intercept = np.linalg.lstsq(
        np.vstack([design_matrix, penalty_rows]), target
    )[0]

    weights_df = outcomes.learn_goodness_weights(spark, data_dir, tmp_path)

    expected = [
        {"feature": feature, "weight": weight}
        for feature, weight in zip(FEATURES, weights)
    ]
    assert_same_rows(
        weights_df,
        [
            row | {"intercept": intercept, "training_wallets": len(training_indices)}
            for row in expected
        ],
    )
    assert_same_rows(Table(spark, tmp_path).read(), expected)


@pytest.mark.parametrize(
    ("seen", "chance"),
    [([], 0.5), ([True, True], 1), ([False], 0), ([True] + [False] * 3, 0.25)],
)
def test_logistic_regression_predicts_prior_for_degenerate_training_data(
    spark, seen, chance
):
    training_df = create_local_df(
        spark, [(3.0, outcome) for outcome in seen], "size DOUBLE, outcome BOOLEAN"
    )

    model = fit_logistic_regression(training_df, ["size"], "outcome")

    assert spark.sql(
        f"SELECT {model.prediction()} FROM VALUES (9D) AS wallets(size)"
    ).first()[0] == approx(chance)


def test_rating_without_training_wallets_is_neutral(spark):
    model = fit_ridge_regression(
        create_local_df(spark, [], "size DOUBLE, rating INT"), ["size"], "rating"
    )

    assert (
        spark.sql(f"SELECT {model.score()} FROM VALUES (9D) AS wallets(size)").first()[
            0
        ]
        == 500
    )


def test_auc_gives_ties_half_weight_within_and_across_buckets(spark):
    rng = np.random.default_rng(0)
    probabilities = rng.integers(0, 21, 300) / 20
    labels = rng.random(300) < probabilities
    predictions_df = create_local_df(
        spark,
        zip(probabilities.tolist(), labels.tolist()),
        "chance DOUBLE, result BOOLEAN",
    )

    metrics = probability_auc(predictions_df, "chance", "result", ranges=4).first()

    assert metrics.roc_auc == approx(brute_force.roc_auc(probabilities, labels))
