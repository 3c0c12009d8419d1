"""Tests for score refreshes, model promotion and scoring with saved models."""

import json

import numpy as np
import pytest
from pytest import approx

from ledgerscore.errors import ModelError
from ledgerscore.plans import file_scoring, outcomes, scoring, training
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.versioned import Table
from ledgerscore.stores.score_table import ScoreHistory
from ledgerscore.vocabulary import FEATURES
from tests import brute_force
from tests.helpers import (
    Outage,
    time_at,
    index_by_key,
    run_sql_definition,
    make_log_row,
    inject_commit_failure,
    pairwise_distances,
    records,
)
from tests.small_world import ACTIVITY_MODEL_BUNDLE, LOG, write_small_dataset


def test_refresh_increments_version_recovers_from_failure_and_skips_unchanged_log(
    spark, sample_dir, tmp_path
):
    def refresh(log):
        dataset_dir = write_small_dataset(
            tmp_path / "data", sample_dir, wallet_transactions=log
        )
        return sorted(
            scoring.refresh_scores(spark, dataset_dir, tmp_path / "out").collect()
        )

    initial_history = refresh(LOG[:2])
    assert initial_history == refresh(LOG[:2]) == [("ann", 1, None, 100, None)]
    with inject_commit_failure(3), pytest.raises(Outage):
        refresh(LOG[:4])
    assert ScoreHistory(spark, tmp_path / "out").read().collect() == initial_history

    history = refresh([*LOG[:4], make_log_row("back-dated", time_at(days=-40))])

    assert history == [
        *[("ann", 1, 2, 100, None), ("ann", 2, None, 900, 100)],
        *[("back-dated", 3, None, 100, None), ("bob", 2, None, 100, None)],
    ]
    published = ScoreHistory(spark, tmp_path / "out").scores.read().collect()
    assert sorted(published) == [
        ("ann", 2, 900),
        ("back-dated", 3, 100),
        ("bob", 2, 100),
    ]


def test_candidate_is_promoted_only_when_auc_improves(spark, sample_dir, tmp_path):
    inverted_bundle = ACTIVITY_MODEL_BUNDLE | {"centroids": [[4.0], [1.0]]}
    labels = [
        ("ann", False, None, False),
        ("bob", True, None, False),
        ("cy", None, None, False),
    ]
    dataset_dir = write_small_dataset(
        tmp_path / "data",
        sample_dir,
        model_bundles=[inverted_bundle],
        wallet_labels=labels,
    )

    first_run = outcomes.retrain_and_promote(spark, dataset_dir, tmp_path).collect()
    outcomes.retrain_and_promote(spark, dataset_dir, tmp_path)

    assert {row.walletaddress: row.current_score for row in first_run} == {
        "ann": 100,
        "bob": 900,
        "cy": 900,
    }
    assert all(
        row.promoted and row.credit_score == row.candidate_score for row in first_run
    )
    decisions = (
        Table(spark, tmp_path / "decisions")
        .read()
        .select("current_auc", "candidate_auc", "promoted")
    )
    assert sorted(decisions.collect()) == [(0, 1, True), (1, 1, False)]
    previous, promoted = (
        ModelFolder(spark, version.path).load()
        for version in ModelFolder(spark, tmp_path / "live").versions
    )
    assert (
        previous.centroids == inverted_bundle["centroids"]
        and len(promoted.centroids) == 3
    )


def test_training_on_external_features_uses_all_36_features(
    spark, sample_dir, tmp_path
):
    extra_features = [
        "account_age_days",
        "reputation",
        "deposit_value",
        "borrow_value",
        "repay_value",
        "redeem_value",
    ]
    feature_names = [*FEATURES, *extra_features, "liquidation_value", "net_debt_now"]
    market_features = index_by_key(
        run_sql_definition(sample_dir, "market_value_wallet_features")
    )
    rows = [
        row | market_features[row["walletaddress"]]
        for row in run_sql_definition(sample_dir, "attach_offchain_features")
    ]

    actual = index_by_key(
        training.train_on_external_features(spark, sample_dir, tmp_path)
    )

    model = ModelFolder(spark, tmp_path).load()
    scaled = brute_force.standardize(brute_force.to_matrix(rows, feature_names))
    _, variance_ratios = brute_force.compute_principal_components(scaled)
    expected_clusters = pairwise_distances(
        scaled @ np.transpose(model.pca_components), model.centroids
    ).argmin(axis=1)
    assert model.feature_names == feature_names
    assert [
        actual[row["walletaddress"]]["cluster_id"] for row in rows
    ] == expected_clusters.tolist()
    [pca_summary] = {
        (row["components"], row["kept_variance"]) for row in actual.values()
    }
    assert pca_summary == approx((len(variance_ratios), variance_ratios.sum()))


def test_saved_predictors_reproduce_training_predictions_on_exported_events(
    spark, sample_dir, tmp_path
):
    field_mapping = {
        "userWallet": "user_wallet",
        "timestamp": "timestamp_ms",
        "action": "action_name",
    }
    exported = [
        {key: row[column] for key, column in field_mapping.items()}
        | {"actionData": json.loads(row["action_data"])}
        for row in LOG
    ]
    files = [
        (1, "log.json", time_at(), json.dumps(exported)),
        (2, "cut.json", time_at(), "["),
    ]
    dataset_dir = write_small_dataset(
        tmp_path / "data", sample_dir, transaction_files=files
    )
    expected = index_by_key(
        outcomes.predict_analyst_rating(spark, dataset_dir, tmp_path / "rating_model")
    )
    logistic_model = {
        "intercept": 0,
        "feature_names": ["retired", "total_transactions"],
        "weights": [5, 1],
        "is_logistic": True,
    }
    ModelFolder(spark, tmp_path / "liquidation_model").save_pieces(
        {"model": logistic_model}
    )

    scored = index_by_key(
        file_scoring.score_with_saved_predictors(spark, dataset_dir, tmp_path)
    )

    assert {wallet: row["credit_score"] for wallet, row in scored.items()} == {
        "ann": 200,
        "bob": 333,
        "cy": 333,
    }
    assert all(
        row["predicted_score"] == approx(expected[wallet]["predicted_score"])
        for wallet, row in scored.items()
    )
    assert [
        row["status"] for row in records(Table(spark, tmp_path / "rejected").read())
    ] == ["unreadable"]
    ModelFolder(spark, tmp_path / "liquidation_model").save_pieces(
        {"model": logistic_model | {"weights": None}}
    )
    with pytest.raises(ModelError, match="missing its weights"):
        file_scoring.score_with_saved_predictors(spark, dataset_dir, tmp_path)
