"""Tests for amounts large enough that squared distances lose precision or overflow."""

from fractions import Fraction

import numpy as np
from pytest import approx

from ledgerscore.operators.diagnostics import explain_scores
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.scoring import assign_clusters
from ledgerscore.plans.inputs import Inputs
from ledgerscore.plans.training import train_and_save
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.tables import create_local_df
from ledgerscore.vocabulary import ACTIONS, FEATURES
from tests.helpers import index_by_key, make_events_df, make_log_row

to_fractions = np.vectorize(Fraction, otypes=[object])


def test_cluster_assignment_matches_exact_arithmetic_up_to_max_uint256(
    spark, sample_dir
):
    model = Inputs(spark, sample_dir).model
    amounts = (10**30, 10**36, 10**42, 2**256 - 1)
    log = [
        make_log_row(f"{action} {amount}", action=action, amount=str(amount))
        for action in ACTIONS
        for amount in amounts
    ]
    features = wallet_features(make_events_df(spark, log))

    explanations = index_by_key(explain_scores(features, model))

    for wallet, row in index_by_key(features).items():
        values = to_fractions([row[name] for name in model.feature_names])
        scaled = (values - to_fractions(model.scaler_means)) / to_fractions(
            model.scaler_scales
        ) - to_fractions(model.pca_means)
        distances = (
            (
                to_fractions(model.pca_components) @ scaled
                - to_fractions(model.centroids)
            )
            ** 2
        ).sum(axis=1)
        actual = explanations[wallet]
        assert [actual["cluster_id"], actual["runner_up_cluster"]] == list(
            distances.argsort()[:2]
        )


def test_distinguishes_nearly_identical_centroids_for_near_and_distant_points(spark):
    points = create_local_df(spark, [[5.0], [5 + 1e-10], [1e60], [-1e60]], "x DOUBLE")

    assigned_df = assign_clusters(points, ["x"], [[5.0], [5 + 1e-10], [0.0]])

    assert [row.cluster_id for row in assigned_df.collect()] == [0, 1, 1, 2]


def test_training_handles_amount_whose_square_overflows(spark, tmp_path):
    log = [
        make_log_row("whale", amount="1e160"),
        *(make_log_row(wallet) for wallet in "abbccc"),
    ]

    scores = index_by_key(
        train_and_save(make_events_df(spark, log), tmp_path, clusters=4)
    )

    model = ModelFolder(spark, tmp_path).load()
    index = FEATURES.index("total_deposit_amount")
    assert (model.scaler_means[index], model.scaler_scales[index]) == approx(
        (1e160 / 4, 1e160 * 3**0.5 / 4)
    )
    assert len({row["credit_score"] for row in scores.values()}) == 4
