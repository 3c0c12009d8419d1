"""Tests for scoring with a manually defined model and for model persistence."""

import shutil
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pytest import approx

from ledgerscore.errors import ModelError
from ledgerscore.model import ScoreBand, ScoringModel
from ledgerscore.operators.diagnostics import explain_scores
from ledgerscore.operators.scoring import apply_model, point_array_expr, score_features
from ledgerscore.plans import analysis, scoring
from ledgerscore.plans.inputs import Inputs
from ledgerscore.sources.model_store import ARTIFACT_FIELDS, ModelFolder
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import Table
from ledgerscore.stores.score_table import ScoreTable
from tests.helpers import (
    assert_same_rows,
    time_at,
    index_by_key,
    list_files_recursively,
    make_log_row,
    write_tables,
)

# Clusters 0 and 2 share a centroid, cluster 4 has no score band, and the third input is not a known feature.
MODEL = ScoringModel(
    feature_names=["total_transactions", "count_borrow", "not_a_feature"],
    scaler_means=[2.0, 0.0, 0.0],
    scaler_scales=[1.0, 0.5, 1.0],
    pca_means=[0.0, 0.0, 0.0],
    pca_components=[[0.6, 0.8, 0.0], [-0.8, 0.6, 0.0]],
    centroids=[[-0.6, 0.8], [1.0, 2.0], [-0.6, 0.8], [3.0, -1.0], [0.6, -0.8]],
    score_bands={
        0: ScoreBand(100, 101),
        1: ScoreBand(400, 599),
        2: ScoreBand(0, 99),
        3: ScoreBand(800, 1000),
    },
)


@pytest.fixture
def features(spark):
    rows = [
        ("busy", 1.0, 5, 9),
        ("borrower", 1.0, 1, 9),
        ("unbanded", 0.0, 3, 9),
        ("tied", float("nan"), 1, 9),
    ]
    return create_local_df(
        spark,
        rows,
        "walletaddress STRING, count_borrow DOUBLE, total_transactions BIGINT, unused INT",
    )


def test_score_features_assigns_expected_clusters_and_scores(features):
    assert sorted(score_features(features, MODEL).collect()) == [
        ("borrower", 1, 500, "band"),
        ("busy", 3, 900, "band"),
        ("tied", 0, 100, "band"),
        ("unbanded", 4, 500, "neutral"),
    ]


def test_projection_is_centered_on_pca_means(features):
    model = replace(MODEL, pca_means=[1.0, 0.0, 7.0])

    points = index_by_key(
        apply_model(features, model).selectExpr(
            "walletaddress", point_array_expr(model)
        )
    )

    assert points["busy"]["point"] == approx([2.8, -0.4])


@pytest.mark.parametrize("piece", ["pca_components", "centroids"])
def test_model_without_components_or_centroids_returns_neutral_scores(features, piece):
    scores_df = score_features(features, replace(MODEL, **{piece: []}).checked("test"))

    assert {row[1:] for row in scores_df.collect()} == {(None, 500, "neutral")}


def test_single_centroid_model_has_no_runner_up_cluster(features):
    row = index_by_key(
        explain_scores(features, replace(MODEL, centroids=[[3.4, -0.2]]))
    )["busy"]

    assert list(row.values())[3:] == [
        approx(1),
        None,
        None,
        None,
        list(MODEL.feature_names),
    ]


@pytest.mark.parametrize(
    "changes",
    [
        {"feature_names": []},
        {"scaler_means": []},
        {"scaler_scales": [1.0, 0.0, 1.0]},
        {"pca_means": [0.0, float("nan"), 0.0]},
        {"pca_components": [[1.0], [1.0]]},
        {"centroids": [[1.0]]},
    ],
)
def test_save_rejects_invalid_model(spark, tmp_path, changes):
    with pytest.raises(ModelError, match="unusable"):
        ModelFolder(spark, tmp_path).save(replace(MODEL, **changes))

    assert not list_files_recursively(tmp_path)


def test_builds_model_from_fitted_estimators():
    scaler = SimpleNamespace(
        mean_=np.array(MODEL.scaler_means), scale_=np.array(MODEL.scaler_scales)
    )
    pca = SimpleNamespace(
        mean_=np.zeros(3), components_=np.array(MODEL.pca_components), whiten=False
    )
    kmeans = SimpleNamespace(cluster_centers_=np.array(MODEL.centroids))
    bands = {
        np.int32(key): {"min": band.min_score, "max": band.max_score}
        for key, band in MODEL.score_bands.items()
    }

    assert (
        ScoringModel.from_estimators(MODEL.feature_names, scaler, pca, kmeans, bands)
        == MODEL
    )
    assert ScoringModel.from_estimators(
        MODEL.feature_names, scaler, pca, None, {}
    ).is_neutral


def test_load_returns_latest_saved_model_unchanged(spark, tmp_path):
    latest_model = replace(
        MODEL, scaler_means=[1 / 3, 1e-300, 3.0959e30], normalized_amounts=True
    )

    ModelFolder(spark, tmp_path).save(MODEL)
    ModelFolder(spark, tmp_path).save(latest_model)

    assert ModelFolder(spark, tmp_path).load() == latest_model


@pytest.mark.parametrize("piece", ARTIFACT_FIELDS)
def test_load_error_identifies_missing_artifact(spark, tmp_path, piece):
    ModelFolder(spark, tmp_path / "whole").save(MODEL)
    [version_dir] = (tmp_path / "whole").glob("0*")
    shutil.copytree(
        version_dir,
        tmp_path / "partial",
        ignore=shutil.ignore_patterns(f"{piece}.json"),
    )

    with pytest.raises(ModelError, match=f"missing its {piece}$"):
        ModelFolder(spark, tmp_path / "partial").load()


def test_saves_only_usable_bundles_and_logs_unusable_ones(
    spark, sample_dir, tmp_path, caplog
):
    report = analysis.check_model_bundles(spark, sample_dir, tmp_path).collect()

    usable_names = {row.model_name for row in report if row.status != "unusable"}
    assert {model_dir.name for model_dir in tmp_path.iterdir()} == {
        f"model-{name}" for name in usable_names
    }
    assert all(
        row.model_name in caplog.text
        for row in report
        if row.model_name not in usable_names
    )
    assert (
        ModelFolder(spark, tmp_path / "model-current").load()
        == Inputs(spark, sample_dir).model
    )


def test_logs_features_dropped_by_model(spark, sample_dir, caplog):
    analysis.standardize_features(spark, sample_dir)

    assert "std_deposit_amount" in caplog.text


@pytest.mark.parametrize("name", ["no_such_model", "lost_scaler"])
def test_no_scores_are_written_without_a_usable_model(
    spark, sample_dir, tmp_path, name
):
    with pytest.raises(ModelError, match=name):
        scoring.score_wallets(spark, sample_dir, tmp_path, model=name)

    assert not list_files_recursively(tmp_path)


def test_rerun_overwrites_score_table_and_empty_result_skips_write(
    spark, sample_dir, tmp_path
):
    def run_scoring(wallet):
        input_dir = write_tables(
            tmp_path / str(wallet),
            sample_dir,
            wallet_transactions=[make_log_row(wallet)],
        )
        return scoring.score_wallets(spark, input_dir, tmp_path / "scores")

    assert run_scoring(None).isEmpty() and not (tmp_path / "scores").exists()
    run_scoring("first")
    run_scoring("second")
    assert list(index_by_key(Table(spark, tmp_path / "scores").read())) == ["second"]


def test_single_month_rerun_preserves_other_history_partitions(
    spark, sample_dir, tmp_path
):
    def run_history_job(wallet, **options):
        log_rows = [make_log_row(wallet, time_at(days=days)) for days in (0, 31, 62)]
        input_dir = write_tables(
            tmp_path / wallet, sample_dir, wallet_transactions=log_rows
        )
        return scoring.monthly_score_history(
            spark, input_dir, tmp_path / "history", **options
        )

    run_history_job("old")
    rows = sorted(run_history_job("new", only_month=date(2024, 4, 15)).collect())

    assert [(row.snapshot_month.month, row.walletaddress) for row in rows] == [
        (3, "old"),
        (4, "new"),
        (5, "old"),
    ]


def test_score_table_logs_changes_once(spark, tmp_path):
    def scores(**by_wallet):
        return create_local_df(
            spark, by_wallet.items(), "walletaddress STRING, credit_score INT"
        )

    table = ScoreTable(spark, tmp_path)
    table.refresh(scores(same=100, moved=300), run=1)
    table.refresh(scores(same=100, moved=700, new=500), run=2)
    files_before_rerun = list_files_recursively(tmp_path)
    ScoreTable(spark, tmp_path).refresh(scores(same=100, moved=700, new=500), run=2)

    assert list_files_recursively(tmp_path) == files_before_rerun
    assert sorted(table.read().collect()) == [
        ("moved", 700, 300, "updated", 2),
        ("new", 500, None, "inserted", 2),
        ("same", 100, 100, "unchanged", 1),
    ]
    assert_same_rows(
        table.change_log.read().select(table.read().columns),
        table.read().filter("changed_in_run = 2"),
    )
