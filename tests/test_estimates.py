"""Tests that approximate results stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from ledgerscore.operators import sketches
from ledgerscore.operators.kmeans import Clustering, compute_cluster_stats
from ledgerscore.operators.neighbours import (
    KDTreeNode,
    find_nearest_cells,
    find_nearest_wallets,
)
from ledgerscore.operators.silhouette import estimate_euclidean_silhouettes
from ledgerscore.plans import analysis, monitoring, review
from ledgerscore.sources.tables import create_local_df
from ledgerscore.vocabulary import FEATURES
from tests import brute_force
from tests.helpers import (
    index_by_key,
    run_sql_definition,
    pairwise_distances,
    records,
    run_sql,
)


def count_rows_per_day_and_wallet(data_dir):
    daily_counts = defaultdict(Counter)
    for row in run_sql_definition(data_dir, "clean_transactions"):
        if row["walletaddress"] is not None and row["event_date"]:
            daily_counts[row["event_date"]][row["walletaddress"]] += 1
    return dict(daily_counts)


def generate_events(spark, num_rows, wallet_expr, day_expr="0"):
    """Generate events whose wallet and day are SQL expressions over the row number ``id``."""
    return spark.range(num_rows, numPartitions=7).selectExpr(
        f"string({wallet_expr}) AS walletaddress",
        f"timestamp_seconds(({day_expr}) * 86400) AS event_time",
        f"date_from_unix_date(int({day_expr})) AS event_date",
    )


def assert_near_neighbours(rows, wallets, points, query_wallets, slack, k=5):
    wallet_index = {wallet: index for index, wallet in enumerate(wallets)}
    neighbours_by_wallet = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["neighbour_rank"]):
        neighbours_by_wallet[row["walletaddress"]].append(row)
    assert set(neighbours_by_wallet) == set(query_wallets) & set(wallets)
    for wallet, neighbours in neighbours_by_wallet.items():
        distances = np.linalg.norm(points - points[wallet_index[wallet]], axis=1)
        exact = np.sort(np.delete(distances, wallet_index[wallet]))[:k]
        actual = [row["distance"] for row in neighbours]
        assert [row["neighbour_rank"] for row in neighbours] == list(
            range(1, len(exact) + 1)
        )
        assert len({row["neighbour_wallet"] for row in neighbours} - {wallet}) == len(
            exact
        )
        assert (
            actual
            == sorted(actual)
            == approx(
                [distances[wallet_index[row["neighbour_wallet"]]] for row in neighbours]
            )
        )
        assert np.all(actual <= (1 + slack) * exact + 1e-8)


def test_active_wallet_counts_are_exact_at_low_cardinality(spark, data_dir):
    daily_counts = count_rows_per_day_and_wallet(data_dir)

    actual = index_by_key(
        monitoring.approx_active_wallets(spark, data_dir), "event_date"
    )

    assert set(actual) == set(daily_counts)
    for day, row in actual.items():
        assert row["tx_count"] == daily_counts[day].total()
        for window in (1, 7, 30):
            wallets = set().union(
                *(
                    daily_counts.get(day - timedelta(days=offset), ())
                    for offset in range(window)
                )
            )
            assert row[f"wallets_{window}d"] == len(wallets)


def test_active_wallet_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    events = generate_events(spark, 300_000, "id % 150000", "id div 100000")

    baseline = sorted(
        sketches.estimate_active_wallets(events).drop("tx_count").collect()
    )
    duplicated = sorted(
        sketches.estimate_active_wallets(events.union(events).repartition(5))
        .drop("tx_count")
        .collect()
    )

    assert [row.wallets_1d for row in baseline] == approx([100_000] * 3, rel=0.03)
    assert [row.wallets_7d for row in baseline] == approx(
        [100_000, 150_000, 150_000], rel=0.03
    )
    assert duplicated == baseline


def test_heavy_hitters_are_exact_at_low_cardinality(spark, data_dir):
    expected = [
        (day, wallet, counts.total(), row_count)
        for day, counts in count_rows_per_day_and_wallet(data_dir).items()
        for wallet, row_count in counts.items()
        if 100 * row_count >= counts.total()
    ]

    assert sorted(
        monitoring.approx_busiest_wallets(spark, data_dir).collect()
    ) == sorted(expected)


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    wallet_expr = "CASE WHEN id % 1000 < 10 THEN -1 WHEN id % 1000 < 18 THEN -2 WHEN id % 1000 < 351 THEN -3 ELSE id END"

    actual = index_by_key(
        sketches.find_heavy_hitter_wallets(generate_events(spark, 400_000, wallet_expr))
    )

    assert set(actual) == {"-1", "-3"}
    assert 4000 <= actual["-1"]["estimated_rows"] <= 4400
    assert 133_200 <= actual["-3"]["estimated_rows"] <= 133_600


def test_feature_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    population = brute_force.population(data_dir)

    rows = records(analysis.approx_feature_quantiles(spark, data_dir))

    assert len(rows) == len(set(population.scores)) * 28 * 6
    for row in rows:
        values = np.sort(
            population.features[
                population.scores == row["credit_score"], FEATURES.index(row["feature"])
            ]
        )
        ranks = 1 + np.flatnonzero(
            np.isclose(values, row["estimate"], rtol=1e-9, atol=0)
        )
        assert row["wallets"] == len(values)
        assert (
            np.abs(ranks - row["percentile"] * len(values) / 100).min()
            <= 0.001 * len(values) + 1
        )


def test_large_group_quantiles_are_within_rank_error(spark):
    wallets = spark.range(500_000, numPartitions=50).selectExpr(
        "1 AS level", "1 + id * 7919 % 500000 AS place"
    )

    for row in sketches.estimate_feature_quantiles(
        wallets, "level", ["place"]
    ).collect():
        assert row.estimate == approx(row.percentile * 5000, abs=500)


def test_silhouettes_of_small_clusters_are_exact(spark, data_dir):
    population = brute_force.population(data_dir)
    exact = brute_force.compute_silhouettes(population.points, population.clusters, 1)

    actual = index_by_key(
        analysis.approx_euclidean_silhouette(spark, data_dir), "cluster_id"
    )

    assert set(actual) == set(population.clusters)
    for cluster, row in actual.items():
        assert row["wallets"] == np.sum(population.clusters == cluster)
        assert row["silhouette"] == approx(
            exact[population.clusters == cluster].mean(), abs=1e-6
        )


def test_silhouettes_from_few_landmarks_are_robust_to_heavy_tails(spark):
    points = np.random.default_rng(0).pareto(1.1, (3000, 3))
    centroids = np.array([[0.0, 0, 0], [6, 0, 0], [0, 6, 6]])
    labels = pairwise_distances(points, centroids).argmin(axis=1)
    rows = zip(map(str, range(len(points))), labels.tolist(), points.tolist())
    df = create_local_df(
        spark, rows, "walletaddress STRING, cluster_id INT, point ARRAY<DOUBLE>"
    )

    estimates = estimate_euclidean_silhouettes(
        df, compute_cluster_stats(df, [Clustering(centroids)])[0], landmarks=300
    )

    exact = brute_force.compute_silhouettes(points, labels, 1)
    assert estimates == approx(
        {cluster: exact[labels == cluster].mean() for cluster in range(3)}, abs=0.03
    )


def test_similar_wallets_are_within_distance_tolerance(spark, data_dir):
    population = brute_force.population(data_dir)
    query_wallets = run_sql(data_dir, "FROM review_requests")[
        "walletaddress"
    ].to_pylist()

    rows = records(review.approx_similar_wallets(spark, data_dir))

    assert_near_neighbours(
        rows, population.wallets, population.points, query_wallets, slack=0.1
    )
    scores = dict(zip(population.wallets, population.scores))
    assert all(
        row["neighbour_score"] == scores[row["neighbour_wallet"]] for row in rows
    )


@pytest.mark.parametrize(
    ("scattered", "equal", "slack"), [(2000, 1000, 0), (2000, 1000, 0.1), (2, 1, 0)]
)
def test_neighbour_search_handles_many_cells_and_duplicate_points(
    spark, scattered, equal, slack
):
    points = np.vstack(
        [
            np.random.default_rng(0).standard_cauchy((scattered, 5)).round(1),
            np.zeros((equal, 5)),
        ]
    )
    wallets = [f"wallet{i}" for i in range(len(points))]
    rows = [(wallet, 500, point) for wallet, point in zip(wallets, points.tolist())]
    df = create_local_df(
        spark, rows, "walletaddress STRING, credit_score INT, point ARRAY<DOUBLE>"
    )

    neighbours = records(find_nearest_wallets(df, 5, df, slack=slack, cell_size=100))

    assert_near_neighbours(neighbours, wallets, points, wallets, slack)


def test_cell_visits_per_wallet_stay_bounded_at_10x_scale():
    mean_visits = []
    for num_wallets in (4000, 40_000):
        points = np.random.default_rng(0).normal(size=(num_wallets, 11))
        search_radii = np.sort(pairwise_distances(points, points[:200]), axis=0)[5]
        query_indices, _ = find_nearest_cells(
            KDTreeNode.around(points, 100), points[:200], search_radii, limit=16
        )
        mean_visits.append(len(query_indices) / 200)

    assert mean_visits[1] <= min(1.1 * mean_visits[0], 16)


def test_neighbour_search_is_accurate_with_limited_cell_visits(spark):
    points = (
        np.random.default_rng(0).standard_t(3, (8000, 11)) / np.arange(1, 12) ** 0.5
    )
    rows = [(str(i), 500, point) for i, point in enumerate(points.tolist())]
    df = create_local_df(
        spark, rows, "walletaddress STRING, credit_score INT, point ARRAY<DOUBLE>"
    )

    neighbours = find_nearest_wallets(
        df, 11, df.filter("int(walletaddress) < 300"), cell_size=64, max_visits=16
    ).collect()

    exact = np.sort(pairwise_distances(points, points[:300]), axis=0)
    within_bounds = [
        row.distance <= 1.1 * exact[row.neighbour_rank, int(row.walletaddress)]
        for row in neighbours
    ]
    assert len(within_bounds) == 1500 and np.mean(within_bounds) >= 0.9


@pytest.mark.parametrize(("max_visits", "slack"), [(16, 0), (16, 0.1), (1, 0.1)])
def test_neighbour_search_expands_beyond_initial_cells(spark, max_visits, slack):
    points = np.random.default_rng(0).normal(size=(8000, 11))
    rows = [(str(i), 500, point) for i, point in enumerate(points.tolist())]
    df = create_local_df(
        spark, rows, "walletaddress STRING, credit_score INT, point ARRAY<DOUBLE>"
    )
    query_df = df.filter("int(walletaddress) < 300")

    neighbours = find_nearest_wallets(
        df, 11, query_df, slack=slack, cell_size=64, max_visits=max_visits
    ).collect()

    bounds = (1 + slack) * np.sort(
        pairwise_distances(points, points[:300]), axis=0
    ) + 1e-6
    num_within_bounds = sum(
        row.distance <= bounds[row.neighbour_rank, int(row.walletaddress)]
        for row in neighbours
    )
    assert (
        num_within_bounds
        == len({(row.walletaddress, row.neighbour_wallet) for row in neighbours})
        == 1500
    )
