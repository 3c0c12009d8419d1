"""Tests for the physical plan properties required to run at scale."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest

from ledgerscore.catalog import get_jobs
from ledgerscore.operators import joins
from ledgerscore.plans.inputs import Inputs
from tests.helpers import assert_same_rows, run_sql_definition, setting


def explain_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_plan_has_two_aggregation_shuffles_and_no_join_sort_or_python_udf(
    spark, sample_dir
):
    plan, _, latest_time_subquery = explain_plan(
        Inputs(spark, sample_dir).scores
    ).partition("===== Subqueries")

    expected_operators = {
        "Scan",
        "Filter",
        "Project",
        "Generate",
        "HashAggregate",
        "Exchange",
        "AdaptiveSparkPlan",
    }
    assert set(get_plan_operators(plan)) == expected_operators
    assert get_plan_operators(plan).count("Exchange") == 2
    assert plan.count("parseJson(") == 1
    assert (
        "ReadSchema: struct<user_wallet:string,timestamp_ms:bigint,action_name:string,action_data:string>"
        in plan
    )
    assert "ReadSchema: struct<timestamp_ms:bigint>" in latest_time_subquery


@pytest.mark.parametrize(
    "name",
    [
        "wallet_transaction_gaps",
        "wallet_protocol_footprint",
        "unknown_action_report",
        "approx_active_wallets",
        "approx_busiest_wallets",
    ],
)
def test_jobs_without_amounts_prune_payload_column(spark, sample_dir, name):
    assert "action_data" not in explain_plan(get_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "value_at_historical_prices",
        "market_value_wallet_features",
        "daily_protocol_value",
        "running_token_balances",
        "debt_exposure_by_score",
        "point_in_time_scores",
        "score_migration",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_payload_filter(
    spark, sample_dir, name
):
    plan = explain_plan(get_jobs()[name](spark, sample_dir))

    assert {"CartesianProduct", "BroadcastNestedLoopJoin"}.isdisjoint(
        get_plan_operators(plan)
    )
    assert not re.search(r"^Condition :.*action_data", plan, re.MULTILINE)


def test_cutoff_predicate_is_pushed_down_to_scan(spark, sample_dir):
    plan = explain_plan(get_jobs()["liquidation_backtest"](spark, sample_dir))

    assert (
        "LessThan(timestamp_ms," in plan and "GreaterThanOrEqual(timestamp_ms," in plan
    )


@pytest.mark.parametrize(
    "name", ["wallet_drilldown", "cluster_exemplars", "attach_offchain_features"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        explain_plan(get_jobs()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalize_asset_amounts",
        "unknown_action_report",
        "wallet_drilldown",
        "point_in_time_scores",
        "rapid_redeemers",
    ],
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result_df = get_jobs()[name](spark, awkward_dir)

        assert "BroadcastExchange" not in get_plan_operators(explain_plan(result_df))
        assert_same_rows(result_df, run_sql_definition(awkward_dir, name))


def test_wallet_prefilter_avoids_shuffle_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    wallets_df = spark.range(50_000).selectExpr("string(id) AS walletaddress")

    filtered_df = joins.prefilter_by_wallets(
        wallets_df, wallets_df.filter("walletaddress LIKE '%00'")
    )

    assert "Exchange" not in get_plan_operators(
        explain_plan(filtered_df).partition("===== Subqueries")[0]
    )
    filtered_wallets = [wallet for (wallet,) in filtered_df.collect()]
    assert (
        sum(wallet.endswith("00") for wallet in filtered_wallets) == 499
        and len(filtered_wallets) < 700
    )


def test_sparse_left_join_preserves_all_rows_and_limits_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    left_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "nullif(id % 10000, 7) AS key"
    )
    lookup_df = (
        spark.range(200)
        .selectExpr("int(nullif(id % 100 * 100, 0)) AS key", "-id AS found")
        .hint("merge")
    )

    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_rows = (
            joins.sparse_left_join(left_df, lookup_df, ["key"])
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )

    assert Counter(row[:-1] for row in joined_rows) == Counter(
        map(tuple, left_df.join(lookup_df, "key", "left").collect())
    )
    join_partition_ids = {row.task for row in joined_rows if row.found is not None}
    assert sum(row.task in join_partition_ids for row in joined_rows) < 600


def test_salted_join_distributes_skewed_key_and_preserves_all_rows(spark):
    skewed_df = spark.range(32_000, numPartitions=16).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS found").hint("merge")

    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_rows = (
            joins.salted_join(skewed_df, lookup_df, ["key"])
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )

    assert Counter(row[:-1] for row in joined_rows) == Counter(
        map(tuple, skewed_df.join(lookup_df, "key", "left").collect())
    )
    assert len({row.task for row in joined_rows if row.key == 0}) >= 4


@pytest.mark.parametrize(
    "name",
    ["ingest_transaction_files", "validate_transaction_files", "explain_wallet_scores"],
)
def test_results_do_not_depend_on_ansi_mode(spark, awkward_dir, name):
    with setting(spark, "spark.sql.ansi.enabled", False):
        assert_same_rows(
            get_jobs()[name](spark, awkward_dir), run_sql_definition(awkward_dir, name)
        )
