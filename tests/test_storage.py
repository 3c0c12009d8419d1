"""Tests for versioned tables and scratch directories: reruns, mid-write failures and restarts."""

from itertools import permutations
from types import SimpleNamespace

import pytest

from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.quality import deduplicate_transactions, merge_deliveries
from ledgerscore.operators.summaries import aggregate_event_facts
from ledgerscore.plans import features, ingest
from ledgerscore.sources.filesystem import Storage
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import (
    DELTA,
    FULL,
    TOMBSTONE_COLUMN,
    KeyedTable,
    Table,
)
from ledgerscore.sources.workspace import materialize, scratch_scope, get_shared_folder
from ledgerscore.stores.feature_store import FeatureStore
from ledgerscore.stores.score_table import ScoreHistory
from tests.helpers import (
    Outage,
    assert_same_rows,
    time_at,
    run_sql_definition,
    make_events_df,
    list_files_recursively,
    make_log_df,
    make_log_row,
    inject_commit_failure,
    records,
    write_tables,
)
from tests.test_plans import get_plan_operators, explain_plan


def make_key_value_df(spark, **values):
    return create_local_df(spark, values.items(), "name STRING, value INT")


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(make_key_value_df(spark, a=1), "first")
    failing_df = spark.range(9).selectExpr(
        "'b' AS name", "IF(id < 8, 2, raise_error('broken row')) AS value"
    )

    with pytest.raises(Exception, match="broken row"):
        table.replace(failing_df, "second")

    assert dict(Table(spark, tmp_path).read().collect()) == {"a": 1}
    table.replace(make_key_value_df(spark, b=2), "second")
    assert dict(table.read().collect()) == {"b": 2}


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = Table(spark, tmp_path)
    table.replace(make_key_value_df(spark, a=1))
    files_before = list_files_recursively(tmp_path)

    table.replace(make_key_value_df(spark, b=2))

    assert files_before < list_files_recursively(tmp_path)


def test_append_is_idempotent_per_batch_label(spark, tmp_path):
    for label in ("2024-01", "2024-02", "2024-01"):
        Table(spark, tmp_path).append(make_key_value_df(spark, a=1), label)

    assert Table(spark, tmp_path).read().count() == 2


def test_rejects_path_traversal_in_batch_label(spark, tmp_path):
    with pytest.raises(ValueError, match="batch label"):
        Table(spark, tmp_path).append(make_key_value_df(spark, a=1), "../elsewhere")


@pytest.mark.parametrize(
    ("threshold", "kinds"), [(1 << 20, [FULL] * 4), (0, [FULL, DELTA, DELTA, FULL])]
)
def test_upsert_results_match_for_full_rewrites_and_deltas(
    spark, tmp_path, threshold, kinds
):
    table = KeyedTable(
        spark, tmp_path, ["name"], rewrite_below_bytes=threshold, max_deltas=2
    )
    steps = [
        (make_key_value_df(spark, a=1, b=1, c=1), {"a": 1, "b": 1, "c": 1}),
        (
            make_key_value_df(spark, a=None, b=0).selectExpr(
                "*", f"name = 'b' AS {TOMBSTONE_COLUMN}"
            ),
            {"a": None, "c": 1},
        ),
        (make_key_value_df(spark, d=3), {"a": None, "c": 1, "d": 3}),
        (make_key_value_df(spark, b=4, d=4), {"a": None, "b": 4, "c": 1, "d": 4}),
    ]
    for updates_df, expected in steps:
        table.upsert(updates_df)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert dict(
            table.read()
            .join(make_key_value_df(spark, a=0, z=0), "name", "semi")
            .collect()
        ) == {"a": expected["a"]}
    assert [version.kind for version in table.versions] == kinds


def test_table_instance_deletes_only_its_own_outdated_versions(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["name"]).upsert(
        make_key_value_df(spark, earlier=0), "0"
    )
    table = KeyedTable(spark, tmp_path, ["name"], kept_rewrites=2)

    for batch in (1, 2, 3, 4, 1):
        table.upsert(make_key_value_df(spark, later=batch), str(batch))

    assert [(tmp_path / version.name).exists() for version in table.versions] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert dict(KeyedTable(spark, tmp_path, ["name"]).read().collect()) == {
        "earlier": 0,
        "later": 4,
    }


@pytest.mark.parametrize("order", list(permutations(range(3)))[1::2])
def test_upsert_keeps_latest_delivery_regardless_of_batch_order(spark, tmp_path, order):
    deliveries = [
        make_log_row(wallet, tx_id=1, ingested_at=time_at(days=day))
        for day, wallet in enumerate(["first", "second", None])
    ]
    table = KeyedTable(
        spark, tmp_path, ["tx_id"], merge=merge_deliveries, rewrite_below_bytes=0
    )

    for index in (*order, order[0]):
        table.upsert(
            deduplicate_transactions(make_log_df(spark, [deliveries[index]] * 2))
        )

    latest_df = deduplicate_transactions(make_log_df(spark, deliveries[2:]))
    assert_same_rows(
        table.read(),
        [row | {"first_ingested_at": time_at()} for row in records(latest_df)],
    )


def test_backfill_merges_malformed_deliveries_and_defers_compaction_to_next_run(
    spark, sample_dir, tmp_path
):
    log_rows = [
        *(
            make_log_row(wallet, time_at(days=days), tx_id=-1)
            for days, wallet in [(0, "first"), (31, "second"), (62, None)]
        ),
        *(make_log_row("no id", time_at(days=days), tx_id=None) for days in (1, 32)),
        *[make_log_row("", None, None, action_data=None)] * 2,
    ]

    for rows, kinds in [
        (log_rows, [FULL, DELTA, DELTA]),
        ([*log_rows, make_log_row("new", time_at(days=99))], [FULL]),
    ]:
        input_dir = write_tables(
            tmp_path / "data", sample_dir, wallet_transactions=rows
        )
        merged_df = ingest.merge_transaction_deliveries(
            spark, input_dir, tmp_path / "state"
        )

        assert_same_rows(
            merged_df, run_sql_definition(input_dir, "merge_transaction_deliveries")
        )
        assert [
            version.kind for version in Table(spark, tmp_path / "state").live_versions()
        ] == kinds


def test_backfill_respects_max_deltas(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["name"], max_deltas=2, is_backfill=True)

    for value in range(5):
        table.upsert(make_key_value_df(spark, a=value))

    assert [version.kind for version in table.versions] == [
        FULL,
        DELTA,
        DELTA,
        FULL,
        DELTA,
    ]
    assert table.read().collect() == [("a", 4)]


def test_incremental_feature_store_matches_full_recompute(spark, tmp_path):
    batches = [
        [
            make_log_row("a", time_at(), amount="1"),
            make_log_row("b", time_at(), amount="inf"),
            make_log_row("idle", time_at()),
        ],
        [
            make_log_row("a", time_at(hours=1), amount="5"),
            make_log_row("b", time_at(days=70), amount="2", token="BBB"),
        ],
        [
            make_log_row("a", time_at(days=-3), amount="9"),
            make_log_row(None, time_at(days=99)),
        ],
    ]
    store = FeatureStore(spark, tmp_path)

    for batch_id in (0, 1, 1, 2, 0):
        store.put(
            make_events_df(spark, batches[batch_id]), str(batch_id), str(batch_id)
        )

    assert len(store.facts.live_versions()) == 3
    assert_same_rows(
        store.features().drop("last_batch"),
        wallet_features(make_events_df(spark, sum(batches, []))),
    )


def test_feature_query_scans_stored_facts_once(spark, tmp_path):
    store = FeatureStore(spark, tmp_path)
    for day in (1, 2):
        store.put(
            make_events_df(spark, [make_log_row("a", time_at(days=day))]),
            str(day),
            str(day),
        )

    assert get_plan_operators(explain_plan(store.features())).count("Scan") == 1


def test_recency_uses_current_max_timestamp_of_selected_batches(spark, tmp_path):
    batches = {
        "empty": [],
        "untimed": [make_log_row("a", None)],
        "replaced": [make_log_row("a", time_at(days=2))] * 2,
        "unowned": [make_log_row(None, time_at(days=9))],
    }
    store = FeatureStore(spark, tmp_path)
    store.put(
        make_events_df(spark, [make_log_row("a", time_at(days=99))]),
        "replaced",
        "outdated",
    )
    for batch, rows in batches.items():
        store.put(make_events_df(spark, rows), batch, batch)

    for count in range(1, len(batches) + 1):
        selected_batches = list(batches)[:count]
        expected_df = wallet_features(
            make_events_df(
                spark, [row for batch in selected_batches for row in batches[batch]]
            )
        )
        assert_same_rows(
            FeatureStore(spark, tmp_path)
            .features(batches=selected_batches)
            .drop("last_batch"),
            expected_df,
        )


def test_recency_includes_facts_committed_without_max_timestamp(spark, tmp_path):
    first_batch = [make_log_row(None, time_at(days=9))]
    second_batch = [make_log_row("a", time_at())]
    store = FeatureStore(spark, tmp_path)
    store.facts.replace_partitions(
        aggregate_event_facts(make_events_df(spark, first_batch)).selectExpr(
            "*", "'1' AS batch"
        ),
        ["1"],
    )

    store.put(make_events_df(spark, second_batch), "2", "2")

    assert store.features().first().last_transaction_recency_days == 9


def test_refresh_does_not_read_history_of_previous_runs(spark, tmp_path):
    def scores(**values):
        return make_key_value_df(spark, **values).toDF("walletaddress", "credit_score")

    table = ScoreHistory(spark, tmp_path)
    table.refresh(scores(a=100, b=100), {"log": 1})
    # Deliberately corrupt the history files so that any attempt to read them fails.
    for path in tmp_path.glob("history/*/*.parquet"):
        path.write_bytes(b"spoiled")

    table.refresh(scores(a=900, b=100), {"log": 2})
    table.refresh(scores(a=900, b=100), {"log": 3})

    assert sorted(table.scores.read().collect()) == [("a", 2, 900), ("b", 1, 100)]


@pytest.mark.parametrize(
    "job", [features.incremental_wallet_features, ingest.merge_transaction_deliveries]
)
def test_monthly_jobs_resume_after_failure_and_reprocess_months_with_new_rows(
    spark, sample_dir, tmp_path, job
):
    log_rows = [
        make_log_row("wallet", time_at(days=days), amount=str(days))
        for days in (0, 1, 31, 62)
    ]
    input_dir = write_tables(
        tmp_path / "data", sample_dir, wallet_transactions=log_rows
    )
    output_dir = tmp_path / "state"

    with inject_commit_failure(2), pytest.raises(Outage):
        job(spark, input_dir, output_dir)
    assert [version.batch[:10] for version in Table(spark, output_dir).versions] == [
        "2024-03-01"
    ]

    assert_same_rows(
        job(spark, input_dir, output_dir), run_sql_definition(input_dir, job.__name__)
    )
    assert len(Table(spark, output_dir).versions) == 3

    updated_dir = write_tables(
        tmp_path / "grown",
        sample_dir,
        wallet_transactions=[*log_rows, make_log_row("wallet", time_at(days=63))],
    )
    assert_same_rows(
        job(spark, updated_dir, output_dir),
        run_sql_definition(updated_dir, job.__name__),
    )
    assert len(Table(spark, output_dir).versions) == 4


@pytest.mark.parametrize(
    "job", [features.incremental_wallet_features, ingest.merge_transaction_deliveries]
)
def test_monthly_jobs_process_backdated_rows_and_duplicate_timestamps(
    spark, sample_dir, tmp_path, job
):
    log_rows = [
        make_log_row("first", time_at(days=1)),
        make_log_row("first", time_at(days=9)),
    ]
    job(
        spark,
        write_tables(tmp_path / "data", sample_dir, wallet_transactions=log_rows),
        tmp_path / "state",
    )

    new_rows = [
        make_log_row("back-dated", time_at()),
        make_log_row("same time", time_at(days=9)),
        log_rows[0],
    ]
    updated_dir = write_tables(
        tmp_path / "grown", sample_dir, wallet_transactions=log_rows + new_rows
    )

    assert_same_rows(
        job(spark, updated_dir, tmp_path / "state"),
        run_sql_definition(updated_dir, job.__name__),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))

    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        return materialize(spark.range(3)).inputFiles()[0]

    exists = Storage(spark, get_shared_folder(spark)).exists
    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        outer_file = write_scratch_file()
        with pytest.raises(Outage), scratch_scope(spark):
            inner_file = write_scratch_file()
            raise Outage
        assert exists(outer_file) and not exists(inner_file)

    assert (
        exists(unscoped_file)
        and exists(write_scratch_file())
        and not exists(outer_file)
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
