"""Tests for streaming jobs with a file source: late data, mid-batch failures and restarts."""

from contextlib import ExitStack, contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from ledgerscore.operators.cleaning import clean_events
from ledgerscore.operators.summaries import aggregate_running_summaries
from ledgerscore.plans import scoring
from ledgerscore.plans.inputs import Inputs
from ledgerscore.sources import versioned
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.streaming import alerts, jobs
from ledgerscore.streaming.feeds import read_table_stream
from ledgerscore.streaming.intake import FileIngestion
from ledgerscore.streaming.scores import AdaptiveScores, LiveScores
from ledgerscore.streaming.sessions import WalletSessions
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    time_at,
    index_by_key,
    run_sql_definition,
    make_events_df,
    make_log_row,
    inject_commit_failure,
    records,
    write_tables,
)


class FileStreamSource:
    """A test dataset in which one table is a streaming source directory that receives Parquet files."""

    def __init__(self, root, template_dir, table="wallet_transactions"):
        self.whole = pq.read_table(f"{template_dir}/{table}.parquet")
        self.data_dir = write_tables(root / "data", template_dir, **{table: None})
        self.output_dir = root / "output"
        self.folder = root / "data" / f"{table}.parquet"
        self.folder.mkdir()

    def deliver(self, rows):
        table = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, self.whole.schema)
        )
        staging_path = self.folder / "_draft"
        pq.write_table(table, staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def run(self, spark, job, **options):
        return job(spark, self.data_dir, self.output_dir, **options)


@contextmanager
def unreadable(paths):
    """Temporarily corrupt Parquet files so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.fixture
def layered(monkeypatch):
    """Disable compaction so that keyed tables write deltas, as large tables do."""
    monkeypatch.setattr(versioned.KeyedTable, "_is_due_for_rewrite", lambda *_: False)


@pytest.mark.parametrize(
    ("job", "table", "last_commit"),
    [
        (jobs.stream_wallet_scores, "wallet_transactions", 1),
        (jobs.stream_hourly_action_volume, "wallet_transactions", 1),
        (jobs.stream_wallet_sessions, "wallet_transactions", 1),
        (jobs.stream_liquidation_alerts, "wallet_transactions", 2),
        (jobs.stream_ingest_files, "transaction_files", 1),
    ],
)
def test_batch_is_applied_exactly_once_after_failure_before_final_commit(
    spark, awkward_dir, tmp_path, layered, job, table, last_commit
):
    source = FileStreamSource(tmp_path, awkward_dir, table)
    midpoint = source.whole.num_rows // 2
    source.deliver(source.whole[:midpoint])
    source.run(spark, job)
    source.deliver(source.whole[midpoint:])

    with inject_commit_failure(last_commit), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        source.run(spark, job)

    assert_same_rows(
        source.run(spark, job), run_sql_definition(awkward_dir, job.__name__)
    )


def test_batch_scores_only_its_wallets_without_reading_score_table(
    spark, sample_dir, tmp_path, layered
):
    source = FileStreamSource(tmp_path, sample_dir)
    source.deliver(
        [
            make_log_row("ageing", time_at()),
            make_log_row("idle", time_at(hours=12)),
            make_log_row("active", time_at(hours=23)),
        ]
    )
    source.run(spark, jobs.stream_wallet_scores)
    source.deliver(
        [
            make_log_row("active", time_at(days=-9)),
            make_log_row(None, time_at(hours=24)),
        ]
    )

    with unreadable(source.output_dir.glob("scores/*/*.parquet")):
        scores_df = source.run(spark, jobs.stream_wallet_scores)

    table = LiveScores(spark, source.output_dir, Inputs(spark, sample_dir).model).scores
    assert set(index_by_key(spark.read.parquet(table.versions[-1].path))) == {"active"}
    assert sorted(row[:3] for row in scores_df.collect()) == [
        ("active", 2, 0),
        ("ageing", 1, 1),
        ("idle", 1, 0),
    ]


@pytest.mark.parametrize(
    "job", [jobs.stream_wallet_sessions, jobs.stream_liquidation_alerts]
)
def test_batch_prunes_partitions_by_event_time(
    spark, sample_dir, tmp_path, layered, job
):
    old_rows = [
        make_log_row("a", time_at(), "borrow"),
        make_log_row("a", time_at(minutes=1), "liquidationcall"),
    ]
    new_rows = [make_log_row("a", time_at(days=60), "liquidationcall")]
    source = FileStreamSource(tmp_path, sample_dir)
    source.deliver(old_rows)
    source.run(spark, job)
    source.deliver(new_rows)

    with unreadable(source.output_dir.rglob("*.parquet")):
        result_df = source.run(spark, job)

    full_input_dir = write_tables(
        tmp_path / "whole", sample_dir, wallet_transactions=old_rows + new_rows
    )
    assert_same_rows(result_df, run_sql_definition(full_input_dir, job.__name__))


def test_multi_week_session_extends_across_batches(spark, tmp_path, layered):
    job = WalletSessions(spark, tmp_path)
    for steps in (range(2), range(2, 1000), [1000]):
        job.apply(
            make_events_df(
                spark,
                [make_log_row("bot", time_at(minutes=30 * step)) for step in steps],
            ),
            str(steps[0]),
        )

    assert [list(row.values()) for row in records(job.result())] == [
        ["bot", time_at(), time_at(minutes=30_000), 1001, 0]
    ]


def test_duplicate_files_are_detected_without_reading_ingested_data(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSource(tmp_path, awkward_dir, "transaction_files")
    source.deliver(source.whole)
    source.run(spark, jobs.stream_ingest_files)
    source.deliver(
        [
            file | {"file_id": file["file_id"] + 1000}
            for file in source.whole.to_pylist()
        ]
    )

    with unreadable(source.output_dir.rglob("*.parquet")):
        result_df = source.run(spark, jobs.stream_ingest_files)

    single_delivery_rows = run_sql_definition(awkward_dir, "stream_ingest_files")
    assert_same_rows(
        result_df, [row | {"copies": 2 * row["copies"]} for row in single_delivery_rows]
    )
    rejected = [
        row
        for row in run_sql_definition(awkward_dir, "validate_transaction_files")
        if row["status"] != "ok"
    ]
    quarantined = (
        FileIngestion(spark, source.output_dir)
        .quarantine()
        .select("file_id", "status")
        .collect()
    )
    assert sorted(quarantined) == sorted(
        (row["file_id"] + offset, row["status"])
        for row in rejected
        for offset in (0, 1000)
    )


def test_rows_added_to_single_file_table_are_streamed_after_restart(
    spark, sample_dir, tmp_path
):
    log_rows = [make_log_row("a", time_at()), make_log_row("a", time_at(minutes=1))]
    jobs.stream_wallet_sessions(
        spark,
        write_tables(tmp_path / "data", sample_dir, wallet_transactions=log_rows),
        tmp_path,
    )

    updated_dir = write_tables(
        tmp_path / "data",
        sample_dir,
        wallet_transactions=[
            make_log_row("b", time_at(days=-1)),
            *log_rows,
            log_rows[0],
        ],
    )

    assert_same_rows(
        jobs.stream_wallet_sessions(spark, updated_dir, tmp_path),
        run_sql_definition(updated_dir, "stream_wallet_sessions"),
    )


def test_deduplication_drops_redeliveries_and_keeps_corrections_after_restart(
    spark, sample_dir, tmp_path
):
    original = make_log_row(None, None, "")
    source = FileStreamSource(tmp_path, sample_dir)
    source.deliver([original, original])
    source.run(spark, jobs.stream_drop_redeliveries)

    duplicate = original | {"ingested_at": time_at(days=900), "from_address": "other"}
    source.deliver([duplicate, original | {"user_wallet": "", "action_name": None}])
    rows = records(source.run(spark, jobs.stream_drop_redeliveries))

    assert len(rows) == 2 and {
        (row["user_wallet"], row["action_name"]) for row in rows
    } == {(None, ""), ("", None)}


def test_late_event_merges_two_sessions(spark, sample_dir, tmp_path):
    source = FileStreamSource(tmp_path, sample_dir)
    source.deliver(
        [
            make_log_row("a", time_at()),
            make_log_row("a", time_at(minutes=60)),
            make_log_row("a", time_at(minutes=90, milliseconds=1)),
        ]
    )
    assert source.run(spark, jobs.stream_wallet_sessions).count() == 3

    source.deliver([make_log_row("a", time_at(minutes=30), "redeemunderlying")])
    sessions = index_by_key(
        source.run(spark, jobs.stream_wallet_sessions), "session_start"
    )

    assert len(sessions) == 2
    assert list(sessions[time_at()].values()) == [
        "a",
        time_at(),
        time_at(minutes=60),
        3,
        1,
    ]


def test_running_stream_processes_new_files(spark, sample_dir, tmp_path):
    source = FileStreamSource(tmp_path, sample_dir)
    job = WalletSessions(spark, source.output_dir)
    stream_df = read_table_stream(
        spark, source.data_dir, "wallet_transactions", source.output_dir, is_live=True
    )
    [query] = job.start(clean_events(stream_df), interval="200 milliseconds")
    try:
        for minutes in (0, 20):
            source.deliver([make_log_row("a", time_at(minutes=minutes))])
            # Wait twice: the first call can return after a trigger that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()

            assert [row["session_end"] for row in records(job.result())] == [
                time_at(minutes=minutes)
            ]
    finally:
        query.stop()


def test_late_borrow_updates_existing_alert(spark, sample_dir, tmp_path):
    source = FileStreamSource(tmp_path, sample_dir)
    source.deliver([make_log_row("a", time_at(), "liquidationcall")])
    [alert] = records(source.run(spark, jobs.stream_liquidation_alerts))
    assert (alert["borrows_before"], alert["last_borrow_time"]) == (0, None)

    boundary_row = make_log_row("a", time_at(hours=-168), "borrow")
    out_of_window_rows = [
        make_log_row("a", time_at(hours=-168, milliseconds=-1), "repay"),
        make_log_row("a", time_at(milliseconds=1), "borrow"),
    ]
    source.deliver(
        [
            boundary_row,
            boundary_row,
            *out_of_window_rows,
            make_log_row("b", time_at(), "borrow"),
        ]
    )

    expected_alert = alert | {
        "borrows_before": 1,
        "last_borrow_time": time_at(hours=-168),
    }
    assert records(source.run(spark, jobs.stream_liquidation_alerts)) == [
        expected_alert
    ]


def test_alerts_process_only_events_in_lookback_window_of_affected_liquidations(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_borrowing_before = alerts.borrowing_before
    tx_ids_per_call = []

    def borrowing_before_spy(liquidations, events, look_back_ms):
        tx_ids_per_call.append(
            {row.tx_id for row in events.collect() + liquidations.collect()}
        )
        return original_borrowing_before(liquidations, events, look_back_ms)

    monkeypatch.setattr(alerts, "borrowing_before", borrowing_before_spy)
    in_window_rows = [
        make_log_row("a", time_at(days=-1), "borrow"),
        make_log_row("a", time_at(), "liquidationcall"),
    ]
    source = FileStreamSource(tmp_path, sample_dir)
    source.deliver(
        [
            *in_window_rows,
            make_log_row("a", time_at(days=-30), "borrow"),
            make_log_row("b", time_at(), "borrow"),
        ]
    )
    source.run(spark, jobs.stream_liquidation_alerts)
    source.deliver(
        [
            make_log_row("a", time_at(days=7), "repay"),
            make_log_row("b", time_at(), "repay"),
        ]
    )
    source.run(spark, jobs.stream_liquidation_alerts)

    assert tx_ids_per_call == [{row["tx_id"] for row in in_window_rows}, set()]


def test_alerts_do_not_reread_appended_batch(spark, sample_dir, tmp_path, monkeypatch):
    source = FileStreamSource(tmp_path, sample_dir)
    original_append = versioned.Table.append
    source.deliver([make_log_row("a", time_at(), "borrow")])
    source.run(spark, jobs.stream_liquidation_alerts)
    source.deliver([make_log_row("a", time_at(hours=1), "liquidationcall")])

    with ExitStack() as stack:

        def append_and_corrupt(table, *args):
            original_append(table, *args)
            stack.enter_context(
                unreadable(Path(table.versions[-1].path).rglob("*.parquet"))
            )

        monkeypatch.setattr(versioned.Table, "append", append_and_corrupt)
        [alert] = records(source.run(spark, jobs.stream_liquidation_alerts))

    assert alert["borrows_before"] == 1


@pytest.mark.parametrize("direction", [1, -1])
def test_alerts_handle_edge_cases_and_duplicates_in_either_batch_order(
    spark, sample_dir, tmp_path, direction
):
    liquidations = [
        make_log_row("a", time_at(days=days), "liquidationcall")
        for days in (-7, 0, 7, 14)
    ]
    loan_events = [
        make_log_row("a", time_at(days=days), ("borrow", "repay")[days % 2])
        for days in range(-15, 16)
    ]
    edge_case_rows = [
        *(
            make_log_row(wallet, time, "liquidationcall")
            for wallet, time in [(None, time_at()), ("a", None), ("", time_at())]
        ),
        *(
            make_log_row("a", time_at(), action, tx_id=None)
            for action in ("borrow", "liquidationcall", None)
        ),
        liquidations[1] | {"action_name": "borrow"},
        liquidations[1] | {"user_wallet": "b"},
    ]
    batches = [
        [],
        liquidations + loan_events[::3],
        loan_events,
        edge_case_rows * 2 + [liquidations[1]],
    ]
    source = FileStreamSource(tmp_path, sample_dir)

    for rows in batches[::direction]:
        source.deliver(rows)
        result_df = source.run(spark, jobs.stream_liquidation_alerts)

    full_input_dir = write_tables(
        tmp_path / "whole", sample_dir, wallet_transactions=sum(batches, [])
    )
    assert_same_rows(
        result_df, run_sql_definition(full_input_dir, "stream_liquidation_alerts")
    )


def test_late_rows_are_written_to_side_table_once_when_single_file_is_streamed_twice(
    spark, awkward_dir, tmp_path
):
    jobs.stream_hourly_action_volume(spark, awkward_dir, tmp_path)
    hourly_rows = records(
        jobs.stream_hourly_action_volume(spark, awkward_dir, tmp_path)
    )

    assert_same_rows(
        hourly_rows, run_sql_definition(awkward_dir, "stream_hourly_action_volume")
    )
    assert (
        spark.read.parquet(str(tmp_path / "late_rows")).count()
        == sum(row["late_rows"] for row in hourly_rows)
        > 0
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_centroid_update_is_idempotent_on_batch_retry(spark, sample_dir, tmp_path):
    population = brute_force.population(sample_dir)
    source = FileStreamSource(tmp_path, sample_dir)
    source.deliver(source.whole)
    with inject_commit_failure(2), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        source.run(spark, jobs.stream_adapt_segments)

    source.run(spark, jobs.stream_adapt_segments)

    cluster_means = brute_force.run_lloyd(
        population.points, population.centroids, max_passes=1
    )[0]
    adapted_model = ModelFolder(spark, source.output_dir / "models").load()
    assert np.array(adapted_model.centroids) == approx(
        (population.centroids + cluster_means) / 2
    )


def test_centroid_update_scales_with_active_wallet_fraction_and_skips_empty_batch(
    spark, sample_dir, tmp_path
):
    inputs = Inputs(spark, sample_dir)
    population = brute_force.population(sample_dir)
    job = AdaptiveScores(
        spark, tmp_path, inputs.model, inputs.table("goodness_weights")
    )
    summaries_df = aggregate_running_summaries(inputs.events)
    job.apply(summaries_df, "1")
    previous_centroids = np.array(job.model.centroids)

    job.apply(summaries_df.limit(0), "2")
    assert (
        job.model.centroids == previous_centroids.tolist()
        and len(job.models.versions) == 1
    )

    job.apply(summaries_df.filter("walletaddress < '0x4'"), "3")
    is_active = np.array(population.wallets) < "0x4"
    cluster_means = brute_force.run_lloyd(
        population.points[is_active], previous_centroids, max_passes=1
    )[0]
    assert np.array(job.model.centroids) == approx(
        previous_centroids
        + 0.5 * is_active.mean() * (cluster_means - previous_centroids)
    )


def test_adapted_scores_match_saved_model_and_are_ordered_by_goodness(
    spark, awkward_dir, tmp_path
):
    population = brute_force.population(awkward_dir)

    adapted_scores_df = jobs.stream_adapt_segments(spark, awkward_dir, tmp_path)

    common_columns = ["walletaddress", "cluster_id", "credit_score"]
    batch_scores_df = scoring.score_wallets(
        spark, awkward_dir, model=tmp_path / "models"
    )
    assert_same_rows(
        adapted_scores_df.select(common_columns), batch_scores_df.select(common_columns)
    )
    scores_by_wallet = index_by_key(adapted_scores_df)
    labels = np.array(
        [scores_by_wallet[wallet]["cluster_id"] for wallet in population.wallets]
    )
    segments = sorted(
        {
            (row["credit_score"], row["goodness"], row["cluster_id"])
            for row in scores_by_wallet.values()
        }
    )
    weights = brute_force.goodness_weights(awkward_dir)
    expected_goodness = [
        population.scaled[labels == cluster_id].mean(axis=0) @ weights
        for _, _, cluster_id in segments
    ]
    assert len(segments) > 1
    assert [goodness for _, goodness, _ in segments] == approx(
        expected_goodness
    ) and expected_goodness == sorted(expected_goodness)
