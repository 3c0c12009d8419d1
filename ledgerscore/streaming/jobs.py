"""Entry points for running streaming jobs on a folder of input tables.

Without an ``interval``, a job processes all data available since its checkpoint in ``output_dir``,
stops, and returns its result. With one, such as "1 minute", it keeps polling the table for new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators.cleaning import clean_events
from ledgerscore.plans.inputs import CURRENT_MODEL, Inputs
from ledgerscore.sources.workspace import resolve_output_folder
from ledgerscore.streaming.alerts import LiquidationAlerts
from ledgerscore.streaming.feeds import read_table_stream
from ledgerscore.streaming.intake import FileIngestion, TransactionDeduplicator
from ledgerscore.streaming.scores import AdaptiveScores, LiveScores
from ledgerscore.streaming.sessions import WalletSessions
from ledgerscore.streaming.volume import HourlyVolume


def stream_wallet_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
    interval: str | None = None,
) -> DataFrame:
    """Update every wallet's credit score as transactions stream in.

    Returns the score table, which matches the output of ``score_wallets`` on all rows processed so far.
    """
    inputs = Inputs(spark, data_dir, model)
    folder = resolve_output_folder(spark, output_dir, "stream_wallet_scores")
    job = LiveScores(spark, folder, inputs.model)
    return job.run(
        inputs.in_model_unit(_read_event_stream(inputs, folder, interval)), interval
    )


def stream_adapt_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
    learning_rate: float = 0.5,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update a model's centroids and score bands from the stream, and rescore the wallets.

    Returns each wallet's cluster, goodness, band and score under the latest model, which is saved in ``models``.
    """
    inputs = Inputs(spark, data_dir, model)
    folder = resolve_output_folder(spark, output_dir, "stream_adapt_segments")
    job = AdaptiveScores(
        spark, folder, inputs.model, inputs.table("goodness_weights"), learning_rate
    )
    return job.run(
        inputs.in_model_unit(_read_event_stream(inputs, folder, interval)), interval
    )


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest JSON files as they arrive, deduplicating by content and quarantining invalid files.

    Returns the first file ID, copy count and record summary for each distinct ingested JSON document.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_ingest_files")
    files = read_table_stream(
        spark, data_dir, "transaction_files", folder, bool(interval)
    )
    return FileIngestion(spark, folder).run(files, interval)


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the transaction stream, emitting each version of a transaction once.

    Returns all rows emitted so far. Rows are duplicates if their ID, wallet, time, action and payload
    match.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_drop_redeliveries")
    transactions = read_table_stream(
        spark, data_dir, "wallet_transactions", folder, bool(interval)
    )
    return TransactionDeduplicator(spark, folder).run(transactions, interval)


def stream_hourly_action_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate hourly transaction counts and values per action, excluding rows that arrive over a day late.

    Returns one row per UTC hour and action. Late rows are counted separately and written to ``late_rows``.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_hourly_action_volume")
    return HourlyVolume(spark, folder, inputs.table("assets")).run(
        _read_event_stream(inputs, folder, interval), interval
    )


def stream_wallet_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 30,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each wallet's transactions to distinguish occasional use from automated activity.

    Returns one row per session, including open ones. A gap of exactly ``gap_minutes`` continues a session.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_wallet_sessions")
    return WalletSessions(spark, folder, gap_minutes).run(
        _read_event_stream(inputs, folder, interval), interval
    )


def stream_liquidation_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert for every liquidation, with the wallet's borrow and repay activity in the preceding week.

    Returns the alert table. Redeliveries are deduplicated, and a late borrow or repay updates the affected alerts.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_liquidation_alerts")
    return LiquidationAlerts(spark, folder).run(
        _read_event_stream(inputs, folder, interval), interval
    )


def _read_event_stream(inputs: Inputs, folder: str, interval: str | None) -> DataFrame:
    return clean_events(
        read_table_stream(
            inputs.spark, inputs.data_dir, "wallet_transactions", folder, bool(interval)
        )
    )
